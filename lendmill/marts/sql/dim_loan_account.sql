SELECT md5(loan_account_id || '-' || valid_from::VARCHAR) AS loan_account_sk, * FROM $loan_versions
