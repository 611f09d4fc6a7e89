SELECT
    transaction_id, booked.loan_account_id, transaction_timestamp, amount, loan_status, current_dpd,
    outstanding_total, valid_from
FROM bank_transactions AS booked
LEFT JOIN $loan_versions AS versions
    ON booked.loan_account_id = versions.loan_account_id
    AND valid_from <= transaction_timestamp AND transaction_timestamp < coalesce(valid_to, TIMESTAMP 'infinity')
