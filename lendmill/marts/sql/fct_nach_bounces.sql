SELECT
    bounce_id, failed.loan_account_id, loan_type,
    failed.* EXCLUDE (bounce_id, loan_account_id, customer_notified_sms, customer_notified_email, retry_date, created_at)
FROM nach_bounces AS failed LEFT JOIN $current_loans AS loans ON failed.loan_account_id = loans.loan_account_id
