SELECT
    loan_account_id, installment_number, customer_id, due_date,
    (
        SELECT count(DISTINCT bounce_id) FROM nach_bounces
        WHERE loan_account_id = own.loan_account_id AND nach_debit_date <= own.due_date
    ) AS total_bounces,
    EXISTS (
        SELECT 1 FROM nach_bounces
        WHERE loan_account_id = own.loan_account_id AND nach_debit_date <= own.due_date
            AND return_reason = 'INSUFFICIENT_FUNDS'
    ) AS had_insufficient_funds,
    (
        SELECT after_monthly_income FROM cdc_customer_updates
        WHERE customer_id = own.customer_id AND __commit_timestamp::DATE <= own.due_date
        ORDER BY __commit_timestamp DESC, __sequence_number DESC, cdc_event_id DESC LIMIT 1
    ) AS current_monthly_income,
    (
        SELECT max_dpd_ever FROM bureau_pulls
        WHERE customer_id = own.customer_id AND pull_timestamp::DATE <= own.due_date
        ORDER BY pull_timestamp DESC, bureau_pull_id DESC LIMIT 1
    ) AS max_dpd_ever
FROM $instalments AS own
