WITH newest (table_name, row_count, newest_record_at) AS (
    SELECT 'customers', count(*), max(updated_at) FROM customers
    UNION ALL SELECT 'cdc_customer_updates', count(*), max(file_batch_timestamp) FROM cdc_customer_updates
    UNION ALL SELECT 'cdc_loan_status', count(*), max(file_batch_timestamp) FROM cdc_loan_status
    UNION ALL SELECT 'loan_applications', count(*), max(created_at) FROM loan_applications
    UNION ALL SELECT 'bureau_pulls', count(*), max(created_at) FROM bureau_pulls
    UNION ALL SELECT 'underwriting_decisions', count(*), max(created_at) FROM underwriting_decisions
    UNION ALL SELECT 'disbursements', count(*), max(created_at) FROM disbursements
    UNION ALL SELECT 'loan_details', count(*), max(created_at) FROM loan_details
    UNION ALL SELECT 'repayment_schedules', count(*), max(created_at) FROM repayment_schedules
    UNION ALL SELECT 'repayment_events', count(*), max(created_at) FROM repayment_events
    UNION ALL SELECT 'nach_bounces', count(*), max(created_at) FROM nach_bounces
    UNION ALL SELECT 'bank_transactions', count(*), max(created_at) FROM bank_transactions
)
SELECT *, date_diff('second', newest_record_at, TIMESTAMP '2026-01-01') AS age_seconds FROM newest
