-- Each relationship's child keys and parent keys as two lists.
WITH lists (child_table, column_name, parent_table, children, parents) AS (
    SELECT 'bank_transactions', 'customer_id', 'customers', list(customer_id),
        (SELECT list(customer_id) FROM customers) FROM bank_transactions
    UNION ALL SELECT 'cdc_loan_status', 'customer_id', 'customers', list(customer_id),
        (SELECT list(customer_id) FROM customers) FROM cdc_loan_status
    UNION ALL SELECT 'bank_transactions', 'loan_account_id', 'cdc_loan_status', list(loan_account_id),
        (SELECT list(loan_account_id) FROM cdc_loan_status) FROM bank_transactions
    UNION ALL SELECT 'repayment_events', 'loan_account_id', 'cdc_loan_status', list(loan_account_id),
        (SELECT list(loan_account_id) FROM cdc_loan_status) FROM repayment_events
    UNION ALL SELECT 'nach_bounces', 'loan_account_id', 'cdc_loan_status', list(loan_account_id),
        (SELECT list(loan_account_id) FROM cdc_loan_status) FROM nach_bounces
    UNION ALL SELECT 'loan_details', 'loan_account_id', 'cdc_loan_status', list(loan_account_id),
        (SELECT list(loan_account_id) FROM cdc_loan_status) FROM loan_details
    UNION ALL SELECT 'nach_bounces', 'repayment_event_id', 'repayment_events', list(repayment_event_id),
        (SELECT list(repayment_event_id) FROM repayment_events) FROM nach_bounces
    UNION ALL SELECT 'repayment_events', 'schedule_id', 'repayment_schedules', list(schedule_id),
        (SELECT list(schedule_id) FROM repayment_schedules) FROM repayment_events
    UNION ALL SELECT 'disbursements', 'application_id', 'loan_applications', list(application_id),
        (SELECT list(application_id) FROM loan_applications) FROM disbursements
), orphans AS (
    SELECT *
    FROM (SELECT child_table, column_name, unnest(children) AS id FROM lists)
    ANTI JOIN (SELECT column_name, unnest(parents) AS id FROM lists) USING (column_name, id)
)
SELECT
    child_table, column_name, parent_table, checked_rows, count(id) AS orphan_rows, count(DISTINCT id) AS orphan_keys
FROM (SELECT * EXCLUDE (children, parents), coalesce(list_count(children), 0) AS checked_rows FROM lists)
LEFT JOIN orphans USING (child_table, column_name)
GROUP BY ALL
