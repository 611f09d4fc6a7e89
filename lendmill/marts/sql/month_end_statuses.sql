-- Each loan's status at the end of each month from December 2023 to December 2025, once it has one.
SELECT DISTINCT ON (loan_account_id, month_start) loan_account_id, month_start, after_loan_status AS status
FROM (SELECT range::DATE AS month_start FROM range(DATE '2023-12-01', DATE '2026-01-01', INTERVAL 1 MONTH))
JOIN cdc_loan_status ON __commit_timestamp < month_start + INTERVAL 1 MONTH
ORDER BY __commit_timestamp DESC, __sequence_number DESC, cdc_event_id DESC
