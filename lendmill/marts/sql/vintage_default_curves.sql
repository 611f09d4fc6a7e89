WITH loans AS (
    SELECT DISTINCT ON (loan_account_id) loan_account_id, date_trunc('month', disbursement_date)::DATE AS cohort_month
    FROM disbursements
    ORDER BY created_at DESC, disbursement_id DESC
), ages AS (
    SELECT *, unnest(range(date_diff('month', cohort_month, DATE '2026-01-01')))::INTEGER AS months_on_book FROM loans
), defaults AS (
    SELECT loan_account_id, min(__commit_timestamp) AS defaulted_at
    FROM cdc_loan_status
    WHERE after_loan_status IN ('DEFAULT', 'NPA', 'WRITTEN_OFF')
    GROUP BY loan_account_id
)
SELECT
    cohort_month, months_on_book, count(*) AS cohort_loans,
    count(*) FILTER (defaulted_at < cohort_month + to_months(months_on_book + 1)) AS defaulted_loans,
    defaulted_loans / cohort_loans AS cumulative_default_rate
FROM ages LEFT JOIN defaults USING (loan_account_id)
GROUP BY cohort_month, months_on_book
