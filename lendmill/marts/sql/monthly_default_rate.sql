WITH flagged AS (
    SELECT *, coalesce(status IN ('DEFAULT', 'NPA', 'WRITTEN_OFF'), false) AS is_defaulted
    FROM $month_end_statuses
    WHERE loan_account_id IN (SELECT loan_account_id FROM $current_loans WHERE loan_type IS NOT NULL)
), compared AS (
    SELECT *, lag(is_defaulted, 1, false) OVER (PARTITION BY loan_account_id ORDER BY month_start) AS was_defaulted
    FROM flagged
)
SELECT
    month_start, count(loan_account_id) AS total_loans, count(*) FILTER (is_defaulted) AS defaulted_loans,
    count(*) FILTER (is_defaulted AND NOT was_defaulted) AS newly_defaulted_loans,
    ((20000 * defaulted_loans + total_loans) // nullif(2 * total_loans, 0)) / 10000 AS default_rate
FROM (SELECT range::DATE AS month_start FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 MONTH))
LEFT JOIN compared USING (month_start)
GROUP BY month_start
