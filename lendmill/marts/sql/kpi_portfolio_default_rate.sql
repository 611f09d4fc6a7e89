SELECT
    coalesce(loan_type, 'ALL') AS loan_type, count(*) AS total_loans,
    count(*) FILTER (loan_status IN ('DEFAULT', 'NPA', 'WRITTEN_OFF')) AS defaulted_loans,
    ((20000 * defaulted_loans + total_loans) // nullif(2 * total_loans, 0)) / 10000 AS default_rate
FROM $current_loans AS loans
WHERE loans.loan_type IS NOT NULL
GROUP BY ROLLUP (loans.loan_type)
