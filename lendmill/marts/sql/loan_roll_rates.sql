WITH month_ends AS $month_end_statuses
SELECT
    later.month_start, earlier.status AS from_status, later.status AS to_status, count(*) AS loan_count,
    count(*) / sum(count(*)) OVER (PARTITION BY later.month_start, earlier.status) AS roll_rate
FROM month_ends AS earlier
JOIN month_ends AS later
    ON earlier.loan_account_id = later.loan_account_id AND later.month_start = earlier.month_start + INTERVAL 1 MONTH
WHERE earlier.month_start >= DATE '2024-01-01'
GROUP BY later.month_start, earlier.status, later.status
