WITH features AS $transaction_features,
counted (column_name, test, severity, failures) AS (
    SELECT 'velocity_1hr', 'expression', 'error', count(*) FROM features WHERE velocity_1hr < 1
    UNION ALL SELECT 'velocity_24hr', 'expression', 'error', count(*) FROM features WHERE velocity_24hr < velocity_1hr
    UNION ALL SELECT 'amount_vs_30d_avg_ratio', 'expression', 'warn', count(*)
        FROM features WHERE amount_vs_30d_avg_ratio NOT BETWEEN -1000 AND 1000
    UNION ALL SELECT 'time_since_last_txn_mins', 'expression', 'warn', count(*)
        FROM features WHERE time_since_last_txn_mins < 0
    UNION ALL SELECT 'transaction_id', 'not_null', 'error', count(*) FROM features WHERE transaction_id IS NULL
    UNION ALL SELECT 'transaction_id', 'unique', 'warn', count(*)
        FROM (SELECT 1 FROM features GROUP BY transaction_id HAVING count(transaction_id) > 1)
)
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status FROM counted
