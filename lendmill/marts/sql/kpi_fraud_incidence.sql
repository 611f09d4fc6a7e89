SELECT
    *,
    ((2000000 * fraud_transactions + total_transactions) // nullif(2 * total_transactions, 0)) / 1000000
        AS fraud_incidence_rate
FROM (
    SELECT
        CASE WHEN grouping(frauds.fraud_type) = 1 THEN 'ALL' ELSE frauds.fraud_type END AS fraud_type,
        count(*) AS fraud_transactions,
        (SELECT count(*) FROM bank_transactions) AS total_transactions
    FROM bank_transactions AS frauds
    WHERE is_fraud
    GROUP BY ROLLUP (frauds.fraud_type)
)
