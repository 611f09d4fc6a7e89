SELECT *, prior_frauds / nullif(prior_transactions, 0) AS merchant_risk_score
FROM (
    SELECT DISTINCT
        merchant_id, transaction_date, count(is_fraud) OVER earlier AS prior_transactions,
        count(nullif(is_fraud, false)) OVER earlier AS prior_frauds
    FROM bank_transactions
    WHERE merchant_id IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY merchant_id ORDER BY transaction_date
        RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
