SELECT
    month_start, channel, fraud_type, count(*) AS fraud_transactions,
    sum(amount::DECIMAL(24, 6))::DOUBLE AS fraud_amount, total_transactions,
    count(*) / total_transactions AS fraud_incidence_rate
FROM (
    SELECT
        *, date_trunc('month', transaction_date)::DATE AS month_start,
        count(*) OVER (PARTITION BY month_start, channel) AS total_transactions
    FROM bank_transactions
)
WHERE is_fraud
GROUP BY month_start, channel, fraud_type, total_transactions
