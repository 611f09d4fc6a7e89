SELECT
    customer_id, transaction_date, count(*) AS row_count, min(transaction_timestamp) AS first_timestamp,
    max(transaction_timestamp) AS last_timestamp, max(amount) AS max_amount
FROM bank_transactions
GROUP BY ALL
