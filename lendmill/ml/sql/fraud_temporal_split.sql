WITH cut AS (
    SELECT min(transaction_date) AS split_date
    FROM (
        SELECT transaction_date FROM bank_transactions
        QUALIFY 100 * count(*) OVER (ORDER BY transaction_date) >= 85 * count(*) OVER ()
    )
)
SELECT
    split, split_date, count(transaction_date) AS row_count, count(*) FILTER (is_fraud) AS fraud_rows,
    count(*) FILTER (NOT is_fraud) AS other_rows, row_count - count(is_fraud) AS unlabelled_rows,
    min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM (SELECT unnest(['train', 'test']) AS split, split_date FROM cut)
LEFT JOIN bank_transactions ON (transaction_date <= split_date) = (split = 'train')
GROUP BY split, split_date
