SELECT
    'transactions' AS source_table, transaction_id AS record_id, 'duplicate_txn_diff_amount' AS violation_type,
    format('transaction_id {} has {} distinct amounts across {} rows', transaction_id, count(DISTINCT amount), count(*))
        AS violation_details,
    max(created_at) AS source_created_at, count(*) AS row_count, count(DISTINCT amount) AS distinct_amounts
FROM bank_transactions
GROUP BY transaction_id
HAVING count(*) > 1
UNION ALL
SELECT
    'transactions', transaction_id, 'future_timestamp',
    format('transaction_timestamp {} — occurs after current time', transaction_timestamp), created_at, NULL, NULL
FROM bank_transactions
WHERE transaction_timestamp > TIMESTAMP '2026-01-01'
UNION ALL
SELECT 'transactions', transaction_id, 'negative_amount', format('amount {} — must be > 0', amount), created_at, NULL, NULL
FROM bank_transactions
WHERE amount <= 0
