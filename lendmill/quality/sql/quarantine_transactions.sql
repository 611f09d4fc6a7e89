SELECT
    transaction_id, customer_id, amount, transaction_timestamp,
    CASE WHEN len(broken) = 0 THEN 'clean' ELSE 'quarantined' END AS outcome,
    CASE WHEN len(broken) > 0 THEN array_to_string(broken, ',') END AS reasons
FROM (
    SELECT *, list_where(
        ['duplicate_txn_diff_amount', 'future_timestamp', 'negative_amount'],
        [
            count(*) OVER (PARTITION BY transaction_id) > 1,
            transaction_timestamp > TIMESTAMP '2026-01-01',
            coalesce(amount <= 0, false)
        ]
    ) AS broken
    FROM bank_transactions
)
