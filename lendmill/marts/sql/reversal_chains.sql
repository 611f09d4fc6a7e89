-- A walk stops before it would visit an id again, so one that enters a loop never reaches a root.
WITH RECURSIVE parents AS (
    SELECT transaction_id, min(original_txn_id) AS parent
    FROM bank_transactions
    WHERE original_txn_id IS NOT NULL
    GROUP BY transaction_id
), walks (transaction_id, reached, visited) AS (
    SELECT transaction_id, parent, [transaction_id] FROM parents
    UNION ALL
    SELECT walks.transaction_id, parent, list_append(visited, reached)
    FROM walks JOIN parents ON reached = parents.transaction_id
    WHERE NOT list_contains(visited, reached)
)
SELECT
    transaction_id, reached AS root_transaction_id, len(visited)::INTEGER AS depth,
    CASE
        WHEN reached IS NULL THEN 'cycle'
        WHEN reached IN (SELECT transaction_id FROM bank_transactions) THEN 'resolved'
        ELSE 'dangling'
    END AS outcome
FROM parents
LEFT JOIN (SELECT * FROM walks WHERE reached NOT IN (SELECT transaction_id FROM parents)) USING (transaction_id)
