WITH RECURSIVE users AS (
    SELECT DISTINCT customer_id, device_id FROM bank_transactions WHERE device_id <> ''
), reachable (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM users
    UNION
    SELECT reachable.customer_id, far.customer_id
    FROM reachable JOIN users AS near ON other_id = near.customer_id JOIN users AS far USING (device_id)
), frauds AS (
    SELECT customer_id AS other_id, count(*) FILTER (is_fraud) AS frauds FROM bank_transactions GROUP BY customer_id
)
SELECT customer_id, min(other_id) AS ring_id, count(*) AS ring_size, sum(frauds)::BIGINT AS ring_fraud_transactions
FROM reachable JOIN frauds USING (other_id)
GROUP BY customer_id
HAVING count(*) > 1
