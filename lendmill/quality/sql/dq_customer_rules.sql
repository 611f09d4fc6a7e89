SELECT
    'customers' AS source_table, customer_id AS record_id, 'pan_checksum_failure' AS violation_type,
    format('customer_id {} appears {} times — PAN checksum mismatch injection', customer_id, count(*))
        AS violation_details,
    max(created_at) AS source_created_at
FROM customers
GROUP BY customer_id
HAVING count(*) > 1
UNION ALL
SELECT
    'customers', customer_id, 'underage_customer', format('date_of_birth {} — customer under 18', date_of_birth),
    created_at
FROM customers
WHERE date_of_birth > DATE '2008-01-01'
