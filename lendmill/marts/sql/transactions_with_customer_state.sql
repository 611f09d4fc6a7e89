WITH states AS (
    SELECT DISTINCT ON (customer_id, valid_from) *
    FROM (
        SELECT
            customer_id, __commit_timestamp AS valid_from, __sequence_number, cdc_event_id,
            after_customer_segment AS customer_segment, after_monthly_income AS monthly_income, after_city AS city
        FROM cdc_customer_updates
        UNION ALL
        SELECT customer_id, updated_at, NULL, NULL, customer_segment, monthly_income, city FROM customers
    )
    ORDER BY __sequence_number DESC, cdc_event_id DESC, customer_segment DESC, monthly_income DESC, city DESC
)
SELECT
    transaction_id, booked.customer_id, transaction_timestamp, amount, customer_segment, monthly_income, city, valid_from
FROM bank_transactions AS booked
ASOF LEFT JOIN states ON booked.customer_id = states.customer_id AND transaction_timestamp >= valid_from
