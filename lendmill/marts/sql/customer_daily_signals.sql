SELECT
    customer_id, transaction_date, count(*) AS transaction_count, max(velocity_1hr) AS max_velocity_1hr,
    max(velocity_24hr) AS max_velocity_24hr, max(unrounded_ratio) AS max_amount_ratio,
    max(distance_from_home_km) AS max_distance_km, count(*) FILTER (is_new_device) AS new_device_rows,
    count(*) FILTER (is_new_merchant_category) AS new_category_rows,
    count(*) FILTER (is_night_transaction) AS night_rows
FROM $transaction_features
GROUP BY customer_id, transaction_date
