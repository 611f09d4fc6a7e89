SELECT
    transaction_id, transaction_timestamp, amount, distance_from_home_km, velocity_1hr::DOUBLE AS velocity_1hr,
    velocity_24hr::DOUBLE AS velocity_24hr, amount_vs_30d_avg_ratio, time_since_last_txn_mins,
    is_new_device::INTEGER AS is_new_device, is_new_merchant_category::INTEGER AS is_new_merchant_category,
    is_night_transaction::INTEGER AS is_night_transaction,
    (if(transaction_type IS NULL, 0, dense_rank() OVER (ORDER BY transaction_type)) - 1)::INTEGER AS transaction_type_code,
    (if(transaction_mode IS NULL, 0, dense_rank() OVER (ORDER BY transaction_mode)) - 1)::INTEGER AS transaction_mode_code,
    (if(channel IS NULL, 0, dense_rank() OVER (ORDER BY channel)) - 1)::INTEGER AS channel_code,
    is_fraud::INTEGER AS label
FROM $transaction_features
WHERE is_fraud IS NOT NULL
