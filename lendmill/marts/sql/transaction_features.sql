-- Every transaction with its behaviour features. Amounts are added up as whole millionths.
WITH scaled AS (
    SELECT *, (amount::DECIMAL(24, 6) * 1000000)::HUGEINT AS units, epoch_us(transaction_timestamp) AS micros
    FROM bank_transactions
), framed AS (
    SELECT
        *,
        count(*) OVER (history RANGE 3600000000 PRECEDING) AS velocity_1hr,
        count(*) OVER (history RANGE 86400000000 PRECEDING) AS velocity_24hr,
        units * greatest(count(units) OVER baseline, 1) AS dividend,
        nullif(coalesce(sum(units) OVER baseline, units), 0) AS divisor,
        device_id IS NOT NULL AND micros = min(micros) OVER (PARTITION BY customer_id, device_id) AS is_new_device,
        merchant_category IS NOT NULL AND 0 = count(*) OVER (
            PARTITION BY customer_id, merchant_category ORDER BY micros
            RANGE BETWEEN 7776000000000 PRECEDING AND 1000000 PRECEDING
        ) AS is_new_merchant_category,
        lag(transaction_timestamp) OVER (
            PARTITION BY customer_id
            ORDER BY micros, transaction_id, amount NULLS FIRST, created_at, account_id NULLS FIRST,
                loan_account_id NULLS FIRST, transaction_type NULLS FIRST, transaction_mode NULLS FIRST,
                transaction_date, merchant_category NULLS FIRST, device_id NULLS FIRST, channel NULLS FIRST,
                distance_from_home_km NULLS FIRST, is_fraud NULLS FIRST, fraud_type NULLS FIRST,
                fraud_scenario_id NULLS FIRST
        ) AS previous_time
    FROM scaled
    WINDOW
        history AS (PARTITION BY customer_id ORDER BY micros),
        baseline AS (PARTITION BY customer_id ORDER BY micros RANGE BETWEEN 2592000000000 PRECEDING AND 1000000 PRECEDING)
)
SELECT
    *,
    dividend::DOUBLE / divisor::DOUBLE AS unrounded_ratio,
    (sign(dividend) * sign(divisor) * ((20000 * abs(dividend) + abs(divisor)) // (2 * abs(divisor))))::DOUBLE / 10000
        AS amount_vs_30d_avg_ratio,
    hour(transaction_timestamp) NOT BETWEEN 5 AND 22 AS is_night_transaction,
    round(date_diff('second', previous_time, transaction_timestamp) / 60, 2) AS time_since_last_txn_mins
FROM framed
