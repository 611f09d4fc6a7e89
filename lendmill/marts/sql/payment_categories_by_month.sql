WITH categories AS (
    SELECT
        date_trunc('month', due_date)::DATE AS month_start,
        CASE
            WHEN is_missed THEN 'MISSED' WHEN is_partial THEN 'PARTIAL' WHEN is_on_time THEN 'ON_TIME'
            WHEN within_grace_period THEN 'WITHIN_GRACE' WHEN days_late > 0 THEN 'LATE'
        END AS payment_category,
        count(*) AS instalments,
        coalesce(sum(amount_due::DECIMAL(24, 6)), 0)::DOUBLE AS amount_due,
        coalesce(sum(amount_paid::DECIMAL(24, 6)), 0)::DOUBLE AS amount_paid
    FROM $instalments
    GROUP BY month_start, payment_category
)
SELECT *, instalments / sum(instalments) OVER (PARTITION BY month_start) AS share_of_month FROM categories
