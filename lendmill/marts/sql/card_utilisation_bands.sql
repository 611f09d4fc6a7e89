WITH states AS (
    SELECT loan_account_id, created_at, credit_card_detail.* FROM loan_details WHERE credit_card_detail IS NOT NULL
), newest AS (
    SELECT DISTINCT ON (loan_account_id) *
    FROM states
    ORDER BY updated_at DESC, created_at DESC, utilization_ratio DESC, credit_limit DESC, current_outstanding DESC
)
SELECT
    CASE
        WHEN utilization_ratio > 1 THEN 'OVER_LIMIT' WHEN utilization_ratio > 0.9 THEN 'MAXED_OUT'
        WHEN utilization_ratio > 0.6 THEN 'HIGH' WHEN utilization_ratio > 0.3 THEN 'MODERATE'
        WHEN utilization_ratio > 0 THEN 'LOW' WHEN utilization_ratio <= 0 THEN 'UNUSED'
    END AS utilisation_band,
    count(*) AS cards,
    coalesce(sum(credit_limit::DECIMAL(24, 6)), 0)::DOUBLE AS credit_limit,
    coalesce(sum(current_outstanding::DECIMAL(24, 6)), 0)::DOUBLE AS outstanding,
    count(*) FILTER (current_dpd > 0) AS overdue_cards,
    ((20000 * overdue_cards + cards) // (2 * cards)) / 10000 AS overdue_rate
FROM newest LEFT JOIN (SELECT loan_account_id, current_dpd FROM $current_loans) USING (loan_account_id)
GROUP BY utilisation_band
