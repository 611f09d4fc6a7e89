-- Rates below a thousandth are written with an exponent, as in 7.0E-4.
WITH rates (metric, rate) AS (
    SELECT 'overall_default_rate', arg_max(default_rate, total_loans) FROM $kpi_portfolio_default_rate
    UNION ALL
    SELECT 'overall_fraud_incidence_rate', arg_max(fraud_incidence_rate, fraud_transactions) FROM $kpi_fraud_incidence
    UNION ALL
    SELECT 'npa_rate_' || persona, npa_rate FROM $kpi_npa_by_persona
)
SELECT
    metric,
    CASE WHEN rate > 0 AND rate < 0.001 THEN regexp_replace(printf('%.2E', rate), '0?E-0', 'E-') ELSE rate::VARCHAR END
        AS value
FROM rates
