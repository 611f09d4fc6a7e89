WITH labels AS (
    SELECT 'fraud_classifier' AS model, is_fraud::INTEGER AS label FROM bank_transactions
    UNION ALL
    SELECT 'delinquency_escalation', will_escalate_next_3m FROM $loan_month_features
)
SELECT model, label, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY model) AS share
FROM labels
GROUP BY model, label
