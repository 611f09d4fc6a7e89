SELECT
    threshold, true_positives, false_positives, true_positives / (true_positives + false_positives) AS precision_at,
    true_positives / nullif(max(true_positives) OVER (), 0) AS recall_at,
    false_positives / nullif(max(false_positives) OVER (), 0) AS false_positive_rate
FROM (
    SELECT DISTINCT
        amount AS threshold, count(nullif(is_fraud, false)) OVER flagged AS true_positives,
        count(nullif(is_fraud, true)) OVER flagged AS false_positives
    FROM bank_transactions
    WHERE amount IS NOT NULL AND is_fraud IS NOT NULL
    WINDOW flagged AS (ORDER BY amount DESC)
)
