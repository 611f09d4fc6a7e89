-- Works row by row: ROC-AUC from the frauds' mid-ranks, average precision as the mean precision at a fraud.
WITH scored AS (
    SELECT *
    FROM (SELECT is_fraud, amount, distance_from_home_km FROM bank_transactions WHERE is_fraud IS NOT NULL)
    UNPIVOT (score FOR score_name IN (amount, distance_from_home_km))
), ranked AS (
    SELECT
        *,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
        count(nullif(is_fraud, false)) OVER falling / count(*) OVER falling AS hit_rate,
        count(nullif(is_fraud, false)) OVER falling / count(nullif(is_fraud, false)) OVER everything
            - count(nullif(is_fraud, true)) OVER falling / count(nullif(is_fraud, true)) OVER everything AS lead_in_rate
    FROM scored
    WINDOW
        everything AS (PARTITION BY score_name),
        rising AS (PARTITION BY score_name ORDER BY score),
        falling AS (PARTITION BY score_name ORDER BY score DESC)
)
SELECT
    score_name, count(*) FILTER (is_fraud) AS positives, count(*) FILTER (NOT is_fraud) AS negatives,
    (avg(mid_rank) FILTER (is_fraud) - (positives + 1) / 2) / nullif(negatives, 0) AS roc_auc,
    CASE WHEN positives * negatives > 0 THEN max(lead_in_rate) END AS ks_statistic,
    CASE WHEN negatives > 0 THEN avg(hit_rate) FILTER (is_fraud) END AS average_precision
FROM (SELECT unnest(['amount', 'distance_from_home_km']) AS score_name) LEFT JOIN ranked USING (score_name)
GROUP BY score_name
