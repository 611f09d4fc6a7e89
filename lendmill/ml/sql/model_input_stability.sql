WITH facts AS $fct_transactions,
fraud AS (
    SELECT *, true AS is_baseline FROM facts WHERE transaction_date <= (SELECT max(split_date) FROM $fraud_temporal_split)
    UNION ALL
    SELECT *, false FROM facts WHERE transaction_date >= (SELECT max(transaction_date) - 30 FROM bank_transactions)
),
delinquency AS (
    SELECT *, true AS is_baseline FROM $loan_month_features
    WHERE loan_account_id IN (SELECT loan_account_id FROM $loan_cohort_split WHERE split <> 'test')
    UNION ALL BY NAME
    SELECT *, false AS is_baseline FROM $delinquency_scoring_rows
),
-- One row that belongs to neither side keeps every feature in the result when there are no others.
fraud_rows AS (FROM fraud UNION ALL BY NAME SELECT NULL AS is_baseline),
delinquency_rows AS (FROM delinquency UNION ALL BY NAME SELECT NULL AS is_baseline),
numbers AS (
    SELECT 'fraud' AS model, feature, is_baseline, number FROM fraud_rows UNPIVOT INCLUDE NULLS (number FOR feature IN (
        amount, distance_from_home_km, velocity_1hr, velocity_24hr, amount_vs_30d_avg_ratio, time_since_last_txn_mins
    ))
    UNION ALL
    SELECT 'delinquency', feature, is_baseline, number FROM delinquency_rows UNPIVOT INCLUDE NULLS (number FOR feature IN (
        interest_rate, tenure_months, emi_amount, disbursed_amount, cibil_score_at_decision, dpd_at_event,
        consecutive_missed_at_event, missed_last_3m, missed_last_6m, partial_last_3m, bounce_count_as_of_month
    ))
),
ranked AS (
    SELECT
        model, feature, number, count(*) OVER (PARTITION BY model, feature ORDER BY number) AS at_or_below,
        count(*) OVER (PARTITION BY model, feature) AS everything
    FROM numbers
    WHERE is_baseline AND number IS NOT NULL
),
deciles AS (
    SELECT model, feature, list(decile) AS cuts
    FROM (
        SELECT model, feature, k, min(number) AS decile FROM ranked, range(1, 10) AS tenths (k)
        WHERE 10 * at_or_below >= k * everything
        GROUP BY ALL
    )
    GROUP BY ALL
),
binned AS (
    SELECT
        model, feature, is_baseline,
        if(number IS NULL, NULL, coalesce(len(list_filter(cuts, lambda cut: cut < number)), 0))::VARCHAR AS bin
    FROM numbers LEFT JOIN deciles USING (model, feature)
    UNION ALL
    SELECT 'fraud', feature, is_baseline, bin
    FROM (SELECT is_baseline, COLUMNS(* EXCLUDE (is_baseline))::VARCHAR FROM fraud_rows)
    UNPIVOT INCLUDE NULLS (bin FOR feature IN (
        is_new_device, is_new_merchant_category, is_night_transaction, transaction_type, transaction_mode, channel
    ))
    UNION ALL
    SELECT 'delinquency', feature, is_baseline, bin
    FROM (SELECT is_baseline, COLUMNS(* EXCLUDE (is_baseline))::VARCHAR FROM delinquency_rows)
    UNPIVOT INCLUDE NULLS (bin FOR feature IN (salary_credited_this_month, loan_type, persona, loan_status_at_event))
),
shares AS (
    SELECT
        model, feature, count(*) FILTER (is_baseline) AS earlier, count(*) FILTER (NOT is_baseline) AS later,
        greatest(earlier / nullif(sum(earlier) OVER (PARTITION BY model, feature), 0), 0.0001) AS b,
        greatest(later / nullif(sum(later) OVER (PARTITION BY model, feature), 0), 0.0001) AS c
    FROM binned
    GROUP BY model, feature, bin
)
SELECT
    model, feature, sum(earlier)::BIGINT AS baseline_rows, sum(later)::BIGINT AS current_rows,
    count(*) FILTER (earlier + later > 0) AS bins,
    CASE WHEN baseline_rows > 0 AND current_rows > 0 THEN sum((c - b) * ln(c / b)) END AS psi
FROM shares
GROUP BY model, feature
