WITH classed AS (
    SELECT
        persona, borrowers.customer_id IS NOT NULL AS is_known_customer,
        greatest(coalesce(outstanding_total, 0), 0)::DECIMAL(24, 6) AS debt,
        CASE dpd_category
            WHEN 'SUB_STANDARD' THEN 0.15 WHEN 'DOUBTFUL_1' THEN 0.25 WHEN 'DOUBTFUL_2' THEN 0.4 WHEN 'LOSS' THEN 1.0
            ELSE 0.004
        END AS rate
    FROM $current_loans AS loans LEFT JOIN $personas AS borrowers USING (customer_id)
)
SELECT
    persona, is_known_customer, count(*) AS total_loans, sum(debt)::DOUBLE AS exposure,
    round(sum(debt * rate), 2)::DOUBLE AS provision,
    round(sum(debt * rate) / nullif(sum(debt), 0), 4)::DOUBLE AS provision_rate
FROM classed
GROUP BY persona, is_known_customer
