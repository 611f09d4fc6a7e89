WITH journeys AS (
    SELECT
        date_trunc('month', application_date)::DATE AS month_start,
        loan_type,
        application_id IN (SELECT application_id FROM bureau_pulls) AS was_pulled,
        application_id IN (SELECT application_id FROM underwriting_decisions) AS was_decided,
        application_id IN (SELECT application_id FROM $latest_decisions WHERE decision = 'APPROVED') AS was_approved,
        application_id IN (SELECT application_id FROM disbursements) AS was_disbursed,
        (
            SELECT sum(disbursed_amount::DECIMAL(24, 6))
            FROM disbursements
            WHERE disbursements.application_id = loan_applications.application_id
        ) AS paid_out
    FROM loan_applications
)
SELECT
    month_start, loan_type, count(*) AS applications, count(*) FILTER (was_pulled) AS pulled,
    count(*) FILTER (was_decided) AS decided, count(*) FILTER (was_approved) AS approved,
    count(*) FILTER (was_disbursed) AS disbursed, coalesce(sum(paid_out), 0)::DOUBLE AS disbursed_amount,
    approved / nullif(decided, 0) AS approval_rate
FROM journeys
GROUP BY month_start, loan_type
