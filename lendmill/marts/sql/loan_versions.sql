-- Every row of the loan feed as a version, with the loan's terms.
WITH terms AS (
    SELECT
        paid.loan_account_id, loan_type, product_code, disbursement_date, emi_start_date,
        loan_maturity_date AS maturity_date, interest_rate_annual AS interest_rate,
        approved_tenure_months AS tenure_months, emi_amount, cibil_score_at_decision, disbursed_amount,
        nach_registration_status
    FROM (
        SELECT DISTINCT ON (loan_account_id) * FROM disbursements ORDER BY created_at DESC, disbursement_id DESC
    ) AS paid
    LEFT JOIN loan_applications USING (application_id)
    LEFT JOIN $latest_decisions AS decided USING (application_id)
)
SELECT
    feed.loan_account_id, customer_id, terms.* EXCLUDE (loan_account_id),
    after_loan_status AS loan_status, after_current_dpd AS current_dpd,
    after_outstanding_total AS outstanding_total, after_consecutive_missed AS consecutive_missed,
    CASE
        WHEN after_current_dpd IS NULL OR after_current_dpd > 360 THEN 'LOSS'
        WHEN after_current_dpd > 270 THEN 'DOUBTFUL_2'
        WHEN after_current_dpd > 180 THEN 'DOUBTFUL_1'
        WHEN after_current_dpd > 90 THEN 'SUB_STANDARD'
        WHEN after_current_dpd <> 0 THEN 'SPECIAL_MENTION'
        ELSE 'STANDARD'
    END AS dpd_category,
    change_reason, triggered_by, __commit_timestamp AS valid_from,
    lead(__commit_timestamp) OVER in_order AS valid_to,
    lead(cdc_event_id) OVER in_order IS NULL AS is_current
FROM cdc_loan_status AS feed LEFT JOIN terms ON feed.loan_account_id = terms.loan_account_id
WINDOW in_order AS (PARTITION BY feed.loan_account_id ORDER BY __commit_timestamp, __sequence_number, cdc_event_id)
