WITH homes AS (
    SELECT
        * EXCLUDE (loan_home_detail), loan_home_detail.*,
        (outstanding_total::DECIMAL(24, 6) * 1000000)::HUGEINT AS owed,
        nullif((loan_home_detail.property_value::DECIMAL(24, 6) * 1000000)::HUGEINT, 0) AS worth
    FROM loan_details LEFT JOIN $current_loans AS loans USING (loan_account_id)
    WHERE loan_home_detail IS NOT NULL
)
SELECT
    loan_account_id, customer_id, loan_status, current_dpd, dpd_category, outstanding_total,
    interest_rate AS current_effective_rate_dim, tenure_months, emi_amount, disbursement_date, maturity_date,
    property_type, property_city, property_state, property_value, ltv_ratio, is_rera_approved, co_applicant_relation,
    co_applicant_income, base_rate_type, spread_over_base, current_effective_rate, rate_reset_date,
    (sign(owed) * sign(worth) * ((20000 * abs(owed) + abs(worth)) // (2 * abs(worth))))::DOUBLE / 10000
        AS current_ltv_recomputed
FROM homes
