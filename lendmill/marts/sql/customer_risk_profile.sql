WITH checks AS (
    SELECT DISTINCT ON (customer_id) customer_id, kyc_profiles.risk_category, kyc_profiles.kyc_expiry_date
    FROM customers
    WHERE kyc_profiles IS NOT NULL
    ORDER BY kyc_profiles.created_at DESC, kyc_profiles.kyc_expiry_date DESC, kyc_profiles.risk_category DESC
),
credit AS (
    SELECT DISTINCT ON (customer_id) customer_id, credit_profiles.cibil_score
    FROM customers
    WHERE credit_profiles IS NOT NULL
    ORDER BY credit_profiles.updated_at DESC, credit_profiles.cibil_score DESC
),
loans AS $current_loans
SELECT
    customer_id, persona, risk_category, kyc_expiry_date, cibil_score,
    (SELECT count(*) FROM loans WHERE customer_id = own.customer_id) AS total_loans,
    (
        SELECT count(*) FROM loans WHERE customer_id = own.customer_id AND loan_status IN ('DEFAULT', 'NPA', 'WRITTEN_OFF')
    ) AS defaulted_loans,
    coalesce(
        (SELECT sum(outstanding_total::DECIMAL(24, 6)) FROM loans WHERE customer_id = own.customer_id), 0
    )::DOUBLE AS outstanding,
    (SELECT max(current_dpd) FROM loans WHERE customer_id = own.customer_id) AS worst_dpd,
    (SELECT count(DISTINCT bounce_id) FROM nach_bounces WHERE customer_id = own.customer_id) AS bounces,
    (
        SELECT count(DISTINCT transaction_id) FROM bank_transactions WHERE customer_id = own.customer_id AND is_fraud
    ) AS fraud_transactions,
    (SELECT max(transaction_date) FROM bank_transactions WHERE customer_id = own.customer_id) AS last_transaction_date
FROM $personas AS own LEFT JOIN checks USING (customer_id) LEFT JOIN credit USING (customer_id)
