WITH counted (model, column_name, test, failures) AS (
    SELECT 'stg_customers', 'pan_number', 'expression', count(*)
    FROM customers WHERE NOT regexp_full_match(pan_number, '[A-Z]{5}[0-9]{4}[A-Z]')
    UNION ALL
    SELECT 'stg_kyc_profiles', 'kyc_expiry_date', 'expression', count(*)
    FROM customers WHERE kyc_profiles.kyc_expiry_date <= kyc_profiles.kyc_completed_date
    UNION ALL
    SELECT 'stg_credit_profiles', 'cibil_score', 'expression', count(*)
    FROM customers WHERE credit_profiles.cibil_score NOT BETWEEN 300 AND 900
    UNION ALL
    SELECT 'stg_loan_applications', 'application_id', 'unique', count(application_id)
    FROM (SELECT application_id FROM loan_applications GROUP BY application_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_loan_applications', 'foir_at_application', 'expression', count(*)
    FROM loan_applications WHERE foir_at_application NOT BETWEEN 0 AND 1
    UNION ALL
    SELECT 'stg_bureau_pulls', 'bureau_pull_id', 'unique', count(bureau_pull_id)
    FROM (SELECT bureau_pull_id FROM bureau_pulls GROUP BY bureau_pull_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_credit_card_detail', 'utilization_ratio', 'expression', count(*)
    FROM loan_details WHERE credit_card_detail.utilization_ratio NOT BETWEEN 0 AND 1
    UNION ALL
    SELECT 'stg_nach_bounces', 'return_code', 'not_null', count(*) FROM nach_bounces WHERE return_code IS NULL
    UNION ALL
    SELECT 'stg_nach_bounces', 'return_date', 'expression', count(*) FROM nach_bounces WHERE return_date < nach_debit_date
)
SELECT model, column_name, test, 'warn' AS severity, failures, if(failures = 0, 'pass', 'warn') AS status FROM counted
