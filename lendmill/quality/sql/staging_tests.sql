WITH declared (model, column_name, test, severity) AS (
    VALUES
        ('stg_customers', 'customer_id', 'not_null', 'error'),
        ('stg_customers', 'customer_id', 'unique', 'warn'),
        ('stg_customers', 'pan_number', 'not_null', 'error'),
        ('stg_customers', 'date_of_birth', 'expression', 'warn'),
        ('stg_loan_applications', 'customer_id', 'not_null', 'warn'),
        ('stg_loan_applications', 'applied_amount', 'not_null', 'warn'),
        ('stg_loan_applications', 'loan_type', 'not_null', 'warn'),
        ('stg_disbursements', 'utr_number', 'unique', 'warn'),
        ('stg_disbursements', 'beneficiary_ifsc', 'expression', 'warn'),
        ('stg_transactions', 'transaction_id', 'not_null', 'error'),
        ('stg_transactions', 'amount', 'expression', 'warn'),
        ('stg_transactions', 'transaction_timestamp', 'expression', 'warn'),
        ('stg_loan_home_detail', 'ltv_ratio', 'expression', 'warn'),
        ('stg_cdc_customer_updates', 'customer_id', 'relationship', 'warn')
), counted AS (
    SELECT model, column_name, test, count(*) AS found FROM $staging_test_failures GROUP BY ALL
)
SELECT declared.*, coalesce(found, 0) AS failures, CASE WHEN found IS NULL THEN 'pass' ELSE severity END AS status
FROM declared LEFT JOIN counted USING (model, column_name, test)
