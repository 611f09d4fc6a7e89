WITH applications AS $typed_applications,
failures (model, column_name, test, severity, record_id, failing_value) AS (
    SELECT 'stg_customers', 'customer_id', 'not_null', 'error', customer_id, customer_id
        FROM customers WHERE customer_id IS NULL
    UNION ALL SELECT 'stg_customers', 'customer_id', 'unique', 'warn', customer_id, customer_id
        FROM customers GROUP BY customer_id HAVING count(customer_id) > 1
    UNION ALL SELECT 'stg_customers', 'pan_number', 'not_null', 'error', customer_id, NULL
        FROM customers WHERE pan_number IS NULL
    UNION ALL SELECT 'stg_customers', 'date_of_birth', 'expression', 'warn', customer_id, date_of_birth::VARCHAR
        FROM customers WHERE date_of_birth > DATE '2008-01-01'
    UNION ALL SELECT 'stg_loan_applications', 'customer_id', 'not_null', 'warn', application_id, NULL
        FROM applications WHERE customer_id IS NULL
    UNION ALL SELECT 'stg_loan_applications', 'applied_amount', 'not_null', 'warn', application_id, NULL
        FROM applications WHERE applied_amount IS NULL
    UNION ALL SELECT 'stg_loan_applications', 'loan_type', 'not_null', 'warn', application_id, NULL
        FROM applications WHERE loan_type IS NULL
    UNION ALL SELECT 'stg_disbursements', 'utr_number', 'unique', 'warn', min(disbursement_id), utr_number
        FROM disbursements GROUP BY utr_number HAVING count(utr_number) > 1
    UNION ALL SELECT 'stg_disbursements', 'beneficiary_ifsc', 'expression', 'warn', disbursement_id, beneficiary_ifsc
        FROM disbursements WHERE NOT regexp_full_match(beneficiary_ifsc, '[A-Z]{4}0[A-Z0-9]{6}')
    UNION ALL SELECT 'stg_transactions', 'transaction_id', 'not_null', 'error', NULL, NULL
        FROM bank_transactions WHERE transaction_id IS NULL
    UNION ALL SELECT 'stg_transactions', 'amount', 'expression', 'warn', transaction_id, amount::VARCHAR
        FROM bank_transactions WHERE amount <= 0
    UNION ALL SELECT 'stg_transactions', 'transaction_timestamp', 'expression', 'warn', transaction_id,
        transaction_timestamp::VARCHAR FROM bank_transactions WHERE transaction_timestamp > TIMESTAMP '2026-01-01'
    UNION ALL SELECT 'stg_loan_home_detail', 'ltv_ratio', 'expression', 'warn', loan_account_id,
        loan_home_detail.ltv_ratio::VARCHAR FROM loan_details WHERE loan_home_detail.ltv_ratio > 0.9
    UNION ALL SELECT 'stg_cdc_customer_updates', 'customer_id', 'relationship', 'warn', cdc_event_id, customer_id
        FROM cdc_customer_updates ANTI JOIN customers USING (customer_id) WHERE customer_id IS NOT NULL
)
SELECT * FROM failures
