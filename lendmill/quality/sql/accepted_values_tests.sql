WITH strays (table_name, column_name, bad_value) AS (
    SELECT 'loan_applications', 'loan_type', loan_type
        FROM loan_applications WHERE loan_type NOT IN ('PERSONAL', 'HOME', 'AUTO', 'CREDIT_CARD')
    UNION ALL SELECT 'customers', 'persona', persona
        FROM customers WHERE persona NOT IN ('PRIME', 'NEAR_PRIME', 'SUBPRIME', 'STRESSED')
    UNION ALL SELECT 'underwriting_decisions', 'decision', decision
        FROM underwriting_decisions WHERE decision NOT IN ('APPROVED', 'REJECTED')
    UNION ALL SELECT 'cdc_loan_status', '__change_type', __change_type
        FROM cdc_loan_status WHERE __change_type NOT IN ('INSERT', 'UPDATE')
    UNION ALL SELECT 'cdc_customer_updates', '__change_type', __change_type
        FROM cdc_customer_updates WHERE __change_type NOT IN ('INSERT', 'UPDATE')
)
SELECT *, count(*) AS row_count FROM strays GROUP BY ALL
