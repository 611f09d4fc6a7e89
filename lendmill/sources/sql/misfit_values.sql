-- Every value of a text column that is neither null nor of the column's declared type.
WITH sent (source_table, record_id, column_name, data_type, raw_value) AS (
    SELECT 'bureau_pulls', bureau_pull_id, 'cibil_score', 'int', cibil_score FROM bureau_pulls
    UNION ALL SELECT 'bureau_pulls', bureau_pull_id, 'is_new_to_credit', 'boolean', is_new_to_credit FROM bureau_pulls
    UNION ALL SELECT 'bureau_pulls', bureau_pull_id, 'total_overdue_amount', 'double', total_overdue_amount
        FROM bureau_pulls
    UNION ALL SELECT 'bureau_pulls', bureau_pull_id, 'months_since_last_default', 'int', months_since_last_default
        FROM bureau_pulls
    UNION ALL SELECT 'bureau_pulls', bureau_pull_id, 'report_date', 'date', report_date FROM bureau_pulls
    UNION ALL SELECT 'loan_applications', application_id, 'applied_amount', 'double', applied_amount
        FROM loan_applications
    UNION ALL SELECT 'loan_applications', application_id, 'applied_tenure_months', 'int', applied_tenure_months
        FROM loan_applications
    UNION ALL SELECT 'loan_auto_detail', loan_account_id, 'manufacturing_year', 'int',
        loan_auto_detail.manufacturing_year FROM loan_details
)
SELECT *
FROM sent
WHERE raw_value IS NOT NULL AND NOT CASE data_type
    WHEN 'int' THEN regexp_full_match(raw_value, '-?[0-9]{1,9}')
    WHEN 'double' THEN regexp_full_match(raw_value, '-?[0-9]{1,15}(\.[0-9]+)?')
    WHEN 'boolean' THEN raw_value IN ('true', 'false')
    ELSE regexp_full_match(raw_value, '[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(raw_value AS DATE) IS NOT NULL
END
