SELECT
    'bureau_pulls' AS source_table, bureau_pull_id AS record_id, 'cibil_out_of_range' AS violation_type,
    format('cibil_score {} — outside valid 300-900 range', cibil_score) AS violation_details,
    created_at AS source_created_at
FROM $typed_bureau_pulls
WHERE cibil_score NOT BETWEEN 300 AND 900
UNION ALL
SELECT 'loan_applications', application_id, 'missing_required_field', array_to_string(missing, ', '), created_at
FROM (
    SELECT *, list_where(
        ['customer_id is null', 'applied_amount is null', 'loan_type is null'],
        [customer_id IS NULL, applied_amount IS NULL, loan_type IS NULL]
    ) AS missing
    FROM $typed_applications
)
WHERE len(missing) > 0
