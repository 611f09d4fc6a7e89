SELECT
    md5(source_table || '|' || record_id || '|' || violation_type) AS violation_id,
    * EXCLUDE (row_count, distinct_amounts),
    TIMESTAMP '2026-01-01' AS detected_at
FROM (
    SELECT * FROM $dq_customer_rules
    UNION ALL BY NAME SELECT * FROM $dq_transaction_rules
    UNION ALL BY NAME SELECT * FROM $dq_origination_rules
    UNION ALL BY NAME SELECT * FROM $dq_disbursement_rules
    UNION ALL BY NAME SELECT * FROM $dq_cdc_rules
)
