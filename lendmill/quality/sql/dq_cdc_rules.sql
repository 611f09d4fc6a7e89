SELECT
    'cdc_customer_updates' AS source_table, cdc_event_id AS record_id, 'orphan_cdc_customer' AS violation_type,
    format('customer_id {} referenced in CDC but not found in customers dimension', customer_id) AS violation_details,
    file_batch_timestamp AS source_created_at
FROM cdc_customer_updates ANTI JOIN customers USING (customer_id)
UNION ALL
SELECT
    'cdc_loan_status', cdc_event_id, 'state_jump_violation',
    format(
        'before_loan_status {} -> after_loan_status {} is not a valid transition', before_loan_status, after_loan_status
    ),
    commit_timestamp
FROM $loan_status_jumps
WHERE is_state_jump_violation
