SELECT * REPLACE (array_to_string(differing_fields, ',') AS differing_fields)
FROM (
    SELECT
        cdc_event_id, loan_account_id, __commit_timestamp AS commit_timestamp,
        lag(cdc_event_id) OVER in_order AS previous_event_id,
        list_where(
            ['loan_status', 'current_dpd', 'outstanding_total', 'consecutive_missed'],
            [
                before_loan_status IS DISTINCT FROM lag(after_loan_status) OVER in_order,
                before_current_dpd IS DISTINCT FROM lag(after_current_dpd) OVER in_order,
                before_outstanding_total IS DISTINCT FROM lag(after_outstanding_total) OVER in_order,
                before_consecutive_missed IS DISTINCT FROM lag(after_consecutive_missed) OVER in_order
            ]
        ) AS differing_fields
    FROM (SELECT DISTINCT * FROM cdc_loan_status)
    WINDOW in_order AS (PARTITION BY loan_account_id ORDER BY __commit_timestamp, __sequence_number, cdc_event_id)
)
WHERE len(differing_fields) > 0
