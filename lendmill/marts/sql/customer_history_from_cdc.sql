SELECT
    cdc_event_id, customer_id, (row_number() OVER in_order)::INTEGER AS version_number,
    after_employment_type AS employment_type, after_monthly_income AS monthly_income,
    after_employer_name AS employer_name, after_city AS city, after_kyc_status AS kyc_status,
    after_customer_segment AS customer_segment, __commit_timestamp AS valid_from,
    lead(__commit_timestamp) OVER in_order AS valid_to, lead(cdc_event_id) OVER in_order IS NULL AS is_current
FROM (SELECT DISTINCT * FROM cdc_customer_updates WHERE customer_id IS NOT NULL)
WINDOW in_order AS (PARTITION BY customer_id ORDER BY __commit_timestamp, __sequence_number, cdc_event_id)
