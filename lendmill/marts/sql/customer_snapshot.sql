-- A version opens at each run whose tracked values differ from those of the run before.
WITH runs AS (
    SELECT
        unnest(['2024-02-01', '2024-06-15', '2025-03-01', '2026-01-01']::TIMESTAMP[]) AS valid_from,
        to_json([
            employment_type, monthly_income::VARCHAR, employer_name, city, state, pin_code, kyc_status,
            customer_segment, is_active::VARCHAR
        ])::VARCHAR AS tracked,
        *
    FROM customers
), seen AS (
    SELECT DISTINCT ON (customer_id, valid_from) *
    FROM runs
    WHERE updated_at <= valid_from
    ORDER BY
        updated_at DESC, persona DESC, pan_number DESC, employment_type DESC, monthly_income DESC, employer_name DESC,
        city DESC, state DESC, pin_code DESC, kyc_status DESC, customer_segment DESC, is_active DESC
), opened AS (
    SELECT * FROM seen QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT
    md5(customer_id || '|' || valid_from::VARCHAR) AS scd_id, customer_id, persona, pan_number, employment_type,
    monthly_income, employer_name, city, state, pin_code, kyc_status, customer_segment, is_active, valid_from,
    lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to
FROM opened
