SELECT * EXCLUDE (scd_id, pan_number, employer_name, state, pin_code)
FROM (SELECT unnest([TIMESTAMP '2024-06-15', TIMESTAMP '2025-06-15']) AS as_of, * FROM $customer_snapshot)
WHERE valid_from <= as_of AND as_of < coalesce(valid_to, TIMESTAMP 'infinity')
