SELECT
    customer_id, authorised, if(authorised, pan_number, 'XXXXXX' || pan_number[7:10]) AS pan_number,
    if(authorised, aadhaar_last4, 'XXXX') AS aadhaar_last4, persona
FROM (
    SELECT *, unnest([true, false]) AS authorised
    FROM (
        SELECT DISTINCT ON (customer_id) *
        FROM customers
        ORDER BY updated_at DESC, persona DESC, pan_number DESC, aadhaar_last4 DESC
    )
)
