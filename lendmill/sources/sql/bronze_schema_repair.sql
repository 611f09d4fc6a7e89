WITH cleaned AS (
    SELECT
        *,
        trim(raw_value, ' ') AS bare,
        regexp_replace(replace(bare, ',', ''), '^₹', '') AS digits,
        CASE WHEN regexp_full_match(bare, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN bare[7:10] || '-' || bare[4:5] || '-' || bare[1:2] ELSE bare END AS iso_day
    FROM $misfit_values
), parsed AS (
    SELECT
        *,
        CASE WHEN data_type = 'int' AND regexp_full_match(digits, '-?[0-9]{1,9}(\.0)?')
            OR data_type = 'double' AND regexp_full_match(digits, '-?[0-9]{1,15}(\.[0-9]+)?')
            THEN TRY_CAST(digits AS DOUBLE) END AS number_value,
        CASE WHEN data_type = 'boolean' AND lower(bare) IN ('true', 'false')
            THEN lower(bare) = 'true' END AS boolean_value,
        CASE WHEN data_type = 'date' AND regexp_full_match(iso_day, '[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(iso_day AS DATE) END AS date_value
    FROM cleaned
)
SELECT
    source_table, record_id, column_name, raw_value,
    number_value IS NOT NULL OR boolean_value IS NOT NULL OR date_value IS NOT NULL AS is_recovered,
    number_value, boolean_value, date_value
FROM parsed
