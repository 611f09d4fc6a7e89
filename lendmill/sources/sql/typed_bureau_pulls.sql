-- The bureau reports with their five text columns typed; a text that does not fit is null.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(cibil_score, '-?[0-9]{1,9}') THEN TRY_CAST(cibil_score AS INTEGER) END AS cibil_score,
    CASE is_new_to_credit WHEN 'true' THEN true WHEN 'false' THEN false END AS is_new_to_credit,
    CASE WHEN regexp_full_match(total_overdue_amount, '-?[0-9]{1,15}(\.[0-9]+)?')
        THEN TRY_CAST(total_overdue_amount AS DOUBLE) END AS total_overdue_amount,
    CASE WHEN regexp_full_match(months_since_last_default, '-?[0-9]{1,9}')
        THEN TRY_CAST(months_since_last_default AS INTEGER) END AS months_since_last_default,
    CASE WHEN regexp_full_match(report_date, '[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(report_date AS DATE) END AS report_date
)
FROM bureau_pulls
