-- The applications with their two text columns typed; a text that does not fit is null.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(applied_amount, '-?[0-9]{1,15}(\.[0-9]+)?') THEN TRY_CAST(applied_amount AS DOUBLE) END AS applied_amount,
    CASE WHEN regexp_full_match(applied_tenure_months, '-?[0-9]{1,9}')
        THEN TRY_CAST(applied_tenure_months AS INTEGER) END AS applied_tenure_months
)
FROM loan_applications
