-- The vehicle loan records with the year typed; a text that does not fit is null.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(manufacturing_year, '-?[0-9]{1,9}') THEN TRY_CAST(manufacturing_year AS INTEGER) END AS manufacturing_year
)
FROM (SELECT loan_account_id, created_at, loan_auto_detail.* FROM loan_details WHERE loan_auto_detail IS NOT NULL)
