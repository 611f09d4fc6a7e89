SELECT *
FROM (SELECT unnest([TIMESTAMP '2024-06-15', TIMESTAMP '2025-06-15']) AS as_of, * FROM $dim_loan_account)
WHERE valid_from <= as_of AND as_of < coalesce(valid_to, TIMESTAMP 'infinity')
