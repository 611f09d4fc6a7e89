-- One wide row per view v with its size n and, for each column, its type t and non-null count c.
WITH profiles AS (
    SELECT 'stg_customers' AS v, count(*) AS n, {t: typeof(first(COLUMNS(*))), c: count(COLUMNS(*))}
    FROM (SELECT * EXCLUDE (kyc_profiles, credit_profiles) FROM customers)
    UNION ALL BY NAME
    SELECT 'stg_kyc_profiles' AS v, count(*) AS n, {t: typeof(first(COLUMNS(*))), c: count(COLUMNS(*))}
    FROM (SELECT customer_id, kyc_profiles.* FROM customers WHERE kyc_profiles IS NOT NULL)
    UNION ALL BY NAME
    SELECT 'stg_credit_profiles' AS v, count(*) AS n, {t: typeof(first(COLUMNS(*))), c: count(COLUMNS(*))}
    FROM (SELECT customer_id, credit_profiles.* FROM customers WHERE credit_profiles IS NOT NULL)
    UNION ALL BY NAME
    SELECT 'stg_cdc_customer_updates' AS v, count(*) AS n, {t: typeof(first(COLUMNS(*))), c: count(COLUMNS(*))}
    FROM (SELECT COLUMNS('^(?:__)?(.*)') AS '\1' FROM cdc_customer_updates)
    UNION ALL BY NAME
    SELECT 'stg_cdc_loan_status' AS v, count(*) AS n, {t: typeof(first(COLUMNS(*))), c: count(COLUMNS(*))}
    FROM (SELECT COLUMNS('^(?:__)?(.*)') AS '\1' FROM cdc_loan_status)
    UNION ALL BY NAME
    SELECT 'stg_loan_applications' AS v, count(*) AS n, {t: typeof(first(COLUMNS(*))), c: count(COLUMNS(*))}
    FROM $typed_applications
    UNION ALL BY NAME
    SELECT 'stg_bureau_pulls' AS v, count(*) AS n, {t: typeof(first(COLUMNS(*))), c: count(COLUMNS(*))}
    FROM $typed_bureau_pulls
    UNION ALL BY NAME
    SELECT 'stg_underwriting_decisions' AS v, count(*) AS n, {t: typeof(first(COLUMNS(*))), c: count(COLUMNS(*))}
    FROM underwriting_decisions
    UNION ALL BY NAME
    SELECT 'stg_disbursements' AS v, count(*) AS n, {t: typeof(first(COLUMNS(*))), c: count(COLUMNS(*))}
    FROM disbursements
    UNION ALL BY NAME
    SELECT 'stg_loan_personal_detail' AS v, count(*) AS n, {t: typeof(first(COLUMNS(*))), c: count(COLUMNS(*))}
    FROM (SELECT loan_account_id, created_at, loan_personal_detail.*
        FROM loan_details WHERE loan_personal_detail IS NOT NULL)
    UNION ALL BY NAME
    SELECT 'stg_loan_home_detail' AS v, count(*) AS n, {t: typeof(first(COLUMNS(*))), c: count(COLUMNS(*))}
    FROM (SELECT loan_account_id, created_at, loan_home_detail.*
        FROM loan_details WHERE loan_home_detail IS NOT NULL)
    UNION ALL BY NAME
    SELECT 'stg_loan_auto_detail' AS v, count(*) AS n, {t: typeof(first(COLUMNS(*))), c: count(COLUMNS(*))}
    FROM $typed_auto_loans
    UNION ALL BY NAME
    SELECT 'stg_credit_card_detail' AS v, count(*) AS n, {t: typeof(first(COLUMNS(*))), c: count(COLUMNS(*))}
    FROM (SELECT loan_account_id AS card_account_id, created_at, credit_card_detail.*
        FROM loan_details WHERE credit_card_detail IS NOT NULL)
    UNION ALL BY NAME
    SELECT 'stg_repayment_schedules' AS v, count(*) AS n, {t: typeof(first(COLUMNS(*))), c: count(COLUMNS(*))}
    FROM repayment_schedules
    UNION ALL BY NAME
    SELECT 'stg_repayment_events' AS v, count(*) AS n, {t: typeof(first(COLUMNS(*))), c: count(COLUMNS(*))}
    FROM repayment_events
    UNION ALL BY NAME
    SELECT 'stg_nach_bounces' AS v, count(*) AS n, {t: typeof(first(COLUMNS(*))), c: count(COLUMNS(*))}
    FROM nach_bounces
    UNION ALL BY NAME
    SELECT 'stg_transactions' AS v, count(*) AS n, {t: typeof(first(COLUMNS(*))), c: count(COLUMNS(*))}
    FROM bank_transactions
)
SELECT
    v AS view_name, column_name,
    CASE profile.t WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(profile.t) END AS data_type,
    n AS row_count, profile.c AS non_null_count
FROM (UNPIVOT profiles ON COLUMNS(* EXCLUDE (v, n)) INTO NAME column_name VALUE profile)
