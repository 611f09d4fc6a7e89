WITH months AS $instalments
SELECT
    own.loan_account_id, own.installment_number,
    coalesce(bool_or(later.loan_status_at_event IN ('60_DPD', '90_DPD', 'DEFAULT', 'NPA')), false)::INTEGER
        AS will_escalate_next_3m,
    count(later.installment_number) AS future_months_available
FROM (SELECT *, installment_number + unnest([1, 2, 3]) AS wanted FROM months) AS own
LEFT JOIN months AS later ON own.loan_account_id = later.loan_account_id AND wanted = later.installment_number
GROUP BY own.loan_account_id, own.installment_number
