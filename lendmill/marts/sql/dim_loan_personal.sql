SELECT
    loan_account_id, customer_id, loan_status, current_dpd, dpd_category, outstanding_total, interest_rate,
    tenure_months, emi_amount, disbursement_date, maturity_date, loan_personal_detail.*
FROM loan_details LEFT JOIN $current_loans AS loans USING (loan_account_id)
WHERE loan_personal_detail IS NOT NULL
