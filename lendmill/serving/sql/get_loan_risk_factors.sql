SELECT loan_account_id, loan_type, persona, cibil_score_at_decision, consecutive_missed, current_dpd, dpd_category
FROM $current_loans AS loans LEFT JOIN $personas AS borrowers USING (customer_id)
WHERE loan_account_id IN (SELECT loan_account_id FROM disbursements)
