-- Every instalment of a tracked loan that left it performing, with all features and the label.
SELECT
    loan_account_id, own.customer_id, loan_type, interest_rate, tenure_months, emi_amount, disbursed_amount,
    cibil_score_at_decision, persona, installment_number, own.due_date, dpd_at_event, loan_status_at_event,
    consecutive_missed_at_event, salary_credited_this_month, missed_last_3m, missed_last_6m, partial_last_3m,
    bounce_count_as_of_month, will_escalate_next_3m, future_months_available
FROM $instalments AS own
LEFT JOIN $personas AS borrowers USING (customer_id)
JOIN $current_loans AS loans USING (loan_account_id)
JOIN $rolling_payment_counts AS payments USING (loan_account_id, installment_number)
JOIN $bounce_count_as_of AS bounces USING (loan_account_id, installment_number)
JOIN $escalation_labels AS outcomes USING (loan_account_id, installment_number)
WHERE loan_status_at_event IN ('ACTIVE', 'CURRENT', '30_DPD')
