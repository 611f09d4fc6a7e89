SELECT * EXCLUDE (will_escalate_next_3m, future_months_available)
FROM $performing_loan_months AS own
SEMI JOIN (
    SELECT loan_account_id, max(installment_number) AS installment_number FROM repayment_events GROUP BY loan_account_id
) USING (loan_account_id, installment_number)
