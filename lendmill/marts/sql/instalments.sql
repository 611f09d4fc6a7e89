-- The last booking of each loan and instalment number.
SELECT DISTINCT ON (loan_account_id, installment_number) *
FROM repayment_events
ORDER BY created_at DESC, repayment_event_id DESC
