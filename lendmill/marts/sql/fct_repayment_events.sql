SELECT
    repayment_event_id, booked.loan_account_id, loan_type,
    booked.* EXCLUDE (repayment_event_id, loan_account_id, created_at)
FROM repayment_events AS booked LEFT JOIN $current_loans AS loans ON booked.loan_account_id = loans.loan_account_id
