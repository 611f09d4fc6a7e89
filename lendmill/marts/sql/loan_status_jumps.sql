SELECT
    cdc_event_id, loan_account_id, customer_id, before_loan_status, after_loan_status, before_current_dpd,
    after_current_dpd, change_reason, triggered_by, __commit_timestamp AS commit_timestamp, is_state_jump_violation
FROM $judged_loan_changes
