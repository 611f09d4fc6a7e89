SELECT 'amount_not_negative' AS test, count(amount) AS checked_rows, count(*) FILTER (amount < 0) AS failures
    FROM bank_transactions
UNION ALL SELECT 'not_future_dated', count(*), count(*) FILTER (transaction_timestamp > TIMESTAMP '2026-01-01')
    FROM bank_transactions
UNION ALL SELECT 'score_in_range', count(cibil_score), count(*) FILTER (cibil_score NOT BETWEEN 300 AND 900)
    FROM $typed_bureau_pulls
UNION ALL SELECT 'emi_positive', count(emi_amount), count(*) FILTER (emi_amount <= 0) FROM repayment_schedules
UNION ALL SELECT 'dpd_not_negative', count(dpd_at_event), count(*) FILTER (dpd_at_event < 0) FROM repayment_events
UNION ALL SELECT 'disbursed_matches_approved', count(paid - granted), count(*) FILTER (100 * abs(paid - granted) > abs(granted))
    FROM (
        SELECT disbursed_amount::DECIMAL(24, 6) AS paid, approved_amount::DECIMAL(24, 6) AS granted
        FROM disbursements JOIN $latest_decisions AS decided USING (application_id)
    )
