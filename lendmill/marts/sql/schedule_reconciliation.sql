WITH plans AS (
    SELECT *
    FROM (
        SELECT DISTINCT ON (loan_account_id, installment_number) *
        FROM repayment_schedules
        ORDER BY created_at DESC, schedule_id DESC
    )
    WHERE due_date <= DATE '2025-12-31'
), bookings AS (
    SELECT * FROM $instalments WHERE due_date <= DATE '2025-12-31'
)
SELECT
    loan_account_id, count(plans.schedule_id) AS planned_count, count(repayment_event_id) AS booked_count,
    count(*) - booked_count AS unbooked_count, count(*) - planned_count AS unplanned_count,
    coalesce(sum(emi_amount::DECIMAL(24, 6)), 0)::DOUBLE AS planned_amount,
    coalesce(sum(amount_paid::DECIMAL(24, 6)), 0)::DOUBLE AS paid_amount,
    min(plans.due_date) FILTER (repayment_event_id IS NULL) AS first_unbooked_date
FROM plans FULL JOIN bookings USING (loan_account_id, installment_number)
GROUP BY loan_account_id
