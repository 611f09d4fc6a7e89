SELECT
    loan_account_id, installment_number, due_date,
    coalesce(max(consecutive_bounce_count) FILTER (nach_debit_date <= due_date), 0) AS bounce_count_as_of_month
FROM $instalments AS months LEFT JOIN nach_bounces USING (loan_account_id)
GROUP BY loan_account_id, installment_number, due_date
