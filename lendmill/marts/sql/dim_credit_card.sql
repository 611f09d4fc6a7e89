WITH cards AS (
    SELECT
        loan_account_id, credit_card_detail.*,
        (credit_card_detail.revolving_balance::DECIMAL(24, 6) * 1000000)::HUGEINT
            * (credit_card_detail.revolving_apr::DECIMAL(24, 6) * 1000000)::HUGEINT AS yearly
    FROM loan_details
    WHERE credit_card_detail IS NOT NULL
)
SELECT
    loan_account_id, cards.customer_id, loan_status, current_dpd, dpd_category, card_type, card_network, card_status,
    credit_limit, available_credit, current_outstanding, statement_day, payment_due_day, last_statement_balance,
    min_amount_due, total_amount_due, payment_behavior, utilization_ratio, is_overlimit, overlimit_count_lifetime,
    revolving_balance, revolving_apr, card_issue_date, card_expiry_date,
    (sign(yearly) * ((abs(yearly) + 60000000000) // 120000000000))::DOUBLE / 100 AS monthly_interest_charge
FROM cards LEFT JOIN $current_loans AS loans USING (loan_account_id)
