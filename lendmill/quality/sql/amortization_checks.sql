WITH plans AS (
    SELECT DISTINCT
        schedule_id, loan_account_id, installment_number, opening_principal::DECIMAL(24, 6) AS opening,
        emi_amount::DECIMAL(24, 6) AS emi, principal_component::DECIMAL(24, 6) AS principal,
        interest_component::DECIMAL(24, 6) AS interest, closing_principal::DECIMAL(24, 6) AS closing
    FROM repayment_schedules
), checked AS (
    SELECT
        schedule_id, loan_account_id, installment_number,
        opening + emi + principal + interest + closing IS NULL AS missing_amount,
        emi <= 0 AS emi_not_positive,
        abs(emi - principal - interest) > 0.005 AS emi_split,
        abs(opening - principal - closing) > 0.005 AS closing_balance,
        installment_number <> 1 + lag(installment_number, 1, 0) OVER in_order AS numbering,
        installment_number = 1 + lag(installment_number) OVER in_order
            AND abs(opening - lag(closing) OVER in_order) > 0.005 AS carry_over
    FROM plans
    WINDOW in_order AS (PARTITION BY loan_account_id ORDER BY installment_number, schedule_id)
)
SELECT * EXCLUDE (has_failed)
FROM checked UNPIVOT (
    has_failed FOR check_name IN (missing_amount, emi_not_positive, emi_split, closing_balance, numbering, carry_over)
)
WHERE has_failed
