WITH loans AS (
    SELECT
        loan_account_id, min(due_date) AS first_due_date, count(*) AS observations,
        sum(will_escalate_next_3m)::BIGINT AS positives,
        row_number() OVER (ORDER BY min(due_date), loan_account_id) AS loan_position, count(*) OVER () AS everyone
    FROM $loan_month_features
    GROUP BY loan_account_id
)
SELECT
    loan_account_id, first_due_date, loan_position,
    CASE
        WHEN 100 * loan_position <= 70 * everyone THEN 'train'
        WHEN 100 * loan_position <= 85 * everyone THEN 'validation'
        ELSE 'test'
    END AS split,
    observations, positives
FROM loans
