-- Pairs each instalment with the loan's earlier ones and counts the flags of the nearest.
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY loan_account_id ORDER BY installment_number) AS place FROM $instalments
)
SELECT
    own.loan_account_id, own.installment_number,
    count(*) FILTER (earlier.is_missed AND own.place - earlier.place <= 3) AS missed_last_3m,
    count(*) FILTER (earlier.is_missed) AS missed_last_6m,
    count(*) FILTER (earlier.is_partial AND own.place - earlier.place <= 3) AS partial_last_3m
FROM placed AS own
LEFT JOIN placed AS earlier
    ON own.loan_account_id = earlier.loan_account_id AND own.place - earlier.place BETWEEN 1 AND 6
GROUP BY own.loan_account_id, own.installment_number
