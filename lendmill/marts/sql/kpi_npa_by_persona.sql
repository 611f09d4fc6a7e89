SELECT
    persona, count(*) AS total_loans, count(*) FILTER (loan_status = 'NPA') AS npa_loans,
    ((20000 * npa_loans + total_loans) // (2 * total_loans)) / 10000 AS npa_rate,
    count(*) FILTER (current_dpd IS NULL OR current_dpd > 180) AS severely_delinquent_loans
FROM $current_loans AS loans JOIN $personas AS borrowers USING (customer_id)
GROUP BY persona
