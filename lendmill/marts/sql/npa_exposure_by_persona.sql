SELECT
    persona, dpd_category, count(*) AS total_loans, count(*) FILTER (loan_status = 'NPA') AS npa_loans,
    coalesce(sum(outstanding_total::DECIMAL(24, 6)), 0)::DOUBLE AS outstanding,
    coalesce(sum(outstanding_total::DECIMAL(24, 6)) FILTER (loan_status = 'NPA'), 0)::DOUBLE AS npa_outstanding
FROM $current_loans AS loans JOIN $personas AS borrowers USING (customer_id)
GROUP BY persona, dpd_category
