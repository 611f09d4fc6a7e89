SELECT
    'disbursements' AS source_table, min(disbursement_id) AS record_id, 'utr_collision' AS violation_type,
    format('utr_number {} used by {} disbursements', utr_number, count(*)) AS violation_details,
    max(created_at) AS source_created_at, count(*) AS row_count
FROM disbursements
GROUP BY utr_number
HAVING count(*) > 1
UNION ALL
SELECT
    'disbursements', disbursement_id, 'invalid_ifsc',
    format('beneficiary_ifsc {} — fails IFSC format', beneficiary_ifsc), created_at, NULL
FROM disbursements
WHERE NOT regexp_full_match(beneficiary_ifsc, '[A-Z]{4}0[A-Z0-9]{6}')
UNION ALL
SELECT
    'loan_home_detail', loan_account_id, 'ltv_breach',
    format('ltv_ratio {} — exceeds RBI 0.90 cap', loan_home_detail.ltv_ratio), created_at, NULL
FROM loan_details
WHERE loan_home_detail.ltv_ratio > 0.9
