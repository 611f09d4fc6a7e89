-- Pushes each starting status's distribution forward month by month.
WITH RECURSIVE steps AS (
    SELECT
        coalesce(from_status, 'UNKNOWN') AS source, coalesce(to_status, 'UNKNOWN') AS target,
        sum(loan_count) / sum(sum(loan_count)) OVER (PARTITION BY source) AS chance
    FROM $loan_roll_rates
    WHERE source NOT IN ('DEFAULT', 'NPA', 'WRITTEN_OFF')
    GROUP BY source, target
), spread (loan_status, loan_count, horizon_months, reached, share) AS (
    SELECT coalesce(status, 'UNKNOWN'), count(*), 0, coalesce(status, 'UNKNOWN'), 1::DOUBLE
    FROM $month_end_statuses
    WHERE month_start = DATE '2025-12-01'
    GROUP BY coalesce(status, 'UNKNOWN')
    UNION ALL
    SELECT loan_status, loan_count, horizon_months + 1, coalesce(target, reached), sum(share * coalesce(chance, 1))
    FROM spread LEFT JOIN steps ON reached = source
    WHERE horizon_months < 12
    GROUP BY ALL
)
SELECT
    loan_status, horizon_months, loan_count,
    coalesce(sum(share) FILTER (reached IN ('DEFAULT', 'NPA', 'WRITTEN_OFF')), 0) AS default_probability,
    loan_count * default_probability AS expected_defaults
FROM spread
WHERE horizon_months > 0
GROUP BY loan_status, horizon_months, loan_count
