SELECT
    * EXCLUDE (everything),
    ((20000 * violation_count + everything) // (2 * everything))::DOUBLE / 10000 AS pct_of_all_violations
FROM (
    SELECT violation_type, source_table, count(*) AS violation_count, sum(count(*)) OVER () AS everything
    FROM $dq_violations
    GROUP BY violation_type, source_table
)
