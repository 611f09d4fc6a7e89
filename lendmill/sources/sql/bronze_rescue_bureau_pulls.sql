WITH misfits AS (
    SELECT *, list_position(
        ['cibil_score', 'is_new_to_credit', 'total_overdue_amount', 'months_since_last_default', 'report_date'],
        column_name
    ) AS place
    FROM $misfit_values
    WHERE source_table = 'bureau_pulls'
), rescued AS (
    SELECT
        record_id AS bureau_pull_id,
        string_agg(column_name, ',' ORDER BY place) AS rescued_columns,
        to_json(map(list(column_name ORDER BY place), list(raw_value ORDER BY place)))::VARCHAR AS _rescued_data
    FROM misfits
    GROUP BY record_id
)
SELECT
    bureau_pull_id, cibil_score, is_new_to_credit, total_overdue_amount, months_since_last_default, report_date,
    rescued_columns, _rescued_data
FROM $typed_bureau_pulls AS pulls LEFT JOIN rescued USING (bureau_pull_id)
