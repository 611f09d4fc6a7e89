SELECT * EXCLUDE (source_table) FROM $kpi_dq_violation_summary ORDER BY violation_count DESC
