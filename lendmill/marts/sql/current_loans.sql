-- Each loan's last version.
SELECT * FROM $loan_versions WHERE is_current
