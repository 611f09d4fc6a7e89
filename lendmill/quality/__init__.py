"""Data quality: rules that record violations, tests that can fail a build, and audits."""
