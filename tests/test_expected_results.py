"""Tests that every job expressible in SQL matches its reference query run in DuckDB."""

import pytest

from lendmill.catalog import JOBS
from lendmill.expected import expected_sql
from tests.comparison import assert_matches_sql

JOBS_WITH_EXPECTED_SQL = [name for name in JOBS if name in expected_sql]

# Reports that return rows even for empty input, and jobs that read back or iterate over their own output.
EMPTY_INPUT_JOBS = [
    "default_projection",
    "feature_tests",
    "fraud_temporal_split",
    "get_portfolio_summary",
    "loan_cohort_split",
    "model_input_stability",
    "monthly_default_rate",
    "quarantine_transactions",
    "ranking_metrics",
    "relationship_tests",
    "reversal_chains",
    "shared_device_rings",
    "singular_tests",
    "source_freshness",
    "warehouse_build",
]


@pytest.mark.parametrize("name", JOBS_WITH_EXPECTED_SQL)
def test_matches_sql_on_unmodified_extracts(spark, extracts, name):
    assert_matches_sql(JOBS[name](spark, extracts), expected_sql[name], extracts)


@pytest.mark.usefixtures("split_hot_keys")
@pytest.mark.parametrize("name", JOBS_WITH_EXPECTED_SQL)
def test_matches_sql_with_nulls_duplicates_and_hot_keys(spark, rough_extracts, name):
    assert_matches_sql(
        JOBS[name](spark, rough_extracts), expected_sql[name], rough_extracts
    )


@pytest.mark.parametrize(
    ("name", "count"),
    [("bureau_profile", "pull_count"), ("get_dq_summary", "violation_count")],
)
def test_rankings_are_sorted_descending(spark, extracts, name, count):
    counts = [row[count] for row in JOBS[name](spark, extracts).collect()]
    assert counts == sorted(counts, reverse=True)


@pytest.mark.parametrize("name", EMPTY_INPUT_JOBS)
def test_matches_sql_on_empty_tables(spark, empty_extracts, name):
    assert_matches_sql(
        JOBS[name](spark, empty_extracts), expected_sql[name], empty_extracts
    )
