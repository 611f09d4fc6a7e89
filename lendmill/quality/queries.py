"""Standalone entry points for the data quality jobs. For `source` and `target`, see `lendmill.catalog`."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.marts.behaviour import INPUT_COLUMNS, with_behaviour
from lendmill.operators.joins import union_all
from lendmill.period import AS_OF
from lendmill.quality import audits, business, expectations, rules, suites
from lendmill.quality.rules import VIOLATION_COLUMNS
from lendmill.sources import entities
from lendmill.sources.entities import TRANSACTIONS
from lendmill.sources.raw import open_raw_tables
from lendmill.sources.staging import Staging
from lendmill.sources.tables import quarantine_rows
from lendmill.sources.warehouse import INTERMEDIATE, Warehouse


def dq_violations(
    spark: SparkSession, source: str, target: str | None = None, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the violations of all twelve data quality rules to one audit table."""
    violations_df = rules.find_all_violations(Staging.open(spark, source), as_of)
    return Warehouse.open(spark, target).publish(
        INTERMEDIATE, "dq_violations", violations_df
    )


def dq_customer_rules(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find duplicate customer IDs and customers under 18."""
    return rules.find_violations(
        Staging.open(spark, source), as_of, [entities.CUSTOMERS]
    ).select(*VIOLATION_COLUMNS)


def dq_transaction_rules(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find duplicate transaction IDs, future timestamps and non-positive amounts."""
    violations_df = rules.find_violations(
        Staging.open(spark, source), as_of, [TRANSACTIONS]
    )
    return violations_df.select(*VIOLATION_COLUMNS, "row_count", "distinct_amounts")


def dq_origination_rules(spark: SparkSession, source: str) -> DataFrame:
    """Find out-of-range credit bureau scores and applications missing a required field."""
    violations_df = rules.find_violations(
        Staging.open(spark, source),
        AS_OF,
        [entities.BUREAU_PULLS, entities.APPLICATIONS],
    )
    return violations_df.select(*VIOLATION_COLUMNS)


def dq_disbursement_rules(spark: SparkSession, source: str) -> DataFrame:
    """Find malformed IFSC codes, duplicate UTR numbers and home loans above the loan-to-value cap."""
    violations_df = rules.find_violations(
        Staging.open(spark, source),
        AS_OF,
        [entities.DISBURSEMENTS, entities.HOME_LOANS],
    )
    return violations_df.select(*VIOLATION_COLUMNS, "row_count")


def dq_cdc_rules(spark: SparkSession, source: str) -> DataFrame:
    """Find orphaned customer CDC events and invalid loan status transitions."""
    violations_df = rules.find_violations(
        Staging.open(spark, source),
        AS_OF,
        [entities.CUSTOMER_CHANGES, entities.LOAN_CHANGES],
    )
    return violations_df.select(*VIOLATION_COLUMNS)


def quarantine_transactions(
    spark: SparkSession, source: str, target: str | None = None, as_of: datetime = AS_OF
) -> DataFrame:
    """Split transactions into clean and quarantine tables, and return their union with the quarantine reasons."""
    warehouse = Warehouse.open(spark, target)
    table_names = {
        "clean": "clean_transactions",
        "quarantined": "quarantined_transactions",
    }
    flagged_df = rules.with_quarantine_reasons(
        Staging.open(spark, source)[TRANSACTIONS], as_of
    )
    quarantine_rows(
        flagged_df,
        "reasons",
        *(warehouse.table(INTERMEDIATE, name) for name in table_names.values()),
    )
    for name in table_names.values():
        warehouse.expose(INTERMEDIATE, name)
    combined_df = union_all(
        warehouse.read(INTERMEDIATE, name).withColumn("outcome", F.lit(outcome))
        for outcome, name in table_names.items()
    )
    return combined_df.select(
        "transaction_id",
        "customer_id",
        "amount",
        "transaction_timestamp",
        "outcome",
        "reasons",
    )


def staging_tests(
    spark: SparkSession, source: str, target: str | None = None, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the 14 staging view tests and save the results.

    Raises `ExpectationError` if an error-severity test fails. `staging_test_failures` lists the failing rows.
    """
    get_view = Staging.open(spark, source).view
    return expectations.enforce_suite(
        Warehouse.open(spark, target),
        suites.STAGING_RESULTS,
        suites.build_staging_suite(as_of),
        get_view,
    )


def staging_test_failures(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the record and value for each failure counted by `staging_tests`."""
    return expectations.failures(
        suites.build_staging_suite(as_of), Staging.open(spark, source).view
    )


def feature_tests(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run the six behavioural feature tests and save the results.

    Raises `ExpectationError` if an error-severity test fails. Failing rows are registered as the temporary
    view `feature_test_failures`.
    """
    suite = suites.feature_suite()
    get_model = {
        suites.FEATURES_MODEL: with_behaviour(
            Staging.open(spark, source)[TRANSACTIONS].select(*INPUT_COLUMNS)
        )
    }.get
    expectations.failures(suite, get_model).createOrReplaceTempView(
        "feature_test_failures"
    )
    return expectations.enforce_suite(
        Warehouse.open(spark, target), suites.FEATURE_RESULTS, suite, get_model
    ).drop("model")


def plausibility_tests(spark: SparkSession, source: str) -> DataFrame:
    """Run warning-severity plausibility tests on PANs, ratios, dates and keys."""
    return expectations.evaluate_suite(
        suites.build_plausibility_suite(), Staging.open(spark, source).view
    )


def singular_tests(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the six business checks and register each one's failing rows as the temporary view `failing_<test>`."""
    check_groups = business.build_business_checks(Staging.open(spark, source), as_of)
    for group in check_groups:
        for name, failures_df in group.failing_rows().items():
            failures_df.createOrReplaceTempView(f"failing_{name}")
    return union_all(group.summary() for group in check_groups)


def accepted_values_tests(spark: SparkSession, source: str) -> DataFrame:
    """Count occurrences of categorical values outside their accepted sets."""
    return audits.count_unaccepted_values(
        open_raw_tables(spark, source), suites.ACCEPTED_VALUES
    )


def relationship_tests(spark: SparkSession, source: str) -> DataFrame:
    """Check the referential integrity of nine foreign keys by counting orphaned rows and keys."""
    return audits.count_orphans(open_raw_tables(spark, source), suites.RELATIONSHIPS)


def source_freshness(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the age of each source table's latest record, to detect stale data before a build."""
    return audits.compute_freshness(open_raw_tables(spark, source), as_of)


def bureau_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the volume and score range of raw credit reports by bureau."""
    return audits.bureau_profile(
        open_raw_tables(spark, source).rescued(entities.BUREAU_PULLS)
    )


def cdc_chain_breaks(spark: SparkSession, source: str) -> DataFrame:
    """Find loan CDC events whose preceding event is missing."""
    return audits.find_cdc_gaps(Staging.open(spark, source)[entities.LOAN_CHANGES])


def amortization_checks(spark: SparkSession, source: str) -> DataFrame:
    """Find scheduled instalments that fail amount reconciliation, balance carry-forward or sequence checks."""
    return audits.find_amortization_failures(
        Staging.open(spark, source)[entities.SCHEDULES]
    )
