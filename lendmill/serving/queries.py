"""Entry points for the SQL functions and the masked view. For `source` and `target`, see `lendmill.catalog`."""

from __future__ import annotations

import dataclasses
import uuid

from pyspark.sql import DataFrame, SparkSession

from lendmill.marts import customers, loans
from lendmill.marts import queries as marts
from lendmill.ml import jobs
from lendmill.ml.models import FRAUD
from lendmill.ml.queries import open_model_warehouse, published
from lendmill.ml.registry import Registry
from lendmill.ml.scoring import FRAUD_PREDICTIONS, RISK_SCORES
from lendmill.operators.joins import union_all
from lendmill.period import AS_OF
from lendmill.plans.build import build_warehouse, is_built
from lendmill.runtime import map_concurrently, create_local_dataframe
from lendmill.serving import analysts, lookups, masking
from lendmill.sources.entities import (
    CUSTOMERS,
    DISBURSEMENTS,
    LOAN_CHANGES,
    TRANSACTIONS,
)
from lendmill.sources.staging import Staging
from lendmill.sources.warehouse import CATALOG_PREFIX_KEY


def get_loan_risk_score(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Register the lookup function for published escalation risk scores and call it for every disbursed loan."""
    lookups.LOAN_RISK_SCORE.register(published(spark, source, target, RISK_SCORES))
    disbursements_df = Staging.open(spark, source)[DISBURSEMENTS]
    return lookups.LOAN_RISK_SCORE.call_for_each(
        disbursements_df, "loan_account_id"
    ).drop("argument")


def get_loan_risk_factors(spark: SparkSession, source: str) -> DataFrame:
    """Register the lookup function for current loan risk factors and call it for every disbursed loan."""
    staging = Staging.open(spark, source)
    current_loans_df = loans.get_current_loans(
        staging[LOAN_CHANGES], loans.get_loan_terms(staging)
    )
    lookups.LOAN_RISK_FACTORS.register(
        customers.with_persona(
            current_loans_df, customers.get_personas(staging[CUSTOMERS])
        )
    )
    risk_factors_df = lookups.LOAN_RISK_FACTORS.call_for_each(
        staging[DISBURSEMENTS], "loan_account_id"
    )
    return risk_factors_df.withColumnRenamed("argument", "loan_account_id")


def get_fraud_score(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Register the lookup of a transaction's published fraud score, and call it for every transaction id."""
    lookups.FRAUD_SCORE.register(published(spark, source, target, FRAUD_PREDICTIONS))
    transactions_df = Staging.open(spark, source)[TRANSACTIONS]
    return lookups.FRAUD_SCORE.call_for_each(transactions_df, "transaction_id").drop(
        "argument"
    )


def get_portfolio_summary(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Register and call the function that returns portfolio KPIs as metric/value pairs."""
    kpi_jobs = (
        marts.kpi_portfolio_default_rate,
        marts.kpi_fraud_incidence,
        marts.kpi_npa_by_persona,
    )
    lookups.PORTFOLIO_SUMMARY.register(
        *map_concurrently(spark, lambda job: job(spark, source, target), kpi_jobs)
    )
    return lookups.PORTFOLIO_SUMMARY.call(spark)


def get_dq_summary(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Register and call the function that returns data quality violation counts by type, in descending order."""
    lookups.DQ_SUMMARY.register(marts.kpi_dq_violation_summary(spark, source, target))
    return lookups.DQ_SUMMARY.call(spark)


def masked_customer_view(spark: SparkSession, source: str) -> DataFrame:
    """Return current customers from the masked view, once with the session user authorised and once unauthorised."""
    current_customers_df = customers.current_customers(
        Staging.open(spark, source)[CUSTOMERS], ["persona", *masking.MASKS]
    )
    (user,) = spark.sql("SELECT current_user()").first()
    combined_df = union_all(
        masking.register_masked_view(current_customers_df, authorised_users)
        for authorised_users in ([user], [])
    )
    return combined_df.select("customer_id", "authorised", *masking.MASKS, "persona")


def publish_analyst_catalog(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish tables, scores, masks and lookups to the catalog, then audit it as authorised and unauthorised readers.

    Missing warehouse data is built first. If there are no authorised readers yet, the current user is granted access.
    """
    staging = Staging.open(spark, source)
    prefix = (
        spark.conf.get(CATALOG_PREFIX_KEY, "")
        if target
        else f"trial_{staging.raw.fingerprint()}_"
    )
    warehouse = dataclasses.replace(
        open_model_warehouse(spark, source, target), catalog_prefix=prefix
    )
    if is_initial_build := not is_built(warehouse):
        build_warehouse(open_model_warehouse(spark, source, target), staging, AS_OF)

    def publish_scores(table_name: str) -> None:
        # Fact tables just built from `source` already contain the features that training would otherwise recompute.
        if (
            table_name == FRAUD_PREDICTIONS
            and is_initial_build
            and not Registry(warehouse, FRAUD).find()
        ):
            jobs.train(warehouse, FRAUD)
        published(spark, source, target, table_name)

    map_concurrently(spark, publish_scores, (FRAUD_PREDICTIONS, RISK_SCORES))
    if not warehouse.authorised_readers():
        warehouse.authorise(spark.sql("SELECT current_user()").first())
    analysts.publish_catalog(warehouse)

    def audit_access(is_authorised: bool) -> list[dict]:
        reader = (
            warehouse.authorised_readers()[0]
            if is_authorised
            else f"unknown-{uuid.uuid4()}"
        )
        summaries = analysts.audit_catalog(warehouse, source, reader)
        return [
            {
                "object_name": summary["object_name"],
                "authorised": is_authorised,
                **summary,
            }
            for summary in summaries
        ]

    records = [
        record
        for reader_records in map_concurrently(spark, audit_access, (True, False))
        for record in reader_records
    ]
    schema = "object_name string, authorised boolean, row_count bigint, distinct_pans bigint, masked_rows bigint"
    return create_local_dataframe(spark, records, schema)
