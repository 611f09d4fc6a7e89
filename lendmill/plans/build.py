"""Build the full warehouse from the staging views, gated by data quality tests.

After the staging tests, three branches run concurrently: violations, transactions, and loans with
customers. Each table is built from its stored upstream tables and replaced atomically, so an interrupted
build leaves no partial writes and can simply be rerun.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmill.marts import kpis, loans, products, servicing
from lendmill.marts.customers import snapshot_customers
from lendmill.marts.transactions import FACTS, get_fact_table, build_transaction_facts
from lendmill.operators.joins import union_all
from lendmill.operators.snapshot import get_current_versions
from lendmill.quality import expectations, suites
from lendmill.quality.rules import find_all_violations
from lendmill.runtime import map_concurrently, run_concurrently
from lendmill.serving import lookups
from lendmill.sources import entities
from lendmill.sources.ingest import row_counts
from lendmill.sources.staging import Staging
from lendmill.sources.warehouse import GOLD, INTERMEDIATE, SILVER, Warehouse

# Tables that enrich one entity's records with the current version from the loan dimension.
_PRODUCT_DIMENSIONS = {
    "dim_credit_card": (products.credit_card_dimension, entities.CREDIT_CARDS),
    "dim_loan_personal": (products.personal_loan_dimension, entities.PERSONAL_LOANS),
    "dim_loan_home": (products.home_loan_dimension, entities.HOME_LOANS),
    "dim_loan_auto": (products.auto_loan_dimension, entities.AUTO_LOANS),
    "fct_repayment_events": (servicing.repayment_facts, entities.REPAYMENTS),
    "fct_nach_bounces": (servicing.bounce_facts, entities.BOUNCES),
}

TABLES = {
    INTERMEDIATE: ("dq_violations",),
    SILVER: ("customer_snapshot", "dim_loan_account", FACTS, *_PRODUCT_DIMENSIONS),
    GOLD: (
        "kpi_npa_by_persona",
        "kpi_portfolio_default_rate",
        "kpi_fraud_incidence",
        "kpi_dq_violation_summary",
    ),
}


def build_warehouse(
    warehouse: Warehouse, staging: Staging, as_of: datetime
) -> DataFrame:
    """Build all `TABLES` for the `as_of` timestamp and return their row counts.

    Raises `ExpectationError` if an error-severity test fails, in which case its downstream tables are not built.
    """
    for layer in TABLES:
        warehouse.create_schema(layer)
    staging.register()
    expectations.enforce_suite(
        warehouse,
        suites.STAGING_RESULTS,
        suites.build_staging_suite(as_of),
        staging.view,
    )
    run_concurrently(
        warehouse.spark,
        lambda: _build_transactions(warehouse, staging),
        lambda: _build_loans(warehouse, staging, as_of),
        lambda: _build_violations(warehouse, staging, as_of),
    )
    lookups.register_in_catalog(
        warehouse,
        lookups.LOAN_RISK_FACTORS,
        lookups.PORTFOLIO_SUMMARY,
        lookups.DQ_SUMMARY,
    )
    return union_all(
        row_counts({name: warehouse.read(layer, name) for name in names}).select(
            F.lit(layer).alias("layer"), "*"
        )
        for layer, names in TABLES.items()
    )


def is_built(warehouse: Warehouse) -> bool:
    return all(
        warehouse.table(layer, name).exists()
        for layer, names in TABLES.items()
        for name in names
    )


def _build_violations(warehouse: Warehouse, staging: Staging, as_of: datetime) -> None:
    loans.flag_invalid_transitions(
        staging[entities.LOAN_CHANGES]
    ).createOrReplaceTempView("int_loan_status_jumps")
    violations_df = warehouse.publish(
        INTERMEDIATE, "dq_violations", find_all_violations(staging, as_of)
    )
    warehouse.publish(
        GOLD, "kpi_dq_violation_summary", kpis.violation_summary(violations_df)
    )


def _build_transactions(warehouse: Warehouse, staging: Staging) -> None:
    # Write-audit-publish: features are the most expensive step, so write them once and test the output before publishing.
    table = get_fact_table(warehouse)
    draft = table.draft(build_transaction_facts(staging[entities.TRANSACTIONS]))
    draft.rows.createOrReplaceTempView(suites.FEATURES_MODEL)
    expectations.enforce_suite(
        warehouse, suites.FEATURE_RESULTS, suites.feature_suite(), lambda _: draft.rows
    )
    facts_df = table.publish(draft)
    warehouse.expose(SILVER, FACTS)
    warehouse.publish(GOLD, "kpi_fraud_incidence", kpis.fraud_incidence(facts_df))


def _build_loans(warehouse: Warehouse, staging: Staging, as_of: datetime) -> None:
    def write_dimension() -> DataFrame:
        dimension_df = loans.build_loan_dimension(
            staging[entities.LOAN_CHANGES], loans.get_loan_terms(staging)
        )
        return warehouse.publish(SILVER, "dim_loan_account", dimension_df).filter(
            "is_current"
        )

    def write_snapshot() -> DataFrame:
        snapshot_df = snapshot_customers(
            warehouse.table(SILVER, "customer_snapshot"),
            staging[entities.CUSTOMERS],
            as_of,
        )
        warehouse.expose(SILVER, "customer_snapshot")
        return get_current_versions(snapshot_df)

    current_loans_df, customers_df = run_concurrently(
        warehouse.spark, write_dimension, write_snapshot
    )
    downstream_tables = [
        *(
            (SILVER, name, build_model(staging[entity], current_loans_df))
            for name, (build_model, entity) in _PRODUCT_DIMENSIONS.items()
        ),
        (
            GOLD,
            "kpi_npa_by_persona",
            kpis.npa_by_persona(current_loans_df, customers_df),
        ),
        (
            GOLD,
            "kpi_portfolio_default_rate",
            kpis.portfolio_default_rate(current_loans_df),
        ),
    ]
    map_concurrently(
        warehouse.spark, lambda table: warehouse.publish(*table), downstream_tables
    )
