"""Standalone queries for each dimension, fact table and report. For `source` and `target`, see `lendmill.catalog`."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lendmill.functions.lending import is_invalid_transition
from lendmill.marts import (
    activity,
    customers,
    fraud,
    kpis,
    loans,
    origination,
    portfolio,
    products,
    servicing,
)
from lendmill.marts.profiles import risk_profiles
from lendmill.marts.transactions import (
    FACTS,
    get_fact_table,
    build_transaction_facts,
    with_customer_state,
    with_loan_state,
)
from lendmill.operators.temporal import get_versions_as_of
from lendmill.period import AS_OF, AUDIT_TIMES, FIRST_MONTH, LAST_MONTH, SNAPSHOT_TIMES
from lendmill.quality.rules import find_all_violations
from lendmill.runtime import map_concurrently
from lendmill.sources import entities
from lendmill.sources.entities import (
    CUSTOMER_CHANGES,
    CUSTOMERS,
    LOAN_CHANGES,
    REPAYMENTS,
    TRANSACTIONS,
)
from lendmill.sources.staging import Staging
from lendmill.sources.warehouse import GOLD, INTERMEDIATE, SILVER, Warehouse

_SNAPSHOT_FIELDS = ("customer_id", "persona", "pan_number", *customers.TRACKED_COLUMNS)


def fct_transactions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the transaction fact table with seven behaviour features derived from each customer's history."""
    warehouse = Warehouse.open(spark, target)
    facts = get_fact_table(warehouse).replace(
        build_transaction_facts(Staging.open(spark, source)[TRANSACTIONS])
    )
    warehouse.expose(SILVER, FACTS)
    return facts.drop("created_at")


def fct_repayment_events(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the fact table of monthly repayment events, enriched with loan type."""
    staging = Staging.open(spark, source)
    tracked_loans = loans.get_tracked_loans(
        staging[LOAN_CHANGES], loans.get_loan_products(staging)
    )
    facts = servicing.repayment_facts(staging[REPAYMENTS], tracked_loans)
    return (
        Warehouse.open(spark, target)
        .publish(SILVER, "fct_repayment_events", facts)
        .drop("created_at")
    )


def fct_nach_bounces(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the fact table of NACH bounces (failed direct debits), enriched with loan type."""
    staging = Staging.open(spark, source)
    tracked_loans = loans.get_tracked_loans(
        staging[LOAN_CHANGES], loans.get_loan_products(staging)
    )
    facts = servicing.bounce_facts(staging[entities.BOUNCES], tracked_loans)
    return Warehouse.open(spark, target).publish(SILVER, "fct_nach_bounces", facts)


def dim_loan_account(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 loan dimension, including loan terms and asset class."""
    dimension = _build_loan_dimension(Staging.open(spark, source))
    return Warehouse.open(spark, target).publish(SILVER, "dim_loan_account", dimension)


def loans_as_of(
    spark: SparkSession, source: str, times: Sequence[datetime] = AUDIT_TIMES
) -> DataFrame:
    """Return the loan dimension versions that were valid at each of `times`."""
    return get_versions_as_of(_build_loan_dimension(Staging.open(spark, source)), times)


def dim_credit_card(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the credit card dimension with delinquency state and monthly interest charge."""
    staging = Staging.open(spark, source)
    cards = products.credit_card_dimension(
        staging[entities.CREDIT_CARDS], loans.get_current_loans(staging[LOAN_CHANGES])
    )
    return Warehouse.open(spark, target).publish(SILVER, "dim_credit_card", cards)


def dim_loan_personal(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the personal loan dimension with product terms and current state."""
    staging = Staging.open(spark, source)
    dimension = products.personal_loan_dimension(
        staging[entities.PERSONAL_LOANS], _get_priced_loans(staging)
    )
    return Warehouse.open(spark, target).publish(SILVER, "dim_loan_personal", dimension)


def dim_loan_home(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the home loan dimension with current state and a loan-to-value ratio based on the current balance."""
    staging = Staging.open(spark, source)
    dimension = products.home_loan_dimension(
        staging[entities.HOME_LOANS], _get_priced_loans(staging)
    )
    return Warehouse.open(spark, target).publish(SILVER, "dim_loan_home", dimension)


def dim_loan_auto(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the auto loan dimension with current state and a negative equity flag."""
    staging = Staging.open(spark, source)
    dimension = products.auto_loan_dimension(
        staging[entities.AUTO_LOANS], _get_priced_loans(staging)
    )
    return Warehouse.open(spark, target).publish(SILVER, "dim_loan_auto", dimension)


def card_utilisation_bands(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate credit cards by utilisation band, including the overdue rate."""
    staging = Staging.open(spark, source)
    return products.card_utilisation_bands(
        staging[entities.CREDIT_CARDS], loans.get_current_loans(staging[LOAN_CHANGES])
    )


def loan_status_jumps(spark: SparkSession, source: str) -> DataFrame:
    """Return all loan status transitions, flagging those the state machine does not allow."""
    return loans.flag_invalid_transitions(Staging.open(spark, source)[LOAN_CHANGES])


def loan_history_without_jumps(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the loan history from valid status transitions, and write invalid ones to a quarantine table."""
    changes = Staging.open(spark, source)[LOAN_CHANGES]
    warehouse = Warehouse.open(spark, target)
    is_invalid = is_invalid_transition()
    versions = loans.build_loan_history(
        loans.select_history_events(changes.filter(~is_invalid))
    )
    tables = (
        (SILVER, "loan_history", versions.select(*loans.HISTORY_COLUMNS)),
        (
            INTERMEDIATE,
            "quarantined_loan_changes",
            changes.filter(is_invalid).distinct(),
        ),
    )
    history, _ = map_concurrently(
        spark, lambda table: warehouse.publish(*table), tables
    )
    return history


def customer_snapshot(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_times: Sequence[datetime] = SNAPSHOT_TIMES,
) -> DataFrame:
    """Maintain SCD Type 2 customer history by merging master data into the snapshot table at each of `run_times`."""
    warehouse = Warehouse.open(spark, target)
    master_data = Staging.open(spark, source)[CUSTOMERS]
    snapshot = customers.backfill_snapshot(
        warehouse.table(SILVER, "customer_snapshot"), master_data, run_times
    )
    warehouse.expose(SILVER, "customer_snapshot")
    return snapshot.select("scd_id", *_SNAPSHOT_FIELDS, "valid_from", "valid_to")


def customer_risk_profile(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write one risk profile per customer with KYC data, credit score, and loan, bounce and fraud aggregates."""
    profiles = risk_profiles(Staging.open(spark, source))
    return Warehouse.open(spark, target).publish(
        GOLD, "customer_risk_profile", profiles
    )


def customers_as_of(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    times: Sequence[datetime] = AUDIT_TIMES,
) -> DataFrame:
    """Return the customer snapshot versions that were valid at each of `times`.

    If `target` has no snapshot, one is backfilled in a temporary warehouse with only the required columns.
    """
    table = Warehouse.open(spark, target).table(SILVER, "customer_snapshot")
    if table.exists():
        snapshot = table.read()
    else:
        master_data = Staging.open(spark, source)[CUSTOMERS].select(
            *_SNAPSHOT_FIELDS, "updated_at"
        )
        snapshot = customers.backfill_snapshot(
            Warehouse.open(spark).table(SILVER, "versions"), master_data, SNAPSHOT_TIMES
        )
    output_columns = (
        "persona",
        "employment_type",
        "monthly_income",
        "city",
        "kyc_status",
        "customer_segment",
        "is_active",
    )
    return get_versions_as_of(
        snapshot.select("customer_id", *output_columns, "valid_from", "valid_to"), times
    )


def customer_history_from_cdc(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the customer dimension with its full history from the CDC feed."""
    history = customers.build_customer_history(
        Staging.open(spark, source)[CUSTOMER_CHANGES]
    )
    return Warehouse.open(spark, target).publish(SILVER, "dim_customer", history)


def transactions_with_loan_state(spark: SparkSession, source: str) -> DataFrame:
    """Enrich each transaction with its loan or card state as of the transaction timestamp."""
    staging = Staging.open(spark, source)
    transactions = staging[TRANSACTIONS].select(
        "transaction_id", "loan_account_id", "transaction_timestamp", "amount"
    )
    return with_loan_state(transactions, staging[LOAN_CHANGES])


def transactions_with_customer_state(spark: SparkSession, source: str) -> DataFrame:
    """Enrich each transaction with its customer's segment, income and city as of the transaction timestamp."""
    staging = Staging.open(spark, source)
    transactions = staging[TRANSACTIONS].select(
        "transaction_id", "customer_id", "transaction_timestamp", "amount"
    )
    return with_customer_state(
        transactions, staging[CUSTOMERS], staging[CUSTOMER_CHANGES]
    )


def kpi_npa_by_persona(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the share of non-performing loans and the severely delinquent loans per persona."""
    kpi = kpis.npa_by_persona(*_get_loans_and_personas(Staging.open(spark, source)))
    return Warehouse.open(spark, target).publish(GOLD, "kpi_npa_by_persona", kpi)


def npa_exposure_by_persona(spark: SparkSession, source: str) -> DataFrame:
    """Sum outstanding balances by persona and asset class, as the basis for loss provisions."""
    return kpis.npa_exposure_by_persona(
        *_get_loans_and_personas(Staging.open(spark, source))
    )


def provisions_by_persona(spark: SparkSession, source: str) -> DataFrame:
    """Compute the required loan loss provision per persona."""
    return kpis.provisions_by_persona(
        *_get_loans_and_personas(Staging.open(spark, source))
    )


def kpi_portfolio_default_rate(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the current default rate per loan type and overall."""
    staging = Staging.open(spark, source)
    kpi = kpis.portfolio_default_rate(
        loans.get_current_loans(staging[LOAN_CHANGES], loans.get_loan_products(staging))
    )
    return Warehouse.open(spark, target).publish(
        GOLD, "kpi_portfolio_default_rate", kpi
    )


def kpi_fraud_incidence(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the share of fraudulent transactions per fraud type and overall."""
    kpi = kpis.fraud_incidence(Staging.open(spark, source)[TRANSACTIONS])
    return Warehouse.open(spark, target).publish(GOLD, "kpi_fraud_incidence", kpi)


def kpi_dq_violation_summary(
    spark: SparkSession, source: str, target: str | None = None, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the number of data quality violations per rule and source, and their share of the total."""
    kpi = kpis.violation_summary(
        find_all_violations(Staging.open(spark, source), as_of)
    )
    return Warehouse.open(spark, target).publish(GOLD, "kpi_dq_violation_summary", kpi)


def monthly_default_rate(
    spark: SparkSession,
    source: str,
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_MONTH,
) -> DataFrame:
    """Compute the portfolio's default rate and new defaults at each month end."""
    staging = Staging.open(spark, source)
    return portfolio.monthly_default_rate(
        staging[LOAN_CHANGES], loans.get_loan_products(staging), first_month, last_month
    )


def loan_roll_rates(
    spark: SparkSession,
    source: str,
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_MONTH,
) -> DataFrame:
    """Compute loan status roll rates between consecutive month ends."""
    return portfolio.roll_rates(
        Staging.open(spark, source)[LOAN_CHANGES], first_month, last_month
    )


def default_projection(
    spark: SparkSession,
    source: str,
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_MONTH,
) -> DataFrame:
    """Project expected defaults over the next twelve months, assuming historical transition rates hold."""
    return portfolio.default_projection(
        Staging.open(spark, source)[LOAN_CHANGES], first_month, last_month
    )


def vintage_default_curves(
    spark: SparkSession, source: str, last_month: date = LAST_MONTH
) -> DataFrame:
    """Compute the cumulative default rate of each disbursement cohort by months on book."""
    staging = Staging.open(spark, source)
    return portfolio.vintage_default_curves(
        staging[entities.DISBURSEMENTS], staging[LOAN_CHANGES], last_month
    )


def payment_categories_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate instalments by month and payment category: on time, within grace, late, partial or missed."""
    return servicing.payment_categories(Staging.open(spark, source)[REPAYMENTS])


def schedule_reconciliation(
    spark: SparkSession, source: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Reconcile each loan's scheduled and booked instalments, including total amounts due and paid."""
    staging = Staging.open(spark, source)
    return servicing.reconcile_schedules(
        staging[entities.SCHEDULES], staging[REPAYMENTS], as_of.date()
    )


def origination_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count the applications that reached each origination stage, per month and loan type."""
    staging = Staging.open(spark, source)
    stages = (
        entities.APPLICATIONS,
        entities.BUREAU_PULLS,
        entities.DECISIONS,
        entities.DISBURSEMENTS,
    )
    return origination.origination_funnel(*(staging[entity] for entity in stages))


def fraud_by_type_channel_month(spark: SparkSession, source: str) -> DataFrame:
    """Compute fraud counts, amounts and incidence per month, channel and fraud type."""
    return fraud.fraud_by_type_channel_month(Staging.open(spark, source)[TRANSACTIONS])


def customer_daily_signals(spark: SparkSession, source: str) -> DataFrame:
    """Compute behavioural fraud signals per customer and day."""
    return fraud.customer_daily_signals(Staging.open(spark, source)[TRANSACTIONS])


def merchant_risk_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute each merchant's fraud rate over the preceding 90 days, for each day it has transactions."""
    return fraud.merchant_risk_scores(Staging.open(spark, source)[TRANSACTIONS])


def shared_device_rings(spark: SparkSession, source: str) -> DataFrame:
    """Find groups of customers linked by shared devices and summarise each group's fraud for investigation."""
    return fraud.shared_device_rings(Staging.open(spark, source)[TRANSACTIONS])


def reversal_chains(spark: SparkSession, source: str) -> DataFrame:
    """Trace each reversal back to its root transaction."""
    return fraud.reversal_chains(Staging.open(spark, source)[TRANSACTIONS])


def approx_amount_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate transaction amount percentiles per channel, as baselines for fraud thresholds."""
    return activity.amount_quantiles(Staging.open(spark, source)[TRANSACTIONS])


def approx_monthly_activity(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct active customers, devices and merchants per month."""
    return activity.monthly_activity(Staging.open(spark, source)[TRANSACTIONS])


def _build_loan_dimension(staging: Staging) -> DataFrame:
    return loans.build_loan_dimension(
        staging[LOAN_CHANGES], loans.get_loan_terms(staging)
    )


def _get_priced_loans(staging: Staging) -> DataFrame:
    return loans.get_current_loans(
        staging[LOAN_CHANGES], loans.get_loan_pricing(staging)
    )


def _get_loans_and_personas(staging: Staging) -> tuple[DataFrame, DataFrame]:
    return loans.get_current_loans(staging[LOAN_CHANGES]), customers.get_personas(
        staging[CUSTOMERS]
    )
