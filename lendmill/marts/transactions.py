"""The transaction fact table: full build, incremental refresh and point-in-time joins."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmill.marts.behaviour import (
    FEATURES,
    recompute_affected_features,
    with_behaviour,
)
from lendmill.marts.customers import CUSTOMER_KEY, build_customer_states
from lendmill.marts.loans import HISTORY_FIELDS, LOAN_KEY, select_history_events
from lendmill.operators.joins import union_all
from lendmill.operators.skew import WindowKey
from lendmill.operators.temporal import join_as_of
from lendmill.sources.entities import CHANGE_ORDER
from lendmill.sources.tables import BatchId, PartitionLayout, Table
from lendmill.sources.warehouse import SILVER, Warehouse

FACTS = "fct_transactions"
# Partition by the later of the two dates so that reads of recent rows by either column can prune older months.
FACT_LAYOUT = PartitionLayout.by_month(
    "greatest(transaction_date, date(transaction_timestamp))",
    "customer_id",
    "transaction_timestamp",
)

_ATTRIBUTES = (
    "transaction_id",
    "customer_id",
    "account_id",
    "loan_account_id",
    "transaction_type",
    "transaction_mode",
    "amount",
    "transaction_date",
    "transaction_timestamp",
    "merchant_category",
    "device_id",
    "channel",
    "distance_from_home_km",
)
_LABELS = ("is_fraud", "fraud_type", "fraud_scenario_id")

# `created_at` is retained because an incremental refresh uses it as a tie-breaker for equal timestamps.
FACT_INPUTS = (*_ATTRIBUTES, *_LABELS, "created_at")
FACT_COLUMNS = (*_ATTRIBUTES, *FEATURES, *_LABELS, "created_at")

_STATE_ORDER = ("valid_from", *CHANGE_ORDER[1:])


def build_transaction_facts(transactions: DataFrame) -> DataFrame:
    """Build one fact row per transaction with its behaviour features, preserving duplicates."""
    return with_behaviour(transactions.select(*FACT_INPUTS)).select(*FACT_COLUMNS)


def get_fact_table(warehouse: Warehouse) -> Table:
    return warehouse.table(SILVER, FACTS, FACT_LAYOUT)


def read_recent_facts(table: Table, lookback_days: int) -> DataFrame:
    """Read facts within `lookback_days` of the latest transaction date, scanning only recent partitions."""
    # The last partition may contain only rows with future timestamps, but their latest date bounds the second scan.
    latest_date = table.last_month()
    for _ in range(2):
        (latest_date,) = (
            table.read(latest_date).select(F.max("transaction_date")).first()
        )
    start_date = latest_date - timedelta(lookback_days) if latest_date else date.max
    return table.read(start_date).filter(F.col("transaction_date") >= start_date)


def refresh_transaction_facts(
    table: Table, new_transactions: DataFrame, batch_name: str
) -> None:
    """Upsert a batch of transactions, however late they arrive, and recompute features for the affected rows.

    Only monthly partitions with new or updated rows are rewritten. `batch_name` is recorded in the same
    commit, so replaying the batch is a no-op until the table is rebuilt.
    """
    batch_id = BatchId(f"delivery {batch_name}")
    if not table.exists():
        table.append(build_transaction_facts(new_transactions), batch_id)
    elif not table.has_applied(batch_id):
        updates = recompute_affected_features(
            table.read(), new_transactions.select(*FACT_INPUTS)
        )
        table.upsert(
            updates.select(*FACT_COLUMNS),
            [*CUSTOMER_KEY, "transaction_timestamp"],
            batch_id,
        )


def with_loan_state(transactions: DataFrame, loan_changes: DataFrame) -> DataFrame:
    """Add the loan or card state as of each transaction's timestamp, including its `valid_from`."""
    # Most transactions have a null loan key, so split them off to avoid shuffling them.
    loan_transactions = transactions.filter("loan_account_id IS NOT NULL")
    other_transactions = transactions.filter("loan_account_id IS NULL")
    states = select_history_events(loan_changes).withColumnRenamed(
        "commit_timestamp", "valid_from"
    )
    window_key = WindowKey.measure(LOAN_KEY, loan_transactions, states)
    fields = [*HISTORY_FIELDS, "valid_from"]
    return union_all(
        [
            join_as_of(
                loan_transactions,
                states,
                window_key,
                "transaction_timestamp",
                _STATE_ORDER,
                fields,
            ),
            other_transactions,
        ]
    )


def with_customer_state(
    transactions: DataFrame, customers: DataFrame, customer_changes: DataFrame
) -> DataFrame:
    """Add the customer's segment, income and city as of each transaction's timestamp, including `valid_from`.

    States come from master records and the CDC feed. On equal timestamps the CDC event takes precedence,
    because master records have no sequence number.
    """
    fields = ("customer_segment", "monthly_income", "city", "valid_from")
    master_states = customers.withColumn("valid_from", F.col("updated_at")).select(
        *CUSTOMER_KEY, *fields
    )
    cdc_states = build_customer_states(customer_changes).withColumnRenamed(
        "commit_timestamp", "valid_from"
    )
    states = union_all([master_states, cdc_states])
    window_key = WindowKey.measure(CUSTOMER_KEY, transactions, states)
    return join_as_of(
        transactions,
        states,
        window_key,
        "transaction_timestamp",
        [*_STATE_ORDER, *fields],
        fields,
    )
