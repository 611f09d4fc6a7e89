"""Customer snapshots from master records, plus history and current state from the CDC feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmill.functions.clock import moment
from lendmill.operators.joins import lookup_join
from lendmill.operators.skew import WindowKey
from lendmill.operators.snapshot import merge_snapshot
from lendmill.operators.temporal import VALIDITY, with_validity_intervals
from lendmill.operators.windows import get_latest_per_key, with_row_number
from lendmill.runtime import run_concurrently, materialize
from lendmill.sources.entities import CHANGE_ORDER
from lendmill.sources.tables import PartitionLayout, Table
from lendmill.sources.warehouse import INTERMEDIATE, SILVER, Warehouse

CUSTOMER_KEY = ["customer_id"]
CURRENT_CUSTOMERS = "current_customers"

# A change to any of these master columns creates a new snapshot version.
TRACKED_COLUMNS = (
    "employment_type",
    "monthly_income",
    "employer_name",
    "city",
    "state",
    "pin_code",
    "kyc_status",
    "customer_segment",
    "is_active",
)

# Fields that appear in the CDC feed as `before_<field>` and `after_<field>`.
FEED_FIELDS = (
    "employment_type",
    "monthly_income",
    "employer_name",
    "city",
    "kyc_status",
    "customer_segment",
)

# Columns of the current customers table that store the `CHANGE_ORDER` values of each row's last applied event.
_CDC_POSITION_COLUMNS = ("state_time", "last_sequence_number", "last_event_id")


def current_customers(
    customers: DataFrame, tiebreak_columns: Sequence[str]
) -> DataFrame:
    """Return the latest master record for each customer, breaking timestamp ties by `tiebreak_columns`."""
    return get_latest_per_key(
        customers, CUSTOMER_KEY, ["updated_at", *tiebreak_columns]
    )


def get_personas(customers: DataFrame) -> DataFrame:
    """Return each customer's current `persona`."""
    return current_customers(customers, ["persona"]).select(*CUSTOMER_KEY, "persona")


def with_persona(df: DataFrame, customers: DataFrame, how: str = "left") -> DataFrame:
    """Add the `persona` of each row's customer. `customers` must have one row per customer."""
    return lookup_join(
        df, customers.select(*CUSTOMER_KEY, "persona"), CUSTOMER_KEY, how
    )


def snapshot_customers(
    table: Table, customers: DataFrame, run_time: datetime
) -> DataFrame:
    """Merge the master records into the snapshot table, creating it on the first run, and return the snapshot."""
    # Break remaining ties with a hash of the whole record so that rebuilds are deterministic.
    candidates = customers.withColumn("_digest", F.xxhash64("*"))
    latest = current_customers(
        candidates, ["persona", "pan_number", *TRACKED_COLUMNS, "_digest"]
    ).drop("_digest")
    stored = table.read() if table.exists() else None
    return table.replace(
        merge_snapshot(stored, latest, "customer_id", TRACKED_COLUMNS, run_time)
    )


def backfill_snapshot(
    table: Table, customers: DataFrame, run_times: Sequence[datetime]
) -> DataFrame:
    """Backfill the snapshot using the master records as of each run time."""
    for run_time in sorted(run_times):
        snapshot_customers(
            table, customers.filter(F.col("updated_at") <= moment(run_time)), run_time
        )
    return table.read()


def build_customer_states(changes: DataFrame) -> DataFrame:
    """Return each CDC event's after-image of `FEED_FIELDS`, with its `CHANGE_ORDER` columns."""
    after_image = {f"after_{field}": field for field in FEED_FIELDS}
    return changes.withColumnsRenamed(after_image).select(
        *CUSTOMER_KEY, *FEED_FIELDS, *CHANGE_ORDER
    )


def build_customer_history(changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 history with one numbered version per distinct CDC event, regardless of arrival order."""
    states = build_customer_states(changes).filter("customer_id IS NOT NULL")
    window_key = WindowKey.measure(CUSTOMER_KEY, states)
    events = window_key.rereadable(window_key.cluster(states).distinct())
    versions = with_validity_intervals(
        with_row_number(events, window_key, CHANGE_ORDER, "version_number"),
        window_key,
        CHANGE_ORDER,
    )
    version_number = F.col("version_number").cast("int")
    return versions.select(
        "cdc_event_id", *CUSTOMER_KEY, version_number, *FEED_FIELDS, *VALIDITY
    )


def build_initial_state(customers: DataFrame) -> DataFrame:
    """Build the initial load of the `merge_changes` target table from each customer's latest master record."""
    cdc_position = (
        "updated_at",
        F.lit(None).cast("bigint"),
        F.lit(None).cast("string"),
    )
    latest = current_customers(customers, FEED_FIELDS)
    return latest.select(*CUSTOMER_KEY, *FEED_FIELDS, *cdc_position).toDF(
        *CUSTOMER_KEY, *FEED_FIELDS, *_CDC_POSITION_COLUMNS
    )


def get_merge_tables(warehouse: Warehouse) -> tuple[Table, Table]:
    """Return the current customers and quarantine tables, partitioned so that small batches rewrite little data."""
    return (
        warehouse.table(
            SILVER, CURRENT_CUSTOMERS, PartitionLayout.by_key("customer_id")
        ),
        warehouse.table(
            INTERMEDIATE,
            "quarantined_customer_changes",
            PartitionLayout.by_month("commit_timestamp"),
        ),
    )


def merge_changes(target: Table, quarantine: Table, changes: DataFrame) -> None:
    """Upsert a CDC batch into the current customers table, sending events for unknown customers to `quarantine`.

    An event is applied only if it is newer than the stored state, so the merge is idempotent. Late,
    duplicate and out-of-order batches are safe, and an interrupted merge can be retried.
    """
    stored_positions = target.read().select(
        *CUSTOMER_KEY, F.struct(*_CDC_POSITION_COLUMNS).alias("_stored")
    )
    joined = materialize(lookup_join(changes, stored_positions, CUSTOMER_KEY))
    unmatched = joined.filter("_stored IS NULL").drop("_stored").distinct()
    updates = build_customer_states(
        joined.filter(F.struct(*CHANGE_ORDER) > F.col("_stored"))
    )
    latest = get_latest_per_key(updates, CUSTOMER_KEY, CHANGE_ORDER).toDF(
        *CUSTOMER_KEY, *FEED_FIELDS, *_CDC_POSITION_COLUMNS
    )
    run_concurrently(
        changes.sparkSession,
        lambda: quarantine.upsert(unmatched, ["cdc_event_id"]),
        lambda: target.upsert(latest, CUSTOMER_KEY),
    )
