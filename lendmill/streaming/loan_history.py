"""SCD Type 2 loan history, maintained from the CDC stream of status changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmill.marts.loans import LOAN_KEY, select_history_events, build_loan_history
from lendmill.operators.joins import lookup_join, union_all
from lendmill.operators.skew import WindowKey
from lendmill.operators.temporal import with_validity_intervals
from lendmill.runtime import materialize
from lendmill.sources.entities import CHANGE_ORDER, LOAN_CHANGES
from lendmill.sources.tables import PartitionLayout, Table
from lendmill.sources.warehouse import SILVER, Warehouse
from lendmill.streaming.jobs import StreamingTable, staged_stream


def maintain_loan_history(warehouse: Warehouse, landing: str) -> DataFrame:
    """Maintain one version per distinct event, inserting late-arriving events in change order."""
    events = select_history_events(staged_stream(warehouse, landing, LOAN_CHANGES))
    table = StreamingTable(
        warehouse,
        SILVER,
        "live_loan_history",
        PartitionLayout.by_month("valid_from", "valid_to"),
    )
    return table.apply(events, revised_versions, key=["cdc_event_id"])


def revised_versions(history: Table | None, events: DataFrame) -> DataFrame:
    """Return the versions that `events` add to `history`, plus existing versions whose `valid_to` changes.

    A version that ended before its loan's earliest new event cannot change. Those that ended before the
    batch's earliest event are filtered out in the scan, and the rest before the window is applied.
    """
    if history is None:
        return build_loan_history(events)
    valid_to = F.col("valid_to")
    min_commit_time = F.min("commit_timestamp")
    recent = history.read().filter(
        valid_to.isNull() | (valid_to >= events.select(min_commit_time).scalar())
    )
    cutoffs = events.groupBy(*LOAN_KEY).agg(min_commit_time.alias("_since"))
    affected = lookup_join(recent, cutoffs, LOAN_KEY, "inner").filter(
        valid_to.isNull() | (valid_to >= F.col("_since"))
    )
    existing = materialize(
        affected.select(
            *events.columns,
            F.lit(True).alias("_is_stored"),
            valid_to.alias("_stored_end"),
        )
    )

    by_loan = WindowKey.measure(LOAN_KEY, events, existing)
    merged = (
        by_loan.cluster(union_all([events, existing]))
        .groupBy(*events.columns)
        .agg(
            F.max("_is_stored").alias("_is_stored"),
            F.max("_stored_end").alias("_stored_end"),
        )
    )
    versions = with_validity_intervals(
        by_loan.rereadable(merged), by_loan, CHANGE_ORDER
    )
    return versions.filter("_is_stored IS NULL OR NOT (valid_to <=> _stored_end)").drop(
        "_is_stored", "_stored_end"
    )
