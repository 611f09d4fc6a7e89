"""Build SCD Type 2 history for a source that exposes only its current state, by diffing it against the stored snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmill.functions.clock import moment
from lendmill.functions.columns import all_of
from lendmill.functions.keys import surrogate_key


def get_current_versions(snapshot_df: DataFrame) -> DataFrame:
    """Return the current version of each key."""
    return snapshot_df.filter("valid_to IS NULL")


def merge_snapshot(
    snapshot_df: DataFrame | None,
    source_df: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    run_time: datetime,
) -> DataFrame:
    """Merge `source_df`, which has one row per `key`, into `snapshot_df`, which is None on the first run.

    A new key inserts a version. A change in any of `tracked_cols` closes the current version and inserts a new one.
    Untracked changes and missing keys are ignored, as are changes where `run_time` is not after the current `valid_from`.
    """
    run_ts = moment(run_time)
    candidates_df = source_df.select(
        surrogate_key(key, run_ts).alias("scd_id"),
        "*",
        run_ts.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )
    if snapshot_df is None:
        return candidates_df
    joined_df = (
        get_current_versions(snapshot_df)
        .select(key, F.struct("*").alias("old"))
        .join(candidates_df.select(key, F.struct("*").alias("new")), key, "full")
    )
    old, new = F.col("old"), F.col("new")
    is_unchanged = all_of(old[name].eqNullSafe(new[name]) for name in tracked_cols)
    is_superseded = (old["valid_from"] < new["valid_from"]) & ~is_unchanged
    updated_versions = F.array(old.withField("valid_to", run_ts), new)
    versions = F.when(is_superseded, updated_versions).otherwise(
        F.array(F.coalesce(old, new))
    )
    return snapshot_df.filter("valid_to IS NOT NULL").unionByName(
        joined_df.select(F.inline(versions))
    )
