"""Skew-tolerant window operators.

Without hot keys, each operator is a single plain window. Hot keys are split into segments, and each segment
receives the context it needs from the others as a few extra rows, which are dropped afterwards.
All sort orders are ascending, with nulls first.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lendmill.operators.joins import union_all
from lendmill.operators.skew import ROW_ID, SEGMENT, SegmentedRows, WindowKey, segment

# An aggregate that gives the same result when applied to its own partial results: F.sum, F.min or F.max.
AggregateFunction = Callable[[str], Column]
# Takes an ordered window spec and returns the expressions to compute over it, keyed by column name.
WindowColumns = Callable[[WindowSpec], dict[str, Column]]

_IS_SEGMENT_ROW = "_is_own"


def with_running_aggregates(
    df: DataFrame,
    key: WindowKey,
    order_by: Sequence[str],
    aggregates: Mapping[str, AggregateFunction],
) -> DataFrame:
    """Replace each column in `aggregates` with its running aggregate per key, including the current row."""

    def build_running_columns(
        window: WindowSpec, frame_end: int = Window.currentRow
    ) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {
            name: agg_func(name).over(frame) for name, agg_func in aggregates.items()
        }

    segmented = segment(df, key, order_by)
    if segmented is None:
        return df.withColumns(
            build_running_columns(Window.partitionBy(*key.columns).orderBy(*order_by))
        )
    partial_aggs = (agg_func(name).alias(name) for name, agg_func in aggregates.items())
    segment_aggs_df = segmented.hot_rows.groupBy(*key.columns, SEGMENT).agg(
        *partial_aggs
    )
    prefix_aggs_df = segment_aggs_df.withColumns(
        build_running_columns(
            Window.partitionBy(*key.columns).orderBy(SEGMENT), frame_end=-1
        )
    )
    return _apply_segment_windows(
        segmented,
        key,
        [prefix_aggs_df],
        (_IS_SEGMENT_ROW, *segmented.order),
        build_running_columns,
    )


def with_row_number(
    df: DataFrame, key: WindowKey, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key as the bigint column `output_col`."""
    return with_running_aggregates(
        df.withColumn(output_col, F.lit(1)), key, order_by, {output_col: F.sum}
    )


def with_bounded_window(
    df: DataFrame,
    key: WindowKey,
    order_by: Sequence[str],
    build_columns: WindowColumns,
    *,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add window columns that read at most `before` preceding and `after` following rows within the key.

    They can use `lag`, `lead`, or an aggregate over a frame within those bounds.
    """
    segmented = segment(df, key, order_by)
    if segmented is None:
        return df.withColumns(
            build_columns(Window.partitionBy(*key.columns).orderBy(*order_by))
        )
    overlaps = ((before, F.asc, F.desc), (after, F.desc, F.asc))
    boundary_dfs = [
        _get_boundary_rows(segmented, key, num_rows, sort, reverse_sort)
        for num_rows, sort, reverse_sort in overlaps
        if num_rows
    ]
    return _apply_segment_windows(
        segmented, key, boundary_dfs, segmented.order, build_columns
    )


def with_previous_row(
    df: DataFrame, key: WindowKey, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a `previous` struct with `columns` from the key's preceding row, or null for its first row."""
    previous = F.lag(F.struct(*columns))
    return with_bounded_window(
        df, key, order_by, lambda window: {"previous": previous.over(window)}, before=1
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to `order_by`, with nulls ranked lowest.

    Spark optimizes this filter into a window group limit before the shuffle, so each task emits one
    row per key and hot keys need no splitting.
    """
    recency_rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    )
    return (
        df.withColumn("_recency", recency_rank).filter("_recency = 1").drop("_recency")
    )


def _get_boundary_rows(
    segmented: SegmentedRows,
    key: WindowKey,
    num_rows: int,
    sort: Callable[[str], Column],
    reverse_sort: Callable[[str], Column],
) -> DataFrame:
    """Replicate the last `num_rows` rows of each hot segment, in `sort` order, to the segments whose frames need them."""
    boundary_window = Window.partitionBy(SEGMENT, *key.columns).orderBy(
        *map(reverse_sort, segmented.order)
    )
    lookahead_window = (
        Window.partitionBy(*key.columns)
        .orderBy(*map(sort, segmented.order))
        .rowsBetween(1, num_rows)
    )
    return (
        segmented.hot_rows.withColumn("_depth", F.row_number().over(boundary_window))
        .filter(F.col("_depth") <= num_rows)
        .withColumn("_viewers", F.collect_set(SEGMENT).over(lookahead_window))
        .withColumn(SEGMENT, F.explode(F.array_remove("_viewers", F.col(SEGMENT))))
        .drop("_depth", "_viewers")
    )


def _apply_segment_windows(
    segmented: SegmentedRows,
    key: WindowKey,
    context_dfs: Sequence[DataFrame],
    order_by: Sequence[str],
    build_columns: WindowColumns,
) -> DataFrame:
    """Compute window columns over each segment's own rows and its rows in `context_dfs`, then drop the context rows."""
    combined_df = union_all(
        [segmented.rows.withColumn(_IS_SEGMENT_ROW, F.lit(True)), *context_dfs]
    )
    window = Window.partitionBy(SEGMENT, *key.columns).orderBy(*order_by)
    return (
        combined_df.withColumns(build_columns(window))
        .filter(_IS_SEGMENT_ROW)
        .drop(_IS_SEGMENT_ROW, SEGMENT, ROW_ID)
    )
