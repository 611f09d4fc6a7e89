"""Per-key lookback features: trailing sums, occurrence features and the previous row's timestamp.

All features share a single shuffle by key. Hot keys are split into time segments, and each segment gets
context rows representing the rest of the key's history, so the same window functions give the same results.
Timestamps must be bigints. Neither timestamps nor keys may be null.
"""

from __future__ import annotations

import dataclasses
import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from lendmill.functions.columns import explode_records, coalesce_zero, build_struct
from lendmill.operators.joins import union_all
from lendmill.operators.skew import (
    SEGMENT,
    RangeBoundaries,
    SegmentedRows,
    WindowKey,
    build_lookup_literal,
    segment,
)
from lendmill.runtime import materialize

PREVIOUS_TIME = "previous_time"

_USED_AT = "_used_at"
_CROSSED_SEGMENTS = "_crossed"
# The first segment that can contain a row's timestamp. It differs from the row's own only when ties span segments.
_HOME_SEGMENT = "_home"
# Breaks timestamp ties within a segment: context rows from earlier segments, its own rows, then those from later ones.
_ORIGIN = "_origin"
_EARLIER, _OWN, _LATER = -1, 0, 1


@dataclass(frozen=True, eq=False)
class TrailingSum:
    """The sum of `value` over rows aged `youngest` to `oldest`, or 0 for an empty frame. Exact except for doubles."""

    value: Column
    oldest: int
    youngest: int = 0

    def over(self, time_window: WindowSpec) -> Column:
        # Subtract running totals: Spark recomputes a sliding frame for every row, which is quadratic for a hot key.
        def cumulative_sum(min_age: int) -> Column:
            return coalesce_zero(
                F.sum(self.value).over(
                    time_window.rangeBetween(Window.unboundedPreceding, -min_age)
                )
            )

        return cumulative_sum(self.youngest) - cumulative_sum(self.oldest + 1)


@dataclass(frozen=True)
class FirstSeen:
    """The timestamp at which the row's value of `column` first occurred for its key."""

    column: str

    def over(self, keys: Sequence[str]) -> Column:
        return F.min(_USED_AT).over(Window.partitionBy(*keys, self.column))

    def stand_ins(self, hot_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        first_seen_df = hot_df.groupBy(*keys, self.column, SEGMENT).agg(
            F.min(_USED_AT).alias(_USED_AT)
        )
        return first_seen_df.withColumn(_USED_AT, self.over(keys))


@dataclass(frozen=True)
class RecentlySeen:
    """True if a row aged `youngest` to `oldest` has the same value of `column`; otherwise false or null."""

    column: str
    oldest: int
    youngest: int = 0

    def over(self, keys: Sequence[str]) -> Column:
        value_window = Window.partitionBy(*keys, self.column).orderBy(_USED_AT)
        last_seen = F.max(_USED_AT).over(
            value_window.rangeBetween(Window.unboundedPreceding, -self.youngest)
        )
        return F.col(_USED_AT) - last_seen <= self.oldest

    def stand_ins(self, hot_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        # The frame is longer than a period, so if it contains any occurrence in a period, it contains the first or
        # the last. Keeping only those two per value and period bounds their number by the time range.
        period = F.floor(
            F.col(_USED_AT) / max((self.oldest - self.youngest) // 2, 1)
        ).alias("_period")
        value_window = Window.partitionBy(*keys, self.column)
        period_window = Window.partitionBy(*keys, self.column, "_period")
        return (
            hot_df.groupBy(*keys, self.column, SEGMENT, period)
            .agg(F.min(_USED_AT).alias("_first"), F.max(_USED_AT).alias("_last"))
            .repartition(*keys, self.column)
            .withColumn(
                "_ends",
                F.array(
                    F.min("_first").over(period_window),
                    F.max("_last").over(period_window),
                ),
            )
            .withColumn("_uses", F.flatten(F.collect_set("_ends").over(value_window)))
            .select(*keys, self.column, SEGMENT, F.explode("_uses").alias(_USED_AT))
        )


OccurrenceFeature = FirstSeen | RecentlySeen


def with_lookback_features(
    df: DataFrame,
    key: WindowKey,
    order_cols: Sequence[str],
    sums: Mapping[str, TrailingSum],
    occurrences: Mapping[str, OccurrenceFeature] | None = None,
) -> DataFrame:
    """Add a column per entry in `sums` and `occurrences`, plus `PREVIOUS_TIME` (null for a key's first row).

    `order_cols` lists the timestamp column followed by its tiebreakers.
    """
    time_col, occurrences = order_cols[0], occurrences or {}
    output_cols = (*df.columns, *sums, *occurrences, PREVIOUS_TIME)
    df = df.withColumn(_USED_AT, F.col(time_col))
    segmented = segment(df, key, order_cols)
    if segmented is None:
        return _apply_lookback_windows(
            key.spread(df, key.columns), key.columns, order_cols, sums, occurrences
        ).select(*output_cols)

    base_df = segmented.rows.withColumns(
        {_HOME_SEGMENT: segmented.ends.locate(F.col(time_col)), _ORIGIN: F.lit(_OWN)}
    )
    # Each kind of context row rescans the hot-key rows, so materialize the few required columns once.
    required_cols = dict.fromkeys(
        (
            *key.columns,
            SEGMENT,
            time_col,
            *(feature.column for feature in occurrences.values()),
        )
    )
    hot_df = materialize(
        segmented.hot_rows.select(
            *required_cols,
            *(feature.value.alias(name) for name, feature in sums.items()),
        )
    )
    context_dfs = [
        *_build_sum_context_rows(
            dataclasses.replace(segmented, rows=hot_df), key, sums
        ),
        *(
            feature.stand_ins(hot_df.withColumn(_USED_AT, F.col(time_col)), key.columns)
            for feature in occurrences.values()
        ),
    ]
    # Avoid double counting: a row outside its home segment is already included in a context row.
    in_home_segment = F.col(SEGMENT) == F.col(_HOME_SEGMENT)
    adjusted_sums = {
        name: TrailingSum(
            F.when(in_home_segment, feature.value).otherwise(F.col(name)),
            feature.oldest,
            feature.youngest,
        )
        for name, feature in sums.items()
    }
    keys = (SEGMENT, *key.columns)
    order_cols = (time_col, _ORIGIN, *segmented.order[1:])
    features_df = _apply_lookback_windows(
        key.spread(union_all([base_df, *context_dfs]), keys),
        keys,
        order_cols,
        adjusted_sums,
        occurrences,
    )
    return features_df.filter(F.col(_ORIGIN) == _OWN).select(*output_cols)


def _apply_lookback_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    sums: Mapping[str, TrailingSum],
    occurrences: Mapping[str, OccurrenceFeature],
) -> DataFrame:
    # Apply the windows partitioned by key alone first, so the finer-grained occurrence windows need no extra shuffle.
    time_col = order_cols[0]
    key_window = Window.partitionBy(*keys)
    return (
        df.withColumn(
            PREVIOUS_TIME, F.lag(time_col).over(key_window.orderBy(*order_cols))
        )
        .withColumns(
            {
                name: feature.over(key_window.orderBy(time_col))
                for name, feature in sums.items()
            }
        )
        .withColumns(
            {name: feature.over(keys) for name, feature in occurrences.items()}
        )
    )


def _build_sum_context_rows(
    segmented: SegmentedRows, key: WindowKey, sums: Mapping[str, TrailingSum]
) -> list[DataFrame]:
    """Build context rows with the values each segment's frames need from other segments, one named column per sum.

    A row's exact timestamp matters only in the few segments where it enters or leaves a window frame.
    The row is replicated to those segments; all other segments receive only pre-aggregated totals.
    """
    time_col = segmented.order[0]
    home_segment = F.col(_HOME_SEGMENT)
    crossed_segments = F.col(_CROSSED_SEGMENTS)
    # Each segment ends on a row, so including age 1 replicates that row to the next segment as its previous row.
    ages = sorted(
        {
            0,
            1,
            *(
                age
                for feature in sums.values()
                for age in (feature.youngest, feature.oldest + 1)
            ),
        }
    )
    crossings_df = _with_crossed_segments(segmented, key, ages).withColumn(
        _HOME_SEGMENT, crossed_segments[0]
    )
    sum_exprs = [F.sum(name).alias(name) for name in sums]

    in_home_segment = F.col(SEGMENT) == home_segment
    target_segments = F.array_distinct(
        F.when(
            in_home_segment, F.array_remove(crossed_segments, home_segment)
        ).otherwise(crossed_segments)
    )
    replicated_df = (
        crossings_df.withColumn(SEGMENT, F.explode(target_segments))
        .groupBy(
            *key.columns,
            SEGMENT,
            time_col,
            F.when(in_home_segment, _LATER).otherwise(_EARLIER).alias(_ORIGIN),
        )
        .agg(*sum_exprs)
    )
    intervals_df = crossings_df.groupBy(*key.columns, _CROSSED_SEGMENTS).agg(
        F.max(time_col).alias(time_col), *sum_exprs
    )
    return [
        replicated_df,
        _aggregate_age_bands(intervals_df, key.columns, time_col, list(sums)),
    ]


def _with_crossed_segments(
    segmented: SegmentedRows, key: WindowKey, ages: Sequence[int]
) -> DataFrame:
    """Return the hot-key rows with `_CROSSED_SEGMENTS`, the segment index at which a row reaches each of the `ages`.

    These indices change only at timestamps equal to a segment end minus one of the ages, so they are
    precomputed once per interval between those boundaries.
    """
    boundaries, crossed_segments = [], []
    for segment_ends in segmented.ends.per_key:
        boundaries.append(sorted({end - age for end in segment_ends for age in ages}))
        crossed_segments.append(
            [
                [bisect_left(segment_ends, boundary + age) for age in ages]
                for boundary in (*boundaries[-1], math.inf)
            ]
        )
    interval_index = RangeBoundaries(key, LongType(), boundaries).locate(
        F.col(segmented.order[0])
    )
    segments_by_interval = F.get(
        build_lookup_literal(crossed_segments, ArrayType(IntegerType())), key.hot_index
    )
    return segmented.hot_rows.withColumn(
        _CROSSED_SEGMENTS, F.get(segments_by_interval, interval_index)
    )


def _aggregate_age_bands(
    intervals_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Return one row per segment and age band, summing the intervals that stay in the band for the whole segment.

    A band spans two consecutive ages. An interval is added to the band's running total after the segment in
    which it reaches the lower age, and subtracted in the segment in which it reaches the upper age. Each output
    row takes the timestamp of the most recent interval added so far.
    """
    entry_segment = F.col("_reached") + 1
    exit_segment = F.get(_CROSSED_SEGMENTS, F.col("_band") + 1)
    deltas_df = (
        intervals_df.select(
            "*", F.posexplode(_CROSSED_SEGMENTS).alias("_band", "_reached")
        )
        .filter(entry_segment < exit_segment)
        .select(
            "*",
            explode_records(
                [
                    build_struct(_from=entry_segment, _sign=1),
                    build_struct(_from=exit_segment, _sign=-1),
                ]
            ),
        )
    )
    band_window = Window.partitionBy(*keys, "_band").orderBy("_from")
    running_totals = {
        name: F.sum(F.col("_sign") * F.col(name)).over(band_window)
        for name in value_cols
    }
    segments = F.explode(F.sequence("_from", F.col("_until") - 1)).alias(SEGMENT)
    return (
        deltas_df.withColumns(
            {
                **running_totals,
                time_col: F.max(time_col).over(band_window),
                "_until": F.lead("_from").over(band_window),
            }
        )
        .filter("_from < _until")
        .select(*keys, segments, time_col, F.lit(_EARLIER).alias(_ORIGIN), *value_cols)
    )
