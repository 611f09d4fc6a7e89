"""Detect hot keys that are too large for one task and split their rows into ordered segments.

Adaptive query execution (AQE) handles skewed joins but not skewed windows: all rows of a key go to one task.
The window operators therefore take a `WindowKey`, which tracks the hot keys. Hot keys and range boundaries
are both estimated by sampling, which affects only load balancing, never the result.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from lendmill.operators.joins import lookup_join, union_all
from lendmill.runtime import materialize, get_shuffle_partitions

# Session config: the row count below which a key is never worth splitting.
HOT_KEY_ROWS = "spark.lendmill.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 250_000
# Up to this size, splitting a key that fits in one core's share of the rows costs more time than it saves.
_MAX_UNSPLIT_ROWS = 1_000_000
# Session config: the target row count for a task that sorts its rows for several windows.
WINDOW_TASK_ROWS = "spark.lendmill.windowTaskRows"
DEFAULT_WINDOW_TASK_ROWS = 200_000

SEGMENT = "_segment"
ROW_ID = "_row_id"

_SAMPLES_PER_HOT_KEY = 200
_SAMPLES_PER_SEGMENT = 25
_SEGMENTS_PER_PARTITION = 4
_SEED = 17
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class WindowKey:
    """A window's partition `columns` and the hot keys to split into segments of `segment_rows` rows.

    Hot keys are identified by hash, so null and composite keys need no special handling; a collision only splits
    an extra key. Use `measure` unless every key is known to be small. It also estimates the number of `tasks` needed.
    """

    columns: tuple[str, ...]
    hot_hashes: tuple[int, ...] = ()
    segment_rows: float = 0.0
    tasks: int = 0

    @classmethod
    def measure(
        cls, columns: Sequence[str], *tables: DataFrame, stacked: bool = False
    ) -> WindowKey:
        """Sample `tables` to detect keys large enough to cause straggler tasks.

        `stacked` windows buffer a key's rows once per sort, so each key must also fit the window task row limit.
        This reads only the key columns, so pass the stored tables that the window's input derives from.
        """
        spark = tables[0].sparkSession
        min_hot_rows = int(spark.conf.get(HOT_KEY_ROWS, str(DEFAULT_HOT_KEY_ROWS)))
        task_rows = int(spark.conf.get(WINDOW_TASK_ROWS, str(DEFAULT_WINDOW_TASK_ROWS)))
        num_partitions = get_shuffle_partitions(spark)
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_hot_rows)

        sample_df = union_all(
            table.select(_hash(columns).alias("key_hash")) for table in tables
        ).sample(fraction, _SEED)
        large_keys_df = (
            sample_df.rollup("key_hash")
            .count()
            .filter(F.col("count") > fraction * min_hot_rows)
        )
        # Fewer than num_partitions keys can exceed the average partition size. The rollup adds the total, keyed by None.
        key_sizes = {
            key: count / fraction
            for key, count in large_keys_df.orderBy(F.desc("count")).take(
                num_partitions + 1
            )
        }
        total_rows = key_sizes.pop(None, 0)
        rows_per_core = total_rows / spark.sparkContext.defaultParallelism
        max_unsplit_rows = (
            min(task_rows, _MAX_UNSPLIT_ROWS) if stacked else _MAX_UNSPLIT_ROWS
        )
        hot_threshold = max(
            min_hot_rows,
            min(max(total_rows / num_partitions, rows_per_core), max_unsplit_rows),
        )
        hot_hashes = tuple(
            key for key, size in key_sizes.items() if size > hot_threshold
        )
        segment_rows = min(hot_threshold, task_rows) / _SEGMENTS_PER_PARTITION
        return cls(
            tuple(columns), hot_hashes, segment_rows, math.ceil(total_rows / task_rows)
        )

    @classmethod
    def whole_table(cls, spark: SparkSession, row_count: int) -> WindowKey:
        """Return the key for an unpartitioned window, which is always split."""
        return cls(
            (),
            (0,),
            max(row_count / get_shuffle_partitions(spark) / _SEGMENTS_PER_PARTITION, 1),
        )

    @property
    def is_skewed(self) -> bool:
        return bool(self.hot_hashes)

    @cached_property
    def is_hot(self) -> Column:
        return _hash(self.columns).isin(*self.hot_hashes)

    @cached_property
    def hot_index(self) -> Column:
        """The zero-based index of a row's hot key in `hot_hashes`."""
        return (
            F.array_position(F.lit(list(self.hot_hashes)), _hash(self.columns)).cast(
                "int"
            )
            - 1
        )

    def cluster(self, df: DataFrame) -> DataFrame:
        """Repartition by the key up front so that finer-grained aggregations and the window share one shuffle.

        With hot keys, return `df` unchanged so that those aggregations reduce the data before any shuffle.
        """
        return df if self.is_skewed else df.repartition(*self.columns)

    def spread(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Repartition by a window's `columns` so that task size does not grow with the table.

        AQE sizes tasks by compressed bytes, but stacked windows buffer an uncompressed copy per sort.
        Inputs that need at most one task per core are left to AQE.
        """
        is_large = self.tasks > df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(self.tasks, *columns) if is_large else df

    def rereadable(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive window input if there are hot keys, because splitting them scans it repeatedly."""
        return materialize(df) if self.is_skewed else df

    def join(
        self, df: DataFrame, dimension_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join a window's output to a dimension, reusing its partitioning; with hot keys, use `lookup_join`."""
        if self.is_skewed:
            return lookup_join(df, dimension_df, self.columns, how)
        return df.join(dimension_df, list(self.columns), how)


def _hash(columns: Sequence[str]) -> Column:
    return F.xxhash64(*columns) if columns else F.lit(0)


@dataclass(frozen=True)
class RangeBoundaries:
    """Ascending range boundaries for each hot key, stored as `data_type` values in their JSON form."""

    key: WindowKey
    data_type: DataType
    per_key: Sequence[Sequence[Any]]

    @classmethod
    def sample(cls, df: DataFrame, key: WindowKey, sort_key: Column) -> RangeBoundaries:
        """Sample `sort_key` to choose each hot-key segment's inclusive upper bound, with a few segments per task."""
        fraction = min(1.0, _SAMPLES_PER_SEGMENT / key.segment_rows)
        stride = max(1, round(fraction * key.segment_rows))
        sort_keys_df = df.filter(key.is_hot).select(
            key.hot_index.alias("index"), sort_key.alias("place")
        )
        bounds_df = (
            sort_keys_df.sample(fraction, _SEED)
            .withColumn(
                "position",
                F.row_number().over(Window.partitionBy("index").orderBy("place")),
            )
            .filter(F.col("position") % stride == 0)
            .select("index", "position", F.to_json(F.array("place"), _JSON_OPTIONS))
        )
        per_key: list[list[Any]] = [[] for _ in key.hot_hashes]
        for index, _, bound_json in sorted(bounds_df.collect()):
            per_key[index] += json.loads(bound_json)
        return cls(key, sort_keys_df.schema["place"].dataType, per_key)

    @property
    def are_distinct(self) -> bool:
        """Whether each key's boundaries are unique. A duplicate indicates a run of ties longer than a segment."""
        return all(
            lower != upper
            for bounds in self.per_key
            for lower, upper in pairwise(bounds)
        )

    def locate(self, sort_key: Column) -> Column:
        """Binary search for the range index of `sort_key`: the number of its key's boundaries below it, or 0 if not hot."""
        bounds = build_lookup_literal(self.per_key, self.data_type)
        depth = max(1, *map(len, self.per_key)).bit_length()
        steps = F.lit([2**level for level in reversed(range(depth))])

        def binary_search(index: Column, value: Column) -> Column:
            def advance(offset: Column, step: Column) -> Column:
                return F.when(
                    F.get(F.get(bounds, index), offset + step - 1) < value,
                    offset + step,
                ).otherwise(offset)

            return F.aggregate(steps, F.lit(0), advance)

        # Pass the index and sort key as lambda arguments so they are evaluated once rather than at every step.
        range_index = F.zip_with(
            F.array(self.key.hot_index), F.array(sort_key), binary_search
        )[0]
        return F.when(self.key.is_hot, range_index).otherwise(0)


def build_lookup_literal(
    values: Sequence[Sequence[Any]], data_type: DataType
) -> Column:
    """Build a nested array literal from JSON values, which Spark parses once during query planning."""
    return F.from_json(
        F.lit(json.dumps(values)), ArrayType(ArrayType(data_type)), _JSON_OPTIONS
    )


@dataclass(frozen=True)
class SegmentedRows:
    """Rows with a `SEGMENT` number that is non-decreasing in `order` within a key, and 0 unless the key is hot.

    `ends` holds each segment's inclusive upper bound on the first column of `order`.
    """

    rows: DataFrame
    order: tuple[str, ...]
    ends: RangeBoundaries

    @property
    def hot_rows(self) -> DataFrame:
        return self.rows.filter(self.ends.key.is_hot)


def segment(
    df: DataFrame, key: WindowKey, order_by: Sequence[str]
) -> SegmentedRows | None:
    """Split each hot key's rows into similarly sized ranges of `order_by`. Return None if there are no hot keys."""
    if not key.is_skewed:
        return None
    leading_col = order_by[0]
    leading_bounds = RangeBoundaries.sample(df, key, F.col(leading_col))
    if leading_bounds.are_distinct:
        return SegmentedRows(
            df.withColumn(SEGMENT, leading_bounds.locate(F.col(leading_col))),
            tuple(order_by),
            leading_bounds,
        )

    bounds = RangeBoundaries.sample(df, key, F.struct(*order_by))
    if not bounds.are_distinct:
        # Exact duplicates need a materialized row ID as a tiebreaker that is stable across later scans and task retries.
        hot_df = materialize(
            df.filter(key.is_hot).withColumn(ROW_ID, F.monotonically_increasing_id())
        )
        df = union_all([hot_df, df.filter(~key.is_hot)])
        order_by = (*order_by, ROW_ID)
        bounds = RangeBoundaries.sample(df, key, F.struct(*order_by))
    leading_bounds = RangeBoundaries(
        key,
        leading_bounds.data_type,
        [
            [bound.get(leading_col) for bound in key_bounds]
            for key_bounds in bounds.per_key
        ],
    )
    return SegmentedRows(
        df.withColumn(SEGMENT, bounds.locate(F.struct(*order_by))),
        tuple(order_by),
        leading_bounds,
    )
