"""Joins and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmill.functions.columns import all_of


def lookup_join(
    df: DataFrame,
    dimension_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join `df` to a dimension table with one row per join key, tolerating key skew in `df`.

    There is no broadcast hint: adaptive query execution broadcasts the dimension if it is small, and
    otherwise splits the skewed partitions of `df`. Skew join optimization requires both inputs to come
    directly from a shuffle, which is not the case for a dimension that was just grouped by the join key.
    A null-safe comparison has its own partitioning, so it always produces the required plan shape.
    """
    if not match_nulls:
        dimension_df = dimension_df.filter(all_of(map(F.isnotnull, join_keys)))
    key_aliases = {key: f"_looked_up_{key}" for key in join_keys}
    join_condition = all_of(
        F.equal_null(key, alias) for key, alias in key_aliases.items()
    )
    return df.join(
        dimension_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
