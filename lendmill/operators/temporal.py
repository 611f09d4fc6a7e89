"""Point-in-time operators: look up a key's state as of each row's timestamp.

These avoid range joins, which would pair every row of a key with every fact of that key.
Instead, rows and facts are unioned into one timeline per key and processed in a single pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmill.functions.clock import moment
from lendmill.functions.columns import all_of
from lendmill.operators.joins import union_all
from lendmill.operators.skew import WindowKey
from lendmill.operators.windows import (
    AggregateFunction,
    with_running_aggregates,
    with_bounded_window,
)

VALIDITY = ("valid_from", "valid_to", "is_current")

_IS_ROW = "_is_row"


def aggregate_as_of(
    df: DataFrame,
    facts_df: DataFrame,
    key: WindowKey,
    time_col: str,
    fact_time_col: str,
    aggregates: Mapping[str, AggregateFunction],
) -> DataFrame:
    """Add `aggregates` over the key's facts up to and including each row's timestamp, or null if there are none.

    Both time columns must have the same type. Facts with a null key or timestamp are ignored.
    """
    valid_facts_df = facts_df.filter(
        all_of(map(F.isnotnull, (*key.columns, fact_time_col)))
    )
    timeline_df = union_all(
        [
            df.withColumn(_IS_ROW, F.lit(True)),
            valid_facts_df.select(
                *key.columns, F.col(fact_time_col).alias(time_col), *aggregates
            ),
        ]
    )
    return (
        with_running_aggregates(timeline_df, key, [time_col, _IS_ROW], aggregates)
        .filter(_IS_ROW)
        .drop(_IS_ROW)
    )


def join_as_of(
    df: DataFrame,
    states_df: DataFrame,
    key: WindowKey,
    time_col: str,
    state_order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add `columns` from the state in effect at each row's timestamp, or null before the first state.

    `state_order_by` starts with the state's effective timestamp; the remaining columns break ties.
    """
    facts_df = states_df.withColumn(
        "_state", F.struct(*dict.fromkeys((*state_order_by, *columns)))
    )
    joined_df = aggregate_as_of(
        df, facts_df, key, time_col, state_order_by[0], {"_state": F.max}
    )
    return joined_df.withColumns(
        {name: F.col("_state")[name] for name in columns}
    ).drop("_state")


def with_validity_intervals(
    changes_df: DataFrame, key: WindowKey, order_by: Sequence[str]
) -> DataFrame:
    """Convert change events into SCD Type 2 versions.

    `order_by` starts with the change timestamp, which must not be null. A version is valid from that time
    (`valid_from`) until the key's next change (`valid_to`); the latest is open-ended and flagged `is_current`.
    """
    time_col = order_by[0]
    versions_df = with_bounded_window(
        changes_df,
        key,
        order_by,
        lambda window: {"valid_to": F.lead(time_col).over(window)},
        after=1,
    )
    return versions_df.withColumns(
        {"valid_from": F.col(time_col), "is_current": F.isnull("valid_to")}
    )


def get_versions_as_of(
    versions_df: DataFrame, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return the versions valid at each of `timestamps`, with that timestamp as the first column, `as_of`."""
    timestamp_array = F.array(*map(moment, sorted(set(timestamps)))).cast(
        "array<timestamp_ntz>"
    )
    candidates_df = versions_df.select(F.explode(timestamp_array).alias("as_of"), "*")
    return candidates_df.filter(
        "valid_from <= as_of AND (valid_to IS NULL OR as_of < valid_to)"
    )
