"""Seven fraud features that compare each transaction with the customer's own history.

velocity_1hr, velocity_24hr   transactions in the trailing hour or day, including this one and timestamp ties
amount_vs_30d_avg_ratio       amount divided by the mean of the 30 days ending a second earlier; 1 if empty
is_new_device                 no earlier transaction used this device
is_new_merchant_category      category not seen in the 90 days ending a second earlier
is_night_transaction          made from 23:00 to 04:59
time_since_last_txn_mins      minutes since the previous transaction; null for the first
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmill.functions.clock import (
    DAY,
    HOUR,
    SECOND,
    to_epoch_micros,
    moment,
    truncate_to_seconds,
)
from lendmill.functions.columns import is_true, build_struct
from lendmill.functions.money import combine_to_millionths, rounded_ratio, split_amount
from lendmill.operators.joins import lookup_join, union_all
from lendmill.operators.lookback import (
    PREVIOUS_TIME,
    FirstSeen,
    RecentlySeen,
    TrailingSum,
    with_lookback_features,
)
from lendmill.operators.skew import WindowKey
from lendmill.runtime import materialize

FEATURES = (
    "velocity_1hr",
    "velocity_24hr",
    "amount_vs_30d_avg_ratio",
    "is_new_device",
    "is_new_merchant_category",
    "is_night_transaction",
    "time_since_last_txn_mins",
)
INPUT_COLUMNS = (
    "transaction_id",
    "customer_id",
    "transaction_timestamp",
    "amount",
    "created_at",
    "merchant_category",
    "device_id",
)
UNROUNDED_RATIO = "unrounded_amount_ratio"

BASELINE_PERIOD = 30 * DAY
CATEGORY_LOOKBACK = 90 * DAY
MAX_LOOKBACK = timedelta(microseconds=max(BASELINE_PERIOD, CATEGORY_LOOKBACK))
NIGHT_HOURS = (23, 0, 1, 2, 3, 4)

_CUSTOMER_KEY = ["customer_id"]
_TIME_COLUMN = "transaction_timestamp"
_TIEBREAK_COLUMNS = ("transaction_id", "amount", "created_at")
# Recomputation reads and processes a customer's history in whole periods of this length.
_PERIOD = timedelta(days=30)
_LOOKBACK_PERIODS = math.ceil(MAX_LOOKBACK / _PERIOD)


def with_behaviour(
    transactions: DataFrame, partition_by: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Add `FEATURES` and `UNROUNDED_RATIO` to materialized transactions that contain `INPUT_COLUMNS`.

    Timestamp ties are broken by id, amount, creation time and then the remaining columns, so the
    result is independent of input order. Pass only the columns you need.
    """
    rupees, millionths, residual = split_amount("amount")
    # Velocities include the current transaction. The baseline excludes it, so a spike cannot inflate its own baseline.
    trailing_sums = {
        "velocity_1hr": TrailingSum(F.lit(1), HOUR),
        "velocity_24hr": TrailingSum(F.lit(1), DAY),
        "_baseline_rows": TrailingSum(
            rupees.isNotNull().cast("int"), BASELINE_PERIOD, SECOND
        ),
        "_baseline_rupees": TrailingSum(rupees, BASELINE_PERIOD, SECOND),
        "_baseline_millionths": TrailingSum(millionths, BASELINE_PERIOD, SECOND),
        "_baseline_rest": TrailingSum(residual, BASELINE_PERIOD, SECOND),
        "_baseline_rests": TrailingSum(
            residual.isNotNull().cast("int"), BASELINE_PERIOD, SECOND
        ),
    }
    seen_features = {
        "_device_since": FirstSeen("device_id"),
        "_knows_category": RecentlySeen("merchant_category", CATEGORY_LOOKBACK, SECOND),
    }
    other_columns = [
        name
        for name in transactions.columns
        if name not in (*partition_by, _TIME_COLUMN, *_TIEBREAK_COLUMNS)
    ]
    with_micros = transactions.withColumn("_micros", to_epoch_micros(_TIME_COLUMN))
    window_key = WindowKey.measure(partition_by, transactions, stacked=True)
    with_lookback = with_lookback_features(
        with_micros,
        window_key,
        ["_micros", *_TIEBREAK_COLUMNS, *other_columns],
        trailing_sums,
        seen_features,
    )
    with_features = with_lookback.withColumns(_amount_ratio_terms()).withColumns(
        _feature_columns()
    )
    return with_features.select(*transactions.columns, *FEATURES, UNROUNDED_RATIO)


def _amount_ratio_terms() -> dict[str, Column]:
    """Rewrite amount / (total / count) as a numerator and denominator, to avoid rounding before the division."""
    row_count = F.col("_baseline_rows")
    amount_sign = F.signum("amount")
    # Floating-point running totals do not cancel exactly, so use the residual sum only if the frame has a residual.
    residual_sum = F.when(F.col("_baseline_rests") > 0, F.col("_baseline_rest"))
    total = combine_to_millionths(
        "_baseline_rupees", "_baseline_millionths", residual_sum
    )
    return {
        "_scaled_amount": F.when(
            row_count > 0, combine_to_millionths(*split_amount("amount")) * row_count
        ).otherwise(amount_sign),
        "_baseline": F.when(row_count > 0, total).otherwise(amount_sign),
    }


def _feature_columns() -> dict[str, Column]:
    gap_seconds = truncate_to_seconds("_micros") - truncate_to_seconds(PREVIOUS_TIME)
    return {
        "amount_vs_30d_avg_ratio": rounded_ratio("_scaled_amount", "_baseline", 4),
        UNROUNDED_RATIO: F.try_divide("_scaled_amount", "_baseline"),
        "is_new_device": F.isnotnull("device_id")
        & (F.col("_micros") == F.col("_device_since")),
        "is_new_merchant_category": F.isnotnull("merchant_category")
        & ~is_true("_knows_category"),
        "is_night_transaction": F.hour(_TIME_COLUMN).isin(*NIGHT_HOURS),
        "time_since_last_txn_mins": F.rint(gap_seconds * 100 / 60) / 100,
    }


def get_first_and_last_device_uses(
    transactions: DataFrame, *extra_keys: Column | str
) -> DataFrame:
    """Return each customer's first and last use of each device, keeping only the grouping keys and timestamp.

    These rows are all that the features need from history older than `MAX_LOOKBACK`.
    """
    first_and_last = F.array_distinct(F.array(F.min(_TIME_COLUMN), F.max(_TIME_COLUMN)))
    return transactions.groupBy(*_CUSTOMER_KEY, "device_id", *extra_keys).agg(
        F.explode(first_and_last).alias(_TIME_COLUMN)
    )


def get_lookback_cutoff(incoming: DataFrame) -> datetime:
    """Return the time before which the features of `incoming` depend only on `get_first_and_last_device_uses`."""
    (earliest,) = incoming.select(F.min(_TIME_COLUMN)).first()
    return max(earliest or datetime.max, datetime.min + MAX_LOOKBACK) - MAX_LOOKBACK


def compute_incremental_features(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Add features to the `incoming` transactions, using earlier and overlapping transactions from `history`.

    History before the global lookback cutoff is aggregated to first and last device uses before the join.
    History before each customer's own cutoff is aggregated the same way right after it.
    """
    # Materialize first so Spark knows whether the customer set is small enough to avoid shuffling the history.
    time_ranges = materialize(
        incoming.groupBy(*_CUSTOMER_KEY).agg(
            F.min(_TIME_COLUMN).alias("_since"), F.max(_TIME_COLUMN).alias("_until")
        )
    )
    event_time = F.col(_TIME_COLUMN)
    history = history.select(*INPUT_COLUMNS)
    cutoff = get_lookback_cutoff(
        time_ranges.select(F.col("_since").alias(_TIME_COLUMN))
    )
    is_recent = event_time >= moment(cutoff)
    is_in_lookback = event_time >= F.col("_since") - F.lit(MAX_LOOKBACK)
    recent = history.filter(is_recent)
    in_lookback = lookup_join(recent, time_ranges, _CUSTOMER_KEY, "inner").filter(
        is_in_lookback & (event_time <= F.col("_until"))
    )
    customer_history = lookup_join(
        union_all([recent, get_first_and_last_device_uses(history.filter(~is_recent))]),
        time_ranges,
        _CUSTOMER_KEY,
        "inner",
    )
    context = [
        in_lookback.drop("_since", "_until"),
        get_first_and_last_device_uses(customer_history.filter(~is_in_lookback)),
    ]
    combined = materialize(
        union_all([incoming.withColumn("_is_arrival", F.lit(True)), *context])
    )
    return with_behaviour(combined).filter("_is_arrival").drop("_is_arrival")


def recompute_affected_features(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return all rows for each (customer, timestamp) where `incoming` adds a row or changes features in `history`.

    An incoming transaction can affect the next 90 days, the next row, and the previous first use of its device.
    Only periods containing those rows are recomputed, using their lookback periods in full and the first and last
    device uses of all other periods.
    """
    period = F.floor(F.unix_date(F.to_date(_TIME_COLUMN)) / _PERIOD.days).alias(
        "_period"
    )
    join_keys = [*_CUSTOMER_KEY, "_period"]
    new_uses = materialize(get_first_and_last_device_uses(incoming, period))
    customer_history = lookup_join(
        history, new_uses.select(*_CUSTOMER_KEY).distinct(), _CUSTOMER_KEY, "semi"
    )
    old_uses = materialize(get_first_and_last_device_uses(customer_history, period))
    periods = materialize(_periods_to_read(old_uses, new_uses))

    recent = history.filter(
        F.col(_TIME_COLUMN) >= moment(get_lookback_cutoff(new_uses)) - F.lit(_PERIOD)
    )
    stored = recent.select(
        *incoming.columns, period, F.struct(*FEATURES).alias("_stored")
    )
    context = [
        lookup_join(stored, periods, join_keys, "inner"),
        lookup_join(old_uses, periods, join_keys, "anti"),
    ]
    combined = materialize(
        union_all([incoming.withColumn("_is_open", F.lit(True)), *context]).drop(
            "_period"
        )
    )
    recomputed = materialize(with_behaviour(combined).filter("_is_open"))
    changed_keys = (
        recomputed.filter(~F.struct(*FEATURES).eqNullSafe(F.col("_stored")))
        .select(*_CUSTOMER_KEY, _TIME_COLUMN)
        .distinct()
    )
    return lookup_join(recomputed, changed_keys, changed_keys.columns, "semi").drop(
        "_is_open", "_stored"
    )


def _periods_to_read(old_uses: DataFrame, new_uses: DataFrame) -> DataFrame:
    """Return each customer's periods whose rows may change (`_is_open`), plus their lookback periods."""

    def get_first_uses(uses: DataFrame, alias: str) -> DataFrame:
        first_use = F.min(
            build_struct(time=F.col(_TIME_COLUMN), period=F.col("_period"))
        )
        return uses.groupBy(*_CUSTOMER_KEY, "device_id").agg(first_use.alias(alias))

    first_uses = get_first_uses(old_uses, "old").join(
        get_first_uses(new_uses, "new"), [*_CUSTOMER_KEY, "device_id"]
    )
    superseded = first_uses.filter("new.time < old.time").select(
        *_CUSTOMER_KEY, F.col("old.period").alias("_period")
    )
    period_flags = [
        old_uses,
        new_uses.withColumn("arrives", F.lit(True)),
        superseded.withColumn("displaced", F.lit(True)),
    ]
    # The windows process one row per period, regardless of the customer's transaction volume.
    window = Window.partitionBy(*_CUSTOMER_KEY).orderBy("_period")
    is_affected = F.max("arrives").over(
        window.rangeBetween(-_LOOKBACK_PERIODS, 0)
    ) | F.lag("arrives").over(window)
    return (
        union_all(period_flags)
        .groupBy(*_CUSTOMER_KEY, "_period")
        .agg(F.max("arrives").alias("arrives"), F.max("displaced").alias("displaced"))
        .withColumn("_is_open", is_true(is_affected | F.col("displaced")))
        .withColumn(
            "is_read", F.max("_is_open").over(window.rangeBetween(0, _LOOKBACK_PERIODS))
        )
        .filter("is_read")
        .select(*_CUSTOMER_KEY, "_period", "_is_open")
    )
