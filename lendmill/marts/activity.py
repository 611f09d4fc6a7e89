"""Transaction profiling with mergeable sketches, which avoids shuffling raw transactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmill.functions.clock import month_start

PERCENTILES = (50, 85, 95, 99)

# Quantiles have a rank error of 1/2000, and distinct counts a relative standard error of 1%.
_QUANTILE_ACCURACY = 2_000
_COUNT_ERROR = 0.01
# Quantile sketches cannot be merged in multiple stages, so the scan is coalesced to at most this many partitions.
_MAX_QUANTILE_SKETCHES = 10_000

_DISTINCT_COUNT_COLUMNS = {
    "active_customers": "customer_id",
    "active_devices": "device_id",
    "active_merchants": "merchant_id",
}


def amount_quantiles(
    transactions: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate amount percentiles per channel, as baselines for alert thresholds."""
    quantiles = F.percentile_approx(
        "amount", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    exploded_quantiles = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), quantiles)
    ).alias("pct", "amount")
    return (
        transactions.filter("amount IS NOT NULL")
        .coalesce(_MAX_QUANTILE_SKETCHES)
        .groupBy("channel")
        .agg(F.count("*").alias("row_count"), exploded_quantiles)
        .select("channel", "pct", "row_count", "amount")
    )


def monthly_activity(transactions: DataFrame) -> DataFrame:
    """Estimate distinct customers, devices and merchants per month, and add the cumulative customer count.

    Estimates depend only on the set of ids, not on row order, duplicates or partitioning.
    """
    with_month = transactions.withColumn("month_start", month_start("transaction_date"))
    # Each sketch takes over a thousand columns in Spark, so the id types share one aggregate to keep the plan small.
    ids = with_month.select(
        "month_start",
        *(
            F.col(column).alias(name)
            for name, column in _DISTINCT_COUNT_COLUMNS.items()
        ),
    )
    distinct_counts = (
        ids.unpivot("month_start", list(_DISTINCT_COUNT_COLUMNS), "kind", "id")
        .groupBy("month_start", "kind")
        .agg(
            F.count("*").alias("row_count"),
            F.approx_count_distinct("id", _COUNT_ERROR).alias("estimate"),
        )
    )
    estimates = (
        F.max(F.when(F.col("kind") == name, F.col("estimate"))).alias(name)
        for name in _DISTINCT_COUNT_COLUMNS
    )
    monthly_counts = distinct_counts.groupBy("month_start", "row_count").agg(*estimates)
    first_months = with_month.groupBy("customer_id").agg(
        F.min("month_start").alias("month_start")
    )
    new_customers = first_months.groupBy("month_start").agg(
        F.count("customer_id").alias("newcomers")
    )
    # The unpartitioned window is safe because there is only one row per month.
    running_total = (
        F.sum("newcomers")
        .over(Window.orderBy("month_start"))
        .alias("customers_to_date")
    )
    return monthly_counts.join(new_customers, "month_start", "left").select(
        *monthly_counts.columns, running_total
    )
