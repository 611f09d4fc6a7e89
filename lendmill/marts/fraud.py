"""Reports and investigations for the fraud team."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmill.functions.clock import month_start
from lendmill.functions.money import sum_amounts
from lendmill.marts.behaviour import INPUT_COLUMNS, UNROUNDED_RATIO, with_behaviour
from lendmill.operators.graph import connected_components, find_roots
from lendmill.operators.joins import lookup_join
from lendmill.operators.lookback import TrailingSum, with_lookback_features
from lendmill.operators.skew import WindowKey
from lendmill.runtime import materialize

MERCHANT_LOOKBACK_DAYS = 90


def fraud_by_type_channel_month(transactions: DataFrame) -> DataFrame:
    """Compute fraud count, amount and incidence rate per month, channel and fraud type.

    The rate is relative to all transactions in that month and channel.
    """
    is_fraud = F.col("is_fraud")
    totals = transactions.groupBy(
        month_start("transaction_date").alias("month_start"),
        "channel",
        F.when(is_fraud, F.col("fraud_type")).alias("fraud_type"),
    ).agg(
        F.count_if(is_fraud).alias("fraud_transactions"),
        sum_amounts(F.when(is_fraud, F.col("amount"))).alias("fraud_amount"),
        F.count("*").alias("_rows"),
    )
    return (
        totals.withColumn(
            "total_transactions",
            F.sum("_rows").over(Window.partitionBy("month_start", "channel")),
        )
        .filter("fraud_transactions > 0")
        .withColumn(
            "fraud_incidence_rate",
            F.col("fraud_transactions") / F.col("total_transactions"),
        )
        .drop("_rows")
    )


def customer_daily_signals(transactions: DataFrame) -> DataFrame:
    """Aggregate the behaviour features per customer and transaction date."""
    return (
        with_behaviour(
            transactions.select(
                *INPUT_COLUMNS, "transaction_date", "distance_from_home_km"
            )
        )
        .groupBy("customer_id", "transaction_date")
        .agg(
            F.count("*").alias("transaction_count"),
            F.max("velocity_1hr").alias("max_velocity_1hr"),
            F.max("velocity_24hr").alias("max_velocity_24hr"),
            F.max(UNROUNDED_RATIO).alias("max_amount_ratio"),
            F.max("distance_from_home_km").alias("max_distance_km"),
            F.count_if("is_new_device").alias("new_device_rows"),
            F.count_if("is_new_merchant_category").alias("new_category_rows"),
            F.count_if("is_night_transaction").alias("night_rows"),
        )
    )


def merchant_risk_scores(transactions: DataFrame) -> DataFrame:
    """Compute the fraud rate of labelled transactions over the preceding 90 days, per merchant and day.

    The current day is excluded, so the score can be used as a model feature without label leakage. Daily
    pre-aggregation leaves at most one row per merchant and calendar day, so there are no hot keys.
    """
    daily_counts = (
        transactions.filter("merchant_id IS NOT NULL")
        .groupBy("merchant_id", "transaction_date")
        .agg(
            F.count("is_fraud").alias("labelled"),
            F.count_if("is_fraud").alias("frauds"),
        )
        .withColumn("day", F.unix_date("transaction_date").cast("bigint"))
    )
    trailing_sums = {
        "prior_transactions": TrailingSum(F.col("labelled"), MERCHANT_LOOKBACK_DAYS, 1),
        "prior_frauds": TrailingSum(F.col("frauds"), MERCHANT_LOOKBACK_DAYS, 1),
    }
    score = F.try_divide("prior_frauds", "prior_transactions").alias(
        "merchant_risk_score"
    )
    with_lookback = with_lookback_features(
        daily_counts, WindowKey(("merchant_id",)), ["day"], trailing_sums
    )
    return with_lookback.select(
        "merchant_id", "transaction_date", *trailing_sums, score
    )


def shared_device_rings(transactions: DataFrame) -> DataFrame:
    """Return one row per customer connected to others through shared devices, with the ring's size and fraud count.

    Each device's users are linked to a single hub user rather than pairwise, so the number of edges
    grows linearly with the number of users.
    """
    usage = materialize(
        transactions.groupBy("customer_id", "device_id").agg(
            F.count_if("is_fraud").alias("frauds")
        )
    )
    users = usage.filter("device_id <> ''").select(
        "device_id", F.col("customer_id").alias("node")
    )
    hubs = users.groupBy("device_id").agg(
        F.min("node").alias("neighbour"), F.count("*").alias("users")
    )
    rings = connected_components(
        lookup_join(users, hubs.filter("users > 1"), ["device_id"], "inner")
    )

    fraud_counts = (
        usage.filter("frauds > 0")
        .groupBy("customer_id")
        .agg(F.sum("frauds").alias("frauds"))
    )
    members = materialize(
        rings.withColumnRenamed("node", "customer_id")
        .join(fraud_counts, "customer_id", "left")
        .fillna(0)
    )
    totals = members.groupBy("component").agg(
        F.min("customer_id").alias("ring_id"),
        F.count("*").alias("ring_size"),
        F.sum("frauds").alias("ring_fraud_transactions"),
    )
    return lookup_join(members, totals, ["component"], "inner").drop(
        "component", "frauds"
    )


def reversal_chains(transactions: DataFrame) -> DataFrame:
    """Find each reversal's root transaction and its depth in the reversal chain.

    `outcome` is "resolved", "dangling" if the root transaction is missing, or "cycle" if the chain loops.
    """
    parents = (
        transactions.filter("original_txn_id IS NOT NULL")
        .groupBy(F.col("transaction_id").alias("node"))
        .agg(F.min("original_txn_id").alias("parent"))
    )
    chains = find_roots(parents)
    transaction_ids = transactions.select(
        F.col("transaction_id").alias("root"), F.lit(True).alias("is_known")
    )
    known_roots = lookup_join(
        transaction_ids, chains.select("root").distinct(), ["root"], "semi"
    ).distinct()
    outcome = (
        F.when(F.isnull("root"), "cycle")
        .when(F.col("is_known"), "resolved")
        .otherwise("dangling")
    )
    return lookup_join(chains, known_roots, ["root"]).select(
        F.col("node").alias("transaction_id"),
        F.col("root").alias("root_transaction_id"),
        F.col("depth").cast("int"),
        outcome.alias("outcome"),
    )
