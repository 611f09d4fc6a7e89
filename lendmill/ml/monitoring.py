"""Model monitoring: feature drift, and the coverage and timeliness of fraud alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmill.functions.columns import (
    explode_records,
    is_true,
    coalesce_zero,
    build_struct,
)
from lendmill.functions.money import sum_amounts_or_zero
from lendmill.ml.encoding import Features
from lendmill.ml.scoring import ALERT_THRESHOLD
from lendmill.operators.joins import lookup_join, union_all
from lendmill.operators.skew import WindowKey
from lendmill.operators.windows import with_running_aggregates
from lendmill.runtime import create_local_dataframe, materialize

QUANTILE_BINS = 10
# Without this floor, a bin that is empty in one dataset would make the PSI infinite.
MIN_BIN_FRACTION = 0.0001


def compute_psi(
    baseline: DataFrame, current: DataFrame, features: Features
) -> DataFrame:
    """Compute the population stability index (`psi`) per `feature`, with row counts and the number of non-empty `bins`.

    Numeric features are binned by exact baseline deciles; null and each category or flag value get their own bin.
    The PSI is null if either dataset is empty. By convention, a value above 0.25 calls for retraining.
    """

    def build_feature_struct(name: str) -> Column:
        number, label = (
            (F.col(name), None) if name in features.numbers else (None, F.col(name))
        )
        return build_struct(
            feature=name,
            number=F.lit(number).cast("double"),
            label=F.lit(label).cast("string"),
        )

    sides = {"baseline": baseline, "current": current}
    unpivoted = union_all(
        df.select(
            F.lit(side).alias("side"),
            explode_records(map(build_feature_struct, features.names)),
        )
        for side, df in sides.items()
    )
    side_counts = [F.count_if(F.col("side") == side).alias(side) for side in sides]
    baseline_numeric_count = F.count_if(
        (F.col("side") == "baseline") & F.isnotnull("number")
    ).alias("numbers")
    value_counts = materialize(
        unpivoted.groupBy("feature", "number", "label").agg(
            *side_counts, baseline_numeric_count
        )
    )
    # One row per feature, so it is small enough to broadcast.
    totals = value_counts.groupBy("feature").agg(
        *(F.sum(name).alias(f"all_{name}") for name in (*sides, "numbers"))
    )

    # A value's bin index is the fraction of baseline values strictly below it, in tenths, rounded down.
    cumulative_counts = with_running_aggregates(
        value_counts,
        WindowKey.measure(["feature"], value_counts),
        ["number", "label"],
        {"numbers": F.sum},
    )
    scaled_count_below = QUANTILE_BINS * (F.col("numbers") - F.col("baseline"))
    bin_index = F.least(
        F.call_function("div", scaled_count_below, F.greatest("all_numbers", F.lit(1))),
        F.lit(QUANTILE_BINS - 1),
    )
    bin_counts = (
        cumulative_counts.join(F.broadcast(totals), "feature")
        .groupBy(
            "feature",
            "all_baseline",
            "all_current",
            "label",
            F.when(F.isnotnull("number"), bin_index).alias("bin"),
        )
        .agg(*(F.sum(side).alias(side) for side in sides))
    )

    baseline_frac, current_frac = (
        F.greatest(F.try_divide(side, f"all_{side}"), F.lit(MIN_BIN_FRACTION))
        for side in sides
    )
    has_both_sides = F.least("all_baseline", "all_current") > 0
    all_features = create_local_dataframe(
        baseline.sparkSession,
        [{"feature": name} for name in features.names],
        "feature string",
    )
    return (
        union_all([bin_counts, all_features])
        .groupBy("feature")
        .agg(
            *(coalesce_zero(F.sum(side)).alias(f"{side}_rows") for side in sides),
            F.count("baseline").alias("bins"),
            F.sum(
                F.when(
                    has_both_sides,
                    (current_frac - baseline_frac)
                    * F.log(current_frac / baseline_frac),
                )
            ).alias("psi"),
        )
    )


def summarize_fraud_cases(scores: DataFrame) -> DataFrame:
    """Aggregate scored transactions by fraud scenario, including alert counts and the amount moved before the first alert."""
    case_key = ["fraud_scenario_id"]
    event_time = F.col("transaction_timestamp")
    fraud_transactions = scores.filter("is_fraud AND fraud_scenario_id IS NOT NULL")
    is_alert = F.col("fraud_probability") >= ALERT_THRESHOLD
    first_alerts = (
        fraud_transactions.filter(is_alert)
        .groupBy(*case_key)
        .agg(F.min(event_time).alias("first_alert_at"))
    )
    pre_alert_amount = F.when(
        ~is_true(event_time >= F.col("first_alert_at")), F.col("amount")
    )
    return (
        lookup_join(fraud_transactions, first_alerts, case_key)
        .groupBy(*case_key)
        .agg(
            F.count("*").alias("transactions"),
            sum_amounts_or_zero("amount").alias("fraud_amount"),
            F.min(event_time).alias("started_at"),
            F.max("fraud_probability").alias("max_probability"),
            F.count_if(is_alert).alias("alerts"),
            F.min("first_alert_at").alias("first_alert_at"),
            sum_amounts_or_zero(pre_alert_amount).alias("amount_before_alert"),
        )
    )
