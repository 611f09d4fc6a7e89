"""Exact ranking metrics for binary classification, computed without binning or a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmill.functions.columns import coalesce_zero
from lendmill.operators.joins import union_all
from lendmill.operators.skew import WindowKey
from lendmill.operators.windows import with_running_aggregates
from lendmill.runtime import create_local_dataframe, materialize

METRICS = ("roc_auc", "ks_statistic", "average_precision")
CURVE_COLUMNS = (
    "threshold",
    "true_positives",
    "false_positives",
    "precision_at",
    "recall_at",
    "false_positive_rate",
)


def compute_threshold_curves(
    df: DataFrame, label_col: str, score_cols: Sequence[str]
) -> DataFrame:
    """Return one curve point per score column (`score_name`) and distinct score (`threshold`).

    Rows scoring at or above a threshold are predicted positive. The label must be boolean or 0/1; rows with
    a null label or score are ignored. In addition to `CURVE_COLUMNS`, the result has `new_positives` and
    `new_negatives`, the counts exactly at the threshold, and the class totals `positives` and `negatives`.
    """
    is_positive = F.col(label_col).cast("boolean")
    counts_df = materialize(
        df.select(
            label_col, *(F.col(score_col).cast("double") for score_col in score_cols)
        )
        .unpivot(label_col, list(score_cols), "score_name", "threshold")
        .filter(F.isnotnull(label_col) & F.isnotnull("threshold"))
        .groupBy("score_name", "threshold")
        .agg(
            F.count_if(is_positive).alias("new_positives"),
            F.count_if(~is_positive).alias("new_negatives"),
        )
    )
    window_input_df = counts_df.withColumns(
        {
            "_descending": -F.col("threshold"),
            "true_positives": F.col("new_positives"),
            "false_positives": F.col("new_negatives"),
        }
    )
    window_key = WindowKey.measure(["score_name"], counts_df)
    cumulative_df = with_running_aggregates(
        window_input_df,
        window_key,
        ["_descending"],
        {"true_positives": F.sum, "false_positives": F.sum},
    )
    # Small enough to broadcast: one row per score column.
    totals_df = counts_df.groupBy("score_name").agg(
        F.sum("new_positives").alias("positives"),
        F.sum("new_negatives").alias("negatives"),
    )
    rates = {
        "precision_at": F.col("true_positives")
        / (F.col("true_positives") + F.col("false_positives")),
        "recall_at": F.try_divide("true_positives", "positives"),
        "false_positive_rate": F.try_divide("false_positives", "negatives"),
    }
    return (
        cumulative_df.drop("_descending")
        .join(F.broadcast(totals_df), "score_name")
        .withColumns(rates)
    )


def ranking_metrics(
    df: DataFrame, label_col: str, score_cols: Sequence[str]
) -> DataFrame:
    """Return one row per score column with class counts and `METRICS`; metrics are null unless both classes occur.

    ROC-AUC counts a tied pair as 0.5. Average precision is a step-wise sum, unlike MLlib's area under the
    precision-recall curve, which uses interpolation and binning.
    """
    return compute_curve_metrics(
        compute_threshold_curves(df, label_col, score_cols), score_cols
    )


def compute_curve_metrics(curves_df: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """Compute ranking metrics from the output of `compute_threshold_curves` for the same `score_cols`."""
    new_positives = F.col("new_positives")
    positives = F.max("positives")
    negatives = F.max("negatives")
    # Computed as a double because the number of pairs can overflow a bigint.
    concordant_pairs = F.sum(
        F.col("new_negatives") * (F.col("true_positives") - new_positives / 2)
    )
    metrics = {
        "roc_auc": concordant_pairs / positives / negatives,
        "ks_statistic": F.max(F.col("recall_at") - F.col("false_positive_rate")),
        "average_precision": F.sum(new_positives * F.col("precision_at")) / positives,
    }
    has_both_classes = (positives > 0) & (negatives > 0)
    score_names_df = create_local_dataframe(
        curves_df.sparkSession,
        [{"score_name": score_col} for score_col in score_cols],
        "score_name string",
    )
    return (
        union_all([curves_df, score_names_df])
        .groupBy("score_name")
        .agg(
            coalesce_zero(positives).alias("positives"),
            coalesce_zero(negatives).alias("negatives"),
            *(
                F.when(has_both_classes, F.least(value, F.lit(1.0))).alias(name)
                for name, value in metrics.items()
            ),
        )
    )
