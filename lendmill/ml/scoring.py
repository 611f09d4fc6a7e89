"""Batch scoring with a registered model, and the analyst's views of the published scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmill.ml.registry import ModelVersion

FRAUD_PREDICTIONS = "fraud_predictions"
RISK_SCORES = "delinquency_risk_scores"

SCORING_WINDOW_DAYS = 30
ALERT_THRESHOLD = 0.5


def scoring_window_filter(transactions: DataFrame) -> Column:
    """True for the last 30 days of bookings. The bound is a constant, so it reaches the scan."""
    (newest,) = transactions.select(F.max("transaction_date")).first()
    return F.col("transaction_date") >= F.date_sub(F.lit(newest), SCORING_WINDOW_DAYS)


def with_fraud_alert(model: ModelVersion, facts: DataFrame) -> DataFrame:
    """Add `fraud_probability`, and `fraud_flag_predicted` where it reaches the alert level."""
    return model.score(facts).withColumn(
        "fraud_flag_predicted", F.col("fraud_probability") >= ALERT_THRESHOLD
    )


def fraud_predictions(model: ModelVersion, facts: DataFrame) -> DataFrame:
    """The published form of the fraud scores of `facts`."""
    return with_fraud_alert(model, facts).select(
        "transaction_id",
        "customer_id",
        "transaction_date",
        "amount",
        "is_fraud",
        "fraud_probability",
        "fraud_flag_predicted",
    )


def predict_risk_scores(model: ModelVersion, latest_months: DataFrame) -> DataFrame:
    """The published form of the escalation scores of each loan's latest month."""
    return model.score(latest_months).select(
        "loan_account_id",
        "customer_id",
        "loan_type",
        "persona",
        "due_date",
        "dpd_at_event",
        "loan_status_at_event",
        "escalation_probability",
    )


def summarize_risk_by_status(scores: DataFrame) -> DataFrame:
    """The mean escalation score per loan status, highest first. Loans in arrears should lead."""
    return (
        scores.groupBy("loan_status_at_event")
        .agg(
            F.round(F.avg("escalation_probability"), 4).alias("avg_risk_score"),
            F.count("*").alias("n"),
        )
        .orderBy(F.desc("avg_risk_score"))
    )


def get_top_cases(scores: DataFrame, predictions: DataFrame, k: int) -> DataFrame:
    """The `k` riskiest loans and the `k` most suspect transactions; ties go to the smaller id."""
    worst_first = (F.desc("probability"), "record_id")

    def worst(case_type: str, cases: DataFrame) -> DataFrame:
        picked = cases.toDF("record_id", "probability").orderBy(*worst_first).limit(k)
        rank = F.row_number().over(Window.orderBy(*worst_first))
        return picked.select(
            F.lit(case_type).alias("case_type"), rank.alias("case_rank"), "*"
        )

    loans = worst("loan", scores.select("loan_account_id", "escalation_probability"))
    return loans.union(
        worst("transaction", predictions.select("transaction_id", "fraud_probability"))
    )
