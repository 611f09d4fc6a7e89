"""The loan origination funnel: application, bureau pull, decision and disbursement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmill.functions.clock import month_start
from lendmill.functions.columns import coalesce_zero
from lendmill.functions.money import to_decimal_amount, sum_amounts_or_zero
from lendmill.marts.loans import get_latest_decisions


def origination_funnel(
    applications: DataFrame,
    bureau_pulls: DataFrame,
    decisions: DataFrame,
    disbursements: DataFrame,
) -> DataFrame:
    """Count the applications that reached each funnel stage, per month and loan type.

    Each stage is reduced to one row per application before the join to avoid double counting.
    """
    pull_counts = bureau_pulls.groupBy("application_id").agg(
        F.count("*").alias("pulls")
    )
    latest_decisions = get_latest_decisions(decisions).select(
        "application_id", "decision_id", "decision"
    )
    disbursed_totals = disbursements.groupBy("application_id").agg(
        coalesce_zero(F.sum(to_decimal_amount("disbursed_amount"))).alias("paid_out")
    )
    return (
        applications.select(
            "application_id",
            month_start("application_date").alias("month_start"),
            "loan_type",
        )
        .join(pull_counts, "application_id", "left")
        .join(latest_decisions, "application_id", "left")
        .join(disbursed_totals, "application_id", "left")
        .groupBy("month_start", "loan_type")
        .agg(
            F.count("*").alias("applications"),
            F.count("pulls").alias("pulled"),
            F.count("decision_id").alias("decided"),
            F.count_if(F.col("decision") == "APPROVED").alias("approved"),
            F.count("paid_out").alias("disbursed"),
            sum_amounts_or_zero("paid_out").alias("disbursed_amount"),
        )
        .withColumn("approval_rate", F.try_divide("approved", "decided"))
    )
