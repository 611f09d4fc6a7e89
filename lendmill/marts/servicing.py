"""Loan servicing: repayment events, bounced direct debits and schedule reconciliation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmill.functions.clock import month_start
from lendmill.functions.money import sum_amounts_or_zero
from lendmill.marts.loans import LOAN_KEY
from lendmill.operators.joins import lookup_join
from lendmill.operators.windows import get_latest_per_key

INSTALMENT_KEY = [*LOAN_KEY, "installment_number"]

# Payment categories that have a flag column, in priority order: the first true flag determines the category.
PAYMENT_CATEGORIES = {
    "MISSED": "is_missed",
    "PARTIAL": "is_partial",
    "ON_TIME": "is_on_time",
    "WITHIN_GRACE": "within_grace_period",
}


def repayment_facts(repayments: DataFrame, loans: DataFrame) -> DataFrame:
    """Enrich repayment events with loan type, preserving duplicates.

    `created_at` is retained to distinguish an original event from its later correction.
    """
    return _with_loan_type(repayments, loans)


def bounce_facts(bounces: DataFrame, loans: DataFrame) -> DataFrame:
    """Enrich bounced direct debits with loan type, preserving duplicates."""
    operational_columns = (
        "customer_notified_sms",
        "customer_notified_email",
        "retry_date",
        "created_at",
    )
    return _with_loan_type(bounces.drop(*operational_columns), loans)


def _with_loan_type(events: DataFrame, loans: DataFrame) -> DataFrame:
    event_id, loan_id, *other_columns = events.columns
    return lookup_join(events, loans.select(*LOAN_KEY, "loan_type"), LOAN_KEY).select(
        event_id, loan_id, "loan_type", *other_columns
    )


def get_latest_instalments(repayments: DataFrame) -> DataFrame:
    """Return the latest repayment event per loan and instalment number, as later events correct earlier ones."""
    return get_latest_per_key(
        repayments, INSTALMENT_KEY, ["created_at", "repayment_event_id"]
    )


def payment_categories(repayments: DataFrame) -> DataFrame:
    """Compute instalment counts, amounts and share of the monthly count by due month and payment category.

    The category is null if an instalment has no flag set and is not known to be late.
    """
    category_cases = (
        F.when(F.col(flag), category) for category, flag in PAYMENT_CATEGORIES.items()
    )
    category = F.coalesce(*category_cases, F.when(F.col("days_late") > 0, "LATE"))
    monthly_total = F.sum("instalments").over(Window.partitionBy("month_start"))
    return (
        get_latest_instalments(repayments)
        .groupBy(
            month_start("due_date").alias("month_start"),
            category.alias("payment_category"),
        )
        .agg(
            F.count("*").alias("instalments"),
            sum_amounts_or_zero("amount_due").alias("amount_due"),
            sum_amounts_or_zero("amount_paid").alias("amount_paid"),
        )
        .withColumn("share_of_month", F.col("instalments") / monthly_total)
    )


def reconcile_schedules(
    schedules: DataFrame, repayments: DataFrame, due_before: date
) -> DataFrame:
    """Reconcile each loan's scheduled and booked instalments due before `due_before`, counting unmatched ones."""
    due_date = F.col("due_date")
    is_due = due_date < F.lit(due_before)
    scheduled = get_latest_per_key(
        schedules, INSTALMENT_KEY, ["created_at", "schedule_id"]
    ).filter(is_due)
    booked = get_latest_instalments(repayments).filter(is_due)
    joined = scheduled.select(
        *INSTALMENT_KEY, due_date.alias("planned_for"), "emi_amount"
    ).join(
        booked.select(*INSTALMENT_KEY, due_date.alias("booked_for"), "amount_paid"),
        INSTALMENT_KEY,
        "full",
    )
    is_unbooked = F.isnull("booked_for")
    return joined.groupBy(*LOAN_KEY).agg(
        F.count("planned_for").alias("planned_count"),
        F.count("booked_for").alias("booked_count"),
        F.count_if(is_unbooked).alias("unbooked_count"),
        F.count_if(F.isnull("planned_for")).alias("unplanned_count"),
        sum_amounts_or_zero("emi_amount").alias("planned_amount"),
        sum_amounts_or_zero("amount_paid").alias("paid_amount"),
        F.min(F.when(is_unbooked, F.col("planned_for"))).alias("first_unbooked_date"),
    )
