"""The loan-month panel: one row per loan and instalment, with point-in-time features as of the due date."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from lendmill.functions.columns import is_true, coalesce_zero
from lendmill.functions.lending import ESCALATED_STATUSES, PERFORMING_STATUSES
from lendmill.marts.customers import CUSTOMER_KEY, with_persona
from lendmill.marts.loans import LOAN_KEY
from lendmill.marts.servicing import INSTALMENT_KEY, get_latest_instalments
from lendmill.operators.joins import union_all
from lendmill.operators.skew import WindowKey
from lendmill.operators.temporal import aggregate_as_of
from lendmill.operators.windows import with_bounded_window
from lendmill.sources.entities import CHANGE_ORDER

LABEL = "will_escalate_next_3m"
LABEL_MONTHS = 3
BOUNCE_STREAK = "bounce_count_as_of_month"

# Output column -> (flag column to count, lookback in instalments).
ROLLING_COUNTS = {
    "missed_last_3m": ("is_missed", 3),
    "missed_last_6m": ("is_missed", 6),
    "partial_last_3m": ("is_partial", 3),
}

_LOAN_TERM_COLUMNS = (
    "loan_type",
    "interest_rate",
    "tenure_months",
    "emi_amount",
    "disbursed_amount",
    "cibil_score_at_decision",
)
_REPAYMENT_COLUMNS = (
    "installment_number",
    "due_date",
    "dpd_at_event",
    "loan_status_at_event",
    "consecutive_missed_at_event",
    "salary_credited_this_month",
)
PANEL_COLUMNS = (
    *LOAN_KEY,
    *CUSTOMER_KEY,
    *_LOAN_TERM_COLUMNS,
    "persona",
    *_REPAYMENT_COLUMNS,
    *ROLLING_COUNTS,
    BOUNCE_STREAK,
)


@dataclass(frozen=True)
class PanelSources:
    """Panel inputs. `loans` and `customers` have one row per key. Repayments with no match in `loans` are dropped."""

    repayments: DataFrame
    bounces: DataFrame
    loans: DataFrame
    customers: DataFrame


def build_payment_history(repayments: DataFrame) -> DataFrame:
    """Return each instalment with its trailing `ROLLING_COUNTS` and forward-looking `LABEL` and `future_months_available`."""
    by_loan = WindowKey.measure(LOAN_KEY, repayments)
    return _with_payment_history(_build_loan_months(repayments, by_loan), by_loan)


def build_bounce_history(repayments: DataFrame, bounces: DataFrame) -> DataFrame:
    """Return each instalment with `BOUNCE_STREAK`, the longest streak of failed debits as of its due date."""
    by_loan = WindowKey.measure(LOAN_KEY, repayments, bounces)
    return _with_bounce_streak(
        _build_loan_months(repayments, by_loan), bounces, by_loan
    )


def build_labelled_months(repayments: DataFrame, loans: DataFrame) -> DataFrame:
    """Return the same instalments as `build_training_rows`, for callers that need only the keys and label."""
    by_loan = WindowKey.measure(LOAN_KEY, repayments)
    loan_months = _with_payment_history(
        _build_loan_months(repayments, by_loan), by_loan
    )
    return by_loan.join(
        loan_months.filter(_is_performing() & _is_labelled()),
        loans.select(*LOAN_KEY),
        "semi",
    )


def build_training_rows(sources: PanelSources) -> DataFrame:
    """Build features and labels for performing loan-months whose next three instalments are all observed."""
    return _build_performing_months(sources, _is_labelled()).select(
        *PANEL_COLUMNS, LABEL
    )


def build_scoring_rows(sources: PanelSources) -> DataFrame:
    """Build features for the latest month of each currently performing loan, using the same logic as `build_training_rows`."""
    return _build_performing_months(sources, F.col("is_latest")).select(*PANEL_COLUMNS)


def build_context_features(
    repayments: DataFrame,
    bounces: DataFrame,
    customer_changes: DataFrame,
    bureau_pulls: DataFrame,
) -> DataFrame:
    """Return each instalment with the loan's bounces and the customer's income and maximum bureau DPD as of its due date."""
    by_loan = WindowKey.measure(LOAN_KEY, repayments, bounces)
    is_insufficient_funds = (F.col("return_reason") == "INSUFFICIENT_FUNDS").alias(
        "lacked_funds"
    )
    failed_debits = by_loan.cluster(
        bounces.select("bounce_id", *LOAN_KEY, "nach_debit_date", is_insufficient_funds)
    ).distinct()
    with_bounces = aggregate_as_of(
        _build_loan_months(repayments, by_loan).select(
            *INSTALMENT_KEY, *CUSTOMER_KEY, "due_date"
        ),
        failed_debits.withColumn("total_bounces", F.lit(1)),
        by_loan,
        "due_date",
        "nach_debit_date",
        {"total_bounces": F.sum, "lacked_funds": F.max},
    )

    def to_events(
        df: DataFrame, struct_name: str, time_col: str, *fields: str
    ) -> DataFrame:
        return df.select(
            *CUSTOMER_KEY,
            F.to_date(time_col).alias("known_on"),
            F.struct(time_col, *fields).alias(struct_name),
        )

    customer_events = union_all(
        [
            to_events(
                customer_changes, "change", *CHANGE_ORDER, "after_monthly_income"
            ),
            to_events(
                bureau_pulls,
                "report",
                "pull_timestamp",
                "bureau_pull_id",
                "max_dpd_ever",
            ),
        ]
    )
    by_customer = WindowKey.measure(CUSTOMER_KEY, repayments, customer_events)
    latest_event_aggs = {"change": F.max, "report": F.max}
    loan_months = by_customer.rereadable(with_bounces)
    return aggregate_as_of(
        loan_months,
        customer_events,
        by_customer,
        "due_date",
        "known_on",
        latest_event_aggs,
    ).select(
        *INSTALMENT_KEY,
        *CUSTOMER_KEY,
        "due_date",
        coalesce_zero("total_bounces").alias("total_bounces"),
        is_true("lacked_funds").alias("had_insufficient_funds"),
        F.col("change.after_monthly_income").alias("current_monthly_income"),
        "report.max_dpd_ever",
    )


def _is_performing() -> Column:
    return F.col("loan_status_at_event").isin(*PERFORMING_STATUSES)


def _is_labelled() -> Column:
    return F.col("future_months_available") == LABEL_MONTHS


def _build_loan_months(repayments: DataFrame, by_loan: WindowKey) -> DataFrame:
    instalments = get_latest_instalments(by_loan.cluster(repayments))
    return by_loan.rereadable(
        instalments.select(
            *LOAN_KEY, *CUSTOMER_KEY, *_REPAYMENT_COLUMNS, "is_missed", "is_partial"
        )
    )


def _build_performing_months(sources: PanelSources, condition: Column) -> DataFrame:
    # Unless the loan key is skewed, everything up to the loan terms join shares a single shuffle by loan.
    by_loan = WindowKey.measure(LOAN_KEY, sources.repayments, sources.bounces)
    with_bounces = _with_bounce_streak(
        _build_loan_months(sources.repayments, by_loan), sources.bounces, by_loan
    )
    loan_months = _with_payment_history(
        by_loan.rereadable(with_bounces), by_loan
    ).filter(_is_performing() & condition)
    return with_persona(
        by_loan.join(
            loan_months, sources.loans.select(*LOAN_KEY, *_LOAN_TERM_COLUMNS), "inner"
        ),
        sources.customers,
    )


def _with_payment_history(loan_months: DataFrame, by_loan: WindowKey) -> DataFrame:
    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        # Lookbacks use row frames, which ignore numbering gaps. The label uses a range frame, so a gap is a missing month.
        label_window = window.rangeBetween(1, LABEL_MONTHS)
        escalation_count = F.count_if(
            F.col("loan_status_at_event").isin(*ESCALATED_STATUSES)
        ).over(label_window)
        rolling_counts = {
            name: F.count_if(flag).over(window.rowsBetween(-lookback, -1))
            for name, (flag, lookback) in ROLLING_COUNTS.items()
        }
        return rolling_counts | {
            LABEL: (escalation_count > 0).cast("int"),
            "future_months_available": F.count("*").over(label_window),
            "is_latest": F.lead("installment_number").over(window).isNull(),
        }

    max_lookback = max(lookback for _, lookback in ROLLING_COUNTS.values())
    return with_bounded_window(
        loan_months,
        by_loan,
        ["installment_number"],
        build_window_columns,
        before=max_lookback,
        after=LABEL_MONTHS,
    )


def _with_bounce_streak(
    loan_months: DataFrame, bounces: DataFrame, by_loan: WindowKey
) -> DataFrame:
    streaks = by_loan.cluster(
        bounces.withColumnRenamed("consecutive_bounce_count", BOUNCE_STREAK)
    )
    with_max_streak = aggregate_as_of(
        loan_months,
        streaks,
        by_loan,
        "due_date",
        "nach_debit_date",
        {BOUNCE_STREAK: F.max},
    )
    return with_max_streak.fillna(0, BOUNCE_STREAK)
