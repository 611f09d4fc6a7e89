"""Business rules for loan statuses and delinquency."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendmill.functions.columns import is_true

# Loan state machine: the allowed transitions from each status. Self-transitions are implicitly allowed.
STATUS_TRANSITIONS = {
    "ACTIVE": ("CURRENT",),
    "CURRENT": ("30_DPD",),
    "30_DPD": ("CURRENT", "60_DPD"),
    "60_DPD": ("CURRENT", "30_DPD", "90_DPD"),
    "90_DPD": ("CURRENT", "60_DPD", "DEFAULT", "NPA"),
    "DEFAULT": ("SETTLED", "WRITTEN_OFF", "NPA"),
    "NPA": ("SETTLED", "WRITTEN_OFF"),
    "SETTLED": (),
    "WRITTEN_OFF": (),
    "CLOSED": (),
}

# Status groups for performing, seriously delinquent and defaulted loans.
PERFORMING_STATUSES = ("ACTIVE", "CURRENT", "30_DPD")
ESCALATED_STATUSES = ("60_DPD", "90_DPD", "DEFAULT", "NPA")
DEFAULTED_STATUSES = ("DEFAULT", "NPA", "WRITTEN_OFF")

# Regulatory asset classes for overdue loans, mapped to their maximum days past due.
OVERDUE_CLASSES = {
    "SPECIAL_MENTION": 90,
    "SUB_STANDARD": 180,
    "DOUBTFUL_1": 270,
    "DOUBTFUL_2": 360,
}


def is_invalid_transition(
    before_col: str = "before_loan_status", after_col: str = "after_loan_status"
) -> Column:
    """Return whether a status transition violates the state machine. The result is never null.

    A loan's initial status (null `before_col`) is always valid. Any transition from an unknown status is invalid.
    """
    allowed = [
        f"{status}>{target}"
        for status, targets in STATUS_TRANSITIONS.items()
        for target in (status, *targets)
    ]
    return F.isnotnull(before_col) & ~is_true(
        F.concat(before_col, F.lit(">"), after_col).isin(allowed)
    )


def is_defaulted(status_col: str) -> Column:
    """Return whether the status indicates a default. A null status returns false."""
    return is_true(F.col(status_col).isin(*DEFAULTED_STATUSES))


def dpd_category(dpd_col: str) -> Column:
    """Map days past due to an asset class. Nulls are conservatively classified as LOSS."""
    days_past_due = F.col(dpd_col)
    category = F.when(days_past_due == 0, "STANDARD")
    for asset_class, max_days in OVERDUE_CLASSES.items():
        category = category.when(days_past_due <= max_days, asset_class)
    return category.otherwise("LOSS")
