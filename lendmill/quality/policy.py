"""Data quality conditions shared by the rules, test suites and streaming jobs.

Each condition references staging view columns and evaluates to null when its input is null.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendmill.functions.clock import moment
from lendmill.functions.parsing import is_full_match

# Minimum legal borrowing age, IFSC (bank branch code) and PAN (tax ID) formats, valid credit score range,
# regulatory loan-to-value cap for home loans, and the columns required to underwrite an application.
ADULT_AGE = 18
IFSC_FORMAT = "[A-Z]{4}0[A-Z0-9]{6}"
PAN_FORMAT = "[A-Z]{5}[0-9]{4}[A-Z]"
SCORE_RANGE = (300, 900)
LTV_CAP = 0.9
REQUIRED_APPLICATION_COLUMNS = ("customer_id", "applied_amount", "loan_type")


def is_adult(as_of: datetime) -> Column:
    return F.col("date_of_birth") <= F.add_months(F.lit(as_of.date()), -12 * ADULT_AGE)


def ifsc_is_well_formed() -> Column:
    return is_full_match("beneficiary_ifsc", IFSC_FORMAT)


def score_is_in_range() -> Column:
    return F.col("cibil_score").between(*SCORE_RANGE)


def ltv_is_within_cap() -> Column:
    return F.col("ltv_ratio") <= LTV_CAP


def amount_is_positive() -> Column:
    return F.col("amount") > 0


def is_not_future_dated(as_of: datetime) -> Column:
    return F.col("transaction_timestamp") <= moment(as_of)
