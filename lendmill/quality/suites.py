"""Declarative data quality test suites for the warehouse.

Known source data defects have warning severity. Error severity is reserved for data the models cannot process.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from lendmill.functions.parsing import is_full_match
from lendmill.quality import policy
from lendmill.quality.expectations import (
    ERROR,
    NotNull,
    ForeignKey,
    Satisfies,
    Suite,
    Unique,
)

FEATURES_MODEL = "int_transactions_features"
STAGING_RESULTS = "staging_test_results"
FEATURE_RESULTS = "feature_test_results"


def build_staging_suite(as_of: datetime) -> Suite:
    """Build the 14 staging view tests for a run at `as_of`."""
    return {
        "stg_customers": (
            NotNull("customer_id", severity=ERROR),
            Unique("customer_id"),
            NotNull("pan_number", severity=ERROR),
            Satisfies("date_of_birth", policy.is_adult(as_of)),
        ),
        "stg_loan_applications": tuple(
            NotNull(column) for column in policy.REQUIRED_APPLICATION_COLUMNS
        ),
        "stg_disbursements": (
            Unique("utr_number"),
            Satisfies("beneficiary_ifsc", policy.ifsc_is_well_formed()),
        ),
        "stg_transactions": (
            NotNull("transaction_id", severity=ERROR),
            Satisfies("amount", policy.amount_is_positive()),
            Satisfies("transaction_timestamp", policy.is_not_future_dated(as_of)),
        ),
        "stg_loan_home_detail": (Satisfies("ltv_ratio", policy.ltv_is_within_cap()),),
        "stg_cdc_customer_updates": (ForeignKey("customer_id", "stg_customers"),),
    }


def feature_suite() -> Suite:
    """Build the six behavioural feature tests."""
    return {
        FEATURES_MODEL: (
            Satisfies("velocity_1hr", F.col("velocity_1hr") >= 1, severity=ERROR),
            Satisfies(
                "velocity_24hr",
                F.col("velocity_24hr") >= F.col("velocity_1hr"),
                severity=ERROR,
            ),
            Satisfies(
                "amount_vs_30d_avg_ratio",
                F.col("amount_vs_30d_avg_ratio").between(-1000, 1000),
            ),
            Satisfies(
                "time_since_last_txn_mins", F.col("time_since_last_txn_mins") >= 0
            ),
            NotNull("transaction_id", severity=ERROR),
            Unique("transaction_id"),
        )
    }


def build_plausibility_suite() -> Suite:
    """Build format, range and key tests. No mart depends on them, but failures indicate a source system defect."""
    return {
        "stg_customers": (
            Satisfies("pan_number", is_full_match("pan_number", policy.PAN_FORMAT)),
        ),
        "stg_kyc_profiles": (
            Satisfies(
                "kyc_expiry_date",
                F.col("kyc_expiry_date") > F.col("kyc_completed_date"),
            ),
        ),
        "stg_credit_profiles": (Satisfies("cibil_score", policy.score_is_in_range()),),
        "stg_loan_applications": (
            Unique("application_id"),
            Satisfies(
                "foir_at_application", F.col("foir_at_application").between(0, 1)
            ),
        ),
        "stg_bureau_pulls": (Unique("bureau_pull_id"),),
        "stg_credit_card_detail": (
            Satisfies("utilization_ratio", F.col("utilization_ratio").between(0, 1)),
        ),
        "stg_nach_bounces": (
            NotNull("return_code"),
            Satisfies("return_date", F.col("return_date") >= F.col("nach_debit_date")),
        ),
    }


# Accepted values for each categorical column in the raw tables.
ACCEPTED_VALUES = {
    ("loan_applications", "loan_type"): ("PERSONAL", "HOME", "AUTO", "CREDIT_CARD"),
    ("customers", "persona"): ("PRIME", "NEAR_PRIME", "SUBPRIME", "STRESSED"),
    ("underwriting_decisions", "decision"): ("APPROVED", "REJECTED"),
    ("cdc_loan_status", "__change_type"): ("INSERT", "UPDATE"),
    ("cdc_customer_updates", "__change_type"): ("INSERT", "UPDATE"),
}

# Maps (parent table, key column) to the child tables that reference it through a foreign key of the same name.
RELATIONSHIPS = {
    ("customers", "customer_id"): ("bank_transactions", "cdc_loan_status"),
    ("cdc_loan_status", "loan_account_id"): (
        "bank_transactions",
        "repayment_events",
        "nach_bounces",
        "loan_details",
    ),
    ("repayment_events", "repayment_event_id"): ("nach_bounces",),
    ("repayment_schedules", "schedule_id"): ("repayment_events",),
    ("loan_applications", "application_id"): ("disbursements",),
}
