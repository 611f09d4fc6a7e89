"""Customer risk profiles, consolidated from multiple sources into one row per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmill.functions.lending import DEFAULTED_STATUSES
from lendmill.functions.money import sum_amounts
from lendmill.marts.customers import CUSTOMER_KEY, get_personas
from lendmill.marts.loans import get_current_loans
from lendmill.operators.windows import get_latest_per_key
from lendmill.sources.entities import (
    BOUNCES,
    CREDIT_PROFILES,
    CUSTOMERS,
    KYC_PROFILES,
    LOAN_CHANGES,
    TRANSACTIONS,
)
from lendmill.sources.staging import Staging

_ZERO_FILL_COLUMNS = [
    "total_loans",
    "defaulted_loans",
    "outstanding",
    "bounces",
    "fraud_transactions",
]


def risk_profiles(staging: Staging) -> DataFrame:
    """Join each customer's latest KYC profile and credit score with their loan, bounce and fraud aggregates.

    Each source is reduced to one row per customer first, so the joins reuse that shuffle's partitioning.
    """
    latest_kyc = get_latest_per_key(
        staging[KYC_PROFILES],
        CUSTOMER_KEY,
        ["created_at", "kyc_expiry_date", "risk_category"],
    )
    latest_credit = get_latest_per_key(
        staging[CREDIT_PROFILES], CUSTOMER_KEY, ["updated_at", "cibil_score"]
    )
    loan_stats = (
        get_current_loans(staging[LOAN_CHANGES])
        .groupBy(*CUSTOMER_KEY)
        .agg(
            F.count("*").alias("total_loans"),
            F.count_if(F.col("loan_status").isin(*DEFAULTED_STATUSES)).alias(
                "defaulted_loans"
            ),
            sum_amounts("outstanding_total").alias("outstanding"),
            F.max("current_dpd").alias("worst_dpd"),
        )
    )
    bounce_counts = (
        staging[BOUNCES]
        .groupBy(*CUSTOMER_KEY)
        .agg(F.count_distinct("bounce_id").alias("bounces"))
    )
    transaction_stats = (
        staging[TRANSACTIONS]
        .groupBy(*CUSTOMER_KEY)
        .agg(
            F.count_distinct(F.when(F.col("is_fraud"), F.col("transaction_id"))).alias(
                "fraud_transactions"
            ),
            F.max("transaction_date").alias("last_transaction_date"),
        )
    )

    profiles = get_personas(staging[CUSTOMERS])
    latest_attributes = (
        latest_kyc.select(*CUSTOMER_KEY, "risk_category", "kyc_expiry_date"),
        latest_credit.select(*CUSTOMER_KEY, "cibil_score"),
    )
    for df in (*latest_attributes, loan_stats, bounce_counts, transaction_stats):
        profiles = profiles.join(df, CUSTOMER_KEY, "left")
    return profiles.fillna(0, _ZERO_FILL_COLUMNS)
