"""Gold layer KPIs. The `loans` and `customers` inputs must have one row per key, holding its current state."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmill.functions.columns import is_true, coalesce_zero
from lendmill.functions.lending import is_defaulted
from lendmill.functions.money import (
    to_decimal_amount,
    to_decimal_rate,
    rounded_ratio,
    sum_amounts_or_zero,
)
from lendmill.marts.customers import CUSTOMER_KEY, with_persona
from lendmill.operators.joins import lookup_join

# Label of the grand total row in a KPI table.
OVERALL = "ALL"
SEVERE_CLASSES = ("DOUBTFUL_1", "DOUBTFUL_2", "LOSS")

# Fraction of the balance to provision per asset class, based on the central bank's norms for secured loans.
PROVISION_RATES = {
    "STANDARD": 0.004,
    "SPECIAL_MENTION": 0.004,
    "SUB_STANDARD": 0.15,
    "DOUBTFUL_1": 0.25,
    "DOUBTFUL_2": 0.4,
    "LOSS": 1.0,
}


def npa_by_persona(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Count non-performing and severely delinquent loans per persona, excluding loans of unknown customers."""
    total_loans = F.count("*")
    npa_loans = F.count_if(F.col("loan_status") == "NPA")
    return (
        with_persona(loans, customers, "inner")
        .groupBy("persona")
        .agg(
            total_loans.alias("total_loans"),
            npa_loans.alias("npa_loans"),
            rounded_ratio(npa_loans, total_loans, 4).alias("npa_rate"),
            F.count_if(F.col("dpd_category").isin(*SEVERE_CLASSES)).alias(
                "severely_delinquent_loans"
            ),
        )
    )


def npa_exposure_by_persona(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Sum outstanding balances per persona and asset class, as the basis for provisioning."""
    is_npa = F.col("loan_status") == "NPA"
    return (
        with_persona(loans, customers, "inner")
        .groupBy("persona", "dpd_category")
        .agg(
            F.count("*").alias("total_loans"),
            F.count_if(is_npa).alias("npa_loans"),
            sum_amounts_or_zero("outstanding_total").alias("outstanding"),
            sum_amounts_or_zero(F.when(is_npa, F.col("outstanding_total"))).alias(
                "npa_outstanding"
            ),
        )
    )


def provisions_by_persona(
    loans: DataFrame, customers: DataFrame, rates: Mapping[str, float] = PROVISION_RATES
) -> DataFrame:
    """Compute loan loss provisions per persona: each loan's outstanding balance times its asset class rate.

    Negative (credit) balances are floored at zero and do not offset other loans. Loans of customers missing from
    the master data are also provisioned, and are reported in a separate row where `is_known_customer` is false.
    """
    balance = to_decimal_amount(F.greatest("outstanding_total", F.lit(0.0)))
    rate = F.try_element_at(
        F.map_from_arrays(F.lit(list(rates)), F.lit(list(rates.values()))),
        "dpd_category",
    )
    exposure = F.sum(balance)
    provision = F.sum(balance * to_decimal_rate(rate))
    return (
        lookup_join(
            loans,
            customers.select(*CUSTOMER_KEY, "persona", F.lit(True).alias("is_known")),
            CUSTOMER_KEY,
        )
        .groupBy("persona", is_true("is_known").alias("is_known_customer"))
        .agg(
            F.count("*").alias("total_loans"),
            exposure.cast("double").alias("exposure"),
            F.round(provision, 2).cast("double").alias("provision"),
            rounded_ratio(provision, exposure, 4).alias("provision_rate"),
        )
    )


def portfolio_default_rate(loans: DataFrame) -> DataFrame:
    """Compute the default rate per loan type and overall, excluding loans with a null type."""
    counts_by_type = (
        loans.filter("loan_type IS NOT NULL")
        .groupBy("loan_type")
        .agg(
            F.count("*").alias("total_loans"),
            F.count_if(is_defaulted("loan_status")).alias("defaulted_loans"),
        )
    )
    return _with_overall_row(counts_by_type).withColumn(
        "default_rate", rounded_ratio("defaulted_loans", "total_loans", 4)
    )


def fraud_incidence(transactions: DataFrame) -> DataFrame:
    """Count fraudulent transactions per fraud type and overall, with their share of all transactions."""
    counts_by_type = (
        transactions.filter("is_fraud")
        .groupBy("fraud_type")
        .agg(F.count("*").alias("fraud_transactions"))
    )
    return (
        _with_overall_row(counts_by_type)
        .withColumn("total_transactions", transactions.select(F.count("*")).scalar())
        .withColumn(
            "fraud_incidence_rate",
            rounded_ratio("fraud_transactions", "total_transactions", 6),
        )
    )


def violation_summary(violations: DataFrame) -> DataFrame:
    """Count violations per rule and source table, with their share of all violations.

    The unpartitioned window is safe because there is only one row per rule and source table.
    """
    return (
        violations.groupBy("violation_type", "source_table")
        .agg(F.count("*").alias("violation_count"))
        .withColumn("_all", F.sum("violation_count").over(Window.partitionBy()))
        .withColumn(
            "pct_of_all_violations", rounded_ratio("violation_count", "_all", 4)
        )
        .drop("_all")
    )


def _with_overall_row(counts: DataFrame) -> DataFrame:
    """Append a grand total row. Unlike `rollup`, this emits the row even when the input is empty."""
    _, *count_columns = counts.columns
    return counts.union(
        counts.select(
            F.lit(OVERALL), *(coalesce_zero(F.sum(name)) for name in count_columns)
        )
    )
