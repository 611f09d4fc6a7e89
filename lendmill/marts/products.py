"""The four product dimensions, each joining product details to the current row of the loan dimension.

All detail rows are preserved. `loans` has one row per loan; its columns are null for unmatched detail rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmill.functions.money import (
    to_decimal_amount,
    to_decimal_rate,
    rounded_ratio,
    sum_amounts_or_zero,
)
from lendmill.marts.loans import LOAN_KEY
from lendmill.operators.joins import lookup_join
from lendmill.operators.windows import get_latest_per_key

# Inclusive upper bound of each credit utilisation band. Higher ratios are classified as OVER_LIMIT.
UTILISATION_BANDS = {
    "UNUSED": 0.0,
    "LOW": 0.3,
    "MODERATE": 0.6,
    "HIGH": 0.9,
    "MAXED_OUT": 1.0,
}

_DELINQUENCY_COLUMNS = ("loan_status", "current_dpd", "dpd_category")
_INSTALMENT_LOAN_COLUMNS = (
    "customer_id",
    *_DELINQUENCY_COLUMNS,
    "outstanding_total",
    "interest_rate",
    "tenure_months",
    "emi_amount",
    "disbursement_date",
    "maturity_date",
)


def credit_card_dimension(cards: DataFrame, loans: DataFrame) -> DataFrame:
    """Build the credit card dimension with delinquency state and monthly interest on the revolving balance."""
    annual_interest = to_decimal_amount("revolving_balance") * to_decimal_rate(
        "revolving_apr"
    )
    return _with_loan_columns(
        cards.withColumnRenamed("card_account_id", "loan_account_id"),
        loans,
        _DELINQUENCY_COLUMNS,
    ).select(
        *LOAN_KEY,
        "customer_id",
        *_DELINQUENCY_COLUMNS,
        "card_type",
        "card_network",
        "card_status",
        "credit_limit",
        "available_credit",
        "current_outstanding",
        "statement_day",
        "payment_due_day",
        "last_statement_balance",
        "min_amount_due",
        "total_amount_due",
        "payment_behavior",
        "utilization_ratio",
        "is_overlimit",
        "overlimit_count_lifetime",
        "revolving_balance",
        "revolving_apr",
        "card_issue_date",
        "card_expiry_date",
        rounded_ratio(annual_interest, F.lit(12), 2).alias("monthly_interest_charge"),
    )


def card_utilisation_bands(cards: DataFrame, loans: DataFrame) -> DataFrame:
    """Aggregate credit limits, balances and overdue cards by utilisation band, using each card's latest record.

    High utilisation is a leading indicator of delinquency. Cards with a null ratio get a null band.
    """
    ratio = F.col("utilization_ratio")
    band_cases = (
        F.when(ratio <= upper_bound, name)
        for name, upper_bound in UTILISATION_BANDS.items()
    )
    band = F.coalesce(*band_cases, F.when(ratio.isNotNull(), "OVER_LIMIT"))
    order_columns = [
        "updated_at",
        "created_at",
        "utilization_ratio",
        "credit_limit",
        "current_outstanding",
    ]
    latest_cards = get_latest_per_key(
        cards.withColumnRenamed("card_account_id", "loan_account_id"),
        LOAN_KEY,
        order_columns,
    )
    return (
        latest_cards.join(loans.select(*LOAN_KEY, "current_dpd"), LOAN_KEY, "left")
        .groupBy(band.alias("utilisation_band"))
        .agg(
            F.count("*").alias("cards"),
            sum_amounts_or_zero("credit_limit").alias("credit_limit"),
            sum_amounts_or_zero("current_outstanding").alias("outstanding"),
            F.count_if(F.col("current_dpd") > 0).alias("overdue_cards"),
        )
        .withColumn("overdue_rate", rounded_ratio("overdue_cards", "cards", 4))
    )


def personal_loan_dimension(details: DataFrame, loans: DataFrame) -> DataFrame:
    """Build the personal loan dimension with insurance and prepayment terms."""
    return _with_loan_columns(details, loans, _INSTALMENT_LOAN_COLUMNS).select(
        *LOAN_KEY,
        *_INSTALMENT_LOAN_COLUMNS,
        "purpose",
        "collateral_type",
        "insurance_opted",
        "insurance_premium",
        "prepayment_penalty_rate",
        "foreclosure_charges_pct",
        "lock_in_period_months",
    )


def home_loan_dimension(details: DataFrame, loans: DataFrame) -> DataFrame:
    """Build the home loan dimension with the current loan-to-value ratio; `ltv_ratio` is the ratio at approval."""
    dimension = _with_loan_columns(details, loans, _INSTALMENT_LOAN_COLUMNS).select(
        *LOAN_KEY,
        *_INSTALMENT_LOAN_COLUMNS,
        "property_type",
        "property_city",
        "property_state",
        "property_value",
        "ltv_ratio",
        "is_rera_approved",
        "co_applicant_relation",
        "co_applicant_income",
        "base_rate_type",
        "spread_over_base",
        "current_effective_rate",
        "rate_reset_date",
        rounded_ratio(
            to_decimal_amount("outstanding_total"),
            to_decimal_amount("property_value"),
            4,
        ).alias("current_ltv_recomputed"),
    )
    return dimension.withColumnRenamed("interest_rate", "current_effective_rate_dim")


def auto_loan_dimension(details: DataFrame, loans: DataFrame) -> DataFrame:
    """Build the auto loan dimension, flagging loans whose balance exceeds the vehicle's market value."""
    return _with_loan_columns(details, loans, _INSTALMENT_LOAN_COLUMNS).select(
        *LOAN_KEY,
        *_INSTALMENT_LOAN_COLUMNS,
        "vehicle_category",
        "vehicle_make",
        "vehicle_model",
        "manufacturing_year",
        "is_new_vehicle",
        "ex_showroom_price",
        "on_road_price",
        "down_payment_amount",
        "ltv_ratio",
        "current_market_value",
        "depreciation_rate_annual",
        (F.col("outstanding_total") > F.col("current_market_value")).alias(
            "is_negative_equity"
        ),
    )


def _with_loan_columns(
    details: DataFrame, loans: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return lookup_join(details, loans.select(*LOAN_KEY, *columns), LOAN_KEY)
