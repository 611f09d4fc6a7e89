"""The loan dimension: each loan's terms at origination and its state history from the status CDC feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmill.functions.keys import surrogate_key
from lendmill.functions.lending import dpd_category, is_invalid_transition
from lendmill.operators.joins import lookup_join
from lendmill.operators.skew import WindowKey
from lendmill.operators.temporal import VALIDITY, with_validity_intervals
from lendmill.operators.windows import get_latest_per_key
from lendmill.sources.entities import (
    APPLICATIONS,
    CHANGE_ORDER,
    DECISIONS,
    DISBURSEMENTS,
)
from lendmill.sources.staging import Staging

LOAN_KEY = ["loan_account_id"]

# Loan state fields, which appear in the CDC feed as `before_<field>` and `after_<field>`.
HISTORY_FIELDS = ("loan_status", "current_dpd", "outstanding_total")
STATE_FIELDS = (*HISTORY_FIELDS, "consecutive_missed")
HISTORY_COLUMNS = ("cdc_event_id", *LOAN_KEY, *HISTORY_FIELDS, *VALIDITY)
TERMS = (
    "loan_type",
    "product_code",
    "disbursement_date",
    "emi_start_date",
    "maturity_date",
    "interest_rate",
    "tenure_months",
    "emi_amount",
    "cibil_score_at_decision",
    "disbursed_amount",
    "nach_registration_status",
)

_AFTER_IMAGE = {f"after_{field}": field for field in STATE_FIELDS}
_CHANGE_REASON_COLUMNS = ("change_reason", "triggered_by")


def get_latest_decisions(decisions: DataFrame) -> DataFrame:
    """Return the latest decision for each application, since an application can have several."""
    return get_latest_per_key(
        decisions, ["application_id"], ["created_at", "decision_id"]
    )


def deduplicate_disbursements(disbursements: DataFrame) -> DataFrame:
    """Keep the latest disbursement per loan, so that a loan booked twice cannot cause join fan-out."""
    return get_latest_per_key(
        disbursements, LOAN_KEY, ["created_at", "disbursement_id"]
    )


def get_loan_terms(staging: Staging) -> DataFrame:
    """Return one row per loan with all `TERMS`. Terms from a missing application or decision are null."""
    return _join_to_loans(
        staging,
        _select_products(staging).join(
            _select_pricing(staging), "application_id", "full"
        ),
    )


def get_loan_products(staging: Staging) -> DataFrame:
    """Return one row per loan with the `TERMS` available without joining decisions, notably `loan_type`."""
    return _join_to_loans(staging, _select_products(staging))


def get_loan_pricing(staging: Staging) -> DataFrame:
    """Return one row per loan with the `TERMS` available without joining applications: dates, amounts, rate, tenure."""
    return _join_to_loans(staging, _select_pricing(staging))


def _select_products(staging: Staging) -> DataFrame:
    return staging[APPLICATIONS].select("application_id", "loan_type", "product_code")


def _select_pricing(staging: Staging) -> DataFrame:
    return get_latest_decisions(staging[DECISIONS]).select(
        "application_id",
        F.col("interest_rate_annual").alias("interest_rate"),
        F.col("approved_tenure_months").alias("tenure_months"),
        "emi_amount",
        "cibil_score_at_decision",
    )


def _join_to_loans(staging: Staging, application_terms: DataFrame) -> DataFrame:
    loans = deduplicate_disbursements(staging[DISBURSEMENTS]).select(
        *LOAN_KEY,
        "application_id",
        "disbursement_date",
        "emi_start_date",
        F.col("loan_maturity_date").alias("maturity_date"),
        "disbursed_amount",
        "nach_registration_status",
    )
    return lookup_join(loans, application_terms, ["application_id"]).drop(
        "application_id"
    )


def build_loan_states(changes: DataFrame) -> DataFrame:
    """Return the loan state after each CDC event, with its asset class in `dpd_category`."""
    asset_class = dpd_category("current_dpd").alias("dpd_category")
    after_image = changes.withColumnsRenamed(_AFTER_IMAGE)
    return after_image.select(
        *LOAN_KEY,
        "customer_id",
        *STATE_FIELDS,
        asset_class,
        *_CHANGE_REASON_COLUMNS,
        *CHANGE_ORDER,
    )


def build_loan_dimension(changes: DataFrame, terms: DataFrame) -> DataFrame:
    """Build one SCD Type 2 version per CDC row, with the loan's terms. Duplicates and invalid transitions are kept."""
    window_key = WindowKey.measure(LOAN_KEY, changes)
    versions = window_key.join(
        with_validity_intervals(build_loan_states(changes), window_key, CHANGE_ORDER),
        terms,
    )
    version_key = surrogate_key(*LOAN_KEY, "valid_from", separator="-").alias(
        "loan_account_sk"
    )
    return versions.select(
        version_key,
        *LOAN_KEY,
        "customer_id",
        *TERMS,
        *STATE_FIELDS,
        "dpd_category",
        *_CHANGE_REASON_COLUMNS,
        *VALIDITY,
    )


def get_current_loans(changes: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Return the dimension's current rows directly from the CDC feed, without building the history."""
    current = get_latest_per_key(build_loan_states(changes), LOAN_KEY, CHANGE_ORDER)
    return current if terms is None else current.join(terms, LOAN_KEY, "left")


def get_tracked_loans(changes: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Return every loan in the dimension, with its `terms` if given, for callers that do not need loan state."""
    loans = changes.select(*LOAN_KEY).distinct()
    return loans if terms is None else loans.join(terms, LOAN_KEY, "left")


def select_history_events(changes: DataFrame) -> DataFrame:
    """Select the CDC columns used by the loan history. Rows with the same event id are exact duplicates."""
    return changes.withColumnsRenamed(_AFTER_IMAGE).select(
        *LOAN_KEY, *CHANGE_ORDER, *HISTORY_FIELDS
    )


def build_loan_history(events: DataFrame) -> DataFrame:
    """Build one version per distinct row returned by `select_history_events`."""
    window_key = WindowKey.measure(LOAN_KEY, events)
    return with_validity_intervals(
        window_key.cluster(events).distinct(), window_key, CHANGE_ORDER
    )


def flag_invalid_transitions(changes: DataFrame) -> DataFrame:
    """Return all CDC events, flagging those that violate the loan state machine."""
    return changes.select(
        "cdc_event_id",
        *LOAN_KEY,
        "customer_id",
        "before_loan_status",
        "after_loan_status",
        "before_current_dpd",
        "after_current_dpd",
        *_CHANGE_REASON_COLUMNS,
        "commit_timestamp",
        is_invalid_transition().alias("is_state_jump_violation"),
    )
