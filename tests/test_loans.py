"""Tests for the loan dimension, monthly portfolio views and loan-month panel against hand-computed results."""

import hashlib
from datetime import date, datetime

from lendmill.marts import portfolio
from lendmill.marts.queries import dim_loan_account, provisions_by_persona
from lendmill.ml import panel
from lendmill.ml.queries import delinquency_scoring_rows
from lendmill.sources.entities import BOUNCES, LOAN_CHANGES, REPAYMENTS
from tests.comparison import assert_same_rows
from tests.data import (
    make_loan_change_event,
    repayment,
    make_staging_view,
    write_extracts,
)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def test_versions_follow_commit_order_and_use_the_latest_decision(spark, tmp_path):
    earlier = datetime(2024, 1, 1)
    later = datetime(2024, 2, 1, 0, 0, 0, 250_000)
    source = write_extracts(
        tmp_path,
        cdc_loan_status=[
            make_loan_change_event("E1", "L1", later, "30_DPD", sequence=2),
            make_loan_change_event("E2", "L1", later, "CURRENT", sequence=1),
            make_loan_change_event("E3", "L1", earlier, "ACTIVE", sequence=3),
        ],
        disbursements=[
            {"disbursement_id": "D1", "loan_account_id": "L1", "application_id": "A1"}
        ],
        underwriting_decisions=[
            {
                "decision_id": "U1",
                "application_id": "A1",
                "created_at": later,
                "approved_tenure_months": 36,
            },
            {
                "decision_id": "U2",
                "application_id": "A1",
                "created_at": earlier,
                "approved_tenure_months": 12,
            },
        ],
    )
    dimension_df = dim_loan_account(spark, source)
    assert_same_rows(
        dimension_df.select(
            "loan_status", "tenure_months", "loan_type", "valid_from", "valid_to"
        ),
        [
            ("ACTIVE", 36, None, earlier, later),
            ("CURRENT", 36, None, later, later),
            ("30_DPD", 36, None, later, None),
        ],
    )
    assert (
        dimension_df.filter("is_current").first()[0]
        == hashlib.md5(b"L1-2024-02-01 00:00:00.25").hexdigest()
    )


def test_credit_balances_and_unknown_customers_do_not_reduce_provisions(
    spark, tmp_path
):
    def make_loan(loan_id, days_past_due, balance):
        state = {"after_current_dpd": days_past_due, "after_outstanding_total": balance}
        return make_loan_change_event(
            loan_id, loan_id, datetime(2024, 1, 1), "CURRENT", customer_id="C1", **state
        )

    loans = [
        make_loan("L1", 0, 1000.0),
        make_loan("L2", 120, 1000.0),
        make_loan("L3", None, 500.0),
        make_loan("L4", 400, -900.0),
    ]
    loans.append(make_loan("L5", 400, 70.0) | {"customer_id": "not in the master"})
    source = write_extracts(
        tmp_path,
        cdc_loan_status=loans,
        customers=[{"customer_id": "C1", "persona": "PRIME"}],
    )
    expected = [
        ("PRIME", True, 4, 2500.0, 654.0, 0.2616),
        (None, False, 1, 70.0, 70.0, 1.0),
    ]
    assert_same_rows(provisions_by_persona(spark, source), expected)


def make_small_loan_portfolio(spark):
    """Build CDC events for one new loan and two that predate the period, one of which defaults in March and cures in April."""
    events = [
        make_loan_change_event("E1", "steady", datetime(2023, 6, 1), "CURRENT"),
        make_loan_change_event("E2", "failing", datetime(2023, 6, 1), "CURRENT"),
        make_loan_change_event("E3", "failing", datetime(2024, 3, 1), "30_DPD"),
        make_loan_change_event(
            "E4", "failing", datetime(2024, 3, 31, 23, 59, 59), "NPA"
        ),
        make_loan_change_event("E5", "failing", datetime(2024, 4, 1), "CURRENT"),
        make_loan_change_event("E6", "new", datetime(2024, 3, 15), None),
    ]
    return make_staging_view(spark, LOAN_CHANGES, events)


def test_statuses_are_forward_filled_through_months_without_events(spark):
    assert_same_rows(
        portfolio.roll_rates(make_small_loan_portfolio(spark), JANUARY, MARCH),
        [
            (FEBRUARY, "CURRENT", "CURRENT", 2, 1.0),
            (MARCH, "CURRENT", "CURRENT", 1, 0.5),
            (MARCH, "CURRENT", "NPA", 1, 0.5),
        ],
    )


def test_default_projection_compounds_observed_transition_rates(spark):
    projection_df = portfolio.default_projection(
        make_small_loan_portfolio(spark), JANUARY, MARCH, horizon_months=3
    )
    assert_same_rows(
        projection_df.select("loan_status", "horizon_months", "default_probability"),
        [
            (status, months, probability)
            for months in (1, 2, 3)
            for status, probability in {
                "CURRENT": 1 - 0.75**months,
                "NPA": 1.0,
                "UNKNOWN": 0.0,
            }.items()
        ],
    )


def test_lookback_uses_rows_and_lookahead_uses_installment_numbers(spark):
    repayments = [
        repayment(1, is_missed=True),
        repayment(2, "NPA", is_missed=True),
        repayment(2, is_partial=True, repayment_event_id="R002 corrected"),
        repayment(5, "WRITTEN_OFF"),
        repayment(6, "60_DPD"),
        repayment(7, None),
    ]
    history_df = panel.build_payment_history(
        make_staging_view(spark, REPAYMENTS, repayments)
    )
    assert_same_rows(
        history_df.select(
            "installment_number",
            *panel.ROLLING_COUNTS,
            panel.LABEL,
            "future_months_available",
        ),
        [
            (1, 0, 0, 0, 0, 1),
            (2, 1, 1, 0, 0, 1),
            (5, 1, 1, 1, 1, 2),
            (6, 1, 1, 1, 0, 1),
            (7, 0, 1, 1, 0, 0),
        ],
    )


def test_bounce_counts_on_and_after_its_debit_date(spark):
    streaks = {date(2024, 2, 5): 2, date(2024, 2, 6): 3, date(2024, 4, 1): 1, None: 9}
    bounces = [
        {
            "loan_account_id": "L1",
            "nach_debit_date": day,
            "consecutive_bounce_count": streak,
        }
        for day, streak in streaks.items()
    ]
    repayments_df = make_staging_view(spark, REPAYMENTS, map(repayment, (1, 2, 3, 4)))
    history_df = panel.build_bounce_history(
        repayments_df, make_staging_view(spark, BOUNCES, bounces)
    )
    assert_same_rows(
        history_df.select("installment_number", panel.BOUNCE_STREAK),
        [(1, 0), (2, 2), (3, 3), (4, 3)],
    )


def test_scoring_does_not_fall_back_to_an_earlier_month(spark, tmp_path):
    statuses = {"sound": "CURRENT", "escalated": "60_DPD", "untracked": "CURRENT"}
    source = write_extracts(
        tmp_path,
        repayment_events=[
            repayment(installment, status, loan_account_id=loan_id)
            for loan_id, latest_status in statuses.items()
            for installment, status in ((1, "CURRENT"), (2, latest_status))
        ],
        cdc_loan_status=[
            make_loan_change_event(loan_id, loan_id, datetime(2024, 1, 1), "ACTIVE")
            for loan_id in ("sound", "escalated")
        ],
    )
    scoring_df = delinquency_scoring_rows(spark, source)
    assert_same_rows(
        scoring_df.select("loan_account_id", "installment_number"), [("sound", 2)]
    )
