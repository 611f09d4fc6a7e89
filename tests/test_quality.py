"""Boundary tests for data quality rules, test suites and audits."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lendmill.marts.behaviour import FEATURES, INPUT_COLUMNS, with_behaviour
from lendmill.quality import audits, queries, rules, suites
from lendmill.quality.expectations import ExpectationError
from lendmill.sources.entities import LOAN_CHANGES, SCHEDULES, TRANSACTIONS
from lendmill.sources.raw import open_raw_tables
from lendmill.sources.staging import SOURCE_SUFFIX, MissingColumnsError
from lendmill.sources.warehouse import INTERMEDIATE
from tests.comparison import assert_same_rows
from tests.data import (
    START,
    make_edge_case_transactions,
    make_change_event,
    make_loan_change_event,
    make_staging_view,
    make_transaction,
    write_extracts,
)

NOW = datetime(2025, 3, 1)


def test_rules_flag_values_just_outside_boundaries(spark, tmp_path):
    source = write_extracts(
        tmp_path,
        customers=[
            {"customer_id": "just 18", "date_of_birth": date(2007, 3, 1)},
            {"customer_id": "minor", "date_of_birth": date(2007, 3, 2)},
            *[{"customer_id": "twice"}] * 2,
        ],
        bank_transactions=[
            make_transaction("now", NOW, 0.01),
            make_transaction("no amount", NOW, None),
            make_transaction("future and zero", NOW + timedelta(microseconds=1), 0.0),
            *[make_transaction("copied", NOW)] * 2,
        ],
        bureau_pulls=[
            {"bureau_pull_id": raw_score, "cibil_score": raw_score}
            for raw_score in ("299", "300", "900", "901", "NH")
        ],
        loan_applications=[
            {
                "application_id": "blank",
                "customer_id": "",
                "applied_amount": "0",
                "loan_type": "",
            },
            {
                "application_id": "unreadable",
                "applied_amount": "1,000",
                "loan_type": "AUTO",
            },
        ],
        disbursements=[
            {"disbursement_id": "D1", "beneficiary_ifsc": "TEST0A00001"},
            {"disbursement_id": "D2", "beneficiary_ifsc": "TEST0A00001\n"},
            {"disbursement_id": "D3", "utr_number": "U1"},
        ],
        loan_details=[
            {"loan_account_id": str(ltv), "loan_home_detail": {"ltv_ratio": ltv}}
            for ltv in (0.9, 0.91)
        ],
        cdc_customer_updates=[
            make_change_event("known", NOW, customer_id="twice"),
            make_change_event("nobody's", NOW),
        ],
        cdc_loan_status=[
            make_loan_change_event(
                "skip", "L1", NOW, "90_DPD", before_loan_status="30_DPD"
            )
        ],
    )
    violations_df = queries.dq_violations(spark, source, as_of=NOW)
    assert_same_rows(
        violations_df.select("record_id", "violation_type"),
        [
            ("twice", "pan_checksum_failure"),
            ("minor", "underage_customer"),
            ("copied", "duplicate_txn_diff_amount"),
            ("future and zero", "future_timestamp"),
            ("future and zero", "negative_amount"),
            ("299", "cibil_out_of_range"),
            ("901", "cibil_out_of_range"),
            ("unreadable", "missing_required_field"),
            ("D2", "invalid_ifsc"),
            ("D1", "utr_collision"),
            ("0.91", "ltv_breach"),
            ("nobody's", "orphan_cdc_customer"),
            ("skip", "state_jump_violation"),
        ],
    )
    details = dict(violations_df.select("record_id", "violation_details").collect())
    assert details["unreadable"] == "customer_id is null, applied_amount is null"
    assert (
        details["copied"]
        == "transaction_id copied has 1 distinct amounts across 2 rows"
    )


def test_quarantine_lists_all_reasons_per_row(spark):
    records = [
        make_transaction("T1", NOW, None),
        make_transaction("T2", NOW),
        make_transaction("T2", NOW + timedelta(days=1), -1.0),
    ]
    assert_same_rows(
        rules.with_quarantine_reasons(
            make_staging_view(spark, TRANSACTIONS, records), NOW
        ).select("amount", "reasons"),
        [
            (None, None),
            (100.0, "duplicate_txn_diff_amount"),
            (-1.0, "duplicate_txn_diff_amount,future_timestamp,negative_amount"),
        ],
    )


def test_expectation_error_is_raised_after_all_results_are_stored(
    spark, tmp_path, warehouse
):
    source = write_extracts(
        tmp_path / "extracts", customers=[{"customer_id": "C1"}] * 2
    )
    with pytest.raises(
        ExpectationError, match="stg_customers.pan_number fails not_null 2 times"
    ):
        queries.staging_tests(spark, source, warehouse.root)
    results_df = warehouse.read(INTERMEDIATE, suites.STAGING_RESULTS)
    assert results_df.count() == 14
    assert_same_rows(
        results_df.filter("status <> 'pass'").select(
            "column_name", "test", "failures", "status"
        ),
        [("pan_number", "not_null", 2, "error"), ("customer_id", "unique", 1, "warn")],
    )


def test_uniqueness_failure_reports_one_record_per_duplicate_value(spark, tmp_path):
    disbursements = [
        {"disbursement_id": disbursement_id, "utr_number": "U1"}
        for disbursement_id in ("D2", "D1")
    ]
    failures_df = queries.staging_test_failures(
        spark, write_extracts(tmp_path, disbursements=disbursements)
    )
    assert_same_rows(
        failures_df.select("test", "record_id", "failing_value"),
        [("unique", "D1", "U1")],
    )


def test_failing_rows_are_registered_as_views(spark, tmp_path):
    records = [
        make_transaction("tiny", START, 0.01),
        make_transaction("spike", START + timedelta(days=1), -500.0),
    ]
    source = write_extracts(tmp_path, bank_transactions=records)
    queries.feature_tests(spark, source)
    queries.singular_tests(spark, source)
    assert_same_rows(
        spark.sql("SELECT record_id, failing_value FROM feature_test_failures"),
        [("spike", "-50000.0")],
    )
    assert_same_rows(
        spark.sql("SELECT transaction_id FROM failing_amount_not_negative"),
        [("spike",)],
    )


def test_freshness_check_reports_stale_sources(spark, small_extracts):
    raw_tables = open_raw_tables(spark, small_extracts)
    audits.require_fresh(raw_tables, datetime(2026, 1, 1), timedelta(days=365))
    with pytest.raises(ExpectationError, match="bank_transactions"):
        audits.require_fresh(raw_tables, datetime(2030, 1, 1), timedelta(days=365))


def test_missing_event_is_reported_as_cdc_gap(spark):
    events = [
        make_loan_change_event("E1", "L1", START, "ACTIVE"),
        *[
            make_loan_change_event(
                "E2", "L1", START, "CURRENT", sequence=1, before_loan_status="ACTIVE"
            )
        ]
        * 2,
        make_loan_change_event(
            "E4",
            "L1",
            NOW,
            "60_DPD",
            before_loan_status="30_DPD",
            before_current_dpd=30,
        ),
    ]
    gaps_df = audits.find_cdc_gaps(
        make_staging_view(spark, LOAN_CHANGES, reversed(events))
    )
    assert_same_rows(gaps_df, [("E4", "L1", NOW, "E2", "loan_status,current_dpd")])


def test_amortization_checks_allow_half_paisa_rounding_tolerance(spark):
    def make_installment(installment_number, opening_principal, emi, interest):
        return {
            "schedule_id": f"S{installment_number}",
            "loan_account_id": "L1",
            "installment_number": installment_number,
            "opening_principal": opening_principal,
            "emi_amount": emi,
            "principal_component": 100.0,
            "interest_component": interest,
            "closing_principal": opening_principal - 100,
        }

    schedule = [
        make_installment(1, 900.0, 110.005, 10.0),
        make_installment(2, 800.01, 110.01, 10.0),
        make_installment(4, 500.0, 0.0, None),
    ]
    assert_same_rows(
        audits.find_amortization_failures(
            make_staging_view(spark, SCHEDULES, schedule * 2)
        ).select("installment_number", "check_name"),
        [
            (2, "emi_split"),
            (2, "carry_over"),
            (4, "missing_amount"),
            (4, "emi_not_positive"),
            (4, "numbering"),
        ],
    )


def test_feature_mismatches_count_only_incorrect_source_rows(spark):
    transactions_df = make_staging_view(
        spark, TRANSACTIONS, make_edge_case_transactions(100, seed=6)
    ).select(*INPUT_COLUMNS)
    with pytest.raises(MissingColumnsError, match="velocity_1hr"):
        audits.count_feature_mismatches(transactions_df)

    is_velocity_missing = F.col("customer_id") == "also busy"
    source_df = with_behaviour(transactions_df).withColumn(
        "velocity_24hr", F.when(~is_velocity_missing, F.col("velocity_24hr"))
    )
    mismatches_df = audits.count_feature_mismatches(
        source_df.withColumnsRenamed({name: name + SOURCE_SUFFIX for name in FEATURES})
    )
    expected = dict.fromkeys(FEATURES, 0) | {
        "velocity_24hr": transactions_df.filter(is_velocity_missing).count()
    }
    assert dict(mismatches_df.select("feature", "mismatches").collect()) == expected
