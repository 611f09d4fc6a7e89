"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest

from lendmill.catalog import JOBS
from lendmill.marts import kpis
from lendmill.marts.transactions import build_transaction_facts
from lendmill.ml.queries import loan_cohort_split
from lendmill.operators.skew import SEGMENT
from lendmill.runtime import session_settings
from lendmill.sources.entities import TRANSACTIONS
from lendmill.sources.staging import Staging
from tests.comparison import get_physical_plan


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def get_plan_operators(df):
    """Return the operator names in the DataFrame's physical plan."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_all_behaviour_features_share_one_scan_and_one_shuffle(spark, extracts):
    facts_df = build_transaction_facts(Staging.open(spark, extracts)[TRANSACTIONS])
    assert (
        get_plan_operators(facts_df).count("Scan")
        == get_plan_operators(facts_df).count("Exchange")
        == 1
    )
    assert "merchant_name" not in get_physical_plan(
        facts_df
    ) and "Python" not in get_physical_plan(facts_df)


@pytest.mark.usefixtures("split_hot_keys")
def test_skewed_customer_keys_add_no_extra_transaction_scan(spark, rough_extracts):
    plan = get_physical_plan(
        build_transaction_facts(Staging.open(spark, rough_extracts)[TRANSACTIONS])
    )
    assert SEGMENT in plan and plan.count("bank_transactions.parquet") == 1


@pytest.mark.parametrize(
    "name",
    [
        "amortization_checks",
        "bounce_count_as_of",
        "cdc_chain_breaks",
        "customer_daily_signals",
        "escalation_labels",
        "transactions_with_customer_state",
        "transactions_with_loan_state",
    ],
)
def test_history_jobs_use_no_joins_and_at_most_one_shuffle_per_scan(
    spark, extracts, name
):
    operators = get_plan_operators(JOBS[name](spark, extracts))
    assert operators.count("Exchange") <= operators.count("Scan")
    assert not [
        operator
        for operator in operators
        if "Join" in operator or "Cartesian" in operator
    ]


def test_fraud_filter_is_pushed_down(spark, extracts):
    assert "EqualTo(is_fraud,true)" in get_physical_plan(
        kpis.fraud_incidence(Staging.open(spark, extracts)[TRANSACTIONS])
    )


def test_global_loan_ranking_shuffles_only_segment_totals_to_single_partition(
    spark, extracts
):
    single_partition_inputs = re.findall(
        r"Input \[\d+\]: (.*)\nArguments: SinglePartition",
        get_physical_plan(loan_cohort_split(spark, extracts)),
    )
    assert (
        all(
            SEGMENT in columns and "loan_account_id" not in columns
            for columns in single_partition_inputs
        )
        and single_partition_inputs
    )
