"""Tests that streaming tables match their batch equivalents regardless of micro-batch boundaries and restarts."""

import random
from collections import Counter
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from lendmill.marts.loans import (
    HISTORY_COLUMNS,
    select_history_events,
    build_loan_history,
)
from lendmill.sources.entities import LOAN_CHANGES, TRANSACTIONS
from lendmill.sources.tables import Table
from lendmill.streaming.loan_history import maintain_loan_history
from lendmill.streaming.transactions import (
    maintain_fraud_incidence,
    maintain_velocities,
    maintain_violations,
)
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.data import (
    START,
    make_edge_case_transactions,
    write_landing_file,
    make_loan_change_event,
    make_staging_view,
)

RECORDS = make_edge_case_transactions(240, seed=8)


@pytest.fixture
def stream(warehouse, landing, monkeypatch):
    """Return a helper that writes three landing files and runs a streaming job after each one.

    The second run crashes after its write, so Spark replays that micro-batch.
    """
    original_upsert = Table.upsert

    def upsert_and_crash(*args):
        original_upsert(*args)
        raise RuntimeError("stopped")

    def run_with_replay(job, entity, records):
        write_landing_file(landing, entity, "first", records[0::3])
        job(warehouse, landing)
        write_landing_file(landing, entity, "second", records[1::3])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(Table, "upsert", upsert_and_crash)
            job(warehouse, landing)
        write_landing_file(landing, entity, "third", records[2::3])
        return job(warehouse, landing)

    return run_with_replay


@pytest.mark.usefixtures("either_route")
def test_late_rows_update_stored_velocities(stream):
    result_df = stream(maintain_velocities, TRANSACTIONS, RECORDS).drop("transactions")
    expected = {
        (customer_id, timestamp, velocity_1hr, velocity_24hr)
        for _, customer_id, timestamp, _, velocity_1hr, velocity_24hr, *_ in brute_force.compute_behaviour_features(
            RECORDS
        )
    }
    assert_same_rows(result_df, expected)


@pytest.mark.usefixtures("either_route")
def test_loan_history_matches_batch_with_late_and_duplicate_events(spark, stream):
    rng = random.Random(9)
    events = [
        make_loan_change_event(
            f"E{index}",
            rng.choice(["busy", f"L{rng.randrange(15)}"]),
            START + timedelta(days=rng.randrange(40)),
            rng.choice([None, "CURRENT", "30_DPD"]),
            sequence=rng.randrange(3),
        )
        for index in range(150)
    ]
    events += rng.choices(events, k=50)
    expected_df = build_loan_history(
        select_history_events(make_staging_view(spark, LOAN_CHANGES, events))
    )
    result_df = stream(maintain_loan_history, LOAN_CHANGES, events)
    assert_same_rows(
        result_df.select(*HISTORY_COLUMNS), expected_df.select(*HISTORY_COLUMNS)
    )


def test_duplicate_ids_are_detected_across_batches(stream):
    now = START + timedelta(days=350)
    rows_per_id = Counter(row["transaction_id"] for row in RECORDS)
    violation_checks = {
        "duplicate_txn_diff_amount": lambda row: rows_per_id[row["transaction_id"]] > 1,
        "future_timestamp": lambda row: row["transaction_timestamp"] > now,
        "negative_amount": lambda row: row["amount"] is not None and row["amount"] <= 0,
    }
    expected = Counter(
        (row["transaction_id"], rule)
        for row in RECORDS
        for rule in violation_checks
        if violation_checks[rule](row)
    )
    result_df = stream(partial(maintain_violations, as_of=now), TRANSACTIONS, RECORDS)
    assert_same_rows(
        result_df.select("record_id", "violation_type", "row_count"),
        [(*key, count) for key, count in expected.items()],
    )


def test_late_rows_update_fraud_incidence_for_their_transaction_date(stream):
    total_counts = Counter((row["transaction_date"], row["channel"]) for row in RECORDS)
    fraud_counts = Counter(
        (row["transaction_date"], row["channel"]) for row in RECORDS if row["is_fraud"]
    )
    expected = [
        (*key, total, fraud_counts[key], fraud_counts[key] / total)
        for key, total in total_counts.items()
    ]
    assert_same_rows(stream(maintain_fraud_incidence, TRANSACTIONS, RECORDS), expected)


@pytest.mark.parametrize(
    "job", [maintain_velocities, maintain_loan_history, maintain_fraud_incidence]
)
def test_stream_without_input_files_returns_empty_table(warehouse, landing, job):
    assert job(warehouse, landing).isEmpty()
