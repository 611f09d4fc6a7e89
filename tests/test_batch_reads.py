"""Tests for how often new transactions are scanned. A micro-batch is a lazy plan that each pass fully recomputes."""

from datetime import timedelta
from types import SimpleNamespace

from pyspark.sql import functions as F

from lendmill.marts.behaviour import compute_incremental_features
from lendmill.marts.transactions import FACT_INPUTS
from lendmill.sources.entities import TRANSACTIONS
from lendmill.streaming import transactions
from tests.data import START, write_landing_file, make_staging_view, make_transaction


def make_purchases(*days):
    return [
        make_transaction(f"T{day}", START + timedelta(day), device_id="phone")
        for day in days
    ]


def with_read_counter(df, read_counter):
    @F.udf("boolean")
    def count_read():
        read_counter.add(1)
        return True

    return df.filter(count_read.asNondeterministic()())


def test_incremental_features_scan_new_transactions_twice(spark):
    read_counter = spark.sparkContext.accumulator(0)
    history_df, batch_df = (
        make_staging_view(spark, TRANSACTIONS, make_purchases(day)).select(*FACT_INPUTS)
        for day in (0, 200)
    )
    (row,) = compute_incremental_features(
        history_df, with_read_counter(batch_df, read_counter)
    ).collect()
    assert (row.time_since_last_txn_mins, row.is_new_device, read_counter.value) == (
        200 * 24 * 60,
        False,
        2,
    )


def test_scoring_scans_subsequent_batch_three_times(
    spark, warehouse, landing, monkeypatch
):
    model = SimpleNamespace(
        score=lambda df: df.withColumn("fraud_probability", F.lit(0.0))
    )
    write_landing_file(landing, TRANSACTIONS, "first", make_purchases(0))
    transactions.maintain_fraud_scores(warehouse, landing, model)

    read_counter = spark.sparkContext.accumulator(0)
    original_staged_stream = transactions.staged_stream
    monkeypatch.setattr(
        transactions,
        "staged_stream",
        lambda *args, **kwargs: with_read_counter(
            original_staged_stream(*args, **kwargs), read_counter
        ),
    )
    write_landing_file(landing, TRANSACTIONS, "second", make_purchases(200))
    row = (
        transactions.maintain_fraud_scores(warehouse, landing, model)
        .filter("transaction_id = 'T200'")
        .first()
    )
    assert (row.time_since_last_txn_mins, row.is_new_device, read_counter.value) == (
        200 * 24 * 60,
        False,
        3,
    )
