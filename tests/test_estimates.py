"""Tests that samples and sketches match exact results within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lendmill.marts.activity import monthly_activity
from lendmill.marts.queries import approx_amount_quantiles, approx_monthly_activity
from lendmill.ml.queries import fraud_temporal_split, fraud_undersample
from lendmill.operators.sampling import repartition_by_content, sample_by_hash
from lendmill.sources.entities import TRANSACTIONS
from lendmill.sources.staging import Staging
from tests.comparison import assert_same_rows


@pytest.fixture(params=["extracts", "rough_extracts"])
def source(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def with_copies(spark):
    """Return 90,000 rows, a third of which are identical."""
    return spark.range(90_000).select(F.greatest("id", F.lit(29_999)).alias("value"))


def test_hash_sampling_keeps_duplicates_proportionally_and_ignores_row_order(
    with_copies,
):
    sample = sample_by_hash(with_copies, 0.4, seed=1).collect()
    assert Counter(sample)[(29_999,)] == 12_000
    assert abs(len(sample) - 36_000) < 5 * math.sqrt(36_000)
    assert_same_rows(sample_by_hash(with_copies.repartition(3), 0.4, seed=1), sample)
    assert set(sample_by_hash(with_copies, 0.4, seed=2).collect()) != set(sample)


def test_repartitioning_preserves_rows_and_distributes_duplicates(with_copies):
    rows = (
        repartition_by_content(with_copies, 8)
        .withColumn("partition", F.spark_partition_id())
        .collect()
    )
    assert Counter(row.value for row in rows) == Counter(
        row.value for row in with_copies.collect()
    )
    assert len({row.partition for row in rows if row.value == 29_999}) > 1


def test_undersampling_keeps_all_positives_and_fifty_negatives_per_positive(
    spark, source
):
    sampled_df = fraud_undersample(spark, source)
    splits = {
        split.split: split for split in fraud_temporal_split(spark, source).collect()
    }
    rows = sampled_df.collect()
    counts = Counter((row.split, row.is_fraud) for row in rows)

    expected_negatives = min(
        50 * splits["train"].fraud_rows, splits["train"].other_rows
    )
    assert abs(counts["train", False] - expected_negatives) <= 5 * math.sqrt(
        expected_negatives
    )
    assert counts["test", False] == splits["test"].other_rows
    assert all(
        counts[name, True] == split.fraud_rows and not counts[name, None]
        for name, split in splits.items()
    )
    assert all(
        (row.transaction_date <= splits["train"].split_date) == (row.split == "train")
        for row in rows
    )
    source_rows = (
        Staging.open(spark, source)[TRANSACTIONS]
        .select(sampled_df.columns[1:])
        .collect()
    )
    assert Counter(row[1:] for row in rows) <= Counter(map(tuple, source_rows))


def test_quantile_rank_error_is_within_one_thousandth(spark, source):
    rows = (
        Staging.open(spark, source)[TRANSACTIONS]
        .select("channel", "amount")
        .dropna(subset="amount")
        .collect()
    )
    actual = approx_amount_quantiles(spark, source).collect()
    assert len(actual) == 4 * len({row.channel for row in rows})
    for channel, percentile, count, amount in actual:
        amounts = sorted(row.amount for row in rows if row.channel == channel)
        assert count == len(amounts) and amount in amounts
        assert bisect_right(amounts, amount) >= (percentile / 100 - 0.001) * count - 1
        assert bisect_left(amounts, amount) <= (percentile / 100 + 0.001) * count + 1


def test_duplicates_across_partitions_do_not_change_distinct_counts(spark):
    id_columns = (
        F.col("id").cast("string").alias(name)
        for name in ("customer_id", "device_id", "merchant_id")
    )
    date_column = F.to_date(F.lit("2025-01-05")).alias("transaction_date")
    unique_df = spark.range(0, 30_000, numPartitions=8).select(*id_columns, date_column)
    (estimates,) = monthly_activity(unique_df).drop("row_count").collect()
    assert monthly_activity(unique_df.union(unique_df.coalesce(1))).drop(
        "row_count"
    ).collect() == [estimates]
    assert estimates[1:] == pytest.approx([30_000] * 4, rel=0.05)


def test_distinct_counts_are_within_two_percent(spark, source):
    id_columns = ("customer_id", "device_id", "merchant_id")
    transactions_df = Staging.open(spark, source)[TRANSACTIONS]
    rows = transactions_df.select(
        F.trunc("transaction_date", "month").alias("month"), *id_columns
    ).collect()
    actual = approx_monthly_activity(spark, source).collect()
    assert {month: count for month, count, *_ in actual} == Counter(
        row.month for row in rows
    )
    for month, _, *estimates in actual:
        active_counts = [
            len({row[name] for row in rows if row.month == month} - {None})
            for name in id_columns
        ]
        cumulative_customers = len(
            {row.customer_id for row in rows if row.month <= month}
        )
        assert estimates == pytest.approx(
            [*active_counts, cumulative_customers], rel=0.02
        )
