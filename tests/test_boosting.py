"""Tests for training set partitioning and lineage, which affect task overhead at every tree level."""

import pytest
from pyspark.sql import functions as F

from lendmill.ml import boosting
from lendmill.ml.encoding import Encoder, Features
from lendmill.ml.splits import ClassCounts, Split
from lendmill.runtime import session_settings
from tests.data import frame


def make_training_rows(spark, num_rows):
    df = spark.range(num_rows).select(
        F.col("id").alias("amount"),
        F.lit("POS").alias("channel"),
        F.expr("id % 2 AS y"),
    )
    codes_df = frame(
        spark, "feature string, value string, code int", [("channel", "POS", 0)]
    )
    encoder = Encoder(Features(("amount",), (), ("channel",)), codes_df)
    counts = ClassCounts(num_rows // 2, num_rows // 2)
    return boosting.build_training_set(encoder, "y", Split(df, counts)).rows


@pytest.mark.parametrize(("most_rows", "waves"), [(30_000, 1), (20_000, 2)])
def test_training_tasks_use_all_cores_in_the_fewest_waves(
    spark, monkeypatch, most_rows, waves
):
    monkeypatch.setattr(boosting, "MAX_ROWS_PER_TRAINING_TASK", most_rows)
    cores = spark.sparkContext.defaultParallelism
    with session_settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        df = make_training_rows(spark, 30_000 * cores)
        assert (df.rdd.getNumPartitions(), df.count()) == (
            waves * cores,
            30_000 * cores,
        )


def test_checkpoint_truncates_training_set_lineage(spark):
    lineage = make_training_rows(spark, 100).rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage and "Shuffled" not in lineage
