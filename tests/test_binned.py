"""Tests for gradient boosting on binned blocks, using MLlib as the reference implementation."""

import dataclasses
import pickle
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lendmill.ml import binned, boosting
from lendmill.ml.boosting import Booster, BoostingParams
from lendmill.ml.encoding import Encoder, Features, category_codes
from lendmill.ml.splits import ClassCounts, Split
from lendmill.operators.joins import union_all
from lendmill.runtime import materialize

FEATURES = Features(("amount", "distance", "constant"), ("is_night",), ("channel",))


@pytest.fixture(scope="module")
def rows(spark):
    return materialize(
        spark.range(8000).selectExpr(
            "id",
            "if(id % 11 = 0, NULL, pmod(hash(id, 1), 5000) / 7 + 1) AS amount",
            "pmod(hash(id, 2), 40) AS distance",
            "1 AS constant",
            "pmod(hash(id, 3), 3) = 0 AS is_night",
            "nullif(string(pmod(hash(id, 4), 6)), '0') AS channel",
            "pmod(hash(id, 5), 300) < 30 + nvl(amount, 600) / 9 + distance * int(is_night) + "
            "if(channel IN ('1', '4'), 50, 0) AS y",
        )
    )


@pytest.fixture(scope="module")
def encoder(rows):
    return Encoder(FEATURES, materialize(category_codes(rows, FEATURES)))


@pytest.fixture(scope="module")
def examples(rows, encoder):
    def make_split(df):
        return Split(
            df, ClassCounts(df.filter("y").count(), df.filter("NOT y").count())
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(boosting, "MIN_ROWS_TO_BIN", 1000)
        patch.setattr(boosting, "MIN_ROWS_PER_TRAINING_TASK", 4000)
        return boosting.build_training_set(
            encoder,
            "y",
            make_split(rows.filter("id < 6000")),
            make_split(rows.filter("id >= 6000")),
        )


@pytest.fixture(scope="module")
def scores(rows, encoder):
    encoded_df = materialize(encoder.with_inputs(rows))
    return lambda booster: dict(
        booster.score(encoded_df, "score").select("id", "score").collect()
    )


@pytest.mark.parametrize(
    ("settings", "trees"),
    [
        (
            BoostingParams(
                max_depth=2, learning_rate=0.3, max_trees=40, min_gain=0.002
            ),
            None,
        ),
        (
            BoostingParams(max_depth=1, learning_rate=0.05, max_trees=12, min_gain=0),
            None,
        ),
        (
            BoostingParams(
                max_depth=6, learning_rate=0.3, max_trees=2, min_leaf_rows=60
            ),
            2,
        ),
    ],
    ids=["stopped by validation", "stopped by the limit", "wide levels"],
)
def test_binned_scores_match_mllib(examples, scores, settings, trees):
    binned_model = examples.fit(settings, trees)
    mllib_model = dataclasses.replace(examples, binned=None).fit(settings, trees)
    assert binned_model.trees_used == mllib_model.trees_used < 40
    assert scores(binned_model) == pytest.approx(scores(mllib_model), abs=1e-9)


def test_large_training_set_uses_one_block_per_task_and_trains_on_all_rows(
    spark, examples, scores, tmp_path, monkeypatch
):
    monkeypatch.delattr(boosting, "GBTClassifier")
    booster = examples.fit(
        BoostingParams(max_depth=2, learning_rate=0.3, max_trees=2), 2
    )
    path = str(tmp_path / "trees")
    booster.save(path)
    roots_df = spark.read.parquet(f"{path}/data").filter("nodeData.id = 0")
    assert examples.binned.blocks.count() == 2
    assert [root.nodeData.rawCount for root in roots_df.collect()] == [6000, 6000]
    assert scores(Booster(booster.trees.load(path))) == scores(booster)


@pytest.mark.parametrize("share", ["subsample", "feature_share"])
def test_subsampling_changes_trees_deterministically(examples, scores, share):
    base_params = BoostingParams(max_depth=3, learning_rate=0.3, max_trees=2)
    sampled_params = dataclasses.replace(base_params, **{share: 0.5})
    assert (
        scores(examples.fit(sampled_params, 2))
        == scores(examples.fit(sampled_params, 2))
        != scores(examples.fit(base_params, 2))
    )


def test_fit_cleans_up_its_checkpoints(spark, examples, monkeypatch):
    monkeypatch.setattr(binned, "_TREES_PER_CHECKPOINT", 1)
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    checkpoints_before = set(checkpoint_dir.glob("rdd-*"))
    assert (
        examples.fit(
            BoostingParams(max_depth=1, learning_rate=0.3, max_trees=4), 4
        ).trees_used
        == 4
    )
    assert (
        checkpoints_before and set(checkpoint_dir.glob("rdd-*")) <= checkpoints_before
    )


def test_shuffle_aggregated_histograms_reproduce_mllib_scores(
    examples, scores, monkeypatch
):
    monkeypatch.setattr(binned, "_MOST_HISTOGRAMS_ON_DRIVER", 0)
    monkeypatch.setattr(binned, "_HISTOGRAMS_PER_SHUFFLE_TASK", 10)
    settings = BoostingParams(
        max_depth=7, learning_rate=0.3, max_trees=2, min_leaf_rows=60
    )
    binned_model = examples.fit(settings, 2)
    mllib_model = dataclasses.replace(examples, binned=None).fit(settings, 2)
    assert scores(binned_model) == pytest.approx(scores(mllib_model), abs=1e-9)


def test_deep_levels_skip_scanning_their_largest_nodes(spark, examples, monkeypatch):
    rows_scanned = spark.sparkContext.accumulator(0)
    original_histograms = binned.histograms

    def spy_histograms(block, packs, nodes, positive_weight):
        rows_scanned.add(sum(map(len, nodes)))
        return original_histograms(block, packs, nodes, positive_weight)

    monkeypatch.setattr(binned, "histograms", spy_histograms)
    monkeypatch.setattr(binned, "_MOST_HISTOGRAMS_ON_DRIVER", 0)
    examples.fit(BoostingParams(max_depth=6, learning_rate=0.3, max_trees=1), 1)
    assert 6000 < rows_scanned.value < 6000 + 5 * 3000


def test_medium_training_set_is_fully_binned_into_few_deterministic_blocks(
    spark, rows, encoder
):
    expanded_df = rows.crossJoin(spark.range(10).toDF("copy")).withColumn(
        "amount", F.col("amount") + F.col("copy")
    )
    counts = ClassCounts(
        expanded_df.filter("y").count(), expanded_df.filter("NOT y").count()
    )

    def collect_blocks(df):
        return [
            row.block
            for row in boosting.build_training_set(
                encoder, "y", Split(df, counts)
            ).binned.blocks.collect()
        ]

    blocks = collect_blocks(expanded_df)
    labels = [pickle.loads(block)["is_positive"] for block in blocks]
    assert (len(labels), sum(map(len, labels)), sum(map(sum, labels))) == (
        2,
        80_000,
        counts.positives,
    )
    assert blocks == collect_blocks(expanded_df.repartition(5))


def test_driver_histograms_per_level_stay_bounded_with_more_blocks(
    examples, monkeypatch
):
    histogram_counts = []
    original_histograms = binned.BinnedDataset._histograms

    def spy_histograms(self, blocks, rules, nodes, *args):
        histogram_counts.append(blocks.getNumPartitions() * len(nodes))
        return original_histograms(self, blocks, rules, nodes, *args)

    monkeypatch.setattr(binned.BinnedDataset, "_histograms", spy_histograms)
    larger_dataset = dataclasses.replace(
        examples.binned, blocks=union_all([examples.binned.blocks] * 12)
    )
    larger_dataset.fit(
        BoostingParams(max_depth=5, learning_rate=0.3, max_trees=1),
        1,
        stops_early=False,
    )
    assert histogram_counts == [24, 24, 48]
