"""Histogram-based gradient boosting for large datasets, stored as one block of binned columns per partition.

MLlib caches two new objects per row and tree and iterates over them at every level. Here each level takes a few
vectorized operations per block, and tasks emit only histograms. The loss, splits, leaf values, stopping rule
and model type match those of `GBTClassifier`.
"""

from __future__ import annotations

import gc
import json
import math
import pickle
import zlib
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import TYPE_CHECKING, Any

import numpy
import pyarrow
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmill.files import FileSystemClient
from lendmill.ml.histograms import (
    ROOT,
    Block,
    NodeSplit,
    SplitRules,
    find_best_splits,
    histograms,
    pack_features,
    route_rows_to_nodes,
    compute_validation_loss,
    weight,
    with_subsample_mask,
    update_margins,
)
from lendmill.ml.splits import SEED, ClassCounts
from lendmill.runtime import map_concurrently, create_local_dataframe, new_scratch_path

if TYPE_CHECKING:
    from lendmill.ml.boosting import BoostingParams

# As in MLlib, bin edges are computed from a sample of this size. All rows are then binned and used for training.
_BIN_EDGE_SAMPLE_ROWS = 10_000
# Below this size, task startup takes longer than the aggregation and occupies a core that a concurrent fit could use.
_MIN_ROWS_PER_BLOCK = 200_000
_MIN_BLOCKS = 2
# Up to this many histograms per level, across all tasks, are merged on the driver, which is cheaper than a shuffle.
_MOST_HISTOGRAMS_ON_DRIVER = 64
_HISTOGRAMS_PER_SHUFFLE_TASK = 1024
# After a shuffle, only this many of the largest nodes return their histograms, for subtraction at the next level.
_RETAINED_AFTER_SHUFFLE = 6
_TREES_PER_CHECKPOINT = 10
# Early stopping measures improvement relative to the loss, floored at this value.
_MIN_LOSS = 0.01

_NODES_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)

# A node ID, its `NodeSplit` fields (None for a leaf), and its histogram (None unless retained).
_Decision = tuple[int, tuple | None, numpy.ndarray | None]


@dataclass(frozen=True)
class _Tree:
    """A tree's splits (`branches`) and node statistics (`totals`). A leaf adds `rate` times its mean residual."""

    rate: float
    branches: dict[int, NodeSplit]
    totals: dict[int, list[float]]

    @property
    def rules(self) -> SplitRules:
        return {
            node: (split.feature, split.rule) for node, split in self.branches.items()
        }


@dataclass(frozen=True)
class BinnedDataset:
    """Checkpointed `blocks`, with bin counts per feature (`bins`) and bin edges per numeric feature (`borders`)."""

    blocks: DataFrame
    bins: list[int]
    borders: dict[int, numpy.ndarray]
    training: ClassCounts
    validation: ClassCounts

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        categories: Mapping[int, int],
        max_bins: int,
        training: ClassCounts,
        validation: ClassCounts,
    ) -> BinnedDataset:
        """Bin the rows of a `TrainingSet`. `categories` maps each categorical feature's index to its cardinality."""
        rows = rows.select(
            vector_to_array("_vector").alias("inputs"),
            "weight",
            "label",
            "is_validation",
        )
        sample = (
            rows.filter("NOT is_validation")
            .sample(min(1.0, _BIN_EDGE_SAMPLE_ROWS / training.rows), SEED)
            .collect()
        )
        columns = numpy.array([row.inputs for row in sample]).T
        weights = [row.weight for row in sample]
        features = range(len(columns))
        edges = {
            index: _compute_bin_edges(columns[index], weights, max_bins)
            for index in features
            if index not in categories
        }
        bins = [categories.get(index) or len(edges[index]) + 1 for index in features]
        packs = pack_features(bins)

        def encode_batch(batch: pyarrow.RecordBatch) -> Block:
            inputs = batch["inputs"].flatten().to_numpy().reshape(-1, len(bins)).T
            if not numpy.isfinite(inputs).all():
                raise ValueError("The inputs of a model must not be NaN or infinite.")
            binned = (
                (
                    edges[i].searchsorted(inputs[i])
                    if i in edges
                    else inputs[i].astype(int)
                )
                for i in features
            )
            codes = [
                numpy.ravel_multi_index([next(binned) for _ in shape], shape)
                for shape in packs
            ]
            return {
                "codes": numpy.array(
                    codes, numpy.min_scalar_type(max(map(math.prod, packs)))
                ),
                "is_positive": batch["label"].to_numpy() > 0,
                "is_validation": batch["is_validation"].to_numpy(zero_copy_only=False),
                "margin": numpy.zeros(len(batch)),
            }

        def build_block(
            batches: Iterator[pyarrow.RecordBatch],
        ) -> Iterator[pyarrow.RecordBatch]:
            if chunks := [encode_batch(batch) for batch in batches]:
                block = {
                    name: numpy.concatenate([chunk[name] for chunk in chunks], axis=-1)
                    for name in chunks[0]
                }
                yield pyarrow.record_batch({"block": [pickle.dumps(block)]})

        blocks = _compact_partitions(rows, training.rows + validation.rows).mapInArrow(
            build_block, "block binary"
        )
        return cls(blocks.checkpoint(), bins, edges, training, validation)

    def fit(
        self, settings: BoostingParams, max_trees: int, stops_early: bool
    ) -> GBTClassificationModel:
        """Fit up to `max_trees` trees.

        If `stops_early` is set, stop at the first tree that improves the validation loss too little and discard it.
        """
        source_rdd = self.blocks.rdd.map(lambda row: pickle.loads(row.block))
        trees: list[_Tree] = []
        cached_rdds: list[RDD[Block]] = []
        checkpoints: list[str] = []
        fs = FileSystemClient(self.blocks.sparkSession)
        previous_loss = math.inf
        try:
            while len(trees) < max_trees or stops_early:
                cached_rdds.append(
                    blocks := self._advanced(
                        cached_rdds[-1] if cached_rdds else source_rdd, settings, trees
                    )
                )
                (root_hist,), loss = self._histograms(blocks, {}, [ROOT], stops_early)
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
                if checkpoint_path := blocks.getCheckpointFile():
                    checkpoints.append(checkpoint_path)
                if len(checkpoints) > 1:
                    fs.remove_now(checkpoints.pop(0))
                if stops_early and trees:
                    if previous_loss - loss < settings.min_gain * max(loss, _MIN_LOSS):
                        trees.pop()
                        break
                    previous_loss = loss
                if len(trees) == max_trees:
                    break
                trees.append(self._grow(blocks, settings, len(trees), root_hist))
        finally:
            for blocks in cached_rdds:
                blocks.unpersist()
            for checkpoint_path in checkpoints:
                fs.remove_now(checkpoint_path)
        return self._model(trees)

    def _advanced(
        self, blocks: RDD[Block], settings: BoostingParams, trees: Sequence[_Tree]
    ) -> RDD[Block]:
        """Return persisted blocks with margins updated by the latest tree and rows subsampled for the next."""
        packs = pack_features(self.bins)
        tree_index = len(trees)
        fraction = settings.subsample
        rules, deltas = {}, {ROOT: 0.0}
        if trees:
            latest, rules = trees[-1], trees[-1].rules
            deltas = {
                node: latest.rate * self._mean(stats)
                for node, stats in latest.totals.items()
                if node not in rules
            }

        def update_partition(
            partition_id: int, partition: Iterator[Block]
        ) -> Iterator[Block]:
            # Workers run garbage collection after every task, and scanning loaded modules takes longer than the task.
            if not gc.get_freeze_count():
                gc.freeze()
            return (
                with_subsample_mask(
                    update_margins(block, packs, rules, deltas),
                    fraction,
                    (SEED, tree_index, partition_id),
                )
                for block in partition
            )

        updated_blocks = blocks.mapPartitionsWithIndex(update_partition).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        if tree_index and tree_index % _TREES_PER_CHECKPOINT == 0:
            updated_blocks.checkpoint()
        return updated_blocks

    def _grow(
        self,
        blocks: RDD[Block],
        settings: BoostingParams,
        number: int,
        root_hist: numpy.ndarray,
    ) -> _Tree:
        """Grow a tree level by level from its root histogram. `number` is the tree's index in the ensemble."""
        # The first tree fits the labels -1 and 1 directly, which are half the residuals at a margin of 0.
        tree_weight = settings.learning_rate if number else 0.5
        tree = _Tree(
            tree_weight, {}, {ROOT: root_hist[:, : self.bins[0]].sum(axis=1).tolist()}
        )
        rng = numpy.random.default_rng((number, SEED))
        num_features = len(self.bins)
        subset_size = math.ceil(settings.feature_share * num_features)

        level_nodes, cached_hists = [ROOT], {ROOT: root_hist}
        for _ in range(settings.max_depth):
            level_nodes = [
                node
                for node in level_nodes
                if tree.totals[node][0] >= 2 * settings.min_leaf_rows
            ]
            if not level_nodes:
                break
            feature_masks = {
                node: rng.permutation(num_features).argsort() < subset_size
                for node in level_nodes
            }
            decisions = self._decisions(
                blocks, tree, cached_hists, feature_masks, settings.min_leaf_rows
            )
            cached_hists = {
                node: hist for node, _, hist in decisions if hist is not None
            }
            splits = {
                node: NodeSplit(*fields)
                for node, fields, _ in sorted(decisions)
                if fields
            }
            for node, split in splits.items():
                tree.branches[node] = split
                tree.totals.update({2 * node: split.left, 2 * node + 1: split.right})
            level_nodes = [2 * node + side for node in splits for side in (0, 1)]
        return tree

    def _decisions(
        self,
        blocks: RDD[Block],
        tree: _Tree,
        cached_hists: Mapping[int, numpy.ndarray],
        feature_masks: Mapping[int, numpy.ndarray],
        min_leaf_rows: int,
    ) -> list[_Decision]:
        """Find the best split for each node in a level, among its candidate features in `feature_masks`.

        If a parent's histogram is cached, only the smaller child is aggregated; its sibling is derived by subtraction.
        """
        bin_ranges = pairwise(accumulate(self.bins, initial=0))
        features = [
            (slice(*bounds), index not in self.borders)
            for index, bounds in enumerate(bin_ranges)
        ]
        split_params = (self.training.positive_weight, min_leaf_rows)

        def size_key(node: int) -> tuple[float, int]:
            return tree.totals[node][0], node

        parent_hists = {
            node: cached_hists[node // 2]
            for node in feature_masks
            if node // 2 in cached_hists and size_key(node) > size_key(node ^ 1)
        }
        scan_nodes = sorted(
            {node ^ 1 if node in parent_hists else node for node in feature_masks}
        )

        def choose_splits(
            nodes: Sequence[int],
            hists: Sequence[numpy.ndarray],
            retained: Collection[int],
        ) -> list[_Decision]:
            node_hists = dict(zip(nodes, hists, strict=True))
            node_hists |= {
                node ^ 1: parent_hists[node ^ 1] - node_hists[node]
                for node in nodes
                if node ^ 1 in parent_hists
            }
            splittable = [node for node in node_hists if node in feature_masks]
            stacked, is_candidate = (
                numpy.array([by_node[node] for node in splittable])
                for by_node in (node_hists, feature_masks)
            )
            splits = zip(
                splittable,
                find_best_splits(stacked, features, is_candidate, *split_params),
                strict=True,
            )
            return [
                (node, fields, node_hists[node] if node in retained else None)
                for node, fields in splits
            ]

        if ROOT in feature_masks:
            return choose_splits([ROOT], [cached_hists[ROOT]], feature_masks)
        if len(scan_nodes) * blocks.getNumPartitions() <= _MOST_HISTOGRAMS_ON_DRIVER:
            return choose_splits(
                scan_nodes,
                self._histograms(blocks, tree.rules, scan_nodes)[0],
                feature_masks,
            )
        largest = sorted(feature_masks, key=size_key)[-_RETAINED_AFTER_SHUFFLE:]
        return self._by_shuffle(
            blocks,
            tree.rules,
            scan_nodes,
            lambda nodes, hists: choose_splits(nodes, hists, largest),
        )

    def _histograms(
        self,
        blocks: RDD[Block],
        rules: SplitRules,
        nodes: Sequence[int],
        with_loss: bool = False,
    ) -> tuple[numpy.ndarray, float]:
        """Merge the histograms of a few `nodes` on the driver, and optionally compute the mean validation loss."""
        packs = pack_features(self.bins)
        positive_weight = self.training.positive_weight
        # After class balancing, each class has a total weight equal to the number of negative rows.
        validation_weight = self.validation.positive_weight
        total_weight = 2 * self.validation.negatives

        def aggregate_block(block: Block) -> tuple[bytes, float]:
            row_indices = route_rows_to_nodes(
                block, packs, rules, block["is_drawn"], nodes
            )
            hists = histograms(
                block, packs, list(row_indices.values()), positive_weight
            )
            loss = (
                compute_validation_loss(block, validation_weight) / total_weight
                if with_loss
                else 0.0
            )
            return zlib.compress(hists.tobytes(), 1), loss

        partials, losses = zip(*blocks.map(aggregate_block).collect(), strict=True)
        return sum(
            numpy.frombuffer(zlib.decompress(part)) for part in partials
        ).reshape(len(nodes), 3, -1), sum(losses)

    def _by_shuffle(
        self,
        blocks: RDD[Block],
        rules: SplitRules,
        nodes: Sequence[int],
        choose_splits: Callable[[Sequence[int], numpy.ndarray], list[_Decision]],
    ) -> list[_Decision]:
        """Shuffle the histograms of many `nodes` by node group, then merge them and choose splits on the executors."""
        packs = pack_features(self.bins)
        positive_weight = self.training.positive_weight
        num_tasks = min(
            len(nodes),
            math.ceil(
                len(nodes) * blocks.getNumPartitions() / _HISTOGRAMS_PER_SHUFFLE_TASK
            ),
        )
        node_groups = [nodes[task::num_tasks] for task in range(num_tasks)]

        def aggregate_partition(
            partition_id: int, partition: Iterator[Block]
        ) -> Iterator[tuple[int, tuple[int, numpy.ndarray]]]:
            for block in partition:
                rows = route_rows_to_nodes(
                    block, packs, rules, block["is_drawn"], nodes
                )
                for task, group in enumerate(node_groups):
                    yield task, (
                        partition_id,
                        histograms(
                            block,
                            packs,
                            [rows[node] for node in group],
                            positive_weight,
                        ),
                    )

        def reduce_group(
            task: int, partials: Iterator[tuple[int, tuple[int, numpy.ndarray]]]
        ) -> list[_Decision]:
            # Sum in partition order to keep floating-point rounding, and therefore the trees, deterministic.
            return choose_splits(
                node_groups[task],
                sum(
                    hist
                    for _, (_, hist) in sorted(partials, key=lambda item: item[1][0])
                ),
            )

        return (
            blocks.mapPartitionsWithIndex(aggregate_partition)
            .partitionBy(num_tasks, int)
            .mapPartitionsWithIndex(reduce_group)
            .collect()
        )

    def _mean(self, stats: Sequence[float]) -> float:
        return stats[2] / weight(stats, self.training.positive_weight)

    def _model(self, trees: Sequence[_Tree]) -> GBTClassificationModel:
        """Write the trees in MLlib's persistence format and load them, as MLlib has no other way to import trees."""
        spark = self.blocks.sparkSession
        model_path = new_scratch_path(spark, "trees")

        def build_metadata(class_name: str, **extra: int) -> str:
            header = {
                "class": f"org.apache.spark.ml.{class_name}",
                "uid": class_name,
                "timestamp": 0,
                "sparkVersion": spark.version,
            }
            params = {
                "paramMap": {"impurity": "variance"},
                "defaultParamMap": {},
                "numFeatures": len(self.bins),
            }
            return json.dumps(header | params | extra)

        model_meta = build_metadata(
            "classification.GBTClassificationModel", numTrees=len(trees)
        )
        tree_meta = build_metadata("regression.DecisionTreeRegressionModel")
        tree_rows = [
            {"treeID": index, "metadata": tree_meta, "weights": tree.rate}
            for index, tree in enumerate(trees)
        ]
        node_rows = [
            {"treeID": index, "nodeData": node}
            for index, tree in enumerate(trees)
            for node in self._nodes(tree)
        ]
        writers = {
            "metadata": create_local_dataframe(
                spark, [{"value": model_meta}], "value string"
            ).write.text,
            "treesMetadata": create_local_dataframe(
                spark, tree_rows, "treeID int, metadata string, weights double"
            ).write.parquet,
            "data": create_local_dataframe(
                spark, node_rows, _NODES_SCHEMA
            ).write.parquet,
        }
        map_concurrently(
            spark, lambda name: writers[name](f"{model_path}/{name}"), writers
        )
        return GBTClassificationModel.load(model_path)

    def _nodes(self, tree: _Tree) -> Iterator[dict[str, Any]]:
        """Yield MLlib node records. Impurities are NaN because split finding does not track squared residuals."""
        mllib_ids = {node: index for index, node in enumerate(tree.totals)}
        for node, stats in tree.totals.items():
            gain = -1.0
            feature = -1
            rule = []
            num_categories = -1
            if split := tree.branches.get(node):
                gain, feature = split.gain, split.feature
                if feature in self.borders:
                    rule = [float(self.borders[feature][split.rule - 1])]
                else:
                    rule = numpy.flatnonzero(split.rule).astype(float).tolist()
                    num_categories = self.bins[feature]
            yield {
                "id": mllib_ids[node],
                "prediction": self._mean(stats),
                "impurity": math.nan,
                "impurityStats": [
                    weight(stats, self.training.positive_weight),
                    stats[2],
                    math.nan,
                ],
                "rawCount": int(stats[0]),
                "gain": gain,
                "leftChild": mllib_ids.get(2 * node, -1),
                "rightChild": mllib_ids.get(2 * node + 1, -1),
                "split": {
                    "featureIndex": feature,
                    "leftCategoriesOrThreshold": rule,
                    "numCategories": num_categories,
                },
            }


def _compact_partitions(rows: DataFrame, row_count: int) -> DataFrame:
    """Merge small partitions of materialized `rows` to cut task overhead, keeping the row order deterministic."""
    num_partitions = max(_MIN_BLOCKS, row_count // _MIN_ROWS_PER_BLOCK)
    if num_partitions >= rows.rdd.getNumPartitions():
        return rows
    indexed_df = rows.withColumn("_position", F.monotonically_increasing_id())
    return (
        indexed_df.repartition(num_partitions, "_position")
        .sortWithinPartitions("_position")
        .drop("_position")
    )


def _compute_bin_edges(
    column: numpy.ndarray, weights: Sequence[float], max_bins: int
) -> numpy.ndarray:
    """Return the midpoints between a numeric feature's distinct values.

    With more than `max_bins` distinct values, keep only the midpoints nearest to the weighted quantiles.
    """
    values, inverse = numpy.unique(column, return_inverse=True)
    edge_indices: Sequence[int] = range(len(values) - 1)
    if len(values) > max_bins:
        cumulative_weights, edge_indices = numpy.bincount(inverse, weights).cumsum(), []
        for index, midpoint in enumerate(
            (cumulative_weights[:-1] + cumulative_weights[1:]) / 2
        ):
            if midpoint > (len(edge_indices) + 1) * cumulative_weights[-1] / max_bins:
                edge_indices.append(index)
    return numpy.array(
        [values[index] / 2 + values[index + 1] / 2 for index in edge_indices]
    )
