"""Exact per-row SHAP values for gradient-boosted tree models.

Features outside a coalition are marginalized using the fraction of training rows that took each branch
(Lundberg, Erion and Lee, 2018). A leaf's value function is then a product with one factor per feature on
its path, so each Shapley value is the integral of a polynomial (Owen, 1972), which Gauss-Legendre
quadrature computes exactly. Executors evaluate this on Arrow batches, without sampling rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy
import pyarrow
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from lendmill.functions.columns import explode_records, coalesce_zero, build_struct
from lendmill.ml.encoding import INPUTS
from lendmill.ml.registry import ROW_KEY, ModelVersion

# One split on the path to a leaf: the feature index, the threshold or left categories, whether the
# path goes left, and the fraction of the node's training rows that took that branch.
PathCondition = tuple[int, float | list[float], bool, float]
# A leaf's contribution to the log-odds, and the path to it.
Leaf = tuple[float, tuple[PathCondition, ...]]

# Fixed-point scale for summing contributions, which makes the sum independent of row order.
_LOG_ODDS_SCALE = 1e9
# Per-task cache limit for leaf lookup tables. Tables beyond the limit are recomputed for each batch.
_MAX_TABLE_CACHE_BYTES = 256 << 20
# Many leaves share split conditions, so up to this many condition results are cached per batch.
_MAX_CACHED_RESULTS = 4096


def with_attributions(model: ModelVersion, df: DataFrame) -> DataFrame:
    """Add `base_log_odds` and per-feature `contributions` to a DataFrame with the model's encoded inputs.

    Together they sum to the log-odds of the row's score. Both are 0 for a constant model.
    """
    leaves = load_tree_leaves(model)
    base_log_odds = sum(
        value * math.prod(fraction for *_, fraction in path) for value, path in leaves
    )
    contributions = _shapley_values(leaves, len(model.spec.features.names))
    return df.withColumns(
        {"base_log_odds": F.lit(float(base_log_odds)), "contributions": contributions}
    )


def compute_holdout_attributions(model: ModelVersion) -> DataFrame:
    """Return one row per holdout record (`row_key`) and `feature`, with its `contribution` to the score."""
    spec = model.spec
    record_id, record_date, *_ = spec.identity
    contribution_map = F.map_from_arrays(
        F.lit(list(spec.features.names)), "contributions"
    )
    return with_attributions(model, model.artifacts.test_scores.read()).select(
        F.lit(spec.name).alias("model"),
        ROW_KEY,
        F.col(record_id).alias("record_id"),
        F.col(record_date).alias("record_date"),
        F.col(spec.probability).alias("probability"),
        "base_log_odds",
        F.explode(contribution_map).alias("feature", "contribution"),
    )


def rank_features(model: ModelVersion) -> DataFrame:
    """Rank features by their share of the total absolute contribution on the holdout set, and save the ranking."""

    def sum_abs_shap(index: int) -> Column:
        scaled = F.rint(F.abs(F.col("contributions")[index]) * _LOG_ODDS_SCALE).cast(
            "bigint"
        )
        return F.sum(scaled.cast("decimal(18, 0)")).cast("double")

    names = model.spec.features.names
    # The unpartitioned windows are safe because there is only one row per feature.
    ranking_df = (
        with_attributions(model, model.artifacts.test_scores.read())
        .select(
            explode_records(
                build_struct(feature=name, influence=sum_abs_shap(index))
                for index, name in enumerate(names)
            )
        )
        .withColumn(
            "importance",
            coalesce_zero(
                F.try_divide("influence", F.sum("influence").over(Window.partitionBy()))
            ),
        )
        .withColumn(
            "importance_rank",
            F.row_number().over(Window.orderBy(F.desc("importance"), "feature")),
        )
    )
    return model.artifacts.feature_importance.replace(ranking_df.drop("influence"))


def load_tree_leaves(model: ModelVersion) -> list[Leaf]:
    """Collect all leaves of the saved trees to the driver. The model's hyperparameters bound their number."""
    trees = model.booster.trees
    if trees is None:
        return []
    nodes_df = model.artifacts.spark.read.parquet(f"{model.artifacts.trees_path}/data")
    nodes = {
        (node.treeID, node.id): node
        for node in nodes_df.select("treeID", "nodeData.*").collect()
    }
    weights = trees.treeWeights

    def iter_leaves(node: Row, path: tuple[PathCondition, ...]) -> Iterator[Leaf]:
        if node.leftChild < 0:
            # MLlib's margin is half the log-odds.
            yield 2 * weights[node.treeID] * node.prediction, path
            return
        feature, split_values, num_categories = node.split
        rule = split_values if num_categories >= 0 else split_values[0]
        for goes_left, child_id in ((True, node.leftChild), (False, node.rightChild)):
            child = nodes[node.treeID, child_id]
            yield from iter_leaves(
                child,
                (*path, (feature, rule, goes_left, child.rawCount / node.rawCount)),
            )

    return [
        leaf
        for tree_id in range(len(weights))
        for leaf in iter_leaves(nodes[tree_id, 0], ())
    ]


def _shapley_values(leaves: list[Leaf], num_features: int) -> Column:
    """Build the SHAP values column. The UDF closes over plain values, so executors need NumPy but not this package."""

    def compute_unit_table(fractions: numpy.ndarray) -> numpy.ndarray:
        """Return a unit leaf's Shapley values, indexed by path feature and by bitmask of the features a row matches."""
        size = len(fractions)
        delta = (
            (numpy.arange(2**size) >> numpy.arange(size)[:, None]) & 1
        ) - fractions[:, None]
        points, weights = numpy.polynomial.legendre.leggauss((size + 1) // 2)
        factors = fractions[:, None] + (points[:, None, None] + 1) / 2 * delta
        return delta * numpy.tensordot(
            weights / 2, factors.prod(axis=1, keepdims=True) / factors, axes=1
        )

    def build_leaf_table(leaf: Leaf) -> numpy.ndarray:
        value, path = leaf
        fractions: dict[int, float] = {}
        for feature, *_, fraction in path:
            fractions[feature] = fractions.get(feature, 1.0) * fraction
        return value * compute_unit_table(numpy.array(list(fractions.values())))

    def explain_batch(
        columns: numpy.ndarray, tables: Iterator[tuple[Leaf, numpy.ndarray]]
    ) -> numpy.ndarray:
        @lru_cache(_MAX_CACHED_RESULTS)
        def evaluate_condition(
            feature: int, rule: float | tuple[float, ...], goes_left: bool
        ) -> numpy.ndarray:
            is_left = (
                numpy.isin(columns[feature], rule)
                if isinstance(rule, tuple)
                else columns[feature] <= rule
            )
            return is_left == goes_left

        contributions = numpy.zeros_like(columns)
        for (_, path), table in tables:
            matches = {}
            for feature, rule, goes_left, _ in path:
                is_match = evaluate_condition(
                    feature, tuple(rule) if isinstance(rule, list) else rule, goes_left
                )
                matches[feature] = (
                    matches[feature] & is_match if feature in matches else is_match
                )
            uint_type = numpy.min_scalar_type(table.shape[1] - 1).type
            bitmasks = sum(
                mask * uint_type(2**bit) for bit, mask in enumerate(matches.values())
            ).astype(numpy.intp)
            for feature, feature_table in zip(matches, table, strict=True):
                contributions[feature] += feature_table.take(bitmasks)
        return contributions

    @F.arrow_udf("array<double>")
    def shapley_values(batches: Iterator[pyarrow.Array]) -> Iterator[pyarrow.Array]:
        non_root_leaves = [leaf for leaf in leaves if leaf[1]]
        cached_tables, cache_bytes = [], 0
        while (
            len(cached_tables) < len(non_root_leaves)
            and cache_bytes < _MAX_TABLE_CACHE_BYTES
        ):
            cached_tables.append(build_leaf_table(non_root_leaves[len(cached_tables)]))
            cache_bytes += cached_tables[-1].nbytes

        for batch in batches:
            columns = numpy.ascontiguousarray(
                batch.flatten().to_numpy().reshape(-1, num_features).T
            )
            tables = chain(
                cached_tables,
                map(build_leaf_table, non_root_leaves[len(cached_tables) :]),
            )
            contributions = explain_batch(
                columns, zip(non_root_leaves, tables, strict=True)
            )
            offsets = numpy.arange(
                0, contributions.size + 1, num_features, dtype=numpy.int32
            )
            yield pyarrow.ListArray.from_arrays(offsets, contributions.T.ravel())

    return shapley_values(INPUTS)
