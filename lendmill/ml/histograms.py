"""Per-task operations for one tree level: build histograms by node and bin, and find the best splits from them.

Node and bin statistics are always the row count, the positive row count and the sum of weighted residuals.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

import numpy
from pyspark import cloudpickle

# Pickle this module's functions by value, so executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Node n has children 2n and 2n + 1.
ROOT = 1
# Adjacent features are packed into one code, up to this many bin combinations, so one pass aggregates them all.
_MAX_CODES_PER_PACK = 4096
# A node with more than this fraction of a block's rows is cheaper to split as a boolean mask than as row indices.
_MIN_FRACTION_FOR_MASK = 0.02

# The bin count of each feature, grouped by pack.
FeaturePacks = list[list[int]]
# For a numeric feature, how many of its lowest bins go left. For a categorical one, a mask of the bins that go left.
SplitRule = int | numpy.ndarray
# Maps each internal node to its feature index and split rule.
SplitRules = Mapping[int, tuple[int, SplitRule]]
# A partition's rows as arrays: `codes` by pack, `is_positive`, `is_validation`, `is_drawn` and `margin`.
Block = dict[str, numpy.ndarray]


class NodeSplit(NamedTuple):
    """The best split of a node, with the statistics of its two children."""

    gain: float
    feature: int
    rule: SplitRule
    left: list[float]
    right: list[float]


def pack_features(bin_counts: Sequence[int]) -> FeaturePacks:
    packs = [[bin_counts[0]]]
    for num_bins in bin_counts[1:]:
        if math.prod(packs[-1]) * num_bins > _MAX_CODES_PER_PACK:
            packs.append([])
        packs[-1].append(num_bins)
    return packs


def weight(
    stats: Sequence[float] | numpy.ndarray, positive_weight: float
) -> float | numpy.ndarray:
    return stats[0] - stats[1] + stats[1] * positive_weight


def unpack_bins(codes: numpy.ndarray, shape: Sequence[int], axis: int) -> numpy.ndarray:
    """Extract one feature's bins from packed codes. Avoids modulo, which is much slower than division in NumPy."""
    quotient = codes // math.prod(shape[axis + 1 :])
    return quotient - quotient // shape[axis] * shape[axis] if axis else quotient


def route_rows_to_nodes(
    block: Block,
    packs: FeaturePacks,
    rules: SplitRules,
    row_mask: numpy.ndarray,
    nodes: Collection[int],
) -> dict[int, numpy.ndarray]:
    """Route the rows selected by `row_mask` through a tree and return the row indices for each of the `nodes`."""
    feature_locations = [
        (pack, shape, axis)
        for pack, shape in enumerate(packs)
        for axis in range(len(shape))
    ]
    ancestors = {
        node >> levels for node in nodes for levels in range(1, node.bit_length())
    }
    rows_by_node, columns = {ROOT: row_mask}, {}
    for node in sorted(ancestors):
        (feature, rule), rows = rules[node], rows_by_node.pop(node)
        if feature not in columns:
            pack, shape, axis = feature_locations[feature]
            columns[feature] = unpack_bins(block["codes"][pack], shape, axis)
        if rows.dtype == bool and numpy.count_nonzero(
            rows
        ) < _MIN_FRACTION_FOR_MASK * len(rows):
            rows = numpy.flatnonzero(rows)
        is_mask = rows.dtype == bool
        bins = columns[feature] if is_mask else columns[feature].take(rows)
        is_left = bins < rule if isinstance(rule, int) else rule.take(bins)
        for child, child_mask in ((2 * node, is_left), (2 * node + 1, ~is_left)):
            rows_by_node[child] = (
                rows & child_mask if is_mask else rows.compress(child_mask)
            )
            if is_mask and child not in ancestors:
                rows_by_node[child] = (
                    numpy.flatnonzero(rows_by_node[child]) if child in nodes else None
                )
    return (
        {node: rows_by_node[node] for node in nodes}
        if ancestors
        else {ROOT: numpy.flatnonzero(row_mask)}
    )


def update_margins(
    block: Block,
    packs: FeaturePacks,
    rules: SplitRules,
    leaf_deltas: Mapping[int, float],
) -> Block:
    """Return the block with each row's margin incremented by its leaf's value in `leaf_deltas`."""
    delta = numpy.empty_like(block["margin"])
    for leaf, rows in route_rows_to_nodes(
        block, packs, rules, numpy.ones(len(delta), bool), leaf_deltas
    ).items():
        delta[rows] = leaf_deltas[leaf]
    return {**block, "margin": block["margin"] + delta}


def with_subsample_mask(block: Block, fraction: float, seed: Sequence[int]) -> Block:
    """Add the `is_drawn` mask of training rows sampled for the next tree."""
    is_sampled = ~block["is_validation"]
    if fraction < 1:
        is_sampled &= numpy.random.default_rng(seed).random(len(is_sampled)) < fraction
    return {**block, "is_drawn": is_sampled}


def compute_validation_loss(block: Block, positive_weight: float) -> float:
    """Return the weighted sum of deviances over the validation rows."""
    rows = numpy.flatnonzero(block["is_validation"])
    is_positive = block["is_positive"].take(rows)
    margin = block["margin"].take(rows)
    deviance = 2 * numpy.logaddexp(0, numpy.where(is_positive, -2.0, 2.0) * margin)
    return float((numpy.where(is_positive, positive_weight, 1.0) * deviance).sum())


def histograms(
    block: Block,
    packs: FeaturePacks,
    nodes: Sequence[numpy.ndarray],
    positive_weight: float,
) -> numpy.ndarray:
    """Compute per-bin statistics for each node, concatenated across features. `nodes` holds each node's row indices."""
    rows = numpy.concatenate(nodes)
    node_indices = numpy.arange(len(nodes)).repeat([len(node) for node in nodes])
    positives = numpy.flatnonzero(block["is_positive"].take(rows))
    odds = numpy.exp(2 * block["margin"].take(rows))
    residuals = -4 * odds / (1 + odds)
    residuals[positives] = 4 * positive_weight / (1 + odds[positives])
    feature_hists = []

    def append_histograms(codes: numpy.ndarray, shape: Sequence[int]) -> None:
        flat_indices = (
            node_indices * math.prod(shape) + codes
            if len(nodes) > 1
            else codes.astype(numpy.intp)
        )
        bincount_args = (
            (flat_indices, None),
            (flat_indices[positives], None),
            (flat_indices, residuals),
        )
        joint_hist = numpy.array(
            [
                numpy.bincount(*args, len(nodes) * math.prod(shape))
                for args in bincount_args
            ],
            float,
        )
        for num_bins in shape:
            joint_hist = joint_hist.reshape(3, len(nodes), num_bins, -1)
            feature_hists.append(joint_hist.sum(axis=3))
            joint_hist = joint_hist.sum(axis=2)

    for shape, pack_codes in zip(packs, block["codes"], strict=True):
        codes = pack_codes.take(rows)
        # A pack's joint histogram would be mostly empty for small nodes, so their features are aggregated separately.
        if len(rows) >= len(nodes) * math.prod(shape):
            append_histograms(codes, shape)
        else:
            for axis, num_bins in enumerate(shape):
                append_histograms(unpack_bins(codes, shape, axis), [num_bins])
    return numpy.concatenate(feature_hists, axis=2).swapaxes(0, 1)


def find_best_splits(
    hists: numpy.ndarray,
    features: Sequence[tuple[slice, bool]],
    is_candidate: numpy.ndarray,
    positive_weight: float,
    min_leaf_rows: int,
) -> list[tuple | None]:
    """For each node, return the fields of the `NodeSplit` that most reduces residual variance, or None if none does.

    Each entry in `features` gives a feature's slice of bins in `hists` and whether it is categorical.
    `is_candidate` marks the features each node may split on. Categorical values are sorted by mean residual,
    which makes the optimal subset a prefix.
    """
    nodes = numpy.arange(len(hists))
    feature_splits = []
    # Histogram subtraction can leave rounding errors in empty bins.
    hists = numpy.where(hists[:, :1] > 0, hists, 0.0).swapaxes(0, 1)
    best_gains = numpy.zeros(is_candidate.shape)
    for feature, (bin_slice, is_categorical) in enumerate(features):
        feature_hist, order = hists[:, :, bin_slice], None
        with numpy.errstate(divide="ignore", invalid="ignore"):
            if is_categorical:
                order = numpy.argsort(
                    feature_hist[2] / weight(feature_hist, positive_weight),
                    axis=1,
                    kind="stable",
                )
                feature_hist = numpy.take_along_axis(feature_hist, order[None], axis=2)
            left = feature_hist.cumsum(axis=2)
            right = left[:, :, -1:] - left
            left_weight, right_weight = weight(left, positive_weight), weight(
                right, positive_weight
            )
            gains = (
                left_weight
                * right_weight
                * (
                    (left[2] / left_weight - right[2] / right_weight)
                    / (left_weight + right_weight)
                )
                ** 2
            )
        gains = numpy.where(
            numpy.minimum(left[0], right[0]) >= min_leaf_rows, gains, 0.0
        )
        best_bins = gains.argmax(axis=1)
        best_gains[:, feature] = gains[nodes, best_bins] * is_candidate[:, feature]
        feature_splits.append(
            (
                order,
                best_bins + 1,
                left[:, nodes, best_bins].T,
                right[:, nodes, best_bins].T,
            )
        )

    def build_split_fields(node: int, feature: int) -> tuple:
        order, num_left_bins, left, right = feature_splits[feature]
        rule = (
            int(num_left_bins[node])
            if order is None
            else order[node].argsort() < num_left_bins[node]
        )
        return (
            float(best_gains[node, feature]),
            feature,
            rule,
            left[node].tolist(),
            right[node].tolist(),
        )

    best_features = enumerate(best_gains.argmax(axis=1).tolist())
    return [
        build_split_fields(node, feature) if best_gains[node, feature] > 0 else None
        for node, feature in best_features
    ]
