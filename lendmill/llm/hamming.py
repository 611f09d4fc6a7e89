"""Hamming distance self-join on 64-bit fingerprints, using the general pigeonhole principle (Qin et al., 2018).

The bits are split into m partitions with thresholds that sum to the maximum distance - m + 1. Any two
fingerprints within that distance are then within the threshold in at least one partition; a threshold of -1
skips the partition. Thresholds are chosen per fingerprint to minimise the expected number of candidates, which
avoids partitions where it has a hot key. If all of its keys are hot, as in a large cluster of near duplicates,
every value within the distance is probed instead, at a cost that is independent of the cluster size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmill.functions.columns import coalesce_zero
from lendmill.llm.samples import bounded_sample
from lendmill.operators.joins import lookup_join

SAMPLE_ROWS = 2_000
# Cost of shuffling one probe, measured in fingerprint comparisons.
PROBE_COST = 8.0

_ALL_BITS = -1
_PROBES_PER_BATCH = 500_000


class PartitionLayout(NamedTuple):
    """Partition bit `masks` and the cost model for probing them.

    `background` is the expected count per key in each partition, assuming uniform keys. Per partition and threshold,
    `probing` is the probe cost and `growth` is the candidate count relative to threshold 0.
    """

    masks: list[int]
    background: np.ndarray
    probing: np.ndarray
    growth: np.ndarray

    def costs(self, collision_counts: np.ndarray) -> np.ndarray:
        """Estimate cost per fingerprint, partition and threshold from how many other fingerprints share each key."""
        return (
            self.probing
            + (collision_counts + self.background)[:, :, None] * self.growth
        )


def find_near_pairs(
    df: DataFrame,
    max_distance: int,
    sample_size: int = SAMPLE_ROWS,
    probe_cost: float = PROBE_COST,
) -> DataFrame:
    """Return all pairs (`node` < `neighbour`) of distinct `fingerprint` values within Hamming distance `max_distance`.

    A pair is emitted once per partition that matches it. The layout is fitted on `sample_size` fingerprints, while
    key frequencies are counted on the full dataset. Estimates affect only performance, never the result.
    """
    fingerprints_df = df.select("fingerprint")
    row_count = fingerprints_df.count()
    sample = (
        bounded_sample(fingerprints_df, row_count, sample_size, "fingerprint")
        .toArrow()["fingerprint"]
        .to_numpy()
    )
    layout = fit_layout(sample, row_count, max_distance, probe_cost)

    def explode_keys(masks: list[int]) -> DataFrame:
        masked_keys = F.array(
            *(F.col("fingerprint").bitwiseAND(mask) for mask in masks)
        )
        return fingerprints_df.select(
            "fingerprint", F.posexplode(masked_keys).alias("part", "key")
        )

    shared_keys_df = (
        explode_keys(layout.masks).groupBy("part", "key").count().filter("count > 1")
    )
    agg_exprs = (
        coalesce_zero(F.max(F.when(F.col("part") == part, F.col("count") - 1)))
        for part in range(len(layout.masks))
    )
    collisions_df = (
        lookup_join(explode_keys(layout.masks), shared_keys_df, ["part", "key"])
        .groupBy("fingerprint")
        .agg(*agg_exprs)
    )

    def generate_probe_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, *collision_counts = (column.to_numpy() for column in batch.columns)
            thresholds, cost = allocate_thresholds(
                layout.costs(np.column_stack(collision_counts))
            )
            use_full_probe = cost > probe_cost * _hamming_ball_size(64, max_distance)
            thresholds[use_full_probe] = -1
            radii = np.column_stack(
                [thresholds, np.where(use_full_probe, max_distance, -1)]
            )
            for part, mask in enumerate([*layout.masks, _ALL_BITS]):
                yield from _generate_probes(nodes, radii[:, part], part, mask)

    probes_df = collisions_df.mapInArrow(
        generate_probe_batches, "node bigint, part int, key bigint"
    )
    index_df = explode_keys([*layout.masks, _ALL_BITS]).withColumnRenamed(
        "fingerprint", "neighbour"
    )
    is_near = F.bit_count(F.col("node").bitwiseXOR(F.col("neighbour"))) <= max_distance
    return (
        probes_df.join(index_df, ["part", "key"])
        .filter("node < neighbour")
        .filter(is_near)
        .select("node", "neighbour")
    )


def fit_layout(
    sample: np.ndarray,
    row_count: int,
    max_distance: int,
    probe_cost: float = PROBE_COST,
) -> PartitionLayout:
    """Fit a layout for `row_count` fingerprints from `sample`. Larger datasets get fewer, wider partitions."""
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be between 0 and 63 bits.")
    radii = range(max_distance + 1)

    def build_uniform_layout(num_partitions: int) -> PartitionLayout:
        masks = group_correlated_bits(sample, num_partitions)
        widths = [len(_split_mask_bits(mask)) for mask in masks]
        ball_sizes = np.array(
            [
                [float(_hamming_ball_size(width, radius)) for radius in radii]
                for width in widths
            ]
        )
        return PartitionLayout(
            masks, row_count / np.exp2(widths), probe_cost * ball_sizes, ball_sizes
        )

    def estimate_baseline_cost(layout: PartitionLayout) -> float:
        return allocate_thresholds(layout.costs(np.zeros((1, len(layout.masks)))))[1][0]

    layout = min(
        (build_uniform_layout(radius + 1) for radius in radii),
        key=estimate_baseline_cost,
    )
    pairwise_xor = (sample[:, None] ^ sample[None, :])[np.triu_indices(len(sample), 1)]
    partition_distances = (
        np.bitwise_count((pairwise_xor & mask).view(np.uint64)) for mask in layout.masks
    )
    pair_counts = np.array(
        [
            np.bincount(distances, minlength=65).cumsum()[radii]
            for distances in partition_distances
        ]
    )
    return layout._replace(
        growth=(pair_counts + layout.growth) / (pair_counts[:, :1] + 1)
    )


def group_correlated_bits(sample: np.ndarray, num_partitions: int) -> list[int]:
    """Return masks for `num_partitions` equal-width partitions, built by greedily grouping the most correlated bits.

    Grouping correlated bits confines a skewed value to one partition and keeps the others selective.
    """
    bits = (sample[:, None] >> np.arange(64) & 1).astype(float)
    centred = bits - bits.sum(axis=0) / max(1, len(bits))
    normalised = centred / np.maximum(np.linalg.norm(centred, axis=0), 1e-9)
    correlation = np.abs(normalised.T @ normalised)
    unassigned, masks = list(range(64)), []
    for remaining_partitions in range(num_partitions, 0, -1):
        group: list[int] = []
        for _ in range(len(unassigned) // remaining_partitions):
            group.append(
                unassigned.pop(
                    int(
                        correlation[np.ix_(unassigned, group or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        masks.append(int(np.bitwise_or.reduce(np.int64(1) << np.array(group))))
    return masks


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each fingerprint's minimum-cost valid thresholds and their cost, given `PartitionLayout.costs`.

    A partition with threshold t covers t + 1 of the required distance + 1 units. Dynamic programming adds
    one partition at a time, tracking the minimum cost of covering each number of units.
    """
    num_rows, num_partitions, num_units = costs.shape
    min_costs = np.full((num_rows, num_units + 1), np.inf)
    min_costs[:, 0] = 0
    backpointers = []
    for part in range(num_partitions):
        candidate_costs = np.full((num_rows, num_units + 1, num_units + 1), np.inf)
        candidate_costs[:, :, 0] = min_costs
        for units in range(1, num_units + 1):
            candidate_costs[:, units:, units] = (
                min_costs[:, :-units] + costs[:, part, units - 1, None]
            )
        backpointers.append(candidate_costs.argmin(axis=2))
        min_costs = candidate_costs.min(axis=2)

    thresholds = np.empty((num_rows, num_partitions), int)
    remaining_units = np.full(num_rows, num_units)
    for part in reversed(range(num_partitions)):
        thresholds[:, part] = (
            backpointers[part][np.arange(num_rows), remaining_units] - 1
        )
        remaining_units -= thresholds[:, part] + 1
    return thresholds, min_costs[:, num_units]


def _generate_probes(
    nodes: np.ndarray, radii: np.ndarray, part: int, mask: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of probes for one partition, covering every key within each node's Hamming radius."""
    for radius in np.unique(radii[radii >= 0]):
        bit_combinations = (
            bits
            for count in range(radius + 1)
            for bits in combinations(_split_mask_bits(mask), count)
        )
        flip_masks = np.array([sum(bits) for bits in bit_combinations], np.int64)
        probe_nodes = nodes[radii == radius]
        for chunk in np.array_split(
            probe_nodes,
            math.ceil(len(probe_nodes) * len(flip_masks) / _PROBES_PER_BATCH),
        ):
            keys = ((chunk & mask)[:, None] ^ flip_masks).ravel()
            partition_ids = np.full(len(keys), part, np.int32)
            yield pa.record_batch(
                {
                    "node": chunk.repeat(len(flip_masks)),
                    "part": partition_ids,
                    "key": keys,
                }
            )


def _split_mask_bits(mask: int) -> list[int]:
    return [bit for bit in (np.int64(1) << np.arange(64)).tolist() if bit & mask]


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))
