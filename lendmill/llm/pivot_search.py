"""Exact top-k search by inner product over integer vectors, with a pivot-distance index (Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance from it. Vectors are sorted by that key and split into
blocks of bounded size, so each block covers a ring around one pivot, and skewed pivots simply have more blocks.
By the triangle inequality, a query at distance d from a pivot is at least |d - r| from any vector at distance
r, which gives an upper bound on their inner product.

Queries are also batched into blocks. A first pass searches the nearest ring to get a score threshold per query,
and a second pass searches only the rings whose upper bound meets that threshold. Pruning depends on the data: it
skips most blocks for clustered vectors, and almost none for uniformly distributed high-dimensional vectors.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lendmill.llm.samples import bounded_sample
from lendmill.operators.skew import WindowKey
from lendmill.operators.windows import with_row_number
from lendmill.runtime import materialize

_NO_SCORE = np.iinfo(np.int64).min
# Relative tolerance added to the floating-point bounds so that rounding errors never prune a valid result.
_BOUND_TOLERANCE = 1e-6
_LLOYD_ITERATIONS = 8
_MAX_SQUARED_LENGTH = 2.0**62

_RING_TYPE = pa.struct({"pivot": pa.int64(), "low": pa.float64(), "high": pa.float64()})
_BOUNDED_QUERIES_SCHEMA = pa.schema(
    {
        "query_block": pa.int64(),
        "queries": pa.binary(),
        "floors": pa.list_(pa.int64()),
        "rings": pa.list_(_RING_TYPE),
    }
)


@dataclass(frozen=True)
class IndexConfig:
    """Index sizing parameters. These affect performance only, not results.

    Pivots are fitted on `sample_rows` vectors, with one pivot per `rows_per_pivot` rows, up to `max_pivots`. Blocks
    hold up to `block_rows` vectors or `query_rows` queries, and are searched in annuli of `annulus_rows` vectors.
    """

    sample_rows: int = 20_000
    rows_per_pivot: int = 4_096
    max_pivots: int = 1_024
    block_rows: int = 16_384
    query_rows: int = 2_048
    annulus_rows: int = 512


class Index(NamedTuple):
    """The pivots, the materialized `blocks`, and the maximum squared vector norm per pivot (`longest`)."""

    pivots: np.ndarray
    blocks: DataFrame
    longest: np.ndarray
    shape: IndexConfig


class Block(NamedTuple):
    """Vectors assigned to one pivot, sorted by distance from it."""

    ids: np.ndarray
    vectors: np.ndarray
    distances: np.ndarray

    def to_bytes(self) -> bytes:
        min_dtype = np.min_scalar_type(-int(np.abs(self.vectors).max(initial=0)) - 1)
        np.savez(
            buffer := io.BytesIO(),
            self.ids,
            self.vectors.astype(min_dtype),
            self.distances,
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Block:
        ids, vectors, distances = np.load(io.BytesIO(data)).values()
        return cls(ids, vectors.astype(float), distances)


def build_index(vectors: DataFrame, config: IndexConfig = IndexConfig()) -> Index:
    """Index every valid row of `vectors` (`vec_id`, `vector` of integers); other columns are ignored.

    A row is invalid if its id or vector is null, if the vector contains a null, or if its norm is at least 2^31,
    where a score could overflow 64 bits. Vectors are zero-padded to the largest dimension.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    row_count, dimensions = valid_vectors.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    sample = bounded_sample(
        valid_vectors, row_count, config.sample_rows, "vec_id", "vector"
    ).toArrow()
    num_pivots = min(config.max_pivots, math.ceil(row_count / config.rows_per_pivot))
    pivots = _fit_centroids(
        _to_matrix(sample["vector"].combine_chunks(), dimensions or 1), num_pivots
    )
    blocks = _build_blocks(valid_vectors, pivots, config.block_rows)
    max_sq_norms = np.zeros(len(pivots))
    for pivot, sq_norm in blocks.groupBy("pivot").max("longest").collect():
        max_sq_norms[pivot] = sq_norm
    return Index(pivots, blocks, max_sq_norms, config)


def search(index: Index, queries: DataFrame, k: int) -> DataFrame:
    """Return the top `k` inner products per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    `queries` has the same schema as the input to `build_index`; invalid queries are dropped. Vectors with the
    query's own id are excluded, and ties are broken by the smaller id. Duplicate index rows are ranked separately.
    Queries are deduplicated by id, keeping the lexicographically smallest vector.
    """
    pivots = index.pivots
    max_sq_norms = index.longest
    annulus_rows = index.shape.annulus_rows
    unique_queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    query_blocks = _build_blocks(unique_queries, pivots, index.shape.query_rows).select(
        F.col("block").alias("query_block"),
        "pivot",
        ((F.col("inner") + F.col("outer")) / 2).alias("radius"),
        F.col("content").alias("queries"),
    )
    block_stats = index.blocks.drop("content")
    block_data = index.blocks.select("block", "pivot", "content")

    def compute_thresholds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            query_block = Block.from_bytes(row["queries"])
            thresholds = np.full(len(query_block.ids), _NO_SCORE)
            if row["content"] is not None:
                search_block(
                    query_block,
                    thresholds,
                    Block.from_bytes(row["content"]),
                    pivots[row["pivot"]],
                    k,
                    annulus_rows,
                )
            bounds = {
                "floors": thresholds,
                "rings": _find_candidate_rings(
                    query_block.vectors, thresholds, pivots, max_sq_norms
                ),
            }
            yield pa.RecordBatch.from_pylist([row | bounds], _BOUNDED_QUERIES_SCHEMA)

    def search_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            query_block = Block.from_bytes(row["queries"])
            block = Block.from_bytes(row["content"])
            hits = search_block(
                query_block,
                np.array(row["floors"]),
                block,
                pivots[row["pivot"]],
                k,
                annulus_rows,
            )
            yield pa.record_batch(
                {
                    "query_id": query_block.ids[hits[0]],
                    "vec_id": hits[1],
                    "score": hits[2],
                }
            )

    ring_distance = F.greatest(
        F.col("inner") - F.col("radius"), F.col("radius") - F.col("outer"), F.lit(0.0)
    )
    nearest_ring = F.min_by(
        "block",
        F.struct(F.col("size") <= k, ring_distance, F.xxhash64("query_block", "block")),
    )
    seed_blocks = (
        query_blocks.drop("queries")
        .join(block_stats, "pivot")
        .groupBy("query_block")
        .agg(nearest_ring.alias("block"))
    )
    seed_pairs = (
        query_blocks.drop("pivot")
        .join(seed_blocks, "query_block", "left")
        .join(block_data, "block", "left")
    )
    bounded_queries = materialize(
        seed_pairs.mapInArrow(
            compute_thresholds, from_arrow_schema(_BOUNDED_QUERIES_SCHEMA)
        )
    )

    rings = bounded_queries.select("query_block", F.inline("rings"))
    candidates = (
        rings.join(block_stats, "pivot")
        .where("inner <= high AND outer >= low")
        .select("query_block", "block")
    )
    candidate_pairs = candidates.join(
        bounded_queries.drop("rings"), "query_block"
    ).join(block_data, "block")
    hits = candidate_pairs.mapInArrow(
        search_candidates, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def search_block(
    queries: Block,
    thresholds: np.ndarray,
    block: Block,
    pivot: np.ndarray,
    k: int,
    annulus_rows: int,
) -> np.ndarray:
    """Return each query's top `k` vectors in `block` that meet its threshold, as three rows: query index, id, score.

    Annuli are scanned in descending order of mean upper bound, skipping queries whose bound is below their threshold.
    `thresholds` is updated in place to the k-th best score found.
    """
    starts = np.arange(0, len(block.ids), annulus_rows)
    bounds = score_bounds(queries.vectors, block, pivot, starts)
    # Floating-point products are much faster, and exact while every partial sum stays below 2^53.
    dtype = (
        float
        if _squared_norms(queries.vectors).max() * _squared_norms(block.vectors).max()
        < 2.0**104
        else np.int64
    )
    query_vectors = queries.vectors.astype(dtype)
    vectors = block.vectors.astype(dtype)
    top_k = np.empty((3, 0), np.int64)
    for annulus in np.argsort(-bounds.mean(axis=0)):
        active = np.flatnonzero(bounds[:, annulus] >= thresholds)
        if not len(active):
            continue
        rows = slice(starts[annulus], starts[annulus] + annulus_rows)
        scores = query_vectors[active] @ vectors[rows].T
        query_idx, vec_idx = np.nonzero(
            scores >= thresholds[active, None].astype(dtype)
        )
        hits = np.stack(
            [
                active[query_idx],
                block.ids[rows][vec_idx],
                scores[query_idx, vec_idx].astype(np.int64),
            ]
        )
        top_k = np.hstack([top_k, hits[:, queries.ids[hits[0]] != hits[1]]])
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
        thresholds[top_k[0, rank == k - 1]] = top_k[2, rank == k - 1]
        top_k = top_k[:, rank < k]
    return top_k


def score_bounds(
    queries: np.ndarray, block: Block, pivot: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the score per query and annulus, using 2 dot(q, x) = |q|^2 + |x|^2 - |q - x|^2."""
    inner = block.distances[starts]
    outer = np.maximum.reduceat(block.distances, starts)
    max_sq_norms = np.maximum.reduceat(_squared_norms(block.vectors), starts)
    sq_norms = _squared_norms(queries)[:, None]
    distance = np.linalg.norm(queries - pivot, axis=1)[:, None]
    min_distance = np.maximum(0, np.maximum(distance - outer, inner - distance))
    bounds = np.minimum(
        (sq_norms + max_sq_norms - min_distance**2) / 2,
        (queries @ pivot)[:, None] + np.sqrt(sq_norms) * outer,
    )
    return bounds + _BOUND_TOLERANCE * (sq_norms + max_sq_norms + pivot @ pivot)


def _find_candidate_rings(
    queries: np.ndarray,
    thresholds: np.ndarray,
    pivots: np.ndarray,
    max_sq_norms: np.ndarray,
) -> list[dict]:
    """Return, for each pivot, the distance range in which a vector could meet any query's threshold."""
    sq_norms, rings = _squared_norms(queries), []
    for pivot_idx, pivot in enumerate(pivots):
        sq_norm_sums = sq_norms + max_sq_norms[pivot_idx]
        radius = np.sqrt(
            np.maximum(
                0,
                sq_norm_sums
                - 2.0 * thresholds
                + _BOUND_TOLERANCE * (sq_norm_sums + pivot @ pivot),
            )
        )
        distance = np.linalg.norm(queries - pivot, axis=1)
        rings.append(
            {
                "pivot": pivot_idx,
                "low": (distance - radius).min(),
                "high": (distance + radius).max(),
            }
        )
    return rings


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    def add_square(acc: Column, component: Column) -> Column:
        return acc + component.cast("double") * component

    df = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return df.where("vec_id IS NOT NULL").where(
        F.aggregate("vector", F.lit(0.0), add_square) < _MAX_SQUARED_LENGTH
    )


def _build_blocks(vectors: DataFrame, pivots: np.ndarray, block_rows: int) -> DataFrame:
    """Materialize one row per `block`: `pivot`, `inner` and `outer` radius, `size`, `longest`, serialized `content`."""

    def assign_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_matrix(batch["vector"], pivots.shape[1])
            nearest = _find_nearest_pivots(points, pivots)
            distances = np.linalg.norm(points - pivots[nearest], axis=1)
            yield batch.append_column("pivot", pa.array(nearest)).append_column(
                "distance", pa.array(distances)
            )

    def serialize_block(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        points = _to_matrix(table["vector"].combine_chunks(), pivots.shape[1])
        block = Block(table["vec_id"].to_numpy(), points, table["distance"].to_numpy())
        ring = {
            "pivot": table["pivot"][0].as_py(),
            "inner": block.distances[0],
            "outer": block.distances[-1],
        }
        summary = {
            "size": len(table),
            "longest": _squared_norms(points).max(),
            "content": block.to_bytes(),
        }
        return pa.Table.from_pylist(
            [{"block": table["block"][0].as_py(), **ring, **summary}]
        )

    schema = "vec_id bigint, vector array<bigint>, pivot bigint, distance double"
    assigned = materialize(vectors.mapInArrow(assign_pivots, schema))
    ranked = with_row_number(
        assigned,
        WindowKey.measure(["pivot"], assigned),
        ["distance", "vec_id"],
        "position",
    )
    block_id = F.floor((F.col("position") - 1) / block_rows) * len(pivots) + F.col(
        "pivot"
    )
    schema = "block bigint, pivot bigint, inner double, outer double, size bigint, longest double, content binary"
    return materialize(
        ranked.withColumn("block", block_id)
        .groupBy("block")
        .applyInArrow(serialize_block, schema)
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Stack vectors into a zero-padded matrix. Components beyond `dimensions` cannot affect scores and are dropped."""
    lengths = vectors.value_lengths().to_numpy()
    points = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    points[np.arange(points.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return points[:, :dimensions]


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)


def _find_nearest_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.argmax(points @ pivots.T - _squared_norms(pivots) / 2, axis=1)


def _fit_centroids(sample: np.ndarray, max_centroids: int) -> np.ndarray:
    """Fit up to `max_centroids` k-means centroids to a randomly ordered sample. Return the origin if it is empty."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    centroids = sample[:max_centroids]
    for _ in range(_LLOYD_ITERATIONS):
        nearest = _find_nearest_pivots(sample, centroids)
        centroids = np.array(
            [sample[nearest == cluster].mean(axis=0) for cluster in np.unique(nearest)]
        )
    return centroids
