"""Tests for pivot-distance search against brute-force search."""

import math

import numpy as np
import pytest

from lendmill.llm import queries
from lendmill.llm.pivot_search import (
    Block,
    IndexConfig,
    build_index,
    score_bounds,
    search,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import with_clashing_columns, write_tables

TINY_BLOCKS = IndexConfig(
    sample_rows=200, rows_per_pivot=50, block_rows=24, query_rows=7, annulus_rows=5
)


def make_vectors_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>").coalesce(2)
    )


def brute_force_top_k(rows, query_rows, k):
    for query_id, query in query_rows:
        ranked = sorted(
            (-sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        )


@pytest.mark.usefixtures("split_hot_keys")
def test_search_matches_brute_force_on_clusters_ties_and_edge_cases(spark):
    rng = np.random.default_rng(0)
    clustered = rng.integers(-300, 300, (6, 5))[
        rng.integers(6, size=300)
    ] + rng.integers(-9, 9, (300, 5))
    vectors = (
        clustered.tolist()
        + rng.integers(-2, 3, (60, 5)).tolist()
        + [[50, 50, 0, 0, 0]] * 180
    )
    vectors += [
        [0] * 5,
        [],
        [7, 7],
        [2**30 + 1, 2**29 + 3, 1, 0, 0],
        [2**30 + 1, 2**29 + 3, 0, 0, 0],
        [2**30 - 1] * 3,
    ]
    rows = list(enumerate(vectors))
    query_rows = rows[::9] + rows[-6:]
    rows += [rows[1], (2, vectors[0])]
    invalid_rows = [
        (None, [1] * 5),
        (900, None),
        (901, [1, None, 1, 1, 1]),
        (902, [2**40] * 5),
    ]

    index = build_index(make_vectors_df(spark, rows + invalid_rows), TINY_BLOCKS)
    assert index.blocks.groupBy().max("size").first()[0] <= TINY_BLOCKS.block_rows
    result_df = search(
        index, make_vectors_df(spark, query_rows + query_rows[:2] + invalid_rows), 12
    )
    assert_same_rows(result_df, brute_force_top_k(rows, dict(query_rows).items(), 12))


def test_upper_bounds_hold_and_prune_distant_annuli():
    rng = np.random.default_rng(1)
    pivot = np.array([100.0, 0, 0])
    vectors = rng.integers(-10, 10, (200, 3)) + pivot
    vectors = vectors[np.argsort(np.linalg.norm(vectors - pivot, axis=1))]
    block = Block(np.arange(200), vectors, np.linalg.norm(vectors - pivot, axis=1))
    annulus_starts = np.arange(0, 200, 20)
    query_vectors = np.vstack([[0, 100, 0], rng.integers(-150, 150, (300, 3))]).astype(
        float
    )
    upper_bounds = score_bounds(query_vectors, block, pivot, annulus_starts)
    assert (
        upper_bounds
        >= np.maximum.reduceat(query_vectors @ vectors.T, annulus_starts, axis=1)
    ).all()
    assert upper_bounds[0].max() < query_vectors[0] @ query_vectors[0] / 4


def test_top_inner_products_matches_reference_sql(spark, large_extracts, rows_by_sql):
    result_df = queries.top_inner_products(spark, large_extracts)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(result_df, rows_by_sql("top_inner_products", large_extracts))


@pytest.mark.usefixtures("split_skewed_joins")
def test_top_inner_products_skips_invalid_embeddings_and_handles_fewer_than_k(
    spark, tmp_path
):
    invalid_rows = [
        (20, None),
        (40, [math.nan, 0]),
        (3, [math.inf, 0]),
        (4, [None, 1]),
        (5, [1e30, 0]),
    ]
    source_dir = write_tables(
        tmp_path,
        embeddings=[(0, [0.5, -0.01]), (1, [0.5, 0.5]), (2, [-1, 0]), *invalid_rows],
    )
    assert_same_rows(
        queries.top_inner_products(spark, source_dir),
        [(0, 1, 1, 32 * 32 - 32), (0, 2, 2, -64 * 32)],
    )
