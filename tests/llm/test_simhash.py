"""Tests for SimHash fingerprints, near-duplicate pairs and groups against a brute-force reference."""

import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from lendmill.llm import queries
from lendmill.llm.hamming import (
    allocate_thresholds,
    group_correlated_bits,
    fit_layout,
    find_near_pairs,
)
from lendmill.llm.simhash import drop_near_duplicates
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    read_rows,
    write_tables,
)


def compute_reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_reference_groups(rows):
    fingerprints = [compute_reference_fingerprint(text) for _, text in rows]
    groups = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in combinations(groups, 2):
        if (left ^ right).bit_count() <= 2:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    docs_with_id = [
        (doc_id, fingerprint)
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
        if doc_id is not None
    ]
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        yield doc_id, f"{fingerprint:016x}", min(
            (
                other_id
                for other_id, other in docs_with_id
                if other in groups[fingerprint]
            ),
            default=None,
        )


def make_near_duplicate_chain(num_docs):
    """Yield documents that each differ from the previous one by one word, so the first and last are dissimilar."""
    words = generate_text(11, 1500).split()
    for i in range(num_docs):
        words[i * 7] = f"edit{i}"
        yield 20_000 - i, " ".join(words)


@pytest.mark.parametrize(
    ("max_distance", "probe_cost"), [(0, 8), (2, 8), (2, 0.01), (3, 1)]
)
def test_finds_near_pairs_in_sparse_and_dense_regions(spark, max_distance, probe_cost):
    rng = random.Random(0)

    def flip_random_bits(fingerprint, num_bits):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    base_values = [rng.getrandbits(64) for _ in range(300)]
    values = {
        0,
        2**64 - 1,
        2**63,
        *base_values,
        *(flip_random_bits(value, rng.randint(1, 4)) for value in base_values),
    }
    values |= {flip_random_bits(base_values[0], rng.randint(1, 3)) for _ in range(500)}
    values |= {base_values[1] >> 12 << 12 | rng.getrandbits(12) for _ in range(300)}
    signed_values = sorted(np.array(list(values), np.uint64).view(np.int64).tolist())
    expected = [
        pair
        for pair in combinations(signed_values, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint long"
    ).coalesce(2)
    assert_same_rows(
        find_near_pairs(
            fingerprints_df, max_distance, probe_cost=probe_cost
        ).distinct(),
        expected,
    )


def test_allocate_thresholds_returns_minimum_cost_valid_allocation():
    costs = (
        np.random.default_rng(0)
        .integers(1, 50, (40, 3, 4))
        .cumsum(axis=2)
        .astype(float)
    )
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 4), repeat=3)
        if sum(allocation) == 3 - 3 + 1
    ]
    for cost_table, thresholds, cost in zip(costs, *allocate_thresholds(costs)):
        total_costs = {
            allocation: sum(
                cost_table[partition, t]
                for partition, t in enumerate(allocation)
                if t >= 0
            )
            for allocation in valid_allocations
        }
        assert total_costs[tuple(thresholds)] == cost == min(total_costs.values())


def test_skips_skewed_partition_and_widens_partitions_for_large_corpora():
    sample = np.random.default_rng(0).integers(-(2**63), 2**63, 500)
    layout = fit_layout(sample, 10**6, 2)
    thresholds, _ = allocate_thresholds(
        layout.costs(np.array([[0, 0, 0], [0, 5000, 0]]))
    )
    assert (
        thresholds[0].tolist() == [0, 0, 0]
        and thresholds[1, 1] == -1
        and thresholds[1].sum() == 0
    )
    assert len(fit_layout(sample, 10**10, 2).masks) == 2


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    correlated_mask = sum(1 << bit for bit in (3, 17, 30, 44, 61))
    sample = (
        rng.integers(-(2**63), 2**63, 500) & ~correlated_mask
        | rng.integers(2, size=500) * correlated_mask
    )
    masks = group_correlated_bits(sample, 3)
    assert sum(masks) == -1 and correlated_mask in [
        mask & correlated_mask for mask in masks
    ]


def test_simhash_groups_matches_brute_force(spark, small_extracts, tmp_path):
    rows = [
        *read_rows(small_extracts, "documents", "doc_id", "text"),
        *make_near_duplicate_chain(60),
        *EDGE_CASE_DOCUMENTS,
    ]
    expected = list(compute_reference_groups(rows))
    assert (
        len({(fingerprint, group_id) for _, fingerprint, group_id in expected})
        > len({group_id for _, _, group_id in expected}) + 10
    )
    assert_same_rows(
        queries.simhash_groups(spark, write_tables(tmp_path, documents=rows)), expected
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_DOCUMENTS,
            (None, generate_text(4, 30)),
            (77, generate_text(3, 60).upper().replace("É", "é")),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [
        EDGE_CASE_DOCUMENTS[i][0] for i in (0, 3, 4, 5, 6, 7, 8, 12, 13)
    ] + [77]
    assert_same_rows(
        deduplicated_df.select("doc_id", "row"),
        [(doc_id, "extra") for doc_id in expected_ids],
    )
