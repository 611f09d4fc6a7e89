"""Tests for source mixing against a reference: iteratively redistributed targets and per-source sorted samples."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lendmill.llm import queries
from lendmill.llm.mixing import (
    MixConfig,
    allocate_copies,
    cyclic_weights,
    mix_documents,
)
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df

_rng = random.Random(0)
SOURCE_SIZES = {
    "hot": 6000,
    "Tiny": 3,
    "b": 500,
    "c": 300,
    "é": 900,
    "small": 150,
    None: 2000,
}
SOURCES = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
ROWS = [
    (doc_id, "w " * int(_rng.lognormvariate(3, 1)), None, source)
    for doc_id, source in enumerate(SOURCES)
]
EDGE_CASE_ROWS = [(*row, None, "b") for row in EDGE_CASE_DOCUMENTS] + [
    (-1, "", None, "wordless")
]


def compute_redistributed_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: position % 3 + 1 for position, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        scale = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source, weight in uncapped_weights.items()
            if scale * weight > 3 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


def validate_source_allocation(allocation):
    rows_by_source = defaultdict(list)
    for row in allocation:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in compute_redistributed_targets(sizes).items():
        rows = rows_by_source[source]
        assert {row.source_size for row in rows} == {sizes[source]} and rows[
            0
        ].target == pytest.approx(target)
        assert all(
            0 <= row.copies <= 3 and row.taken == row.copies * row.size for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
    return rows_by_source


def test_each_sample_is_prefix_of_pareto_order(spark):
    docs_df = make_documents_df(spark, ROWS)
    allocation_df = allocate_copies(docs_df, cyclic_weights(docs_df))
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id", "text"), 12) + 0.5
    ) / 2**52
    draws = dict(docs_df.select("doc_id", uniform_draw).collect())
    assert not re.search("Python|Arrow|Window", get_physical_plan(allocation_df))

    rows_by_source = validate_source_allocation(allocation_df.collect())
    assert {row.copies for row in rows_by_source["Tiny"]} == {3}
    for rows in rows_by_source.values():
        base_copies, remainder = divmod(rows[0].target, rows[0].source_size)
        assert sum(row.inclusion * row.size for row in rows) == pytest.approx(remainder)
        candidates = [row for row in rows if row.inclusion > 0]
        candidates.sort(
            key=lambda row: draws[row.doc_id]
            / (1 - draws[row.doc_id])
            * (1 - row.inclusion)
            / row.inclusion
        )
        extra_copies = [row.copies - base_copies for row in candidates]
        assert extra_copies == sorted(extra_copies, reverse=True) and set(
            extra_copies
        ) <= {0, 1}

    sorted_by_size = sorted(rows_by_source["hot"], key=lambda row: row.size)
    for half in (sorted_by_size[:3000], sorted_by_size[3000:]):
        assert sum(row.copies for row in half) == pytest.approx(
            sum(row.inclusion for row in half), rel=0.15
        )


@pytest.mark.usefixtures("split_skewed_joins")
def test_mix_replicates_rows_as_allocated_regardless_of_input_order(spark):
    rows = ROWS[::20] + EDGE_CASE_ROWS
    docs_df = make_documents_df(spark, rows)
    allocation = allocate_copies(docs_df, cyclic_weights(docs_df)).collect()
    assert len(allocation) == len(rows) and validate_source_allocation(allocation)
    mixed_df = mix_documents(
        make_documents_df(spark, rows[::-1]), cyclic_weights(docs_df)
    )
    assert mixed_df.columns == docs_df.columns
    assert_same_rows(
        mixed_df.select("doc_id"),
        [(row.doc_id,) for row in allocation for _ in range(row.copies)],
    )


@pytest.mark.usefixtures("split_hot_keys")
def test_sample_cutoff_can_fall_within_duplicate_rows(spark):
    duplicate_rows = [
        (1, "the same five words again", language, None)
        for language in ("en", "fr") * 300
    ]
    rows = [*duplicate_rows, *[(None, "three more words", None, "a")] * 130, *ROWS[:30]]
    docs_df = make_documents_df(spark, rows)
    allocation_df = allocate_copies(docs_df, cyclic_weights(docs_df))
    assert not re.search("Python|Arrow", get_physical_plan(allocation_df))
    rows_by_source = validate_source_allocation(allocation_df.collect())
    assert (
        len({row.copies for row in rows_by_source[None]})
        == len({row.copies for row in rows_by_source["a"]})
        == 2
    )

    forward_mix, reversed_mix = (
        mix_documents(
            make_documents_df(spark, input_rows), cyclic_weights(docs_df)
        ).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert Counter(forward_mix) == Counter(reversed_mix)
    copies_by_source = {
        source: sum(row.copies for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    assert Counter(row.source for row in forward_mix) == copies_by_source


def test_mix_with_custom_weights_and_volume(spark):
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, "five words in each text", None, "abc"[doc_id % 3])
            for doc_id in range(300)
        ],
    )
    weights_df = spark.createDataFrame(
        [("a", 9.0), ("b", 1.0), ("unused", 5.0)], "source string, weight double"
    )
    mixed_df = mix_documents(
        docs_df, weights_df, MixConfig(volume=0.8, max_copies=2, length_bias=0)
    )
    assert Counter(row.source for row in mixed_df.collect()) == {"a": 200, "b": 40}


def test_source_mix_meets_all_targets(spark, extracts):
    assert (
        len(validate_source_allocation(queries.source_mix(spark, extracts).collect()))
        > 3
    )
