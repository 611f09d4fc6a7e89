"""Tests for text statistics against a Python reference, and for the calibrated cutoffs' false rejection bound."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lendmill.llm import queries
from lendmill.llm.quality_rules import (
    allowed_failures,
    calibrate,
    filter_by_rules,
    apply_cutoffs,
    measure,
)
from lendmill.runtime import materialize
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_labels_df,
    generate_text,
    read_rows,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_counts(doc_id, text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    text = text or ""
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_text_with_symbols(seed, n_symbols):
    return generate_text(seed, 60) + " " + "#" * n_symbols


def test_counts_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "<\t"], [9, 3, 2, 1], k=size))
        for size in range(0, 120, 3)
    ]
    boundary_texts = [
        "x " * 7,
        "x " * 8,
        "x " * 9,
        "a b\n \na b\n \na b \n",
        "a b c d e f g h 1 2 a b c d e f g h",
    ]
    rows = [*enumerate(repetitive_texts + boundary_texts), *EDGE_CASE_DOCUMENTS]
    stats_df = measure(make_documents_df(spark, rows))
    assert_same_rows(
        stats_df.select(*BASE_COLUMNS), [compute_base_counts(*row) for row in rows]
    )
    assert not re.search("Python|Arrow", get_physical_plan(stats_df))


def test_allowed_failures_matches_exact_binomial_quantile(spark):
    def compute_exact_quantile(trials):
        tails = (
            sum(math.comb(trials, i) * 19 ** (trials - i) for i in range(k + 1))
            for k in range(trials + 1)
        )
        return next(k for k, tail in enumerate(tails) if 80 * tail > 20**trials) - 1

    sample_sizes = [0, 1, 85, 86, 130, 1000, 4000]
    actual = (
        spark.range(1)
        .select(*(allowed_failures(F.lit(size), 0.05, 1 / 80) for size in sample_sizes))
        .first()
    )
    assert list(actual) == [compute_exact_quantile(size) for size in sample_sizes]


def test_calibration_relaxes_cutoffs_per_stratum_and_skips_sparse_strata(spark):
    rng = random.Random(1)
    # Good documents have no symbols, except in the "code" stratum, where they can have as many as bad documents.
    good_rows = [
        (doc_id, make_text_with_symbols(doc_id, 0), "plain") for doc_id in range(600)
    ]
    for doc_id in range(600, 900):
        good_rows.append(
            (
                doc_id,
                make_text_with_symbols(doc_id, 0 if doc_id % 6 else rng.randrange(400)),
                "code",
            )
        )
    bad_rows = [
        (doc_id, make_text_with_symbols(doc_id, rng.randrange(20, 200)), "plain")
        for doc_id in range(1000, 4000)
    ]
    sparse_stratum_rows = [
        (5000, make_text_with_symbols(0, 0), None),
        (5001, make_text_with_symbols(1, 150), None),
    ]
    stats_df = materialize(
        measure(make_documents_df(spark, good_rows + bad_rows + sparse_stratum_rows))
    )
    labels = (
        [(row[0], 1) for row in good_rows]
        + [(row[0], 0) for row in bad_rows]
        + [(5000, 1), (5001, 0)]
    )
    calibration_df = calibrate(
        stats_df, make_labels_df(spark, labels + [(None, 1), (0, None), (1, 1)])
    )

    cutoffs = {
        row.stratum[0]: row.cutoffs["symbols"] for row in calibration_df.collect()
    }
    assert (
        cutoffs.keys() == {"plain", "code"} and cutoffs["code"] > 10 * cutoffs["plain"]
    )
    kept_by_id = dict(
        apply_cutoffs(stats_df, calibration_df).select("doc_id", "kept").collect()
    )
    assert not any(kept_by_id[row[0]] for row in bad_rows) and kept_by_id[5001]
    for stratum in ("plain", "code"):
        kept_flags = [kept_by_id[row[0]] for row in good_rows if row[2] == stratum]
        assert kept_flags.count(False) <= 0.05 * len(kept_flags)


def test_only_base_rules_apply_without_labels(spark):
    result_df = filter_by_rules(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), make_labels_df(spark, [])
    )
    expected = [
        (row[0], not compute_base_counts(*row)[-1]) for row in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(result_df.select("doc_id", "kept"), expected)


def test_allowed_failures_rejects_invalid_risk():
    with pytest.raises(ValueError):
        allowed_failures(None, 0.0, 0.05)


def test_quality_rules_keep_high_quality_and_reject_low_quality_documents(
    spark, extracts
):
    result = queries.quality_rules(spark, extracts).collect()
    documents = read_rows(extracts, "documents", "doc_id", "text")
    assert_same_rows(
        [row[: len(BASE_COLUMNS)] for row in result],
        [compute_base_counts(*row) for row in documents],
    )
    labels = dict(read_rows(extracts, "labels", "doc_id", "quality"))
    confusion = Counter(
        (labels.get(row.doc_id), row.kept) for row in result if not row.base_failed
    )
    assert (
        confusion[1, False] <= 0.02 * confusion[1, True]
        and confusion[0, False] > confusion[0, True]
    )
