"""Tests for the quality classifier and toxicity model, covering holdout accuracy and edge cases."""

import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from lendmill.llm import quality_classifier, queries, toxicity
from lendmill.llm.labels import sample_training_examples
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_labels_df,
    generate_text,
    read_rows,
)

# Synthetic insult used as test data.
TOXIC_TEXT = "you Blorf snarg zibble"
SMALL_TRAINING_CONFIG = quality_classifier.TrainingConfig(
    shard_rows=40, steps=400, bucket_bits=14
)


def compute_holdout_confusion_matrix(
    scores, source_dir, label_col, num_folds, holdout_fold, threshold
):
    """Check that the score columns are consistent, then count holdout rows by (label, predicted)."""
    labels = dict(read_rows(source_dir, "labels", "doc_id", label_col))
    assert sorted(row.doc_id for row in scores) == sorted(
        row[0] for row in read_rows(source_dir, "documents", "doc_id")
    )
    for row in scores:
        assert row.held_out == (
            crc32(str(row.doc_id).encode()) % num_folds == holdout_fold
        )
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    return Counter(
        (labels[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in labels
    )


def test_training_examples_are_capped_and_exclude_invalid_labels_and_duplicates(spark):
    rows = list(
        enumerate(
            [
                generate_text(1, 300),
                generate_text(1, 300),
                generate_text(1, 300) + " end",
                None,
                "a",
                "b",
                "c",
            ],
            start=1,
        )
    )
    invalid_labels = [(5, 0), (5, 1), (6, None), (7, 2), (8, 1), (None, 1)]
    labels_df = make_labels_df(
        spark, [(1, 1), (1, 1), (2, 1), (3, 1), (4, 0), *invalid_labels]
    )
    docs_df = make_documents_df(spark, rows + rows + [(None, "d")])
    assert_same_rows(
        sample_training_examples(docs_df, labels_df, 100),
        [(1, 1, generate_text(1, 300)), (4, 0, "")],
    )
    assert sample_training_examples(docs_df, labels_df, 1).count() == 1


def test_quality_scores_match_softmax_of_averaged_vectors(spark):
    rows = [
        (doc_id, generate_text(doc_id, 50).replace(" ", " " if doc_id % 2 else "$$ "))
        for doc_id in range(140)
    ]
    labels_df = make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(100)])
    model = quality_classifier.train(
        make_documents_df(spark, rows + EDGE_CASE_DOCUMENTS),
        labels_df,
        SMALL_TRAINING_CONFIG,
    )
    assert (
        model.values()
        == quality_classifier.train(
            make_documents_df(spark, rows[::-1]), labels_df, SMALL_TRAINING_CONFIG
        ).values()
    ).all()

    def compute_expected_score(text):
        buckets, frequencies = quality_classifier.build_feature_bag(
            text or "", len(model.vectors)
        )
        exp_logits = np.exp(
            frequencies @ model.vectors[buckets].astype(float) @ model.weights
            + model.biases
        )
        return exp_logits[1] / exp_logits.sum()

    scores = quality_classifier.score(
        make_documents_df(spark, rows + EDGE_CASE_DOCUMENTS), model
    ).collect()
    expected = sorted(
        compute_expected_score(text) for _, text in rows + EDGE_CASE_DOCUMENTS
    )
    assert sorted(row.score for row in scores) == pytest.approx(expected, abs=1e-4)
    assert all(
        round(score) == doc_id % 2
        for doc_id, score in scores
        if doc_id in range(100, 140)
    )


def test_quality_holdout_accuracy(spark, large_extracts):
    scores = queries.quality_scores(spark, large_extracts).collect()
    confusion = compute_holdout_confusion_matrix(
        scores, large_extracts, "quality", 3, 1, 0.5
    )
    assert (
        confusion[1, 0] <= 0.02 * confusion[1, 1]
        and confusion[0, 1] <= 0.08 * confusion[0, 0]
    )


def test_find_maximal_segments_matches_brute_force():
    def brute_force_segments(scores, lo, hi):
        """Find the shortest maximum-sum segment, then recurse on both sides of it."""
        segments = [
            (start, end) for start in range(lo, hi) for end in range(start + 1, hi + 1)
        ]
        start, end = max(
            segments,
            key=lambda span: (scores[slice(*span)].sum(), span[0] - span[1]),
            default=(0, 0),
        )
        if (total := scores[start:end].sum()) <= 0:
            return []
        return [
            *brute_force_segments(scores, lo, start),
            (start, end, total),
            *brute_force_segments(scores, end, hi),
        ]

    rng = random.Random(0)
    for _ in range(400):
        scores = np.array([rng.randint(-4, 4) for _ in range(rng.randrange(18))], float)
        assert toxicity.find_maximal_segments(scores) == brute_force_segments(
            scores, 0, len(scores)
        )


def test_detects_toxic_passages_anywhere_in_long_text(spark):
    clean_rows = [
        (doc_id, generate_text(doc_id, 80) + (" snarg" if doc_id % 40 == 0 else ""))
        for doc_id in range(200)
    ]
    toxic_rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 40)} {TOXIC_TEXT} {generate_text(-doc_id, 40)}",
        )
        for doc_id in range(200, 260)
    ]
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id >= 200)) for doc_id in range(260)]
    )
    model = toxicity.train(make_documents_df(spark, clean_rows + toxic_rows), labels_df)

    long_text = f"İ😀 {generate_text(7, 20_000)} {TOXIC_TEXT}. {generate_text(8, 20_000)} {TOXIC_TEXT}"
    non_toxic_rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, f"{generate_text(9, 300)} snarg"),
        (2, "snarg " * 500),
    ]
    docs_df = make_documents_df(spark, [*non_toxic_rows, (3, long_text)])
    scores = toxicity.score(docs_df, model).collect()
    (flagged_row,) = [row for row in scores if row.score >= 0.3]
    assert [
        long_text[passage.start : passage.end] for passage in flagged_row.passages
    ] == [TOXIC_TEXT, TOXIC_TEXT]
    assert len(scores) == len(non_toxic_rows) + 1
    filtered_df = toxicity.drop_toxic(docs_df, model, 0.3)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), non_toxic_rows)


def test_lexicon_scores_tokens_by_longest_prefix_match():
    lexicon = toxicity.Lexicon(
        {"blor": 1.0, "blorf": 2.0, "blorf ": 3.0, "𐐨é ": 4.0}, other=-1.0
    )
    tokens = ["blorf", "blorfs", "blorfs", "ablorf", "blo", "𐐨é", "𐐨ée", "blort"]
    assert lexicon.scores(tokens).tolist() == [3, 2, 0, -1, -1, 4, -1, 1]
    assert lexicon.scores([]).tolist() == []


def test_detects_unseen_inflections_of_toxic_word(spark):
    def make_inflected_insults(doc_id):
        """Generate synthetic insults with suffixes unique to this document."""
        return " ".join(f"zibble{doc_id}{suffix}" for suffix in ("a", "en", "ó"))

    clean_rows = [(doc_id, generate_text(doc_id, 80)) for doc_id in range(200)]
    toxic_rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 40)} {make_inflected_insults(doc_id)} {generate_text(-doc_id, 40)}",
        )
        for doc_id in range(200, 999, 20)
    ]
    labels_df = make_labels_df(
        spark,
        [
            (doc_id, int(doc_id >= 200))
            for doc_id, _ in clean_rows[:150] + toxic_rows[:25]
        ],
    )
    docs_df = make_documents_df(spark, clean_rows + toxic_rows)
    flagged_df = toxicity.score(docs_df, toxicity.train(docs_df, labels_df)).filter(
        "score >= 0.3"
    )
    assert_same_rows(
        flagged_df.select("doc_id"), [(doc_id,) for doc_id, _ in toxic_rows]
    )


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_flags_nothing(spark, label):
    docs_df = make_documents_df(
        spark, [(doc_id, generate_text(doc_id, 30)) for doc_id in range(20)]
    )
    model = toxicity.train(
        docs_df, make_labels_df(spark, [(doc_id, label) for doc_id in range(20)])
    )
    assert {row.score for row in toxicity.score(docs_df, model).collect()} == {0.0}


def test_toxicity_holdout_accuracy(spark, large_extracts):
    scores = queries.toxicity_scores(spark, large_extracts).collect()
    confusion = compute_holdout_confusion_matrix(
        scores, large_extracts, "toxic", 4, 2, 0.3
    )
    assert (
        confusion[0, 1] <= 0.01 * confusion[0, 0]
        and confusion[1, 0] <= 0.15 * confusion[1, 1]
    )
