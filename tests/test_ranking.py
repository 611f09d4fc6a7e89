"""Tests that compare ranking metrics with brute-force reference calculations."""

import random

import pytest

from lendmill.operators.ranking import ranking_metrics
from tests.comparison import assert_same_rows
from tests.data import frame


@pytest.mark.usefixtures("either_route")
def test_metrics_handle_ties_and_nulls(spark):
    rng = random.Random(2)
    labels = [rng.random() < 0.2 for _ in range(400)]
    rows = [(label, round(rng.gauss(label, 1), 1)) for label in labels] + [
        (True, 0.0),
        (False, -0.0),
    ]
    positives, negatives = (
        [score for label, score in rows if label is target_label]
        for target_label in (True, False)
    )

    def count_at_or_above(scores, threshold):
        return sum(score >= threshold for score in scores)

    u_statistic = sum(
        (pos_score > neg_score) + (pos_score == neg_score) / 2
        for pos_score in positives
        for neg_score in negatives
    )
    tpr_fpr_gaps = (
        count_at_or_above(positives, threshold) / len(positives)
        - count_at_or_above(negatives, threshold) / len(negatives)
        for _, threshold in rows
    )
    precisions = [
        count_at_or_above(positives, score)
        / count_at_or_above(positives + negatives, score)
        for score in positives
    ]
    expected_metrics = (
        u_statistic / len(positives) / len(negatives),
        max(tpr_fpr_gaps),
        sum(precisions) / len(positives),
    )

    df = frame(spark, "label boolean, score double", [*rows, (None, 9.0), (True, None)])
    assert_same_rows(
        ranking_metrics(df, "label", ["score"]),
        [("score", len(positives), len(negatives), *expected_metrics)],
    )


def test_metrics_are_null_unless_both_classes_are_present(spark):
    df = frame(
        spark, "label int, one double, none double", [(1, 0.5, None), (0, None, None)]
    )
    expected = [("one", 1, 0, None, None, None), ("none", 0, 0, None, None, None)]
    assert_same_rows(ranking_metrics(df, "label", ["one", "none"]), expected)
