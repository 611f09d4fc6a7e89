"""Tests for lookback features when segments are much shorter than the window frames, as they are at scale."""

import dataclasses
import random

import pytest
from pyspark.sql import functions as F

from lendmill.operators.lookback import (
    FirstSeen,
    RecentlySeen,
    TrailingSum,
    with_lookback_features,
)
from lendmill.operators.skew import WindowKey
from tests.comparison import assert_same_rows
from tests.data import frame

pytestmark = pytest.mark.usefixtures("split_hot_keys")


def make_segmented_key(df, segment_rows):
    key = WindowKey.measure(["key"], df)
    assert key.is_skewed
    return dataclasses.replace(key, segment_rows=segment_rows)


@pytest.mark.parametrize(("moments", "segment_rows"), [(2_000, 7), (60, 2), (12, 3)])
def test_lookback_features_match_brute_force(spark, moments, segment_rows):
    rng = random.Random(moments)
    times = rng.sample(range(-moments, moments), moments)
    rows = [
        (
            rng.choice("aaabbbc"),
            rng.choice(times),
            rng.choice([-3, 0, 5]),
            rng.choice("xxyz"),
        )
        for _ in range(500)
    ]
    window_frames = {"short": (0, 3), "middle": (0, moments // 4), "long": (2, moments)}

    def compute_expected_row(index, row, sorted_rows):
        key, time, _, place = row
        history = [other for other in sorted_rows if other[0] == key]
        age_value_pairs = [
            (time - event_time, value) for _, event_time, value, _ in history
        ]
        sums = (
            sum(value for age, value in age_value_pairs if low <= age <= high)
            for low, high in window_frames.values()
        )
        visit_times = [
            event_time
            for _, event_time, _, event_place in history
            if event_place == place
        ]
        previous_time = (
            sorted_rows[index - 1][1]
            if index and sorted_rows[index - 1][0] == key
            else None
        )
        return (
            *row,
            *sums,
            min(visit_times),
            any(2 <= time - visit_time <= moments // 3 for visit_time in visit_times),
            previous_time,
        )

    df = frame(spark, "key string, time bigint, value int, place string", rows)
    result_df = with_lookback_features(
        df,
        make_segmented_key(df, segment_rows),
        ["time", "value", "place"],
        {
            name: TrailingSum(F.col("value"), high, low)
            for name, (low, high) in window_frames.items()
        },
        {
            "since": FirstSeen("place"),
            "is_familiar": RecentlySeen("place", moments // 3, 2),
        },
    )
    sorted_rows = sorted(rows)
    assert_same_rows(
        result_df.fillna(False),
        [
            compute_expected_row(*indexed_row, sorted_rows)
            for indexed_row in enumerate(sorted_rows)
        ],
    )


def test_trailing_sum_spans_thousands_of_segments(spark):
    events_df = spark.range(40_000).select(
        F.lit("hot").alias("key"), F.col("id").alias("time")
    )
    result_df = with_lookback_features(
        events_df,
        make_segmented_key(events_df, 4),
        ["time"],
        {"recent": TrailingSum(F.lit(1), 15_000, 10)},
    )
    expected = [
        ("hot", time, max(min(time, 15_000) - 9, 0), time - 1 if time else None)
        for time in range(40_000)
    ]
    assert_same_rows(result_df, expected)
