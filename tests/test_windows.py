"""Tests that the window operators split hot keys and match a plain Spark window regardless of the split."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lendmill.operators.joins import lookup_join
from lendmill.operators.skew import SEGMENT, WindowKey, segment
from lendmill.operators.temporal import aggregate_as_of, join_as_of
from lendmill.operators.windows import (
    get_latest_per_key,
    with_row_number,
    with_running_aggregates,
    with_bounded_window,
)
from tests.comparison import assert_same_rows, get_final_plan
from tests.data import frame

pytestmark = pytest.mark.usefixtures("split_hot_keys")

SCHEMA = "key string, time int, value int"
ORDER_COLUMNS = ["time", "value"]


def make_skewed_rows(scenario):
    """Generate rows with two hot keys (one of them null) and many low-frequency keys."""
    rng = random.Random(scenario)
    keys = [rng.choice(["hot", None, f"k{rng.randrange(40)}"]) for _ in range(600)]
    if scenario == "distinct times":
        return [(key, time, rng.choice([None, 1, 5])) for time, key in enumerate(keys)]
    if scenario == "tied times":
        return [
            (key, rng.choice([None, 1, 2]), value) for value, key in enumerate(keys)
        ]
    return [(key, rng.choice([1, 1, 1, 2]), 7) for key in keys]


@pytest.fixture(params=["distinct times", "tied times", "exact copies"])
def rows(spark, request):
    return frame(spark, SCHEMA, make_skewed_rows(request.param))


def test_hot_keys_are_split_into_bounded_segments(rows):
    window_key = WindowKey.measure(["key"], rows)
    assert {row.key for row in rows.filter(window_key.is_hot).collect()} == {
        "hot",
        None,
    }
    segment_sizes_df = (
        segment(rows, window_key, ORDER_COLUMNS).rows.groupBy("key", SEGMENT).count()
    )
    assert (
        segment_sizes_df.select(F.max("count")).first()[0]
        <= 2 * window_key.segment_rows
        < 600 / 8
    )


def test_running_aggregates_match_plain_window(rows):
    plain_window = (
        Window.partitionBy("key")
        .orderBy(*ORDER_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    aggregates = {"total": F.sum, "least": F.min}
    input_df = rows.withColumns(dict.fromkeys(aggregates, F.col("value")))
    assert_same_rows(
        with_running_aggregates(
            input_df, WindowKey.measure(["key"], rows), ORDER_COLUMNS, aggregates
        ),
        rows.withColumns(
            {
                name: agg_func("value").over(plain_window)
                for name, agg_func in aggregates.items()
            }
        ),
    )


def test_bounded_window_supports_frames_larger_than_a_segment(rows):
    def build_columns(window):
        return {
            "behind": F.sum("value").over(window.rowsBetween(-45, -1)),
            "ahead": F.lead("time", 2).over(window),
        }

    assert_same_rows(
        with_bounded_window(
            rows,
            WindowKey.measure(["key"], rows),
            ORDER_COLUMNS,
            build_columns,
            before=45,
            after=2,
        ),
        rows.withColumns(
            build_columns(Window.partitionBy("key").orderBy(*ORDER_COLUMNS))
        ),
    )


def test_small_uniform_keys_are_not_marked_skewed(spark):
    assert not WindowKey.measure(
        ["key"], spark.range(5_000).select((F.col("id") % 50).alias("key"))
    ).is_skewed


def test_global_row_number_follows_code_point_order(spark):
    words = [
        f"{prefix}{number}"
        for prefix in ("a", "B", "é", "😀", '"\\')
        for number in range(40)
    ]
    df = frame(spark, "word string", [(word,) for word in words])
    expected = [
        (word, position) for position, word in enumerate(sorted(words), start=1)
    ]
    assert_same_rows(
        with_row_number(
            df, WindowKey.whole_table(spark, len(words)), ["word"], "position"
        ),
        expected,
    )


def test_latest_per_key_ranks_nulls_lowest(spark):
    df = frame(
        spark,
        SCHEMA,
        [("a", None, 9), ("a", 1, None), ("a", 1, 2), (None, 3, 3), (None, 3, 3)],
    )
    assert_same_rows(
        get_latest_per_key(df, ["key"], ORDER_COLUMNS), [("a", 1, 2), (None, 3, 3)]
    )


def test_aggregate_as_of_includes_facts_with_equal_timestamp(spark):
    rng = random.Random(3)
    events = [
        (rng.choice(["hot", "hot", "b", None]), rng.randrange(60)) for _ in range(400)
    ]
    queries, facts = events[:200], events[200:]
    queries_df = frame(spark, "key string, time int", queries)
    facts_df = frame(
        spark, "key string, since int", [*facts, ("hot", None)]
    ).withColumn("seen", F.lit(1))
    expected = [
        (
            key,
            time,
            sum(
                key is not None and fact_key == key and since <= time
                for fact_key, since in facts
            )
            or None,
        )
        for key, time in queries
    ]
    key = WindowKey.measure(["key"], queries_df, facts_df)
    assert_same_rows(
        aggregate_as_of(queries_df, facts_df, key, "time", "since", {"seen": F.sum}),
        expected,
    )


def test_join_as_of_takes_all_columns_from_latest_matching_row(spark):
    df = frame(
        spark,
        "key string, time int",
        [("a", 0), ("a", 1), ("a", 5), ("a", 5), ("b", 5)],
    )
    city_changes = [("a", 1, 0, "Pune"), ("a", 5, 1, "Agra"), ("a", 5, 2, None)]
    history_df = frame(
        spark, "key string, since int, step int, city string", city_changes
    )
    joined_df = join_as_of(
        df,
        history_df,
        WindowKey(("key",)),
        "time",
        ["since", "step"],
        ["city", "since"],
    )
    expected = [
        ("a", 0, None, None),
        ("a", 1, "Pune", 1),
        ("a", 5, None, 5),
        ("a", 5, None, 5),
        ("b", 5, None, None),
    ]
    assert_same_rows(joined_df, expected)


def test_lookup_join_matches_null_keys_only_when_enabled(spark):
    df = frame(spark, "key string", [("a",), (None,)])
    lookup_df = frame(spark, "key string, name string", [("a", "A"), (None, "nobody")])
    assert_same_rows(lookup_join(df, lookup_df, ["key"]), [("a", "A"), (None, None)])
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], match_nulls=True),
        [("a", "A"), (None, "nobody")],
    )


@pytest.mark.usefixtures("split_skewed_joins")
def test_lookup_join_against_aggregate_uses_aqe_skew_join(spark):
    df = spark.range(60_000).select(
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("key"), F.rand(1)
    )
    assert "skew=true" in get_final_plan(
        lookup_join(df, df.groupBy("key").count(), ["key"])
    )
