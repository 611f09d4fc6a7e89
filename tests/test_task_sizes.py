"""Tests that task sizes for behaviour features stay bounded as the table grows."""

import pytest
from pyspark.sql import functions as F

from lendmill.marts.behaviour import with_behaviour
from lendmill.operators.lookback import FirstSeen, TrailingSum, with_lookback_features
from lendmill.operators.skew import HOT_KEY_ROWS, WINDOW_TASK_ROWS, WindowKey
from lendmill.runtime import session_settings
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    "customer", ["id % 1999", "if(id % 4 = 0, -1, id % 1999)"], ids=["even", "one busy"]
)
def test_partition_size_stays_bounded_for_large_table(spark, customer):
    df = spark.range(20_000).selectExpr(
        f"{customer} AS customer", "id AS time", "id % 3 AS device"
    )
    feature_args = (
        ["time"],
        {"recent": TrailingSum(F.lit(1), 2500)},
        {"since": FirstSeen("device")},
    )
    with session_settings(spark, {HOT_KEY_ROWS: "200", WINDOW_TASK_ROWS: "800"}):
        result_df = with_lookback_features(
            df, WindowKey.measure(["customer"], df), *feature_args
        )
        partitions_pdf = result_df.withColumn("task", F.spark_partition_id()).toPandas()
        assert partitions_pdf.task.value_counts().max() < 2000
        assert_same_rows(
            result_df,
            with_lookback_features(df, WindowKey(("customer",)), *feature_args),
        )


def test_oversized_keys_are_marked_skewed_even_when_uniformly_distributed(spark):
    df = spark.range(15_000_000).selectExpr("id % 10 AS customer")
    assert WindowKey.measure(["customer"], df).is_skewed


def test_customer_over_task_row_limit_is_split_even_within_per_core_share(spark):
    transactions_df = spark.range(20_000).selectExpr(
        "string(id) AS transaction_id",
        "string(if(id % 10 = 0, -1, id % 1999)) AS customer_id",
        "timestampadd(HOUR, id, timestamp_ntz '2024-01-01 00:00:00') AS transaction_timestamp",
        "double(id % 97) AS amount",
        "transaction_timestamp AS created_at",
        "string(id % 7) AS merchant_category",
        "string(id % 3) AS device_id",
    )
    expected_df = with_behaviour(transactions_df)
    with session_settings(spark, {HOT_KEY_ROWS: "200", WINDOW_TASK_ROWS: "500"}):
        result_df = with_behaviour(transactions_df)
        partitions_pdf = result_df.withColumn("task", F.spark_partition_id()).toPandas()
        assert partitions_pdf.task.value_counts().max() < 1500
        assert_same_rows(result_df, expected_df)
