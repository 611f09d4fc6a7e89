"""Tests for the SQL lookup functions and the masked view."""

import pytest
from pyspark.sql import functions as F

from lendmill.runtime import materialize
from lendmill.serving import masking
from lendmill.serving.lookups import FRAUD_SCORE
from lendmill.sources.warehouse import GOLD
from tests.comparison import assert_same_rows, get_final_plan, get_physical_plan
from tests.data import frame


@pytest.fixture
def predictions(spark, warehouse):
    schema = "transaction_id string, amount double, fraud_probability double, fraud_flag_predicted boolean, is_fraud boolean"
    rows = [
        ("T1", 5.0, 0.9, True, None),
        ("T1", 6.0, 0.2, False, False),
        ("T2", 7.0, 0.1, False, False),
    ]
    FRAUD_SCORE.register(
        warehouse.publish(GOLD, "predictions", frame(spark, schema, rows))
    )
    return rows


def test_lookup_returns_all_rows_with_exact_id_match(spark, predictions):
    assert_same_rows(FRAUD_SCORE.call(spark, "T1"), predictions[:2])
    for unknown_id in ("t1", None, "T1' OR '1' = '1"):
        assert FRAUD_SCORE.call(spark, unknown_id).isEmpty()


@pytest.mark.usefixtures("predictions")
def test_point_lookup_is_pushed_down_and_batch_lookup_uses_equi_join(spark):
    assert "EqualTo(transaction_id,T1)" in get_physical_plan(
        FRAUD_SCORE.call(spark, "T1")
    )
    lookup_df = FRAUD_SCORE.call_for_each(
        frame(spark, "id string", [("T2",), ("T2",), (None,)]), "id"
    )
    assert "NestedLoop" not in get_physical_plan(
        lookup_df
    ) and "Cartesian" not in get_physical_plan(lookup_df)
    assert_same_rows(lookup_df.select("argument", "amount"), [("T2", 7.0)])


@pytest.mark.usefixtures("split_hot_keys", "split_skewed_joins")
def test_batch_lookup_uses_skew_join_for_hot_key(spark):
    skewed_df = spark.range(60_000).select(
        F.greatest("id", F.lit(30_000)).cast("string").alias("transaction_id"),
        *(F.rand(1).alias(name) for name in ("amount", "fraud_probability")),
        *(F.lit(False).alias(name) for name in ("fraud_flag_predicted", "is_fraud")),
    )
    FRAUD_SCORE.register(materialize(skewed_df))
    result_df = FRAUD_SCORE.call_for_each(skewed_df, "transaction_id")
    assert "skew=true" in get_final_plan(result_df) and result_df.count() == 60_000


@pytest.mark.usefixtures("predictions")
def test_describe_function_includes_comment(spark):
    assert "published fraud score" in str(
        spark.sql("DESCRIBE FUNCTION EXTENDED get_fraud_score").collect()
    )


def test_pii_is_masked_unless_user_is_authorised(spark):
    # The PAN and Aadhaar values are synthetic test data.
    customers_df = frame(
        spark,
        "pan_number string, aadhaar_last4 string",
        [("ABCDE1234F", "1234"), ("SHORT", None)],
    )
    masked_rows = [("XXXXXX234F", "XXXX", False), ("XXXXXX", "XXXX", False)]
    assert_same_rows(masking.register_masked_view(customers_df), masked_rows)
    assert_same_rows(
        masking.register_masked_view(customers_df, ["someone else"]), masked_rows
    )

    masking.register_masked_view(
        customers_df, spark.sql("SELECT current_user()").first()
    )
    assert_same_rows(spark.table(masking.MASKED_VIEW).drop("authorised"), customers_df)
    assert_same_rows(
        spark.sql("SELECT mask_pan('ABCDE1234F'), mask_aadhaar('1234', NULL)"),
        [("XXXXXX234F", "XXXX")],
    )
