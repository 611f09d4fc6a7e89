"""Edge case tests for column expressions."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lendmill.functions.clock import (
    to_epoch_micros,
    calendar_months_between,
    truncate_to_seconds,
)
from lendmill.functions.columns import render_template, concat_matching_labels
from lendmill.functions.lending import dpd_category, is_invalid_transition
from lendmill.functions.money import (
    to_decimal_amount,
    combine_to_millionths,
    rounded_ratio,
    split_amount,
    sum_amounts,
)
from lendmill.functions.parsing import parse, normalise_text
from tests.data import frame


def evaluate(spark, schema, inputs, expression):
    """Map each input (a scalar or a tuple of column values) to the result of `expression`."""
    rows = [item if isinstance(item, tuple) else (item,) for item in inputs]
    return dict(
        zip(
            inputs,
            (
                value
                for (value,) in frame(spark, schema, rows).select(expression).collect()
            ),
        )
    )


# The malformed strings are synthetic test data.
@pytest.mark.parametrize(
    ("data_type", "fitting", "misfits"),
    [
        (
            "int",
            {"750": 750, "-1": -1, "007": 7},
            [" 750", "750\n", "24.0", "७५०", "1234567890", "+1", "NH"],
        ),
        (
            "double",
            {"0.5": 0.5, "-12": -12.0},
            ["NaN", "1e3", "1,000.00", ".5", "5.", "Infinity"],
        ),
        ("boolean", {"true": True, "false": False}, ["TRUE", "yes", "1", "true "]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-30", "31/01/2025", "2025", "0999-01-01", "2025-1-1"],
        ),
    ],
)
def test_parse_accepts_only_the_exact_format(spark, data_type, fitting, misfits):
    expected = fitting | dict.fromkeys([*misfits, "", None])
    assert (
        evaluate(spark, "text string", expected, parse("text", data_type)) == expected
    )


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        ("int", {" 750 ": 750, "24.0": 24, "1,200": 1200, "24.5": None, "\t1": None}),
        ("double", {"₹1,35,000.50": 135000.5, "₹₹5": None, "NaN": None}),
        ("boolean", {" TRUE": True, "False": False, "Y": None}),
        (
            "date",
            {"31/01/2025": date(2025, 1, 31), "30/02/2025": None, "1/1/2025": None},
        ),
    ],
)
def test_normalise_text_repairs_only_known_formats(spark, data_type, expected):
    assert (
        evaluate(
            spark,
            "text string",
            expected,
            parse(normalise_text("text", data_type), data_type),
        )
        == expected
    )


def test_dpd_category_boundaries(spark):
    categories = {
        "STANDARD": [0],
        "SPECIAL_MENTION": [-1, 1, 90],
        "SUB_STANDARD": [91, 180],
        "DOUBTFUL_1": [181, 270],
        "DOUBTFUL_2": [271, 360],
        "LOSS": [361, None],
    }
    expected = {
        days: category
        for category, boundaries in categories.items()
        for days in boundaries
    }
    assert evaluate(spark, "days int", expected, dpd_category("days")) == expected


def test_invalid_status_transitions_are_flagged(spark):
    valid = [
        (None, "NPA"),
        (None, None),
        ("CURRENT", "30_DPD"),
        ("CLOSED", "CLOSED"),
        ("90_DPD", "CURRENT"),
    ]
    invalid = [
        ("30_DPD", "90_DPD"),
        ("CLOSED", "CURRENT"),
        ("CURRENT", None),
        ("current", "current"),
        ("NPA", "NPA "),
    ]
    expected = dict.fromkeys(valid, False) | dict.fromkeys(invalid, True)
    assert (
        evaluate(
            spark,
            "old string, new string",
            expected,
            is_invalid_transition("old", "new"),
        )
        == expected
    )


def test_ratios_round_half_away_from_zero(spark):
    expected = {
        (1.005, 1.0): 1.01,
        (-1.005, 1.0): -1.01,
        (1.0, -8.0): -0.13,
        (10_049_999.99, 10_000_000.0): 1.0,
        (2.0, 3.0): 0.67,
        (1e17, 0.01): 1e19,
        (1.0, 0.0): None,
        (None, 1.0): None,
    }
    ratio = rounded_ratio(to_decimal_amount("top"), to_decimal_amount("bottom"), 2)
    assert evaluate(spark, "top double, bottom double", expected, ratio) == expected


def test_rounded_ratio_does_not_return_negative_zero(spark):
    assert (
        str(spark.range(1).select(rounded_ratio(F.lit(-1), F.lit(1000), 2)).first()[0])
        == "0.0"
    )


def test_sum_amounts_is_exact(spark):
    amounts_df = frame(
        spark, "amount double", [(0.1,), (0.2,), (1e15,), (-1e15,), (None,)]
    )
    assert amounts_df.select(sum_amounts("amount")).first()[0] == 0.3


def test_sum_amounts_handles_extreme_magnitudes(spark):
    rows = [("huge", 2e18), ("huge", 1e6), ("tiny", 1e-9), ("none", None)]
    amounts_df = frame(spark, "kind string, amount double", rows)
    totals = dict(amounts_df.groupBy("kind").agg(sum_amounts("amount")).collect())
    assert totals == {"huge": 2e18 + 1e6, "tiny": 1e-9, "none": None}


def test_decimal_overflow_error_reports_the_amount(spark):
    with pytest.raises(PySparkException, match="The amount 2.0E18 is out of range"):
        evaluate(spark, "amount double", [2e18], to_decimal_amount("amount"))


def test_split_amount_is_lossless(spark):
    expected = {
        370606.63: 370_606_630_000,
        -0.5: -500_000,
        0.000001: 1,
        None: None,
        1e19: 1e25,
        2.5e-7: 0.25,
    }
    assert (
        evaluate(
            spark,
            "amount double",
            expected,
            combine_to_millionths(*split_amount("amount")),
        )
        == expected
    )


def test_epoch_seconds_ignore_daylight_saving_and_round_down(spark):
    expected = {
        datetime(2024, 3, 10, 2, 30): 1_710_037_800,
        datetime(1970, 1, 1, 0, 0, 1, 999_999): 1,
        datetime(1969, 12, 31, 23, 59, 59, 500_000): -1,
    }
    assert (
        evaluate(
            spark,
            "time timestamp_ntz",
            expected,
            truncate_to_seconds(to_epoch_micros("time")),
        )
        == expected
    )


def test_calendar_months_between_ignores_day_of_month(spark):
    expected = {
        (date(2024, 1, 31), date(2024, 2, 1)): 1,
        (date(2025, 1, 1), date(2023, 12, 31)): -13,
    }
    assert (
        evaluate(
            spark,
            "one date, other date",
            expected,
            calendar_months_between("one", "other"),
        )
        == expected
    )


def test_labels_preserve_order_and_are_null_when_none_match(spark):
    labels = concat_matching_labels(
        {"even": F.col("n") % 2 == 0, "big": F.col("n") > 5}
    )
    expected = {8: "even,big", 7: "big", 1: None, None: None}
    assert evaluate(spark, "n int", expected, labels) == expected


def test_render_template_propagates_nulls(spark):
    assert evaluate(spark, "n int", [3, None], render_template("seen {n} times")) == {
        3: "seen 3 times",
        None: None,
    }
