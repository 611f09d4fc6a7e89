"""Brute-force reference implementation of the behaviour features, computed row by row with exact fractions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction

from tests.data import Record

TIME_COLUMN = "transaction_timestamp"
IDENTITY_COLUMNS = ("transaction_id", "customer_id", TIME_COLUMN, "amount")


def compute_behaviour_features(records: Sequence[Record]) -> list[tuple]:
    """Return one tuple per transaction: its `IDENTITY_COLUMNS` values followed by its seven features."""
    sorted_records = sorted(
        records,
        key=lambda row: [(row[name] is not None, row[name]) for name in _SORT_COLUMNS],
    )
    results = []
    for customer_id in {row["customer_id"] for row in records}:
        history = [row for row in sorted_records if row["customer_id"] == customer_id]
        results += [
            _compute_row_features(row, previous, history)
            for previous, row in zip([None, *history], history)
        ]
    return results


_SORT_COLUMNS = (
    TIME_COLUMN,
    "transaction_id",
    "amount",
    "created_at",
    "merchant_category",
    "device_id",
)


def _compute_row_features(
    row: Record, previous: Record | None, history: Sequence[Record]
) -> tuple:
    def get_window_rows(min_age: timedelta, max_age: timedelta) -> list[Record]:
        return [
            other
            for other in history
            if min_age <= row[TIME_COLUMN] - other[TIME_COLUMN] <= max_age
        ]

    zero, second = timedelta(0), timedelta(seconds=1)
    device = row["device_id"]
    category = row["merchant_category"]
    gap_seconds = (
        previous
        and (
            row[TIME_COLUMN].replace(microsecond=0)
            - previous[TIME_COLUMN].replace(microsecond=0)
        )
        // second
    )
    return (
        *(row[name] for name in IDENTITY_COLUMNS),
        len(get_window_rows(zero, timedelta(hours=1))),
        len(get_window_rows(zero, timedelta(hours=24))),
        _ratio_to_mean(
            row["amount"],
            [other["amount"] for other in get_window_rows(second, timedelta(days=30))],
        ),
        device is not None
        and not any(
            other["device_id"] == device and other[TIME_COLUMN] < row[TIME_COLUMN]
            for other in history
        ),
        category is not None
        and all(
            other["merchant_category"] != category
            for other in get_window_rows(second, timedelta(90))
        ),
        not 5 <= row[TIME_COLUMN].hour <= 22,
        None if gap_seconds is None else _round_half_up(Fraction(gap_seconds, 60), 2),
    )


def _ratio_to_mean(
    amount: float | None, prior_amounts: Sequence[float | None]
) -> float | None:
    if amount is None:
        return None
    baseline = [
        Fraction(str(value)) for value in prior_amounts if value is not None
    ] or [Fraction(str(amount))]
    return (
        _round_half_up(Fraction(str(amount)) * len(baseline) / sum(baseline), 4)
        if sum(baseline)
        else None
    )


def _round_half_up(value: Fraction, places: int) -> float:
    return (
        math.copysign(math.floor(abs(value) * 10**places + Fraction(1, 2)), value)
        / 10**places
    )
