"""Bounded-size sampling for fitting models and indexes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(
    df: DataFrame, total_rows: int, max_rows: int, *key_columns: str
) -> DataFrame:
    """Return the `max_rows` rows with the lowest hash of `key_columns`, sorted by hash regardless of input order.

    Rows are prefiltered with a wide safety margin, based on the input row count `total_rows`. Otherwise, every
    partition would send `max_rows` rows to the single final task.
    """
    key_hash = F.xxhash64(*key_columns)
    fraction = (max_rows + 10 * math.sqrt(max_rows) + 100) / max(1, total_rows)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, *key_columns)
        .limit(max_rows)
    )
