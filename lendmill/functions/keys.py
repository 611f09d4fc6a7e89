"""Deterministic surrogate keys, derived from column values so they are stable across rebuilds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendmill.functions.columns import ColumnOrName, as_column


def surrogate_key(*columns: ColumnOrName, separator: str = "|") -> Column:
    """Return the lowercase hex MD5 hash of the columns, cast to strings and joined with `separator`."""
    return F.md5(
        F.concat_ws(
            separator, *(as_column(column).cast("string") for column in columns)
        )
    )
