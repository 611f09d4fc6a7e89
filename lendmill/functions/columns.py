"""Helpers for composing column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from string import Formatter
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quote_identifier(name: str) -> str:
    """Quote a Spark SQL identifier with backticks, escaping any embedded backticks."""
    escaped = name.replace("`", "``")
    return f"`{escaped}`"


def is_true(condition: ColumnOrName) -> Column:
    """Return whether the condition is true, treating null as false."""
    return as_column(condition).eqNullSafe(True)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def coalesce_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def build_struct(**fields: Any) -> Column:
    """Build a struct from the given fields. Non-Column values, including strings, become literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def explode_records(records: Iterable[Column]) -> Column:
    """Explode structs into one row each in a `select`. Structs of aggregates yield a multi-row report in one scan."""
    return F.inline(F.array(*records))


def concat_matching_labels(
    conditions: Mapping[str, Column], separator: str = ","
) -> Column:
    """Concatenate the labels whose conditions are true, in the given order. Return null if none match."""
    matching_labels = (
        F.when(condition, label) for label, condition in conditions.items()
    )
    return F.nullif(F.concat_ws(separator, *matching_labels), F.lit(""))


def render_template(template: str) -> Column:
    """Replace each `{column}` placeholder with the column's string value. Return null if any value is null."""
    parts = []
    for literal_text, column_name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal_text))
        if column_name:
            parts.append(F.col(column_name).cast("string"))
    return F.concat(*parts)
