"""Strict parsing of string columns and normalisation of values with formatting errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendmill.functions.columns import ColumnOrName, as_column

# Patterns that the entire, untrimmed string must match for each type. Spark's built-in casts are
# too lenient for auditing: they accept padding, "NaN", "yes" and a bare year.
TEXT_FORMATS = {
    "int": r"-?[0-9]{1,9}",
    "bigint": r"-?[0-9]{1,18}",
    "double": r"-?[0-9]{1,15}(\.[0-9]+)?",
    "boolean": r"true|false",
    "date": r"[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}",
}


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire string matches `pattern`. Unlike `$`, this does not allow a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def parse(text: ColumnOrName, data_type: str) -> Column:
    """Parse a string as `data_type`. Invalid values return null instead of raising an error."""
    converted = as_column(text).try_cast(data_type)
    if data_type not in TEXT_FORMATS:
        return converted
    return F.when(is_full_match(text, TEXT_FORMATS[data_type]), converted)


def normalise_text(text: ColumnOrName, data_type: str) -> Column:
    """Normalise source-system formatting so that `parse` can be retried.

    Handles padding, thousands separators, a rupee sign, integers written as "24.0", uppercase booleans and
    day-first dates.
    """
    trimmed = F.trim(text)
    if data_type == "boolean":
        return F.translate(trimmed, "TRUEFALS", "truefals")
    if data_type == "date":
        return F.regexp_replace(
            trimmed, r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1"
        )
    if data_type not in TEXT_FORMATS:
        return trimmed
    number = F.regexp_replace(F.translate(trimmed, ",", ""), r"\A₹", "")
    return number if data_type == "double" else F.regexp_replace(number, r"\.0\z", "")
