"""Lossless casting of raw data: values that fail to cast are preserved in a rescued data column."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmill.functions.columns import (
    ColumnOrName,
    any_of,
    quote_identifier,
    build_struct,
)
from lendmill.functions.parsing import parse, normalise_text

RESCUED = "_rescued_data"


def build_lossless_casts(
    df: DataFrame, target_types: Mapping[str, str]
) -> dict[str, Column]:
    """Build a cast expression for each column whose type differs from `target_types`; lossy casts yield null."""
    casts = {}
    for name, source_type in df.dtypes:
        target_type = target_types.get(name, source_type)
        if source_type == target_type:
            continue
        value = F.col(quote_identifier(name))
        if source_type == "string":
            casts[name] = parse(value, target_type)
        else:
            cast_value = value.try_cast(target_type)
            casts[name] = F.when(cast_value.try_cast(source_type) == value, cast_value)
    return casts


def cast_with_rescue(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast columns to `target_types` and add `_rescued_data`.

    Values that cannot be cast losslessly become null. `_rescued_data` is a JSON object mapping the
    affected column names to their original text, or null if the row has no failed casts.
    """
    casts = build_lossless_casts(df, target_types)
    if not casts:
        return df.withColumn(RESCUED, F.lit(None).cast("string"))
    rescued_values = {
        name: F.when(value.isNull(), F.col(quote_identifier(name)).cast("string"))
        for name, value in casts.items()
    }
    rescued_json = F.to_json(
        build_struct(**rescued_values), {"ignoreNullFields": "true"}
    )
    return df.withColumns(
        {
            **casts,
            RESCUED: F.when(
                F.coalesce(*rescued_values.values()).isNotNull(), rescued_json
            ),
        }
    )


def filter_rescued_rows(df: DataFrame) -> DataFrame:
    """Return the rows with at least one rescued value."""
    return df.filter(F.isnotnull(RESCUED))


def rescued_column_names() -> Column:
    """Return a row's rescued column names as a comma-separated string, in schema order."""
    return F.array_join(F.json_object_keys(RESCUED), ",")


def rescued_text(column: str) -> Column:
    """Return the original text of `column` if it was rescued, otherwise null."""
    return _parse_rescued_data()[column]


def explode_rescued_values(df: DataFrame, id_col: str) -> DataFrame:
    """Return one row per rescued value with `record_id`, `column_name` and `raw_value`."""
    return filter_rescued_rows(df).select(
        F.col(id_col).alias("record_id"),
        F.explode(_parse_rescued_data()).alias("column_name", "raw_value"),
    )


def parse_rescued_text(text: ColumnOrName, data_type: str) -> Column:
    """Normalise rescued text and parse it as `data_type`; return null if parsing still fails."""
    return parse(normalise_text(text, data_type), data_type)


def repair(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Move recoverable values from `_rescued_data` back into the columns listed in `target_types`."""
    rescued_map = F.col("_texts")
    parsed_values = {
        name: parse_rescued_text(rescued_map[name], data_type)
        for name, data_type in target_types.items()
    }

    def is_unrecovered(column_name: Column, _text: Column) -> Column:
        return ~any_of(
            (column_name == name) & value.isNotNull()
            for name, value in parsed_values.items()
        )

    repaired_values = {
        name: F.coalesce(quote_identifier(name), value)
        for name, value in parsed_values.items()
        if name in df.columns
    }
    remaining_json = F.nullif(
        F.to_json(F.map_filter(rescued_map, is_unrecovered)), F.lit("{}")
    )
    return (
        df.withColumn("_texts", _parse_rescued_data())
        .withColumns({**repaired_values, RESCUED: remaining_json})
        .drop("_texts")
    )


def _parse_rescued_data() -> Column:
    return F.from_json(RESCUED, "map<string, string>")
