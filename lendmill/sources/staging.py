"""Staging views that expose each entity with exactly its declared columns and types. They are not materialized."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.operators.joins import union_all
from lendmill.operators.rescue import build_lossless_casts
from lendmill.runtime import map_concurrently, create_local_dataframe
from lendmill.sources.entities import ENTITIES, TRANSACTIONS, Entity
from lendmill.sources.raw import RawTables, open_raw_tables

# Behavioural features that a transaction source may precompute. When present, staging keeps them
# with a suffix to distinguish them from the ones the warehouse recomputes.
SOURCE_FEATURES = {
    "velocity_1hr": "int",
    "velocity_24hr": "int",
    "amount_vs_30d_avg_ratio": "double",
    "is_new_device": "boolean",
    "is_new_merchant_category": "boolean",
    "is_night_transaction": "boolean",
    "time_since_last_txn_mins": "double",
}
SOURCE_SUFFIX = "_source"

_ENTITIES_BY_VIEW_NAME = {entity.view_name: entity for entity in ENTITIES}


class MissingColumnsError(ValueError):
    """Raised when a raw table is missing required columns."""


def stage_records(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Project raw records onto the declared schema, keeping every row.

    Values that cannot be cast losslessly become null, and leading underscores are stripped from the
    CDC metadata column names.
    """
    raw_columns = raw_df.columns
    if missing := [name for name in entity.types if name not in raw_columns]:
        raise MissingColumnsError(
            f"The raw table {entity.name} lacks the declared columns {', '.join(missing)}."
        )
    features = {
        col: dtype
        for col, dtype in SOURCE_FEATURES.items()
        if entity == TRANSACTIONS and col in raw_columns
    }
    column_types = entity.types | features
    staged_df = (
        raw_df if raw_columns == list(column_types) else raw_df.select(*column_types)
    )
    if casts := build_lossless_casts(raw_df, column_types):
        staged_df = staged_df.withColumns(casts)
    cdc_renames = {
        name: name.removeprefix("__") for name in column_types if name.startswith("__")
    }
    return staged_df.withColumnsRenamed(
        cdc_renames | {name: name + SOURCE_SUFFIX for name in features}
    )


class Staging:
    """Staging views over a set of raw tables, keyed by entity: `staging[TRANSACTIONS]` returns a DataFrame."""

    def __init__(self, raw_tables: RawTables) -> None:
        self.raw = raw_tables
        self.spark = raw_tables.spark
        self._views: dict[Entity, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, source: str) -> Staging:
        """Open the staging views over a directory of extracts or a warehouse; see `open_raw_tables`."""
        return cls(open_raw_tables(spark, source))

    def __getitem__(self, entity: Entity) -> DataFrame:
        if entity not in self._views:
            self._views[entity] = stage_records(self.raw.records(entity), entity)
        return self._views[entity]

    def view(self, name: str) -> DataFrame:
        """Return a view by name, e.g. `stg_customers`."""
        return self[_ENTITIES_BY_VIEW_NAME[name]]

    def register(self) -> None:
        """Register all staging views as Spark SQL temporary views."""
        map_concurrently(
            self.spark,
            lambda entity: self[entity].createOrReplaceTempView(entity.view_name),
            ENTITIES,
        )

    def describe(self) -> DataFrame:
        """Return one row per view and column with its data type, the view's row count and the non-null count."""
        metadata = [
            {
                "view_name": name,
                "position": position,
                "column_name": column,
                "data_type": dtype.removesuffix("_ntz"),
            }
            for name in _ENTITIES_BY_VIEW_NAME
            for position, (column, dtype) in enumerate(self.view(name).dtypes)
        ]
        schema = "view_name string, position int, column_name string, data_type string"
        counts_df = union_all(
            map_concurrently(self.spark, self._count_values, _ENTITIES_BY_VIEW_NAME)
        )
        profile_df = counts_df.join(
            create_local_dataframe(self.spark, metadata, schema),
            ["view_name", "position"],
        )
        return profile_df.select(
            "view_name", "column_name", "data_type", "row_count", "non_null_count"
        )

    def _count_values(self, name: str) -> DataFrame:
        view_df = self.view(name)
        return view_df.select(
            F.lit(name).alias("view_name"),
            F.count("*").alias("row_count"),
            F.posexplode(F.array(*map(F.count, view_df.columns))).alias(
                "position", "non_null_count"
            ),
        )
