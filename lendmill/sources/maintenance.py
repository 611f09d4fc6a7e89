"""Raw table maintenance: auditing and repairing rescued values, and clustering for fast lookups."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmill.functions.columns import any_of
from lendmill.operators.joins import union_all
from lendmill.operators.rescue import parse_rescued_text, repair, explode_rescued_values
from lendmill.runtime import map_concurrently
from lendmill.sources.entities import ENTITIES_WITH_TEXT, TRANSACTIONS, Entity
from lendmill.sources.warehouse import BRONZE, Warehouse

TRANSACTION_CLUSTER_KEYS = ("customer_id", "transaction_date")
ROWS_PER_FILE = 4_000_000


def audit_rescued_values(raw_tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return one row per rescued value, showing whether a repair can recover it and its parsed value."""

    def parse_as(data_type: str) -> Column:
        return F.when(
            F.col("data_type") == data_type, parse_rescued_text("raw_value", data_type)
        )

    parsed_columns = {
        "number_value": F.coalesce(parse_as("double"), parse_as("int")),
        "boolean_value": parse_as("boolean"),
        "date_value": parse_as("date"),
    }
    is_recovered = any_of(map(F.isnotnull, parsed_columns)).alias("is_recovered")
    return (
        union_all(
            _get_entity_rescued_values(entity, raw_df)
            for entity, raw_df in raw_tables.items()
        )
        .withColumns(parsed_columns)
        .select(
            "source_table",
            "record_id",
            "column_name",
            "raw_value",
            is_recovered,
            *parsed_columns,
        )
    )


def _get_entity_rescued_values(entity: Entity, raw_df: DataFrame) -> DataFrame:
    declared_types = F.map_from_arrays(
        F.lit(list(entity.text_types)), F.lit(list(entity.text_types.values()))
    )
    return explode_rescued_values(raw_df, entity.id_column).withColumns(
        {
            "source_table": F.lit(entity.name),
            "data_type": F.try_element_at(declared_types, "column_name"),
        }
    )


def repair_raw_tables(
    warehouse: Warehouse, entities: Sequence[Entity] = ENTITIES_WITH_TEXT
) -> DataFrame:
    """Rewrite raw tables with their recoverable values restored, and return an audit of all rescued values.

    Each table is replaced atomically and the repair is idempotent, so an interrupted run is safe to retry.
    """
    original_tables = {
        entity: warehouse.read(BRONZE, entity.name) for entity in entities
    }

    def repair_table(entity: Entity) -> None:
        warehouse.rewrite(
            BRONZE, entity.name, repair(original_tables[entity], entity.text_types)
        )

    map_concurrently(warehouse.spark, repair_table, entities)
    return audit_rescued_values(original_tables)


def cluster_by_range(
    df: DataFrame, keys: Sequence[str], id_col: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Range-partition and sort rows so each file covers a narrow range of `keys`, enabling Parquet data skipping.

    Ranges are balanced by row count rather than key count. A salt is appended to the partition keys so a skewed
    key can span several files. It hashes `id_col` and, to separate exact duplicates, the input partition ID.
    """
    num_partitions = max(
        math.ceil(df.count() / rows_per_file),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    salted_df = df.withColumn("_spread", F.xxhash64(F.spark_partition_id(), id_col))
    return (
        salted_df.repartitionByRange(num_partitions, *keys, "_spread")
        .drop("_spread")
        .sortWithinPartitions(*keys)
    )


def cluster_raw_transactions(
    warehouse: Warehouse, transactions_df: DataFrame
) -> DataFrame:
    """Overwrite the raw table with `transactions_df`, clustered by customer and date.

    Readers see the previous version until the rewrite completes.
    """
    clustered_df = cluster_by_range(
        transactions_df, TRANSACTION_CLUSTER_KEYS, TRANSACTIONS.id_column
    )
    return warehouse.rewrite(BRONZE, TRANSACTIONS.name, clustered_df)
