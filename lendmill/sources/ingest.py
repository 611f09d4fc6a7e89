"""Exactly-once ingestion of Parquet files from the landing zone into the raw (bronze) tables.

Each run loads the files that arrived since the previous run, then stops. Rows are neither filtered nor
deduplicated, and no values are lost to schema drift. In addition to the source columns, each raw table has
`_rescued_data`, `_missing_columns`, `_source_file` and `_ingest_run`.
"""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.files import FileSystemClient, Journal
from lendmill.operators.joins import union_all
from lendmill.operators.rescue import cast_with_rescue
from lendmill.runtime import map_concurrently
from lendmill.sources.entities import ENTITIES, Entity, to_ddl
from lendmill.sources.landing import (
    process_available_batches,
    read_landing_file_metadata,
)
from lendmill.sources.tables import BatchId
from lendmill.sources.warehouse import BRONZE, Warehouse

SOURCE_FILE = "_source_file"
INGEST_RUN = "_ingest_run"
MISSING_COLUMNS = "_missing_columns"

log = logging.getLogger(__name__)


def ingest(warehouse: Warehouse, landing_dir: str, entity: Entity) -> DataFrame:
    """Append an entity's new files to its raw table, and return the table.

    New columns are added to the schema. Existing columns keep their declared or first-seen type; values of another
    type are cast, or rescued if the cast would be lossy. Declared columns missing from a file are set to null,
    logged in a warning and listed in its rows' `_missing_columns`. Raises `LostProgressError` if the table has
    rows but the checkpoint that tracks the loaded files is gone.
    """
    spark = warehouse.spark
    table = warehouse.table(BRONZE, entity.name)
    progress_dir, run_number = _start_run(warehouse, landing_dir, entity)

    def load_batch(new_files_df: DataFrame, batch_id: BatchId) -> None:
        # Safe to collect: a batch lists at most `FILES_PER_BATCH` files.
        paths = [row.path for row in sorted(new_files_df.collect())]
        column_types = entity.types | (
            dict(table.read().dtypes) if table.exists() else {}
        )
        raw_dfs = []
        for source_df in _read_grouped_by_schema(spark, paths):
            column_types = dict(source_df.dtypes) | column_types
            raw_dfs.append(_to_raw_records(source_df, entity, column_types, run_number))
        if raw_dfs:
            table.append(union_all(raw_dfs), batch_id)

    process_available_batches(
        read_landing_file_metadata(spark, landing_dir, entity), progress_dir, load_batch
    )
    if not table.exists():
        empty_df = spark.read.schema(to_ddl(entity.types)).parquet()
        table.create_if_missing(
            _to_raw_records(empty_df, entity, entity.types, run_number).schema
        )
    warehouse.expose(BRONZE, entity.name)
    return table.read()


def ingest_all(
    warehouse: Warehouse, landing_dir: str, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Ingest all `entities` concurrently, each with its own checkpoint, and return the raw tables' row counts."""
    warehouse.create_schema(BRONZE)
    tables = map_concurrently(
        warehouse.spark, lambda entity: ingest(warehouse, landing_dir, entity), entities
    )
    return row_counts(
        {entity.name: table for entity, table in zip(entities, tables, strict=True)}
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `table_name` and `row_count` for each table, including empty tables."""
    return union_all(
        table.select(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, table in sorted(tables.items())
    )


def _start_run(
    warehouse: Warehouse, landing_dir: str, entity: Entity
) -> tuple[str, int]:
    """Record a new run, and return the entity's progress directory and the 1-based run number."""
    progress_dir = warehouse.progress_folder(f"ingest_{entity.name}")
    return progress_dir, Journal(warehouse.spark, f"{progress_dir}/runs").add(
        {"landing": landing_dir}
    )


def _read_grouped_by_schema(
    spark: SparkSession, paths: Sequence[str]
) -> list[DataFrame]:
    """Read the files into one DataFrame per distinct Parquet footer schema."""
    paths_by_schema = defaultdict(list)
    for path, schema in zip(
        paths,
        map_concurrently(spark, FileSystemClient(spark).parquet_schema, paths),
        strict=True,
    ):
        paths_by_schema[schema].append(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path))
    return [
        spark.read.parquet(*escaped_paths) for escaped_paths in paths_by_schema.values()
    ]


def _to_raw_records(
    df: DataFrame, entity: Entity, column_types: Mapping[str, str], run_number: int
) -> DataFrame:
    source_columns = df.columns
    if missing_columns := ",".join(
        name for name in entity.types if name not in source_columns
    ):
        log.warning(
            "Run %d of %s has files without the declared columns %s.",
            run_number,
            entity.name,
            missing_columns,
        )
    metadata_columns = {
        MISSING_COLUMNS: F.lit(missing_columns or None).cast("string"),
        SOURCE_FILE: F.col("_metadata.file_name"),
        INGEST_RUN: F.lit(run_number),
    }
    return cast_with_rescue(df.withColumns(metadata_columns), column_types)
