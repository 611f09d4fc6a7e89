"""Standalone jobs for the raw layer. For `source` and `target`, see `lendmill.catalog`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.operators.rescue import RESCUED, rescued_column_names
from lendmill.runtime import map_concurrently
from lendmill.sources import maintenance
from lendmill.sources.entities import BUREAU_PULLS, ENTITIES_WITH_TEXT, TRANSACTIONS
from lendmill.sources.raw import open_raw_tables
from lendmill.sources.staging import Staging
from lendmill.sources.warehouse import BRONZE, Warehouse


def staging_views(spark: SparkSession, source: str) -> DataFrame:
    """Register the 17 typed staging views, and report each column's type and completeness."""
    staging = Staging.open(spark, source)
    staging.register()
    return staging.describe()


def bronze_rescue_bureau_pulls(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the typed raw table of bureau pulls, and return its cast columns and rescued values."""
    typed_df = open_raw_tables(spark, source).rescued(BUREAU_PULLS)
    bronze_df = Warehouse.open(spark, target).publish(
        BRONZE, BUREAU_PULLS.name, typed_df
    )
    rescued_columns = rescued_column_names().alias("rescued_columns")
    return bronze_df.select(
        BUREAU_PULLS.id_column, *BUREAU_PULLS.sent_as_text, rescued_columns, RESCUED
    )


def rescued_values_audit(spark: SparkSession, source: str) -> DataFrame:
    """Return every raw value that cannot be cast to its column's declared type."""
    raw_tables = open_raw_tables(spark, source)
    audit_df = maintenance.audit_rescued_values(
        {entity: raw_tables.rescued(entity) for entity in ENTITIES_WITH_TEXT}
    )
    return audit_df.select("source_table", "record_id", "column_name", "raw_value")


def bronze_schema_repair(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Repair the raw tables with columns that arrive as text, and report the outcome for each rescued value.

    Tables missing from `target` are first loaded from `source`.
    """
    raw_tables = open_raw_tables(spark, source)
    warehouse = Warehouse.open(spark, target)
    missing = [
        entity
        for entity in ENTITIES_WITH_TEXT
        if not warehouse.table(BRONZE, entity.name).exists()
    ]
    map_concurrently(
        spark,
        lambda entity: warehouse.publish(
            BRONZE, entity.name, raw_tables.rescued(entity)
        ),
        missing,
    )
    return maintenance.repair_raw_tables(warehouse)


def cluster_transactions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rewrite the raw transactions clustered by customer and date, and aggregate the new table by those keys."""
    transactions_df = open_raw_tables(spark, source).records(TRANSACTIONS)
    clustered_df = maintenance.cluster_raw_transactions(
        Warehouse.open(spark, target), transactions_df
    )
    return clustered_df.groupBy(*maintenance.TRANSACTION_CLUSTER_KEYS).agg(
        F.count("*").alias("row_count"),
        F.min("transaction_timestamp").alias("first_timestamp"),
        F.max("transaction_timestamp").alias("last_timestamp"),
        F.max("amount").alias("max_amount"),
    )
