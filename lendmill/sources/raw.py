"""Raw input tables for all jobs, read from a directory of full extracts or a warehouse's bronze layer."""

from __future__ import annotations

import hashlib
from abc import ABC, abstractmethod
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendmill.files import FileSystemClient
from lendmill.operators.joins import union_all
from lendmill.operators.rescue import cast_with_rescue
from lendmill.sources import entities
from lendmill.sources.entities import ENTITIES, ENTITIES_BY_NAME, Entity, to_ddl
from lendmill.sources.warehouse import BRONZE, Warehouse

LOAN_DETAILS = "loan_details"

# In the extracts, six entities are nested as struct columns in a parent table and inherit some of its columns.
_NESTED_ENTITIES = {
    entities.CUSTOMERS.name: (entities.KYC_PROFILES, entities.CREDIT_PROFILES),
    LOAN_DETAILS: (
        entities.PERSONAL_LOANS,
        entities.HOME_LOANS,
        entities.AUTO_LOANS,
        entities.CREDIT_CARDS,
    ),
}
_INHERITED_COLUMNS = {
    entities.CUSTOMERS.name: {"customer_id": "string"},
    LOAN_DETAILS: {"loan_account_id": "string", "created_at": "timestamp_ntz"},
}
_PARENT_TABLES = {
    entity: table for table, nested in _NESTED_ENTITIES.items() for entity in nested
}

# Maps each of the twelve source tables to the column holding the time a row was recorded.
RECORD_TIME_COLUMNS = {
    **{
        entity.name: entity.recorded_at
        for entity in ENTITIES
        if entity not in _PARENT_TABLES
    },
    LOAN_DETAILS: "created_at",
}
TABLES = tuple(RECORD_TIME_COLUMNS)


class RawTables(ABC):
    """Interface for reading source system data without filtering or deduplication."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Return one of the source `TABLES` by name."""

    @abstractmethod
    def records(self, entity: Entity) -> DataFrame:
        """Return an entity's flattened records."""

    @abstractmethod
    def rescued(self, entity: Entity) -> DataFrame:
        """Return an entity's records cast to their declared types, with uncastable values in `_rescued_data`."""

    @abstractmethod
    def fingerprint(self) -> str:
        """Return a short hash that changes whenever the data changes."""


class ExtractTables(RawTables):
    """Raw tables backed by a directory with one `<table>.parquet` per source table.

    Schemas are inferred from the files so that staging detects missing columns instead of reading nulls.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self._folder = folder
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            fs = FileSystemClient(self.spark)
            path = self._path(name)
            if not fs.exists(path):
                raise FileNotFoundError(f"The extract {path} does not exist.")
            self._tables[name] = self.spark.read.schema(
                _read_cached_schema(self.spark, path, fs.stamp(path))
            ).parquet(path)
        return self._tables[name]

    def records(self, entity: Entity) -> DataFrame:
        if entity not in _PARENT_TABLES:
            return self.table(entity.name).drop(
                *(nested.name for nested in _NESTED_ENTITIES.get(entity.name, ()))
            )
        parent = _PARENT_TABLES[entity]
        id_col, *other_columns = _INHERITED_COLUMNS[parent]
        flat_df = (
            self.table(parent)
            .filter(F.isnotnull(entity.name))
            .select(id_col, *other_columns, f"{entity.name}.*")
        )
        return flat_df.withColumnRenamed(id_col, entity.id_column)

    def rescued(self, entity: Entity) -> DataFrame:
        return cast_with_rescue(self.records(entity), entity.types)

    def fingerprint(self) -> str:
        fs = FileSystemClient(self.spark)
        return _hash_state(
            [
                (path, fs.stamp(path))
                for path in map(self._path, TABLES)
                if fs.exists(path)
            ]
        )

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"


class BronzeTables(RawTables):
    """Raw tables ingested into a warehouse's bronze layer."""

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse.spark)
        self._warehouse = warehouse

    def table(self, name: str) -> DataFrame:
        if name != LOAN_DETAILS:
            return self._warehouse.read(BRONZE, name)
        return union_all(
            self.records(product)
            .select(product.id_column, "created_at")
            .toDF(*_INHERITED_COLUMNS[name])
            for product in _NESTED_ENTITIES[name]
        )

    def records(self, entity: Entity) -> DataFrame:
        return self.table(entity.name)

    def rescued(self, entity: Entity) -> DataFrame:
        return self.table(entity.name)

    def fingerprint(self) -> str:
        return _hash_state(
            [
                self._warehouse.table(BRONZE, entity.name).live_folders()
                for entity in ENTITIES
            ]
        )


def open_raw_tables(spark: SparkSession, source: str) -> RawTables:
    """Open `source` as `BronzeTables` if it is a warehouse with a bronze layer, otherwise as `ExtractTables`."""
    warehouse = Warehouse(spark, source)
    return (
        BronzeTables(warehouse)
        if warehouse.has_layer(BRONZE)
        else ExtractTables(spark, source)
    )


def get_extract_schema(table: str) -> str:
    """Return the declared schema of a source table's extract as a DDL string."""
    inherited = _INHERITED_COLUMNS.get(table, {})
    column_types = dict(
        ENTITIES_BY_NAME[table].landed_types if table in ENTITIES_BY_NAME else inherited
    )
    for entity in _NESTED_ENTITIES.get(table, ()):
        fields = {
            col: dtype
            for col, dtype in entity.landed_types.items()
            if col not in (entity.id_column, *inherited)
        }
        column_types[entity.name] = f"struct<{to_ddl(fields)}>"
    return to_ddl(column_types)


@lru_cache
def _read_cached_schema(
    spark: SparkSession, path: str, stamp: tuple[int, int]
) -> StructType:
    """Infer the Parquet schema. Inference triggers a Spark job, so the result is cached until `stamp` changes."""
    return spark.read.parquet(path).schema


def _hash_state(state: object) -> str:
    return hashlib.sha256(repr(state).encode()).hexdigest()[:16]
