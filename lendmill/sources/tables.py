"""Parquet tables with atomic commits, so an interrupted job never leaves a partial write visible.

Spark's overwrite mode deletes a table before it writes the new one, and cannot read what it overwrites.
Here every write goes to new folders, and a small commit file then lists the folders that make up the table.
Nothing is deleted, so readers get snapshot isolation. A table supports only one writer at a time.
"""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendmill.files import FileSystemClient, Journal
from lendmill.operators.joins import lookup_join
from lendmill.runtime import materialize

_PARTITION = "part"


class LostProgressError(RuntimeError):
    """A stream restarted without its original checkpoint and cannot tell which files are already loaded."""


@dataclass(frozen=True)
class BatchId:
    """Identifies a write so that retries are idempotent.

    Batch numbers increase per writer. A stream's batch numbers are only comparable within the same `stream_id`.
    """

    writer: str
    number: int = 0
    stream_id: str = ""


@dataclass(frozen=True)
class PartitionLayout:
    """Partitions a table by the integer SQL expression `partition`, with each file sorted by `order`."""

    partition: str
    order: Sequence[str] = ()

    @classmethod
    def by_month(cls, time_column: str, *sort_columns: str) -> PartitionLayout:
        return cls(
            f"coalesce(100 * year({time_column}) + month({time_column}), 0)",
            sort_columns,
        )

    @classmethod
    def by_key(cls, column: str, num_buckets: int = 32) -> PartitionLayout:
        return cls(f"pmod(xxhash64({column}), {num_buckets})", [column])


@dataclass(frozen=True)
class PendingWrite:
    """Rows written under a table's path but not yet committed, and so not visible to readers."""

    folders: Sequence[str]
    rows: DataFrame


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    schema: dict[str, Any] = field(default_factory=dict)
    layout: dict[str, Any] | None = None
    folders: Sequence[str] = ()
    batches: Mapping[str, tuple[int, str]] = field(default_factory=dict)

    def includes(self, batch_id: BatchId | None) -> bool:
        if batch_id is None or batch_id.writer not in self.batches:
            return False
        last_batch_number, stream_id = self.batches[batch_id.writer]
        if stream_id != batch_id.stream_id:
            raise LostProgressError(
                f"The progress of {batch_id.writer} is not the one that its table was written with. "
                "Restore that progress folder, or load all files into a new table."
            )
        return last_batch_number >= batch_id.number


class Table:
    """The table stored under `path`, which need not exist yet. It keeps the first `layout` it is written with."""

    def __init__(
        self, spark: SparkSession, path: str, layout: PartitionLayout | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self._wanted_layout = layout
        self._commits = Journal(spark, f"{path}/_commits")

    def exists(self) -> bool:
        return self._commits.last_number() > 0

    def has_applied(self, batch_id: BatchId) -> bool:
        return self._head().includes(batch_id)

    def read(self, since: date | None = None) -> DataFrame:
        """Read the current snapshot; later writes do not change the returned DataFrame.

        For a table partitioned by month, `since` prunes the partitions of earlier months.
        """
        head = self._head()
        if not head.number:
            raise FileNotFoundError(f"No table has been written at {self.path}.")
        min_month = 100 * since.year + since.month if since else 0
        folders = [
            folder
            for folder in head.folders
            if _parse_partition_value(folder, default=min_month) >= min_month
        ]
        return self._scan(folders, StructType.fromJson(head.schema))

    def last_month(self) -> date | None:
        """Return the first day of the latest month with data, or None. Requires monthly partitioning."""
        max_month = max(
            (
                _parse_partition_value(folder, default=0)
                for folder in self._head().folders
            ),
            default=0,
        )
        return date(*divmod(max_month, 100), 1) if max_month else None

    def live_folders(self) -> list[str]:
        """List the current snapshot's folders under `path`. They hold exactly the table's rows, as plain Parquet."""
        return list(self._head().folders)

    def obsolete_folders(self) -> list[str]:
        """List the paths of replaced and uncommitted data, which a retention job may delete while no job is running."""
        live, obsolete = set(self.live_folders()), []
        for write_id in FileSystemClient(self.spark).names(self.path):
            partitions = self._partitions_in(write_id)
            obsolete += partitions if live.intersection(partitions) else [write_id]
        return [
            f"{self.path}/{folder}"
            for folder in obsolete
            if folder != "_commits" and folder not in live
        ]

    def create_if_missing(self, schema: StructType) -> None:
        if not self.exists():
            self._commit(_Commit(), schema, folders=[])

    def draft(self, rows: DataFrame) -> PendingWrite:
        """Write `rows` without committing them, for example to validate them before publishing."""
        write_id = uuid.uuid4().hex
        layout = self._layout(self._head())
        if layout:
            partitioned_df = rows.withColumn(_PARTITION, F.expr(layout.partition))
            partitioned_df.sortWithinPartitions(
                _PARTITION, *layout.order
            ).write.parquet(f"{self.path}/{write_id}", partitionBy=_PARTITION)
        else:
            rows.write.parquet(f"{self.path}/{write_id}")
        folders = self._partitions_in(write_id) if layout else [write_id]
        return PendingWrite(folders, self._scan(folders, rows.schema))

    def publish(self, pending: PendingWrite) -> DataFrame:
        """Overwrite the table with a pending write and return its rows. Earlier batches can then be reapplied."""
        self._commit(
            dataclasses.replace(self._head(), batches={}),
            pending.rows.schema,
            folders=pending.folders,
        )
        return pending.rows

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write and `publish` `rows`, which may be derived from this table, and return the stored result."""
        return self.publish(self.draft(rows))

    def rewrite(self, rows: DataFrame) -> DataFrame:
        """Like `replace`, but keep the applied batch IDs. Use it to reformat or reorder the same records."""
        pending = self.draft(rows)
        self._commit(self._head(), pending.rows.schema, folders=pending.folders)
        return pending.rows

    def compact(self) -> None:
        """Compact small files into fewer, larger ones."""
        if layout := self._layout(self._head()):
            partitioned_df = self.read().withColumn(
                _PARTITION, F.expr(layout.partition)
            )
            self.rewrite(partitioned_df.hint("rebalance", _PARTITION).drop(_PARTITION))
        else:
            self.rewrite(self.read().hint("rebalance"))

    def append(self, rows: DataFrame, batch_id: BatchId | None = None) -> None:
        """Append `rows` with schema evolution: new columns are added to the table and are null in existing rows."""
        head = self._head()
        if head.includes(batch_id):
            return
        schema = StructType.fromJson(head.schema) if head.folders else StructType()
        merged_schema = StructType(
            [
                *schema,
                *(column for column in rows.schema if column.name not in schema.names),
            ]
        )
        self._commit(
            head,
            merged_schema,
            batch_id,
            folders=[*head.folders, *self.draft(rows).folders],
        )

    def upsert(
        self, rows: DataFrame, key: Sequence[str], batch_id: BatchId | None = None
    ) -> None:
        """Insert `rows`, replacing any existing rows with the same `key`.

        Only the partitions that `rows` fall into are read and rewritten, so a row's partition must never change.
        """
        head = self._head()
        if head.includes(batch_id):
            return
        unchanged_folders = []
        if head.folders:
            rows = materialize(rows)
            layout = self._layout(head)
            partitions = rows.select(
                F.expr(layout.partition) if layout else F.lit(None)
            ).distinct()
            affected = {None, *(partition for (partition,) in partitions.collect())}
            unchanged_folders = [
                folder
                for folder in head.folders
                if _parse_partition_value(folder) not in affected
            ]
            existing = self._scan(
                sorted({*head.folders} - {*unchanged_folders}), rows.schema
            )
            rows = lookup_join(
                existing, rows.select(*key).distinct(), key, "anti", match_nulls=True
            ).unionByName(rows)
        self._commit(
            head,
            rows.schema,
            batch_id,
            folders=[*unchanged_folders, *self.draft(rows).folders],
        )

    def _head(self) -> _Commit:
        return _Commit(**(self._commits.last() or {}))

    def _layout(self, head: _Commit) -> PartitionLayout | None:
        return PartitionLayout(**head.layout) if head.layout else self._wanted_layout

    def _commit(
        self,
        head: _Commit,
        schema: StructType,
        batch_id: BatchId | None = None,
        *,
        folders: Sequence[str],
    ) -> None:
        batches = (
            {**head.batches, batch_id.writer: (batch_id.number, batch_id.stream_id)}
            if batch_id
            else head.batches
        )
        layout = self._layout(head)
        commit = _Commit(
            head.number + 1,
            schema.jsonValue(),
            layout and dataclasses.asdict(layout),
            folders,
            batches,
        )
        self._commits.write(commit.number, dataclasses.asdict(commit))

    def _partitions_in(self, write_id: str) -> list[str]:
        names = FileSystemClient(self.spark).names(f"{self.path}/{write_id}")
        return [
            f"{write_id}/{name}" for name in names if name.startswith(f"{_PARTITION}=")
        ]

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )


def _parse_partition_value(folder: str, default: int | None = None) -> int | None:
    _, has_partition, value = folder.partition(f"/{_PARTITION}=")
    return int(value) if has_partition else default


def quarantine_rows(
    rows: DataFrame, reason_column: str, valid_table: Table, quarantine_table: Table
) -> None:
    """Overwrite `quarantine_table` with rows whose `reason_column` is not null, and `valid_table` with the rest.

    The valid table omits `reason_column`. One partitioned write fills both tables, so `rows` is computed once.
    """
    spark = rows.sparkSession
    write_id = uuid.uuid4().hex
    fs = FileSystemClient(spark)
    staging_path = f"{valid_table.path}/_{write_id}"
    rows.withColumn("is_held", F.isnotnull(reason_column)).write.partitionBy(
        "is_held"
    ).parquet(staging_path)
    for is_quarantined, table, schema in (
        ("true", quarantine_table, rows.schema),
        ("false", valid_table, rows.drop(reason_column).schema),
    ):
        source_path = f"{staging_path}/is_held={is_quarantined}"
        target_path = f"{table.path}/{write_id}"
        fs.make_folder(source_path)
        fs.move(source_path, target_path)
        table.publish(
            PendingWrite([write_id], spark.read.schema(schema).parquet(target_path))
        )
