"""Shared helpers for streaming jobs that load one entity's landing files into one warehouse table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from lendmill.sources.entities import Entity
from lendmill.sources.landing import process_available_batches, read_landing_records
from lendmill.sources.staging import stage_records
from lendmill.sources.tables import BatchId, PartitionLayout, Table
from lendmill.sources.warehouse import Warehouse

# Takes the target table (None before the first batch) and a micro-batch, and returns the rows to write.
BatchTransform = Callable[[Table | None, DataFrame], DataFrame]


def staged_stream(
    warehouse: Warehouse, landing: str, entity: Entity, *, at_once: bool = False
) -> DataFrame:
    """Stream an entity's records with `read_landing_records` and cast them to its staging schema."""
    return stage_records(
        read_landing_records(warehouse.spark, landing, entity, at_once=at_once), entity
    )


@dataclass(frozen=True)
class StreamingTable:
    """A warehouse table written by a streaming query that resumes from its last checkpoint."""

    warehouse: Warehouse
    layer: str
    name: str
    layout: PartitionLayout

    def apply(
        self, stream: DataFrame, transform: BatchTransform, key: Sequence[str] = ()
    ) -> DataFrame:
        """Transform each new micro-batch, upsert it by `key` (or append it if there is none), and return the table.

        The batch ID is committed atomically with the data, so replayed batches are skipped.
        """

        def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
            if self._table.has_applied(batch_id):
                return
            output_df = transform(
                self._table if self._table.exists() else None, batch_df
            )
            if key:
                self._table.upsert(output_df, key, batch_id)
            else:
                self._table.append(output_df, batch_id)

        process_available_batches(
            stream, self.warehouse.progress_folder(self.name), write_batch
        )
        if not self._table.exists():
            empty_df = self.warehouse.spark.read.schema(stream.schema).parquet()
            self._table.create_if_missing(transform(None, empty_df).schema)
        return self._published()

    def aggregate(
        self, agg_df: DataFrame, key: Sequence[str], state_config: Mapping[str, str]
    ) -> DataFrame:
        """Upsert the updated rows of a streaming aggregation and return the table.

        A replayed batch is not written again, but must still be computed for Spark to commit its state.
        """

        def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
            if self._table.has_applied(batch_id):
                batch_df.write.format("noop").mode("overwrite").save()
            else:
                self._table.upsert(batch_df, key, batch_id)

        self._table.create_if_missing(agg_df.schema)
        process_available_batches(
            agg_df,
            self.warehouse.progress_folder(self.name),
            write_batch,
            "update",
            state_config,
        )
        return self._published()

    @cached_property
    def _table(self) -> Table:
        return self.warehouse.table(self.layer, self.name, self.layout)

    def _published(self) -> DataFrame:
        self.warehouse.expose(self.layer, self.name)
        return self._table.read()
