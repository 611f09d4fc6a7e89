"""File streams over the landing zone that process all available files and then stop."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from lendmill.files import FileSystemClient
from lendmill.runtime import session_settings, temporary_steps
from lendmill.sources.entities import Entity, to_ddl
from lendmill.sources.tables import BatchId, LostProgressError

# Limits the work lost when backlog processing is interrupted, while still saturating a large cluster.
FILES_PER_BATCH = 10_000


def read_landing_records(
    spark: SparkSession, landing_dir: str, entity: Entity, *, at_once: bool = False
) -> DataFrame:
    """Stream the records in an entity's landing files without casting their values.

    A backlog is split into micro-batches by file, regardless of event time. Set `at_once` to read it in one batch.
    """
    reader = _create_stream_reader(spark, entity, None if at_once else FILES_PER_BATCH)
    return reader.schema(to_ddl(entity.landed_types)).parquet(
        _folder(spark, landing_dir, entity)
    )


def read_landing_file_metadata(
    spark: SparkSession, landing_dir: str, entity: Entity
) -> DataFrame:
    """Stream the `modificationTime` and `path` of an entity's landing files without reading their contents."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = (
        _create_stream_reader(spark, entity, FILES_PER_BATCH)
        .format("binaryFile")
        .schema(schema)
    )
    return reader.load(_folder(spark, landing_dir, entity)).select(
        "modificationTime", "path"
    )


def process_available_batches(
    stream_df: DataFrame,
    progress_dir: str,
    write_batch: Callable[[DataFrame, BatchId], None],
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> None:
    """Call `write_batch` for each new micro-batch since the checkpoint in `progress_dir`, then stop.

    After a crash Spark replays the last batch with the same ID, so `write_batch` must be idempotent.
    Any intermediate results it materializes are released after each batch.
    The session `settings` apply only to this stream, which clones the session on startup.
    """
    writer_name = progress_dir.rstrip("/").rpartition("/")[2]
    checkpoint_dir = f"{progress_dir}/checkpoint"
    progress_errors: list[LostProgressError] = []

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        stream_id = FileSystemClient(stream_df.sparkSession).read_json(
            f"{checkpoint_dir}/metadata"
        )["id"]
        try:
            with temporary_steps():
                write_batch(batch_df, BatchId(writer_name, batch_number, stream_id))
        except LostProgressError as error:
            progress_errors.append(error)
            raise

    with session_settings(stream_df.sparkSession, settings or {}):
        query = (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(process_batch)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if progress_errors:
            raise progress_errors[0] from None
        raise
    finally:
        query.stop()


def _create_stream_reader(
    spark: SparkSession, entity: Entity, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark ignores files over a week older than the newest, which would skip backfills with old mtimes.
    reader = spark.readStream.options(
        pathGlobFilter=entity.file_pattern, maxFileAge="36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _folder(spark: SparkSession, landing_dir: str, entity: Entity) -> str:
    """Return an entity's landing directory, creating it if nothing has been delivered yet."""
    entity_dir = f"{landing_dir}/{entity.landing_folder}"
    FileSystemClient(spark).make_folder(entity_dir)
    return entity_dir
