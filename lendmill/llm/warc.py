"""Read and write WARC 1.1 archives as seekable Zstandard bundles, indexed by record id, frame and offset.

    <folder>/bundles/<name>.warc.zst    one per non-empty partition
    <folder>/index                      Parquet: record_id, page_id, bundle, frame, offset, length

Each task attempt writes a uniquely named bundle, and Spark commits the index rows of only one attempt. The
index therefore acts as the manifest: a bundle orphaned by a lost executor is never read. The folder must be
an absolute path or URI that both Spark and Arrow can open on every node, such as `hdfs://` or a shared mount.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator, Mapping
from datetime import datetime
from itertools import chain, groupby
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lendmill.llm.batches import MAX_SLICE_BYTES, slice_batches
from lendmill.llm.seekable_zstd import BundleReader, BundleWriter
from lendmill.operators.joins import lookup_join
from lendmill.runtime import materialize, get_shuffle_partitions

FRAME_BYTES = 1 << 20
MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "urn:lendmill:no-url"
_BLANK_LINE = b"\r\n\r\n"

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "original_id": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    frame_bytes: int = FRAME_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one WARC record per row of `pages` (`page_id`, `url`, `html`) to a folder with no existing archive.

    The payload is the UTF-8 encoded HTML (empty if null), and `captured_at` is in UTC. Identical payloads of at
    least `min_revisit_bytes` are deduplicated: the smallest page id is written as a response record, and the
    others, including null ids, as revisit records that refer to it. Rows tied for that id are all responses, and
    exact duplicate rows produce duplicate records. Characters not allowed in a URI are percent-encoded. Other
    columns are ignored.
    """
    warc_date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches)
        if (first_slice := next(slices, None)) is None:
            return
        filesystem, path = FileSystem.from_uri(f"{folder}/bundles")
        filesystem.create_dir(path)
        bundle_name = f"{uuid.uuid4().hex}.warc.zst"
        with filesystem.open_output_stream(
            f"{path}/{bundle_name}", compression=None
        ) as stream:
            writer = BundleWriter(stream, frame_bytes)
            for batch in chain([first_slice], slices):
                entries = []
                for page in batch.to_pylist():
                    record = _format_record(page, warc_date)
                    values = (
                        page["record_id"],
                        page["page_id"],
                        bundle_name,
                        *writer.add(record),
                        len(record),
                    )
                    entries.append(dict(zip(_INDEX_SCHEMA.names, values)))
                yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)
            writer.finish()

    index = _with_original_ids(pages, min_revisit_bytes).mapInArrow(
        write_bundle, from_arrow_schema(_INDEX_SCHEMA)
    )
    index.write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records for some or all rows of `read_index`. Only the required frames are read, once each.

    Returns `record_id`, `record_type`, `page_id`, `url`, `payload` (null for a revisit) and
    `original_id` (the record that a revisit refers to).
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = FileSystem.from_uri(f"{folder}/bundles")
        entries = (entry for batch in batches for entry in batch.to_pylist())
        records, buffered_bytes = [], 0
        for bundle_name, bundle_entries in groupby(
            entries, lambda entry: entry["bundle"]
        ):
            with filesystem.open_input_file(f"{path}/{bundle_name}") as file:
                reader = BundleReader(file)
                for entry in bundle_entries:
                    records.append(
                        _parse_record(
                            reader.read(
                                entry["frame"], entry["offset"], entry["length"]
                            )
                        )
                    )
                    buffered_bytes += entry["length"]
                    if buffered_bytes >= MAX_SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    # Each index row expands to about 100 times its size, so Spark must not coalesce these small partitions.
    num_partitions = get_shuffle_partitions(index.sparkSession)
    partitioned = index.select("bundle", "frame", "offset", "length").repartition(
        num_partitions, "bundle", "frame"
    )
    return partitioned.sortWithinPartitions("bundle", "frame", "offset").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def read_pages(
    spark: SparkSession, folder: str, content: Column | None = None
) -> DataFrame:
    """Read each record's `page_id`, `url`, `record_type`, `content` and `refers_to` (a revisit's original page id).

    `content` is an expression over the `payload` column and defaults to the payload itself. Revisits get their
    content from a join with the originals. Reducing the payload here, e.g. to a digest, keeps it out of that join.
    """
    content = F.col("payload") if content is None else content
    records = read_records(read_index(spark, folder), folder)
    records = materialize(records.withColumn("content", content).drop("payload"))
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'")
    originals = responses.selectExpr(
        "record_id AS original_id", "page_id AS refers_to", "content"
    )
    referenced = originals.join(
        revisits.select("original_id").distinct(), "original_id"
    ).dropDuplicates(["original_id"])
    resolved = lookup_join(revisits.drop("content"), referenced, ["original_id"])
    pages = responses.unionByName(resolved, allowMissingColumns=True)
    return pages.select("page_id", "url", "record_type", "content", "refers_to")


def _with_original_ids(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's `record_id`, `page_id`, `url`, `digest` and `payload`, plus `original_id` for revisits."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    records = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    # Use a name-based UUID (version 3) so that record ids are deterministic across task retries.
    name_hash = F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    record_id = F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )
    records = records.withColumn("digest", F.sha2("payload", 256)).withColumn(
        "record_id", record_id
    )

    first_record = F.min(
        F.when(F.col("page_id").isNotNull(), F.struct("page_id", "record_id"))
    )
    by_digest = records.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates = materialize(
        by_digest.agg(first_record.alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    original_id = F.when(
        ~F.col("page_id").eqNullSafe(F.col("first.page_id")), F.col("first.record_id")
    )
    return (
        lookup_join(records, duplicates, ["digest"])
        .withColumn("original_id", original_id)
        .drop("first")
    )


def _format_record(page: Mapping[str, Any], warc_date: str) -> bytes:
    is_revisit = page["original_id"] is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _format_head("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": (
            _NO_URL
            if page["url"] is None
            else quote(page["url"], safe=string.punctuation)
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<{page['original_id']}>" if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_head("WARC/1.1", fields) + block + _BLANK_LINE


def _format_head(start_line: str, fields: Mapping[str, Any]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_record(record: bytes) -> dict[str, Any]:
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if version != "WARC/1.1" or body[int(fields["Content-Length"]) :] != _BLANK_LINE:
        raise ValueError("The index does not point to a whole WARC record.")
    is_revisit = fields["WARC-Type"] == "revisit"
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": (
            None if fields["WARC-Target-URI"] == _NO_URL else fields["WARC-Target-URI"]
        ),
        "original_id": fields["WARC-Refers-To"].strip("<>") if is_revisit else None,
        "payload": (
            None
            if is_revisit
            else body.removesuffix(_BLANK_LINE).partition(_BLANK_LINE)[2]
        ),
    }
