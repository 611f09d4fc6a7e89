"""Tests for lossless archive round trips and conformance to the WARC and Zstandard formats."""

import io
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard

from lendmill.llm import queries
from lendmill.llm.seekable_zstd import BundleReader, BundleWriter
from lendmill.llm.warc import read_index, read_pages, read_records, write_archive
from tests.comparison import assert_same_rows
from tests.llm.corpus import generate_text, table, with_clashing_columns, write_tables

SHARED_TEXT = "é" * 50
# Synthetic page content that mimics a WARC record boundary.
FAKE_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
PAGES = [
    *(
        (
            page_id,
            f"http://site.example/{page_id}",
            f"<p>{generate_text(page_id, 150)}</p>",
        )
        for page_id in range(20, 80)
    ),
    *((page_id, "http://copy.example/", SHARED_TEXT) for page_id in (7, 3, 3, 9, None)),
    *((page_id, "http://short.example/", "x" * 99) for page_id in (10, 11)),
    (12, None, None),
    (13, "", ""),
    (14, "http://odd.example/", FAKE_WARC_RECORD),
    (15, "http://long.example/", generate_text(1, 400_000)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("warc") / "archive")
    pages_df = spark.createDataFrame(
        table("pages", [*PAGES, (16, "http://a.example/ é\r\nX: 1", "")])
    ).repartition(2)
    write_archive(
        with_clashing_columns(pages_df),
        archive_dir,
        datetime(2026, 1, 2, 3, 4, 5),
        frame_bytes=5000,
    )
    return archive_dir


def test_all_pages_round_trip(spark, archive):
    def make_expected_row(page_id, url, html):
        is_revisit = html == SHARED_TEXT and page_id != 3
        return (
            page_id,
            url,
            "revisit" if is_revisit else "response",
            (html or "").encode(),
            3 if is_revisit else None,
        )

    pages = [*PAGES, (16, "http://a.example/%20%C3%A9%0D%0AX:%201", "")]
    # Simulate a partially written bundle left by a lost executor.
    Path(archive, "bundles", "abandoned.warc.zst").write_bytes(b"\x28\xb5")
    assert_same_rows(
        read_pages(spark, archive), [make_expected_row(*page) for page in pages]
    )


def test_reads_single_record_by_index_lookup(spark, archive):
    entry_df = read_index(spark, archive).filter("page_id = 14")
    (record,) = read_records(entry_df, archive).collect()
    assert (record.record_id, record.payload) == (
        entry_df.first().record_id,
        FAKE_WARC_RECORD.encode(),
    )


def test_bundles_are_valid_zstandard_files_of_warc_records(spark, archive):
    entries = read_index(spark, archive).orderBy("frame", "offset").collect()
    bundle_entries = [entry for entry in entries if entry.bundle == entries[0].bundle]
    with Path(archive, "bundles", entries[0].bundle).open("rb") as file:
        content = io.BytesIO(
            zstandard.ZstdDecompressor()
            .stream_reader(file, read_across_frames=True)
            .read()
        )
    for entry in bundle_entries:
        record = content.read(entry.length)
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        assert (
            f"WARC-Record-ID: <{entry.record_id}>\r\nWARC-Date: 2026-01-02T03:04:05Z".encode()
            in record
        )
    assert not content.read() and 1 < bundle_entries[-1].frame < len(bundle_entries) / 2


def test_reads_frames_independently_and_detects_corruption():
    stream = pa.BufferOutputStream()
    writer = BundleWriter(stream, frame_bytes=10)
    locations = [
        writer.add(record) for record in (b"first", b"next", b"a long record", b"last")
    ]
    assert locations == [(0, 0), (0, 5), (1, 0), (2, 0)]
    writer.finish()
    # Deliberately corrupt the first frame.
    corrupted = stream.getvalue().to_pybytes().replace(b"first", b"worst")
    reader = BundleReader(pa.BufferReader(corrupted))
    assert reader.read(2, 0, 4) == b"last"
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 5, 4)
    with pytest.raises(ValueError, match="seek table"):
        BundleReader(pa.BufferReader(corrupted[:-1]))


@pytest.mark.usefixtures("split_skewed_joins")
def test_archived_pages_matches_reference_sql(spark, tmp_path, rows_by_sql):
    duplicate_pages = [
        (page_id, "http://hot.example/", SHARED_TEXT) for page_id in range(100, 400)
    ]
    source_dir = write_tables(tmp_path, pages=PAGES + duplicate_pages)
    assert_same_rows(
        queries.archived_pages(spark, source_dir),
        rows_by_sql("archived_pages", source_dir),
    )
