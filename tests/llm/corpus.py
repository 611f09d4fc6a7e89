"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_COLUMN_NAMES = (
    *(
        "row",
        "score",
        "label",
        "size",
        "spans",
        "scan",
        "count",
        "identity",
        "fingerprint",
        "stratum",
        "document",
    ),
    *(
        "n_words",
        "draw",
        "satisfied",
        "digest",
        "payload",
        "pivot",
        "distance",
        "token_ids",
        "weight",
        "a.b",
    ),
)

Document = tuple[int | None, str | None]

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ter",
    "un",
    "sha",
    "ré",
    "bo",
    "ing",
    "vel",
    "the",
    "or",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic text from synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [24, 2, 2, 1])[0] for word in words
    ).strip()


EDGE_CASE_DOCUMENTS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "one"),
    (9005, "Two\u00a0WORDS İstanbul"),
    (9006, "  😀 naïve  数据\x00 \u2028 line\r\nline\r\n\n"),
    (9007, generate_text(1, 40_000)),
    (9008, "ab" * 20_000),
    (9009, generate_text(2, 60)),
    (9009, generate_text(2, 60)),
    (9009, generate_text(3, 60)),
    (9010, generate_text(2, 60)),
    (-5, generate_text(4, 30)),
    (None, generate_text(5, 30)),
    (None, None),
]


def table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with a schema from `SCHEMAS`, filling missing trailing values with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name].names, row)) for row in rows], SCHEMAS[table_name]
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMN_NAMES)
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame with extra columns to expose column name collisions in operators."""
    return with_clashing_columns(
        spark.createDataFrame(table("documents", rows)).repartition(2)
    )


def make_labels_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return spark.createDataFrame(table("labels", rows)).select(
        "doc_id", F.col("quality").alias("label")
    )


def write_tables(output_dir: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write all tables as Parquet and return the directory path. Unspecified tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            table(table_name, rows_by_table.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def read_rows(source_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{source_dir}/{table_name}.parquet", columns=list(columns)
        ).to_pylist()
    ]
