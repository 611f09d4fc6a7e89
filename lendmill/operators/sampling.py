"""Deterministic sampling and repartitioning based on row content, independent of input order and partitioning.

Exact duplicates have the same hash, so both operators count them first and then distribute them in chunks. This
prevents a large group of duplicates from being kept or dropped as a whole, or processed by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_COPIES_PER_CHUNK = 10_000
_RANDOM_BITS = 53


def sample_by_hash(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability `fraction`, using a seeded hash of the row in place of a random number."""
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *df.columns), 64 - _RANDOM_BITS)
        / 2**_RANDOM_BITS
    )
    copy_count = F.col("_copies")
    chunks_df = _chunk_copies(
        df, F.least(F.floor(copy_count * fraction + uniform_hash), copy_count)
    )
    return _explode_chunks(chunks_df.repartition(*chunks_df.columns))


def repartition_by_content(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition by row content into evenly sized, sorted partitions."""
    chunks_df = _chunk_copies(df, F.col("_copies"))
    return _explode_chunks(
        chunks_df.repartition(num_partitions, *chunks_df.columns).sortWithinPartitions(
            *chunks_df.columns
        )
    )


def _chunk_copies(df: DataFrame, target_count: Column) -> DataFrame:
    """Split `target_count` copies of each distinct row into chunks, returning one row per chunk.

    `target_count` may reference `_copies`, the row's count in `df`. `_left` is the number of copies
    remaining, including the current chunk.
    """
    counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    remaining_counts = F.when(
        target_count > 0, F.sequence(target_count, F.lit(1), F.lit(-_COPIES_PER_CHUNK))
    )
    return counts_df.withColumn("_left", F.explode(remaining_counts)).drop("_copies")


def _explode_chunks(chunks_df: DataFrame) -> DataFrame:
    chunk_size = F.least("_left", F.lit(_COPIES_PER_CHUNK))
    return chunks_df.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), chunk_size))
    ).drop("_left", "_copy")
