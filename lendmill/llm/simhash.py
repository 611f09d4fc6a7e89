"""Near-duplicate detection with SimHash (Charikar, 2002).

Texts are fingerprinted map-side. Fingerprints are deduplicated before the similarity search, so a group of
exact duplicates costs one row. `hamming.find_near_pairs` produces edges between the distinct fingerprints, and
the near-duplicate groups are the connected components of that graph.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmill.functions.columns import build_struct
from lendmill.llm.columns import text_or_empty
from lendmill.llm.hamming import find_near_pairs
from lendmill.operators.graph import connected_components
from lendmill.operators.joins import lookup_join
from lendmill.runtime import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_HASH_BATCH_SIZE = 65_535


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (a signed 64-bit integer) and `component_id` for each row of `docs`.

    Documents are linked if their fingerprints are within Hamming distance `max_distance`, and `component_id` is
    the smallest id in the connected component. Null and empty texts have fingerprint 0 and are linked as usual.
    Duplicate rows are preserved. A row with a null id can link others but never supplies the `component_id`,
    which is null only if every id in the group is null. Other columns are ignored.
    """
    members_df = _with_group_representatives(docs, shingle_words, max_distance)
    return members_df.select(
        "identity.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate `docs` to exactly one row per group in `near_duplicate_groups`, preserving all columns.

    Keeps the row with the smallest id, nulls last. Ties on id and text are broken by a hash of the full row.
    """
    members_df = _with_group_representatives(docs, shingle_words, max_distance)
    key_counts_df = members_df.groupBy(
        "identity", (F.col("identity") == F.col("leader")).alias("leads")
    ).count()
    # Most rows pass through. Listing only the keys to deduplicate keeps this table broadcastable on larger inputs.
    duplicate_keys_df = materialize(key_counts_df.filter("NOT leads OR count > 1"))
    keyed_df = docs.select(F.struct("*").alias("row"), _row_key())
    passthrough_df = keyed_df.join(duplicate_keys_df, "identity", "left_anti")
    tied_df = keyed_df.join(duplicate_keys_df.filter("leads"), "identity", "left_semi")
    deduped_df = tied_df.groupBy("identity").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return (
        passthrough_df
        if duplicate_keys_df.filter("leads").isEmpty()
        else passthrough_df.unionByName(deduped_df)
    ).select("row.*")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of UTF-8 text. A bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Non-blank text with fewer than
    `shingle_words` words forms a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _row_key() -> Column:
    """Build a key from the id and text hash to distinguish rows with null or duplicate ids. Sorts by id, nulls last."""
    doc_id = F.col("doc_id")
    return build_struct(
        unnamed=doc_id.isNull(), doc_id=doc_id, text_hash=F.xxhash64(text_or_empty())
    ).alias("identity")


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key (`identity`), its `fingerprint`, and the smallest key in its group (`leader`)."""

    @F.arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    hashed_df = materialize(
        docs.select(
            _row_key(),
            fingerprint_udf(text_or_empty().cast("binary")).alias("fingerprint"),
        )
    )
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    components_df = connected_components(
        find_near_pairs(distinct_df, max_distance)
    ).toDF("fingerprint", "component")
    linked_df = materialize(distinct_df.join(components_df, "fingerprint"))
    representatives_df = lookup_join(
        linked_df,
        linked_df.groupBy("component").agg(F.min("first").alias("leader")),
        ["component"],
    )
    groups_df = distinct_df.join(
        representatives_df.select("fingerprint", "leader"), "fingerprint", "left"
    )
    return lookup_join(
        hashed_df,
        groups_df.select("fingerprint", F.coalesce("leader", "first").alias("leader")),
        ["fingerprint"],
    )
