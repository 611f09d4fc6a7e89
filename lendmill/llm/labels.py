"""Label preparation for the training operators. A labels table has `doc_id` and a binary `label` (0 or 1)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmill.functions.columns import is_true
from lendmill.llm.columns import (
    evaluate_once,
    text_or_empty,
    map_sliding_windows,
    split_words,
)
from lendmill.llm.samples import bounded_sample
from lendmill.runtime import materialize

_SHINGLE_WORDS = 5


def in_fold(num_folds: int, fold_index: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, is `fold_index`. False for a null id."""
    return is_true(F.crc32(F.col("doc_id").cast("string")) % num_folds == fold_index)


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one label per document, dropping null ids, non-binary labels and documents with conflicting labels."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter("label = highest").select(
        "doc_id", F.col("label").cast("int")
    )


def sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample at most `max_rows` labelled documents by id hash, returning `doc_id`, `label` and the full `text`.

    Examples are deduplicated by label and MinHash (the smallest shingle hash). This removes all exact duplicates
    and most near-duplicates, which would otherwise be treated as independent observations.
    """
    matched_labels = materialize(
        clean_labels(labels).join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = bounded_sample(
        matched_labels, matched_labels.count(), max_rows, "doc_id"
    )
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    min_hash = evaluate_once(
        split_words(F.col("text")),
        lambda words: F.array_min(
            map_sliding_windows(words, _SHINGLE_WORDS, F.xxhash64)
        ),
    )
    deduplicated = examples.groupBy("label", min_hash.alias("family")).agg(
        F.min(F.struct("doc_id", "text")).alias("first")
    )
    return materialize(deduplicated.select("first.doc_id", "label", "first.text"))
