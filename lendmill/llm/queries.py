"""Jobs that run the corpus operators on a directory of tables. Each job takes `(spark, source)`.

documents.parquet     doc_id, text, lang, source, n_chars
labels.parquet        doc_id, quality, toxic (0 or 1), for a subset of the documents
embeddings.parquet    vec_id, embedding
pages.parquet         page_id, url, html
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.files import FileSystemClient
from lendmill.functions.columns import build_struct
from lendmill.llm import (
    mixing,
    piece_codec,
    pivot_search,
    quality_classifier,
    secret_scan,
    toxicity,
    warc,
)
from lendmill.llm.labels import in_fold
from lendmill.llm.quality_rules import filter_by_rules
from lendmill.llm.simhash import near_duplicate_groups
from lendmill.llm.token_counts import count_tokens
from lendmill.period import AS_OF
from lendmill.runtime import new_scratch_path

QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.3
# Holdout sets excluded from training, as the (folds, remainder) arguments to `labels.in_fold`.
QUALITY_HOLDOUT = (3, 1)
TOXICITY_HOLDOUT = (4, 2)

NEIGHBOURS = 20
QUERY_STRIDE = 20
QUANTISATION_STEPS = 64

_ROW_GROUP_BYTES = range(4 << 20, 128 << 20)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the documents. A single row-group-sized Parquet file would use only one core, so it is repartitioned."""
    docs = read_table(spark, source, "documents")
    size_bytes, _ = FileSystemClient(spark).stamp(f"{source}/documents.parquet")
    if size_bytes in _ROW_GROUP_BYTES and len(docs.inputFiles()) == 1:
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs


def quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the rules calibrated for its language."""
    results = filter_by_rules(
        read_documents(spark, source), _read_labels(spark, source, "quality")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", "broken_rules"
    )


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest of the generic rule matches.

    The span of a generic rule covers its whole match, so an assignment's span starts at the variable name.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    generic_kinds = [rule.kind for rule in secret_scan.GENERIC_RULES]
    rules = [
        dataclasses.replace(rule, whole_match=rule.kind in generic_kinds)
        for rule in secret_scan.DEFAULT_RULES
    ]
    return secret_scan.find_secrets(read_documents(spark, source), rules).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_spans(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_counts(
    spark: SparkSession, source: str, model_file: str | None = None
) -> DataFrame:
    """Count the pre-tokens and SentencePiece tokens in each document."""
    return count_tokens(read_documents(spark, source), model_file)


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's probability of good quality, from a classifier trained without the held-out third."""
    docs = read_documents(spark, source)
    model = quality_classifier.train(
        docs, _read_labels(spark, source, "quality").filter(~in_fold(*QUALITY_HOLDOUT))
    )
    return quality_classifier.score(docs, model).select(
        _prediction_columns(QUALITY_HOLDOUT, QUALITY_THRESHOLD)
    )


def top_inner_products(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 20 neighbours of every 20th embedding, ranked by inner product after quantisation."""

    def quantise(component: Column) -> Column:
        scaled = component.cast("double") * QUANTISATION_STEPS
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    embeddings = read_table(spark, source, "embeddings")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", quantise).alias("vector")
    )
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return pivot_search.search(pivot_search.build_index(vectors), queries, NEIGHBOURS)


def archived_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive, then read it back and return a summary of each page.

    If `target` is not set, the archive is written to scratch space and kept for the lifetime of the application.
    """
    archive_dir = target or new_scratch_path(spark, "archive")
    warc.write_archive(
        read_table(spark, source, "pages"), archive_dir, captured_at=AS_OF
    )
    summary = build_struct(
        payload_bytes=F.length("payload").cast("bigint"),
        payload_digest=F.sha2("payload", 256),
    )
    return warc.read_pages(spark, archive_dir, summary).select(
        "page_id", "content.*", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix, with sources weighted 1, 2, 3, 1, ..."""
    docs = read_documents(spark, source)
    allocation = mixing.allocate_copies(docs, mixing.cyclic_weights(docs))
    return allocation.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "inclusion",
    )


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, source))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def piece_encoding(
    spark: SparkSession, source: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to the original text."""
    return piece_codec.encode(read_documents(spark, source), model_file)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's probability of being toxic, and its toxic passages as `start:end`."""
    scores = toxicity.score(
        read_documents(spark, source), train_toxicity_model(spark, source)
    )
    passages = F.array_join(
        F.transform(
            "passages", lambda passage: F.concat_ws(":", passage.start, passage.end)
        ),
        ",",
    )
    return scores.select(
        *_prediction_columns(TOXICITY_HOLDOUT, TOXICITY_THRESHOLD),
        passages.alias("passages"),
    )


def train_toxicity_model(spark: SparkSession, source: str) -> toxicity.Model:
    """Train the toxicity model on the labelled documents, excluding the held-out quarter."""
    labels = _read_labels(spark, source, "toxic").filter(~in_fold(*TOXICITY_HOLDOUT))
    return toxicity.train(read_documents(spark, source), labels)


def _read_labels(spark: SparkSession, source: str, label_column: str) -> DataFrame:
    return read_table(spark, source, "labels").select(
        "doc_id", F.col(label_column).alias("label")
    )


def _prediction_columns(holdout: tuple[int, int], threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        F.col("doc_id"),
        in_fold(*holdout).alias("held_out"),
        F.col("score"),
        predicted.alias("predicted"),
    ]
