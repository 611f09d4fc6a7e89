"""Convert raw documents to token ids: filter toxicity, deduplicate, redact secrets, mix sources, and tokenize.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the table directory described in
`lendmill.llm.queries`. All stages except the last return the `documents` schema and drop any extra columns.
Nulls in any column and duplicate rows are preserved unless a stage says otherwise. Null text is treated as
empty, text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.llm import mixing, piece_codec, queries, secret_scan, simhash, toxicity
from lendmill.runtime import (
    build_session,
    release_materialized,
    materialize,
    temporary_steps,
)

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in `sf_dir`. Empty texts are kept."""
    return toxicity.drop_toxic(
        docs.select(*COLUMNS),
        queries.train_toxicity_model(spark, sf_dir),
        queries.TOXICITY_THRESHOLD,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each SimHash cluster. Exact duplicates cluster together, as do empty texts."""
    return simhash.drop_near_duplicates(docs.select(*COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and adjust `n_chars` by the change in text length. No rows are dropped."""
    redacted_df = secret_scan.redact_secrets(
        docs.select(*COLUMNS, F.length("text").alias("former_length"))
    )
    length_delta = F.coalesce(F.length("text") - F.col("former_length"), F.lit(0))
    return redacted_df.withColumn("n_chars", F.col("n_chars") + length_delta).select(
        *COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole rows to the same word count with source weights 1, 2, 3, 1, ... A row appears at most 3 times."""
    return mixing.mix_documents(docs.select(*COLUMNS), mixing.cyclic_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with SentencePiece, returning `doc_id`, `n_tokens`, `token_ids` and a `round_trip` check."""
    return piece_codec.encode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet on shared storage for the next stage.

    Each stage's input and intermediates are released when it finishes, so at most two copies of the corpus are stored.
    """
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with temporary_steps():
            previous_docs, docs = docs, materialize(
                stage(spark, docs, sf_dir), lasting=True
            )
        release_materialized(previous_docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
