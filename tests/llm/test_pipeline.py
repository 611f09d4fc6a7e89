"""Tests for each pipeline stage on synthetic data, and for every job on empty input."""

from collections import Counter
from itertools import cycle

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from lendmill.llm import queries
from lendmill.llm.pieces import read_model
from lendmill.llm.secret_scan import REDACTION_MARKER
from lendmill.runtime import materialize
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    with_clashing_columns,
    write_tables,
)

# The insult and the password are synthetic test data.
CLEAN_DOCUMENTS = [(doc_id, generate_text(100 + doc_id, 80)) for doc_id in range(150)]
TOXIC_DOCUMENTS = [
    (doc_id, f"{generate_text(doc_id, 40)} blorf snarg zibble")
    for doc_id in range(1000, 1060)
]
DUPLICATE_DOCUMENTS = [
    (2000, CLEAN_DOCUMENTS[5][1]),
    (2001, CLEAN_DOCUMENTS[6][1].replace("a", "A").replace(" ", "  ")),
]
DOCUMENT_WITH_SECRET = (
    3000,
    f"{generate_text(3000, 30)} password = 'not-a-real-one' end",
)


def test_each_stage_produces_expected_output(spark, tmp_path):
    documents = [
        *CLEAN_DOCUMENTS,
        *TOXIC_DOCUMENTS,
        *DUPLICATE_DOCUMENTS,
        DOCUMENT_WITH_SECRET,
        *EDGE_CASE_DOCUMENTS,
    ]
    sources = cycle(["a", "b", None])
    rows = [
        (doc_id, text, None, next(sources), len(text) if text else None)
        for doc_id, text in documents
    ]
    labels = [
        (doc_id, 1, int(doc_id >= 1000))
        for doc_id, _ in CLEAN_DOCUMENTS[:120] + TOXIC_DOCUMENTS[:45]
    ]
    source_dir = write_tables(tmp_path, documents=rows, labels=labels)

    docs_df = queries.read_table(spark, source_dir, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, with_clashing_columns(docs_df), source_dir))
        stage_outputs.append(docs_df.collect())
    non_toxic, deduplicated, redacted, mixed, encoded = stage_outputs
    assert all(
        tuple(output[0].asDict()) == corpus_pipeline.COLUMNS
        for output in stage_outputs[:-1]
    )

    assert_same_rows(non_toxic, [row for row in rows if row[:2] not in TOXIC_DOCUMENTS])
    dropped = Counter(row.doc_id for row in non_toxic) - Counter(
        row.doc_id for row in deduplicated
    )
    assert dropped == dict.fromkeys([2000, 2001, 9002, 9003, 9009, 9010, None], 1)
    # Edge-case document 9008 is also redacted because it is one long hexadecimal string.
    expected = {
        DOCUMENT_WITH_SECRET[0]: DOCUMENT_WITH_SECRET[1].replace(
            "not-a-real-one", REDACTION_MARKER
        ),
        9008: REDACTION_MARKER,
    }
    changed = {
        (row.doc_id, row.text, row.n_chars) for row in set(redacted) - set(deduplicated)
    }
    assert changed == {(doc_id, text, len(text)) for doc_id, text in expected.items()}
    assert len(redacted) == len(deduplicated)
    assert set(mixed) < set(redacted) and max(Counter(mixed).values()) in (2, 3)
    expected_ids = SentencePieceProcessor(model_proto=read_model()).encode(
        [row.text or "" for row in mixed]
    )
    assert_same_rows(
        encoded,
        [
            (row.doc_id, len(token_ids), token_ids, True)
            for row, token_ids in zip(mixed, expected_ids)
        ],
    )


def test_run_retains_only_final_stage_output(spark, small_extracts, stored_steps):
    encoded_df = corpus_pipeline.run(spark, small_extracts)
    assert len(stored_steps()) == 1 and encoded_df.filter("n_tokens > 0").count() > 0


@pytest.mark.parametrize(
    "job",
    [
        queries.quality_rules,
        queries.secret_spans,
        queries.token_counts,
        queries.quality_scores,
        queries.top_inner_products,
        queries.archived_pages,
        queries.source_mix,
        queries.simhash_groups,
        queries.toxicity_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_input_produces_empty_output(spark, empty_tables, job):
    assert job(spark, empty_tables).collect() == []
