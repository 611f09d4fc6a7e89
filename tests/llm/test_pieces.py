"""Tests for token counting, encoding and decoding against the SentencePiece library."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lendmill.llm.piece_codec import (
    ChunkEncoder,
    find_best_states,
    split_into_chunks,
    decode_tokens,
    encode,
    max_plus,
)
from lendmill.llm.piece_trie import Segmenter
from lendmill.llm.pieces import PieceModel, read_model
from lendmill.llm.token_counts import count_tokens
from tests.comparison import assert_same_rows, get_final_plan, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    read_rows,
)

_rng = random.Random(0)
EDGE_CASE_TEXTS = [
    *(
        "".join(
            _rng.choices(
                [" ", "  ", "the", "in", "g", "\n", ".", "é", "😀", "7", "-"], k=60
            )
        )
        for _ in range(30)
    ),
    *(generate_text(seed, 25) for seed in range(20)),
    *(generate_text(seed, 30).replace(" ", "") for seed in range(5)),
    *(" " * 70, "a" * 99, "=" * 77, "x" * 15, "x" * 16, "x" * 31, "a\u2581b", ""),
]


def load_reference_tokenizer(model_file=None):
    return SentencePieceProcessor(model_proto=read_model(model_file))


@pytest.mark.parametrize("chunk_chars", [16, 23, 1000])
def test_chunked_encoding_matches_sentencepiece(model_file, chunk_chars):
    encoder = ChunkEncoder(read_model(model_file))
    reference_tokenizer = load_reference_tokenizer(model_file)
    for text in EDGE_CASE_TEXTS:
        chunks = split_into_chunks(
            encoder.model.normalise(text), chunk_chars, encoder.model.longest
        )
        states = find_best_states([encoder.transfer_matrix(chunk) for chunk in chunks])
        packed_ids = b"".join(encoder.trace(chunks, states))
        assert np.frombuffer(
            packed_ids, np.int32
        ).tolist() == reference_tokenizer.encode(text), text


def test_find_best_states_returns_highest_scoring_path():
    rng = np.random.default_rng(0)
    sizes = [1, 3, 2, 4, 3, 2, 3, 1]
    matrices = [
        rng.integers(-99, 0, shape).astype(float) for shape in zip(sizes, sizes[1:])
    ]
    a, b, c = matrices[1:4]
    assert (max_plus(max_plus(a, b), c) == max_plus(a, max_plus(b, c))).all()

    def score_path(transitions):
        return sum(
            matrix[transition] for matrix, transition in zip(matrices, transitions)
        )

    assert score_path(find_best_states(matrices)) == max(
        score_path(zip(path, path[1:])) for path in product(*map(range, sizes))
    )


def test_trie_has_one_node_per_shared_prefix(model_file):
    model = PieceModel(read_model(model_file))
    texts = ["kalomi kalo", "", "kaloter", "kalomi"]
    segmented = Segmenter(model).segment(list(map(model.normalise, texts)))
    assert segmented.token_counts().tolist() == list(
        map(len, load_reference_tokenizer(model_file).encode(texts))
    )
    assert len(segmented.trie.terminals) == 3 and len(segmented.trie.piece) == 1 + len(
        "_kalomi"
    ) + len("ter")


def test_token_counts_and_ids_match_sentencepiece_for_bpe_and_unigram(
    spark, model_file
):
    docs_df = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    expected_ids = load_reference_tokenizer(model_file).encode(EDGE_CASE_TEXTS)
    assert_same_rows(
        count_tokens(docs_df, model_file).select("doc_id", "n_tokens"),
        enumerate(map(len, expected_ids)),
    )
    encoded_df = encode(docs_df, model_file, chunk_chars=64).drop("n_tokens")
    assert_same_rows(
        encoded_df,
        [
            (i, token_ids, "\u2581" not in EDGE_CASE_TEXTS[i])
            for i, token_ids in enumerate(expected_ids)
        ],
    )


def test_edge_cases_and_real_documents_round_trip(spark, small_extracts):
    rows = EDGE_CASE_DOCUMENTS + [EDGE_CASE_DOCUMENTS[6], (None, "word " * 9000)]
    rows += read_rows(small_extracts, "documents", "doc_id", "text")
    docs_df = make_documents_df(spark, rows)
    expected_ids = load_reference_tokenizer().encode([text or "" for _, text in rows])
    expected = [
        (doc_id, len(token_ids), token_ids, True)
        for (doc_id, _), token_ids in zip(rows, expected_ids)
    ]
    assert_same_rows(encode(docs_df), expected)
    assert_same_rows(
        count_tokens(docs_df).select("doc_id", "n_tokens"),
        [row[:2] for row in expected],
    )


def test_only_oversized_documents_are_shuffled_and_chunked_once(spark, tmp_path):
    spark.createDataFrame(
        [(1, "short"), (2, "long " * 40)], "doc_id long, text string"
    ).write.parquet(f"{tmp_path}/d")
    docs_df = spark.read.parquet(f"{tmp_path}/d")
    assert "Exchange" not in get_physical_plan(count_tokens(docs_df))
    assert "ReusedExchange" in get_final_plan(encode(docs_df, chunk_chars=32))


def test_decode_handles_null_special_and_invalid_ids(spark):
    hello_ids = load_reference_tokenizer().encode("Hello")
    lead_byte_id = load_reference_tokenizer().piece_to_id("<0xC3>")
    id_sequences = [
        None,
        [],
        [1, *hello_ids, 2],
        [None, -1, 32_000, *hello_ids],
        [lead_byte_id],
        load_reference_tokenizer().encode("a\u2581b"),
    ]
    df = spark.createDataFrame(
        enumerate(id_sequences), "position int, ids array<int>"
    ).coalesce(1)
    expected_texts = [None, "", "Hello", "Hello", "\ufffd", "a b"]
    assert_same_rows(
        df.select("position", decode_tokens(F.col("ids"))), enumerate(expected_texts)
    )


def test_rejects_chunk_size_smaller_than_longest_piece(spark):
    with pytest.raises(ValueError, match="longest piece"):
        encode(make_documents_df(spark, []), chunk_chars=8)
