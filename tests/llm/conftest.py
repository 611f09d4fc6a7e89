"""Shared fixtures for the corpus tests."""

from __future__ import annotations

import random
import struct
from collections.abc import Callable

import duckdb
import pytest

from lendmill.expected import expected_sql
from lendmill.llm.pieces import read_model
from tests.llm.corpus import SCHEMAS, generate_text, write_tables


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def rows_by_sql() -> Callable[[str, str], list[tuple]]:
    def run_reference_query(query_name: str, source_dir: str) -> list[tuple]:
        with duckdb.connect() as connection:
            for table in SCHEMAS:
                connection.read_parquet(f"{source_dir}/{table}.parquet").create_view(
                    table
                )
            return connection.sql(expected_sql[query_name]).fetchall()

    return run_reference_query


@pytest.fixture(scope="session", params=["bpe", "unigram"])
def model_file(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return the path to the public BPE model or a synthetic unigram model."""
    path = tmp_path_factory.mktemp("tokenizer") / "pieces.model"
    path.write_bytes(read_model() if request.param == "bpe" else _build_unigram_model())
    return str(path)


def _build_unigram_model() -> bytes:
    """Serialize a SentencePiece model protobuf by hand. Scores sum without rounding error, and ties are unlikely."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    normal_type, unknown_type, byte_type = 1, 2, 6
    rng = random.Random(0)
    words = ["\u2581" + word for word in generate_text(0, 300).split()]
    subwords = sorted(
        {
            word[start : start + size]
            for word in words
            for start in range(len(word))
            for size in range(1, 6)
        }
    )
    pieces = [
        encode_piece("<unk>", 0, unknown_type),
        *(encode_piece(f"<0x{value:02X}>", 0, byte_type) for value in range(256)),
    ]
    pieces += [
        encode_piece(subword, -rng.randrange(20_000, 60_000) / 4096, normal_type)
        for subword in subwords
    ]
    trainer_spec = encode_field(
        2, b"\x18\x01\x98\x02\x01"
    )  # Unigram model with byte fallback
    normalizer_spec = encode_field(
        3, encode_field(1, b"identity") + b"\x18\x01\x20\x00"
    )  # Preserves whitespace
    return b"".join([*pieces, trainer_spec, normalizer_spec])
