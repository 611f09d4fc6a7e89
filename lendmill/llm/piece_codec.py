"""SentencePiece encoding and decoding, using a max-plus scan to distribute large documents across tasks.

A large document is split at fixed offsets, possibly mid-word. The state at a chunk boundary is the piece that
covers the preceding character. Each chunk produces a transfer matrix of the best scores from each entry state
to each exit state. Max-plus multiplication is associative, so a balanced tree reduction of these matrices finds
the boundary states on the document's best path. Each chunk then backtracks its own part of that path.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from functools import cached_property, reduce
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmill.llm.batches import unpack_integer_lists, slice_batches
from lendmill.llm.columns import text_or_empty
from lendmill.llm.piece_trie import TRIE_BYTES, Segmenter
from lendmill.llm.pieces import PieceModel, code_points, read_model

CHUNK_CHARS = 32_768

_DOCUMENT_FIELD = "document struct<doc_id: bigint, text_sha256: string> not null"
_ENCODED_SCHEMA = (
    "doc_id bigint, n_tokens bigint, token_ids array<int>, round_trip boolean"
)

# Start and end offsets of a piece in a chunk's text. The start and end of a document are zero-length pieces.
Edge = tuple[int, int]


class Chunk(NamedTuple):
    """A slice of a normalised document. `text` extends past `start` and `stop`, which are None at the document ends."""

    text: str
    start: int | None
    stop: int | None


def encode(
    docs: DataFrame, model_file: str | None = None, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Encode each row as `doc_id`, `n_tokens`, `token_ids` and `round_trip` (whether the ids decode to the text).

    Texts of up to `chunk_chars` characters are encoded as a single chunk, without a shuffle. The ids cover the
    full text, exclude BOS and EOS tokens, and do not depend on `chunk_chars`, except that a unigram model may
    break ties differently across a chunk boundary. Null and empty texts produce no ids, duplicate rows and rows
    with a null `doc_id` are preserved, and other columns are ignored.
    """
    model_bytes = read_model(model_file)
    if chunk_chars < (model := PieceModel(model_bytes)).longest:
        raise ValueError("A chunk must be at least as long as the longest piece.")
    decoder = Decoder(model)

    def build_output_batch(documents: pa.Array, ids: pa.Array) -> pa.RecordBatch:
        digests = pa.array(
            (sha256(text).hexdigest() for text in decoder.spell(ids)), pa.string()
        )
        n_tokens = ids.value_lengths().cast(pa.int64())
        round_trip = pc.equal(digests, documents.field("text_sha256"))
        doc_ids = documents.field("doc_id")
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_tokens": n_tokens,
                "token_ids": ids,
                "round_trip": round_trip,
            }
        )

    def verify_large_docs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (build_output_batch(*batch.columns) for batch in slice_batches(batches))

    def encode_small_docs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = PieceModel(model_bytes)
        segmenter = Segmenter(model)
        for batch in slice_batches(batches, TRIE_BYTES):
            ids = segmenter.packed_ids(
                list(map(model.normalise, batch["text"].to_pylist()))
            )
            yield build_output_batch(batch["document"], unpack_integer_lists(ids))

    text = text_or_empty()
    document_key = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.sha2(text, 256).alias("text_sha256"),
    )
    texts = docs.select(document_key.alias("document"), text.alias("text"))
    is_large = (F.octet_length("text") > chunk_chars) & (F.length("text") > chunk_chars)
    encoded_large_docs = _encode_in_chunks(
        _build_chunks(texts.filter(is_large), model_bytes, chunk_chars), model_bytes
    )
    return (
        texts.filter(~is_large)
        .mapInArrow(encode_small_docs, _ENCODED_SCHEMA)
        .union(encoded_large_docs.mapInArrow(verify_large_docs, _ENCODED_SCHEMA))
    )


def decode_tokens(token_ids: Column, model_file: str | None = None) -> Column:
    """Decode an array of token ids to text. Return null for a null array.

    Control, null and out-of-range ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    This inverts `encode`, except for the model's normalisation and U+2581, which SentencePiece treats as a space.
    """
    decoder = Decoder(PieceModel(read_model(model_file)))

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        texts = (
            None if text is None else text.decode(errors="replace")
            for text in decoder.spell(id_lists)
        )
        return pa.array(texts, pa.string(), size=len(id_lists))

    return decode(token_ids)


class Decoder:
    """Decodes a model's token ids to bytes."""

    def __init__(self, model: PieceModel) -> None:
        self._spellings = pa.array(model.spellings())
        self._added = b" " * model.adds_space

    def spell(self, id_lists: pa.Array) -> Iterator[bytes | None]:
        """Decode each list of ids to UTF-8 bytes, stripping the leading space added by the model."""
        for batch in slice_batches([id_lists]):
            ids = batch.flatten()
            valid_ids = pc.if_else(
                pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._spellings))),
                ids,
                None,
            )
            offsets = np.cumsum(
                [0, *batch.value_lengths().fill_null(0).to_numpy()], dtype=np.int32
            )
            token_bytes = self._spellings.take(valid_ids).fill_null(b"")
            parts = pa.ListArray.from_arrays(offsets, token_bytes, mask=batch.is_null())
            yield from (
                text and text.removeprefix(self._added)
                for text in pc.binary_join(parts, b"").to_pylist()
            )


class ChunkEncoder:
    """Scores and encodes chunks within a task. Only pre-tokens at chunk boundaries depend on the boundary states."""

    def __init__(self, model_bytes: bytes) -> None:
        self.model = PieceModel(model_bytes)

    @cached_property
    def _segmenter(self) -> Segmenter:
        return Segmenter(self.model)

    def transfer_matrix(self, chunk: Chunk) -> np.ndarray:
        """Return the best score from each entry state to each exit state, up to a shared additive constant."""
        entries, exits = self._boundary_states(chunk)
        if (inner_span := self._inner_part(chunk)) is None:
            return self._scores(chunk.text, entries, exits)
        # All paths segment the inner span identically, so its score is the omitted constant.
        first, last = inner_span
        head_scores = self._scores(chunk.text, entries, [(first, first)])
        return max_plus(head_scores, self._scores(chunk.text, [(last, last)], exits))

    def trace(
        self, chunks: Sequence[Chunk], states: Sequence[tuple[int, int]]
    ) -> list[bytes]:
        """Return each chunk's packed token ids, from its entry piece (exclusive) to its exit piece (inclusive)."""
        parts = []
        for chunk, (entry_state, exit_state) in zip(chunks, states, strict=True):
            text, (entries, exits) = chunk.text, self._boundary_states(chunk)
            if (inner_span := self._inner_part(chunk)) is None:
                parts.append(
                    (self._path(text, entries[entry_state], exits[exit_state]), "", b"")
                )
            else:
                first, last = inner_span
                head = self._path(text, entries[entry_state], (first, first))
                parts.append(
                    (
                        head,
                        text[first:last],
                        self._path(text, (last, last), exits[exit_state]),
                    )
                )
        heads, inner_texts, tails = zip(*parts)
        return list(
            map(b"".join, zip(heads, self._segmenter.packed_ids(inner_texts), tails))
        )

    def _boundary_states(self, chunk: Chunk) -> tuple[list[Edge], list[Edge]]:
        text, max_length = chunk.text, self.model.longest

        def find_covering_edges(boundary: int) -> list[Edge]:
            starts = range(boundary - max_length, boundary)
            edges = (
                (start, end)
                for start in starts
                for end in range(boundary, min(start + max_length, len(text)) + 1)
            )
            return [
                (start, end)
                for start, end in edges
                if self.model.is_piece(text[start:end])
            ]

        entries = [(0, 0)] if chunk.start is None else find_covering_edges(chunk.start)
        return entries, (
            [(len(text), len(text))]
            if chunk.stop is None
            else find_covering_edges(chunk.stop)
        )

    def _inner_part(self, chunk: Chunk) -> tuple[int, int] | None:
        """Return the first and last pre-token boundaries in the chunk, or None if a single pre-token spans it."""
        boundaries = np.flatnonzero(self.model.borders(code_points(chunk.text)))
        in_chunk = boundaries[
            (boundaries >= (chunk.start or 0))
            & (boundaries < (chunk.stop or len(chunk.text) + 1))
        ]
        return (int(in_chunk[0]), int(in_chunk[-1])) if len(in_chunk) else None

    def _scores(
        self, text: str, entries: Sequence[Edge], exits: Sequence[Edge]
    ) -> np.ndarray:
        scores = np.full((len(entries), len(exits)), -np.inf)
        last_exit_start = exits[-1][0]
        for row, (entry_start, entry_end) in enumerate(entries):
            last_states = deque(
                self.model.forward(
                    text[entry_end:last_exit_start], text[entry_start:entry_end]
                ),
                self.model.longest,
            )
            for column, (start, end) in enumerate(exits):
                if start >= entry_end:
                    state = last_states[start - last_exit_start - 1]
                    scores[row, column] = (
                        self.model.extended(state, text[start:end])
                        if end > start
                        else state[0]
                    )
        return scores

    def _path(self, text: str, entry_edge: Edge, exit_edge: Edge) -> bytes:
        pieces = self.model.best_pieces(
            text[entry_edge[1] : exit_edge[0]], text[slice(*entry_edge)]
        )
        return self.model.packed_ids([*pieces, text[slice(*exit_edge)]])


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the max-plus matrix product, in which max replaces addition and addition replaces multiplication."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def find_best_states(matrices: Sequence[np.ndarray]) -> list[tuple[int, int]]:
    """Return each chunk's entry and exit state on the best path through a document's transfer matrices.

    Adjacent matrices are multiplied pairwise until one product remains. As the recursion unwinds, each pair's
    entry and exit states are used to select the best state between its two matrices.
    """
    if len(matrices) == 1:
        return [(0, 0)]
    pairs = [matrices[i : i + 2] for i in range(0, len(matrices), 2)]
    states = []
    for pair, (entry_state, exit_state) in zip(
        pairs, find_best_states([reduce(max_plus, pair) for pair in pairs])
    ):
        middle = (
            [int(np.argmax(pair[0][entry_state] + pair[1][:, exit_state]))]
            if len(pair) == 2
            else []
        )
        states += zip([entry_state, *middle], [*middle, exit_state])
    return states


def split_into_chunks(
    normalised_text: str, chunk_chars: int, overlap: int
) -> list[Chunk]:
    """Split text into chunks of `chunk_chars` characters, with `overlap` extra characters on each side."""
    chunks = []
    for start in range(0, max(1, len(normalised_text)), chunk_chars):
        slice_start = max(0, start - overlap)
        stop = start + chunk_chars
        bounds = start - slice_start if start else None, (
            stop - slice_start if stop < len(normalised_text) else None
        )
        chunks.append(Chunk(normalised_text[slice_start : stop + overlap], *bounds))
    return chunks


def _build_chunks(texts: DataFrame, model_bytes: bytes, chunk_chars: int) -> DataFrame:
    """Return one `chunk` per `document` and `position`, shuffled across tasks. `copies` counts duplicate rows."""

    @F.arrow_udf("array<struct<text: string, start: int, stop: int>>")
    def split_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = PieceModel(model_bytes)
        arrow_type = pa.list_(
            pa.struct({"text": pa.string(), "start": pa.int32(), "stop": pa.int32()})
        )
        for batch in batches:
            chunks = (
                split_into_chunks(
                    model.normalise(text.as_py()), chunk_chars, model.longest
                )
                for text in batch
            )
            yield pa.concat_arrays(
                [pa.array([doc_chunks], arrow_type) for doc_chunks in chunks]
            )

    chunks = texts.select(
        "document", F.posexplode(split_texts("text")).alias("position", "chunk")
    )
    return chunks.groupBy("document", "position").agg(
        F.first("chunk").alias("chunk"), F.count("*").alias("copies")
    )


def _encode_in_chunks(chunks: DataFrame, model_bytes: bytes) -> DataFrame:
    key_schema = f"{_DOCUMENT_FIELD}, position int"

    def compute_transfer_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(model_bytes)
        for batch in slice_batches(batches):
            matrices = [
                encoder.transfer_matrix(Chunk(**chunk)).tolist()
                for chunk in batch["chunk"].to_pylist()
            ]
            yield batch.select(["document", "position"]).append_column(
                "matrix", pa.array(matrices)
            )

    @F.arrow_udf("array<array<int>>")
    def resolve_states(documents: pa.Array) -> pa.Array:
        states = [
            find_best_states([np.array(matrix) for matrix in matrices.as_py()])
            for matrices in documents
        ]
        return pa.array(states, pa.list_(pa.list_(pa.int32())))

    def backtrack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(model_bytes)
        for batch in slice_batches(batches, TRIE_BYTES):
            batch_chunks = [Chunk(**chunk) for chunk in batch["chunk"].to_pylist()]
            ids = unpack_integer_lists(
                encoder.trace(batch_chunks, batch["states"].to_pylist())
            )
            yield batch.select(["document", "position", "copies"]).append_column(
                "token_ids", ids
            )

    def collect_ordered(column: str) -> Column:
        return F.sort_array(F.collect_list(F.struct("position", column)))[column]

    matrices = chunks.mapInArrow(
        compute_transfer_matrices, f"{key_schema}, matrix array<array<double>>"
    )
    doc_matrices = matrices.groupBy("document").agg(
        collect_ordered("matrix").alias("matrices")
    )
    states = doc_matrices.select(
        "document", F.posexplode(resolve_states("matrices")).alias("position", "states")
    )
    encoded_chunks = chunks.join(states, ["document", "position"]).mapInArrow(
        backtrack_chunks, f"{key_schema}, copies bigint, token_ids array<int>"
    )
    encoded_docs = encoded_chunks.groupBy("document", "copies").agg(
        F.flatten(collect_ordered("token_ids")).alias("token_ids")
    )
    return encoded_docs.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("document", "token_ids")
