"""Segment a batch of texts using a trie of its distinct pre-tokens.

Each trie node represents a prefix, whose forward score is computed once for all pre-tokens that share it. The
trie is built one level at a time, so each level needs only a few vectorised array operations.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lendmill.llm.pieces import MemoCache, PieceModel, code_points

# Bytes of text per trie. Larger batches share more prefixes, but memory use is about 20 times the text size.
TRIE_BYTES = 6 << 20

# Packed keys hold an index in the high bits and a code point or piece id in the low bits.
_LOW_BITS = 22
_LOW_MASK = 2**_LOW_BITS - 1
# Longer pre-tokens are segmented individually: they are rare, share few prefixes and need one level per character.
_MAX_DEPTH = 64


class Trie(NamedTuple):
    """Per-node arrays for each prefix's best segmentation: last piece, backpointer (`before`) and token count.

    Node 0 is the root, and `terminals` maps each distinct pre-token to its node.
    """

    piece: np.ndarray
    before: np.ndarray
    tokens: np.ndarray
    terminals: np.ndarray


class SegmentedBatch(NamedTuple):
    """A batch's trie, its dictionary-encoded pre-tokens (`distinct`) and each text's offset into them (`starts`)."""

    trie: Trie
    distinct: np.ndarray
    starts: np.ndarray

    def token_counts(self) -> np.ndarray:
        counts = self.trie.tokens[self.trie.terminals][self.distinct]
        return np.diff(np.concatenate([[0], np.cumsum(counts)])[self.starts])


class Segmenter:
    """Builds segmentation tries within a task, using lookup tables precomputed from a model.

    Vocabulary pieces use their token id. An out-of-vocabulary character's id is the model size plus its code point.
    """

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._nothing = model.size + sys.maxunicode + 1
        self._spelling = {piece_id: piece for piece, piece_id in model.ids.items()} | {
            self._nothing: ""
        }
        # The last entry of these arrays represents all out-of-vocabulary characters.
        pieces = [
            self._spelling.get(piece_id, "") for piece_id in range(model.size + 1)
        ]
        self._length = np.array([max(1, len(piece)) for piece in pieces])
        self._score = np.array(
            [model.scores.get(piece, model.unknown_score) for piece in pieces]
        )
        self._next_shorter = np.array(
            [self._longest_ending(piece[1:]) for piece in pieces]
        )
        # Aho-Corasick: a node's longest suffix that is a piece prefix determines all pieces that can end there.
        self._beginnings = sorted(
            {piece[:end] for piece in model.ids for end in range(len(piece))}
        )
        self._beginning_numbers = dict(zip(self._beginnings, count()))
        self._steps = MemoCache(self._step)
        self._may_follow = MemoCache(
            lambda pair: model.merges_into(
                *map(self._spell, divmod(pair, _LOW_MASK + 1))
            )
        )
        self._packed = MemoCache(
            lambda piece_id: model.packed_ids([self._spell(piece_id)])
        )

    def segment(self, normalised_texts: Sequence[str]) -> SegmentedBatch:
        char_codes = code_points("".join(normalised_texts))
        text_starts = np.cumsum([0, *map(len, normalised_texts)])
        is_boundary = self._model.borders(char_codes)
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        pre_tokens = _pack_runs(char_codes, boundaries).dictionary_encode()
        trie = self._build(*_unpack_runs(pre_tokens.dictionary))
        return SegmentedBatch(
            trie,
            pre_tokens.indices.to_numpy(),
            np.searchsorted(boundaries, text_starts),
        )

    def packed_ids(self, normalised_texts: Sequence[str]) -> list[bytes]:
        """Return the token ids of each text, packed as 32-bit integers."""
        trie, pre_token_indices, text_starts = self.segment(normalised_texts)
        offsets = np.concatenate([[0], np.cumsum(trie.tokens[trie.terminals])])
        # Backtrack from the terminal nodes, writing each piece to the slot of its last token.
        slots = np.full(offsets[-1], -1)
        nodes = trie.terminals
        base_offsets = offsets[:-1]
        while len(nodes):
            slots[base_offsets + trie.tokens[nodes] - 1] = trie.piece[nodes]
            nodes = trie.before[nodes]
            nodes, base_offsets = nodes[nodes > 0], base_offsets[nodes > 0]
        pieces = pa.array(slots[slots >= 0]).dictionary_encode()
        packed = pa.array(
            map(self._packed.__getitem__, pieces.dictionary.to_pylist()),
            pa.large_binary(),
        )
        ids, id_offsets = _unpack_runs(
            _pack_runs(_unpack_runs(packed.take(pieces.indices))[0], offsets).take(
                pre_token_indices
            )
        )
        return _pack_runs(ids, id_offsets[text_starts]).to_pylist()

    def _build(self, char_codes: np.ndarray, offsets: np.ndarray) -> Trie:
        lengths = np.diff(offsets)
        trie = Trie(
            *np.zeros((3, len(char_codes) + 1), np.int32),
            terminals=np.zeros(len(lengths), np.int64),
        )
        forward_scores = np.full(len(char_codes) + 1, -np.inf)
        trie.piece[0], forward_scores[0] = self._nothing, 0.0

        # Track the current level's nodes, their Aho-Corasick states and their nearest ancestors.
        level = np.zeros(1, int)
        states = np.zeros(1, int)
        ancestors = np.zeros((1, 0), int)
        active = np.flatnonzero(lengths <= _MAX_DEPTH)
        for depth in range(lengths[active].max(initial=0)):
            active = active[lengths[active] > depth]
            edges = (
                trie.terminals[active] << _LOW_BITS
                | char_codes[offsets[active] + depth]
            )
            children = pa.array(edges).dictionary_encode()
            parents, edge_chars = divmod(children.dictionary.to_numpy(), _LOW_MASK + 1)
            parent_rows = parents - level[0]
            level = level[-1] + 1 + np.arange(len(parents))
            ancestors = np.column_stack(
                [parents, ancestors[parent_rows, : self._model.longest - 1]]
            )
            states, longest_pieces = divmod(
                _map_distinct(
                    self._steps, states[parent_rows] << _LOW_BITS | edge_chars
                ),
                _LOW_MASK + 1,
            )
            trie.terminals[active] = level[children.indices.to_numpy()]
            self._choose_pieces(trie, forward_scores, level, ancestors, longest_pieces)

        node_count = level[-1] + 1
        for index in np.flatnonzero(lengths > _MAX_DEPTH):
            text = (
                char_codes[offsets[index] : offsets[index + 1]]
                .tobytes()
                .decode("utf-32-le")
            )
            pieces = np.fromiter(
                map(self._longest_ending, self._model.best_pieces(text)), int
            )
            path_nodes = node_count + np.arange(len(pieces))
            trie.piece[path_nodes], trie.before[path_nodes[1:]] = (
                pieces,
                path_nodes[:-1],
            )
            trie.tokens[path_nodes] = np.cumsum(self._token_counts(pieces))
            trie.terminals[index], node_count = path_nodes[-1], path_nodes[-1] + 1
        return Trie(*(column[:node_count] for column in trie[:-1]), trie.terminals)

    def _choose_pieces(
        self,
        trie: Trie,
        forward_scores: np.ndarray,
        level: np.ndarray,
        ancestors: np.ndarray,
        pieces: np.ndarray,
    ) -> None:
        """Select the highest-scoring piece that ends at each node of a level, trying the longest pieces first."""
        rows = np.arange(len(level))
        while len(rows):
            nodes = level[rows]
            vocab_indices = np.minimum(pieces, self._model.size)
            predecessors = ancestors[rows, self._length[vocab_indices] - 1]
            scores = forward_scores[predecessors] + self._score[vocab_indices]
            is_better = scores > forward_scores[nodes]
            is_pending = self._length[vocab_indices] > 1
            if not self._model.is_unigram:
                is_better &= (
                    _map_distinct(
                        self._may_follow,
                        trie.piece[predecessors].astype(int) << _LOW_BITS | pieces,
                    )
                    > 0
                )
                is_pending &= ~is_better
            updated = nodes[is_better]
            best_pieces = pieces[is_better]
            backpointers = predecessors[is_better]
            forward_scores[updated], trie.piece[updated], trie.before[updated] = (
                scores[is_better],
                best_pieces,
                backpointers,
            )
            trie.tokens[updated] = trie.tokens[backpointers] + self._token_counts(
                best_pieces
            )
            rows = rows[is_pending]
            pieces = self._next_shorter[vocab_indices[is_pending]]

    def _token_counts(self, pieces: np.ndarray) -> np.ndarray:
        """Count one token per vocabulary piece, or one per UTF-8 byte for an out-of-vocabulary character."""
        return 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], pieces - self._model.size, "right"
        )

    def _step(self, key: int) -> int:
        """From a beginning and the next letter to the next beginning and the longest piece that ends there."""
        text = self._beginnings[key >> _LOW_BITS] + chr(key & _LOW_MASK)
        piece_id = self._longest_ending(text)
        while text not in self._beginning_numbers:
            text = text[1:]
        return self._beginning_numbers[text] << _LOW_BITS | piece_id

    def _longest_ending(self, text: str) -> int:
        while text and not self._model.is_piece(text):
            text = text[1:]
        return (
            self._model.ids.get(text, self._model.size + ord(text[0]))
            if text
            else self._nothing
        )

    def _spell(self, piece_id: int) -> str:
        return (
            self._spelling[piece_id]
            if piece_id in self._spelling
            else chr(piece_id - self._model.size)
        )


def _map_distinct(cache: MemoCache, keys: np.ndarray) -> np.ndarray:
    """Map keys to their integer results in `cache`, looking up each distinct key only once."""
    encoded = pa.array(keys).dictionary_encode()
    results = np.fromiter(
        map(cache.__getitem__, encoded.dictionary.to_numpy().tolist()), int
    )
    return results[encoded.indices.to_numpy()]


def _pack_runs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split 32-bit values at `offsets` into an Arrow binary array that can be hashed and gathered in native code."""
    buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _unpack_runs(runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a packed array. This is the inverse of `_pack_runs`."""
    if not len(runs):
        return np.zeros(0, np.int32), np.zeros(1, int)
    _, offsets, values = runs.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(runs) + 1) // 4
    return np.frombuffer(values, np.int32, offsets[-1]), offsets
