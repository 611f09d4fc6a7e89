"""A SentencePiece model and its forward recurrence.

The best segmentation of a prefix is the best segmentation of a shorter prefix plus one piece. For a unigram
model this is the standard Viterbi recurrence. A BPE model adds one constraint: two pieces may be adjacent only
if running BPE on their concatenation reproduces them. The BPE segmentation is the only one in which every pair
satisfies this (Berglund and van der Merwe, 2023), so the recurrence gives the correct ids for both model types.
"""

from __future__ import annotations

import math
import os
import sys
from array import array
from collections import deque
from collections.abc import Callable, Hashable, Iterable, Iterator
from pathlib import Path
from typing import Any

import numpy as np
import sentencepiece

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE = "\u2581"

# The score and last piece of a prefix's best segmentation.
State = tuple[float, str]

_UNKNOWN_PENALTY = 10.0
_MAX_CACHE_ENTRIES = 500_000


def read_model(model_file: str | None = None) -> bytes:
    """Read a model file on the driver, by default from `TOKENIZER_DIR`, and validate it before tasks use it."""
    model_bytes = Path(
        model_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    PieceModel(model_bytes)
    return model_bytes


class MemoCache(dict):
    """Caches a function's results by argument, evicting all entries when full."""

    def __init__(self, function: Callable[[Any], Any]) -> None:
        super().__init__()
        self._function = function

    def __missing__(self, key: Hashable) -> Any:
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        value = self[key] = self._function(key)
        return value


class PieceModel:
    """A unigram or BPE model with byte fallback, without user-defined symbols or pieces that span words.

    The SentencePiece library is used to load the model and normalise text, but not for segmentation.
    """

    def __init__(self, model_bytes: bytes) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        self.normalise = processor.normalize
        self.adds_space = processor.normalize("a").startswith(SPACE)
        self._byte_ids = processor.piece_to_id(
            [f"<0x{byte:02X}>" for byte in range(256)]
        )
        special_checks = (
            processor.IsControl,
            processor.IsUnknown,
            processor.IsByte,
            processor.IsUnused,
        )
        regular_ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        ]
        self.ids = {processor.IdToPiece(piece_id): piece_id for piece_id in regular_ids}
        if processor.unk_id() in self._byte_ids or any(
            SPACE in piece.lstrip(SPACE) for piece in self.ids
        ):
            raise ValueError(
                "The model must have byte fallback, and no piece may span two words."
            )

        self.size = len(processor)
        self.longest = max(map(len, self.ids))
        self.scores = {
            piece: processor.GetScore(piece_id) for piece, piece_id in self.ids.items()
        }
        self.unknown_score = min(self.scores.values()) - _UNKNOWN_PENALTY
        self._endings = {
            piece[start:] for piece in self.ids for start in range(1, len(piece))
        }
        self.is_unigram = _is_unigram(processor)
        self._stays_apart = MemoCache(lambda pair: self.merges_into(*pair))
        self._stands_alone = np.ones(sys.maxunicode + 1, bool)
        self._stands_alone[
            code_points("".join(piece for piece in self.ids if len(piece) > 1))
        ] = False

    def borders(self, char_codes: np.ndarray) -> np.ndarray:
        """Return a mask of the pre-token boundaries in normalised text, including the end offset.

        No piece crosses a boundary. They fall before runs of spaces and around characters not in any longer piece.
        """
        is_standalone = self._stands_alone[char_codes]
        is_space = char_codes == ord(SPACE)
        is_boundary = np.ones(len(char_codes) + 1, bool)
        is_boundary[1:-1] = (
            is_standalone[:-1] | is_standalone[1:] | (is_space[1:] & ~is_space[:-1])
        )
        return is_boundary

    def is_piece(self, text: str) -> bool:
        """Return whether `text` is a vocabulary piece or a single character, which byte fallback can always encode."""
        return len(text) == 1 or text in self.ids

    def extended(self, state: State, piece: str) -> float:
        """Return the score after appending `piece`, or negative infinity if it cannot follow the previous piece."""
        score, previous_piece = state
        if self.is_unigram or self._stays_apart[previous_piece, piece]:
            return score + self.scores.get(piece, self.unknown_score)
        return -math.inf

    def forward(self, text: str, previous_piece: str = "") -> Iterator[State]:
        """Yield each prefix's state given `previous_piece`, starting with the empty prefix. Longer pieces win ties."""
        recent_states = deque([(0.0, previous_piece)], maxlen=self.longest)
        yield recent_states[0]
        for end in range(1, len(text) + 1):
            best_state = (-math.inf, "")
            for length, state in enumerate(recent_states, start=1):
                piece = text[end - length : end]
                if (
                    self.is_piece(piece)
                    and (score := self.extended(state, piece)) >= best_state[0]
                ):
                    best_state = (score, piece)
                if piece not in self._endings:
                    break
            recent_states.appendleft(best_state)
            yield best_state

    def best_pieces(self, text: str, previous_piece: str = "") -> list[str]:
        """Return the best segmentation of `text` following `previous_piece`, backtracking from the end."""
        last_lengths = array(
            "H", (len(piece) for _, piece in self.forward(text, previous_piece))
        )
        pieces, end = [], len(text)
        while end:
            pieces.append(text[end - last_lengths[end] : end])
            end -= last_lengths[end]
        return pieces[::-1]

    def packed_ids(self, pieces: Iterable[str]) -> bytes:
        """Return the token ids of `pieces`, packed as 32-bit integers."""
        ids = array("i")
        for piece in pieces:
            ids.extend(
                [self.ids[piece]]
                if piece in self.ids
                else [self._byte_ids[byte] for byte in piece.encode()]
            )
        return ids.tobytes()

    def spellings(self) -> list[bytes]:
        """Return the UTF-8 bytes for each token id. Control ids map to empty bytes."""
        bytes_by_id = {
            piece_id: piece.replace(SPACE, " ").encode()
            for piece, piece_id in self.ids.items()
        }
        bytes_by_id |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self._byte_ids)
        }
        return [bytes_by_id.get(piece_id, b"") for piece_id in range(self.size)]

    def merges_into(self, first: str, second: str) -> bool:
        """Return whether running BPE on the concatenation of two pieces reproduces them. `first` may be empty."""
        symbols = list(first + second)
        while len(symbols) > 1:
            scores = [
                self.scores.get(left + right, -math.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            merge_index = scores.index(best_score)
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]
        return symbols == ([first, second] if first else [second])


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


def _is_unigram(processor: sentencepiece.SentencePieceProcessor) -> bool:
    """Probe for n-best encoding, which only unigram models support. The library does not expose the model type."""
    try:
        return bool(processor.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False
