"""Helpers for tasks that process Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

MAX_SLICE_BYTES = 2 << 20


def slice_batches(
    batches: Iterable[Rows], max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[Rows]:
    """Split batches into slices of at most `max_bytes` (or one row) to limit how much a task deserializes at once."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            yield from slice_batches(
                [batch.slice(0, len(batch) // 2), batch.slice(len(batch) // 2)],
                max_bytes,
            )
        elif len(batch):
            yield batch


def unpack_integer_lists(buffers: Sequence[bytes]) -> pa.Array:
    """Convert buffers of packed int32 values to an Arrow list array with one list per buffer."""
    offsets = np.cumsum([0, *map(len, buffers)]) // 4
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), np.frombuffer(b"".join(buffers), np.int32)
    )
