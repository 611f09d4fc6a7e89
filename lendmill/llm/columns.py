"""String and array column expressions that run in near-linear time in the length of a row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SCAN_BLOCK = 128


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def map_sliding_windows(
    items: Column, window_size: int, func: Callable[[Column], Column]
) -> Column:
    """Apply `func` to each sliding window of `window_size` items. A shorter array yields one partial window."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(items) - (window_size - 1), F.lit(1))
    )
    return F.transform(starts, lambda start: func(F.slice(items, start, window_size)))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of non-negative integers with `combine`, such as a running sum or maximum.

    Appending to an array copies it, so the scan runs in blocks, each seeded with the carry from preceding blocks.
    """

    def accumulate(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_SCAN_BLOCK)
        )
        return F.transform(starts, lambda start: F.slice(items, start, _SCAN_BLOCK))

    def scan_blocks(blocks: Column) -> Column:
        carries = accumulate(
            F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), combine)),
            F.lit(0),
        )
        carries = F.slice(carries, 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                carries,
                lambda block, carry: F.slice(accumulate(block, carry), 2, _SCAN_BLOCK),
            )
        )

    return evaluate_once(evaluate_once(values, split_into_blocks), scan_blocks)
