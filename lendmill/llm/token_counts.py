"""Exact token counts without materializing the tokens, using dynamic programming over a trie of pre-tokens."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendmill.llm.batches import slice_batches
from lendmill.llm.columns import text_or_empty
from lendmill.llm.piece_trie import TRIE_BYTES, Segmenter
from lendmill.llm.pieces import PieceModel, read_model


def count_tokens(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Return `doc_id`, `n_pre_tokens` and `n_tokens` for each row of `docs`, using a SentencePiece model.

    Each task builds a trie of the distinct pre-tokens in a batch of documents, computes the forward score of every
    shared prefix once, and stores the count at each terminal node. A document then costs one lookup per
    pre-token. A corpus-wide trie would share more prefixes but require shuffling every word. Per-batch tries
    need no shuffle, so frequent words and duplicate documents cause no skew.

    BOS and EOS tokens are not counted. Null and empty texts have 0 tokens, and long texts are never truncated.
    Duplicate rows and rows with null ids are preserved. Other columns are ignored.
    """
    serialized_model = read_model(model_file)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = PieceModel(serialized_model)
        segmenter = Segmenter(model)
        for batch in slice_batches(batches, TRIE_BYTES):
            segmented = segmenter.segment(
                list(map(model.normalise, batch["text"].to_pylist()))
            )
            counts = {
                "n_pre_tokens": np.diff(segmented.starts),
                "n_tokens": segmented.token_counts(),
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **counts})

    texts_df = docs.select(docs["doc_id"].cast("bigint"), text_or_empty().alias("text"))
    return texts_df.mapInArrow(
        count_partition_tokens, "doc_id bigint, n_pre_tokens bigint, n_tokens bigint"
    )
