"""A quality classifier over supervised subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed into an embedding table. A document is represented by the
mean of its embeddings, and a softmax layer maps that to label probabilities.
Training uses data-parallel stochastic gradient descent (SGD) in numpy: each task trains on one shard of the
examples, and the model parameters are averaged after each epoch.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmill.llm.batches import slice_batches
from lendmill.llm.columns import text_or_empty
from lendmill.llm.labels import sample_training_examples

_GRAM_LENGTHS = range(3, 6)
_CLASSES = 2
# Parameters are averaged in this many slices, so no process has to hold every shard's model in memory.
_MODEL_SLICES = 32
# 2^64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

FeatureBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    The model is trained on a sample of at most `max_rows` labelled documents, in shards of about `shard_rows`.
    In each of `passes` epochs, every shard takes `steps` gradient steps, cycling through its documents.
    The embedding table has `2 ** bucket_bits` vectors of size `dimensions`.
    """

    max_rows: int = 12_000
    shard_rows: int = 1_500
    passes: int = 2
    steps: int = 4_000
    learning_rate: float = 0.2
    bucket_bits: int = 18
    dimensions: int = 8
    seed: int = 0


class Model(NamedTuple):
    """One embedding per hash bucket, plus the softmax weights and biases. Shapes are set by `TrainingConfig`."""

    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def values(self) -> np.ndarray:
        return np.concatenate([param.ravel() for param in self])

    def with_values(self, values: np.ndarray) -> Model:
        """Return a model of the same shape with parameters taken from the flat array `values`."""
        params = np.split(values, np.cumsum([param.size for param in self])[:-1])
        return Model(*(new.reshape(old.shape) for new, old in zip(params, self)))


class Features(NamedTuple):
    """Hashed features for a batch of texts. Character n-grams are stored once per distinct word, not per token."""

    token_text: np.ndarray
    token_word: np.ndarray
    token_pair_bucket: np.ndarray
    gram_word: np.ndarray
    gram_bucket: np.ndarray


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Model:
    """Fit a model to the texts in `docs` that have `labels`. The result is independent of row order.

    If there are no valid labels, the model scores every text 0.5.
    """
    examples = sample_training_examples(docs, labels, config.max_rows)
    num_shards = math.ceil(examples.count() / config.shard_rows)
    rng = np.random.default_rng(config.seed)
    model = Model(
        vectors=np.zeros((2**config.bucket_bits, config.dimensions), np.float32),
        weights=rng.normal(
            0, config.dimensions**-0.5, (config.dimensions, _CLASSES)
        ).astype(np.float32),
        biases=np.zeros(_CLASSES, np.float32),
    )
    for epoch in range(config.passes if num_shards else 0):
        model = _train_epoch(examples, num_shards, model, config, epoch)
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Return `doc_id` and `score`, the probability of label 1 given the full text, for each row of `docs`.

    Requires no shuffle. Null and empty texts are scored from the biases alone, and identical texts get the same
    score. Duplicate rows and null ids are preserved; other columns are ignored.
    """
    # Mean pooling and the output layer are both linear, so each bucket's logit margin can be precomputed.
    margins = model.vectors @ (model.weights[:, 1] - model.weights[:, 0])
    bias = float(model.biases[1] - model.biases[0])

    @F.arrow_udf("double")
    def predict_proba(texts: pa.Array) -> pa.Array:
        log_odds = (
            np.concatenate(
                [_mean_pool(batch, margins) for batch in slice_batches([texts])]
            )
            + bias
        )
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

    return docs.select("doc_id", predict_proba(text_or_empty()).alias("score"))


def extract_hashed_features(texts: pa.Array, num_buckets: int) -> Features:
    """Extract hashed features from `texts`, which must be non-null. Each word's n-grams include the whole word."""

    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (hashes * _HASH_MULTIPLIER >> np.uint64(33)).astype(
            np.int32
        ) % num_buckets

    split = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(split.flatten(), "")
    tokens = split.flatten().filter(is_word).dictionary_encode()
    token_text = pc.list_parent_indices(split).filter(is_word).to_numpy()
    token_word = tokens.indices.to_numpy()
    words = tokens.dictionary.to_pylist()
    word_hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))

    # A bigram's hash is the difference of its word hashes, so all bigrams of two identical words share one embedding.
    token_hashes = word_hashes[token_word]
    bigram_hashes = token_hashes - np.roll(token_hashes, 1) * (
        np.diff(token_text, prepend=-1) == 0
    )

    # Pad with spaces to mark word boundaries.
    chars = np.frombuffer(
        "".join(f" {word} " for word in words).encode("utf-32-le"), np.uint32
    )
    word_ids = np.arange(len(words), dtype=np.int32)
    char_word = np.repeat(word_ids, pc.utf8_length(tokens.dictionary).to_numpy() + 2)
    gram_words = [word_ids]
    gram_buckets = [to_buckets(word_hashes)]
    rolling_hashes = chars.astype(np.uint64)
    for length in range(2, _GRAM_LENGTHS.stop):
        rolling_hashes = rolling_hashes[:-1] * _HASH_MULTIPLIER + chars[length - 1 :]
        if length in _GRAM_LENGTHS:
            within_word = char_word[: len(rolling_hashes)] == char_word[length - 1 :]
            gram_words.append(char_word[length - 1 :][within_word])
            gram_buckets.append(to_buckets(rolling_hashes[within_word]))
    return Features(
        token_text,
        token_word,
        to_buckets(bigram_hashes),
        *map(np.concatenate, (gram_words, gram_buckets)),
    )


def build_feature_bag(text: str, num_buckets: int) -> FeatureBag:
    """Return the distinct feature buckets of `text` and their relative frequencies."""
    features = extract_hashed_features(pa.array([text]), num_buckets)
    buckets, inverse = np.unique(
        np.concatenate([features.gram_bucket, features.token_pair_bucket]),
        return_inverse=True,
    )
    counts = np.concatenate(
        [
            np.bincount(features.token_word)[features.gram_word],
            np.ones(len(features.token_word)),
        ]
    )
    return buckets, (np.bincount(inverse, counts) / max(1, counts.sum())).astype(
        np.float32
    )


def _mean_pool(texts: pa.Array, bucket_values: np.ndarray) -> np.ndarray:
    """Return the mean of `bucket_values` over each text's features, or 0 for a text with no features."""
    features = extract_hashed_features(texts, len(bucket_values))
    word_sums = np.bincount(features.gram_word, bucket_values[features.gram_bucket])
    grams_per_word = np.bincount(features.gram_word)
    token_sums = (
        word_sums[features.token_word] + bucket_values[features.token_pair_bucket]
    )
    feature_counts = np.bincount(
        features.token_text, grams_per_word[features.token_word] + 1, len(texts)
    )
    return np.bincount(features.token_text, token_sums, len(texts)) / np.maximum(
        feature_counts, 1
    )


def _train_epoch(
    examples: DataFrame,
    num_shards: int,
    model: Model,
    config: TrainingConfig,
    epoch: int,
) -> Model:
    # The learning rate decays linearly to zero across all epochs.
    lr_schedule = np.linspace(
        config.learning_rate,
        0,
        config.passes * config.steps,
        endpoint=False,
        dtype=np.float32,
    )
    lr_schedule = lr_schedule.reshape(config.passes, -1)[epoch]

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        bags = [
            build_feature_bag(text.as_py(), len(model.vectors))
            for text in shard["text"]
        ]
        order = np.random.default_rng([config.seed, epoch]).permutation(len(bags))
        local_model = Model(*(param.copy() for param in model))
        _run_sgd(
            local_model,
            bags,
            shard["label"].to_numpy(),
            np.resize(order, len(lr_schedule)),
            lr_schedule,
        )
        slices = [
            values.tobytes()
            for values in np.array_split(local_model.values(), _MODEL_SLICES)
        ]
        return pa.table({"slice": range(_MODEL_SLICES), "values": slices})

    def average_slice(replicas: pa.Table) -> pa.Table:
        values = [
            np.frombuffer(data, np.float32)
            for data in sorted(replicas["values"].to_pylist())
        ]
        return pa.table(
            {
                "slice": replicas["slice"][:1],
                "values": [np.mean(values, axis=0).tobytes()],
            }
        )

    schema = "slice bigint, values binary"
    sharded = examples.withColumn("shard", F.pmod(F.hash("doc_id"), F.lit(num_shards)))
    model_slices = (
        sharded.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, schema)
    )
    averaged_slices = sorted(
        model_slices.groupBy("slice").applyInArrow(average_slice, schema).collect()
    )
    return model.with_values(
        np.frombuffer(b"".join(data for _, data in averaged_slices), np.float32)
    )


def _run_sgd(
    model: Model,
    bags: Sequence[FeatureBag],
    labels: np.ndarray,
    order: np.ndarray,
    lr_schedule: np.ndarray,
) -> None:
    """Take one SGD step on the cross-entropy loss per entry of `order`, updating `model` in place."""
    vectors, weights, biases = model
    for example_idx, lr in zip(order, lr_schedule):
        buckets, freqs = bags[example_idx]
        embeddings = vectors.take(buckets, axis=0)
        pooled = freqs @ embeddings
        logits = pooled @ weights + biases
        grad_logits = np.exp(logits - np.logaddexp.reduce(logits))
        grad_logits[labels[example_idx]] -= 1
        if len(buckets):
            # Scale the update so that the step size of the pooled embedding is independent of document length.
            vectors[buckets] = embeddings - np.outer(
                freqs * (lr / (freqs @ freqs)), weights @ grad_logits
            )
        weights -= lr * np.outer(pooled, grad_logits) / (1 + pooled @ pooled)
        biases -= lr * grad_logits
