"""Detect toxic passages as maximal-scoring segments of token log-odds, calibrated with extreme-value statistics.

1. Each token's toxic-versus-clean log-odds are estimated from labelled documents, with Dirichlet priors. Tokens
   with a common prefix pool their counts in a stem, which also scores rare and unseen inflections of a word.
2. A linear scan (Ruzzo and Tompa, 1999) finds every maximal-scoring segment of a document.
3. In clean text of n tokens, the number of segments that reach a high score is Poisson with a mean that grows
   with n and decays exponentially with the score, so the maximum follows a Gumbel distribution (Karlin and
   Altschul, 1990). This distribution is fitted to clean documents and gives each segment a p-value.
4. The negative log p-values of a document's significant passages are summed into an evidence score, which a
   logistic regression maps to a probability.

Steps 3 and 4 are fitted on out-of-fold scores.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from operator import eq
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmill.functions.columns import explode_records, coalesce_zero, build_struct
from lendmill.llm.batches import slice_batches
from lendmill.llm.columns import text_or_empty
from lendmill.llm.labels import sample_training_examples
from lendmill.runtime import materialize

_TOKEN_PATTERN = re.compile(r"\w+")
_FOLDS = 5
_STEM_LENGTHS = range(4, 9)
# Minimum fraction of toxic tokens a lexicon entry must cover. Bounds the lexicon size regardless of the corpus.
_MIN_TOKEN_SHARE = 1e-6


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    * `max_rows`: the maximum number of labelled documents sampled for training.
    * `prior`: the Dirichlet pseudo-counts per token, split between the two classes in proportion to their sizes.
    * `min_log_odds`, `min_deviance`: the minimum log-odds and likelihood-ratio statistic (10.8 is p = 0.001) for
      a token or stem to get its own lexicon entry. All other tokens are pooled.
    * `significance`: the maximum p-value at which a segment is reported as a passage.
    """

    max_rows: int = 100_000
    prior: float = 2.0
    min_log_odds: float = 2.0
    min_deviance: float = 10.8
    significance: float = 0.01


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of the entries that indicate toxicity, with a slightly negative default (`other`) for the rest.

    An entry is a stem, or a whole token with a trailing space. Tokens are scored by longest prefix match.
    """

    log_odds: Mapping[str, float]
    other: float

    def scores(self, tokens: Sequence[str]) -> np.ndarray:
        """Return the log-odds of each token. Consecutive repeats of a token count once."""
        scores = np.full(len(tokens), self.other)
        if self.log_odds and (
            matches := list(self._entries.iter(f" {' '.join(tokens)} "))
        ):
            token_ends = np.cumsum(np.fromiter(map(len, tokens), np.int64) + 1)
            for end, log_odds in matches:
                scores[token_ends.searchsorted(end)] = log_odds
            scores[1:][np.fromiter(map(eq, tokens, tokens[1:]), bool)] = 0
        return scores

    @cached_property
    def _entries(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for entry, log_odds in self.log_odds.items():
            automaton.add_word(f" {entry}", log_odds)
        automaton.make_automaton()
        return automaton


class TailDistribution(NamedTuple):
    """Score tail of clean text: `rate` segments per token exceed `threshold`, with exponential `decay` above it."""

    threshold: float
    rate: float
    decay: float

    def surprise(self, score: Column, n_tokens: Column) -> Column:
        """Return the negative log probability that clean text of `n_tokens` tokens has a segment reaching `score`."""
        log_expected = F.log(n_tokens * self.rate) - self.decay * (
            score - self.threshold
        )
        return F.when(log_expected < -30, -log_expected).otherwise(
            -F.log(-F.expm1(-F.exp(log_expected)))
        )


class Model(NamedTuple):
    """A fitted toxicity model. `intercept` and `slope` map log(1 + evidence) to a document's log-odds."""

    lexicon: Lexicon
    tail: TailDistribution
    significance: float
    intercept: float
    slope: float


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Model:
    """Fit a model on the documents in `docs` that have `labels`, where 1 is toxic.

    If no token discriminates between the classes (e.g. few labels or a single class), the model finds no passages.
    """
    examples_df = sample_training_examples(docs, labels, config.max_rows)
    examples_df = examples_df.withColumn(
        "fold", F.pmod(F.hash("doc_id"), F.lit(_FOLDS))
    )
    *fold_lexicons, full_lexicon = _fit_fold_lexicons(examples_df, config)
    out_of_fold_df = materialize(
        examples_df.select("label", _scan(fold_lexicons, F.col("fold")).alias("scan"))
    )
    tail = _fit_tail(
        out_of_fold_df.filter("label = 0").select("scan.*"), config.min_log_odds
    )
    log_evidence = F.round(
        F.log1p(_evidence_score(F.col("scan"), tail, config.significance)), 2
    )
    histogram = (
        out_of_fold_df.filter("size(scan.segments) > 0")
        .groupBy(log_evidence, "label")
        .count()
        .collect()
    )
    # A clean pseudo-observation with zero evidence anchors the fit when only toxic documents have segments.
    return Model(
        full_lexicon,
        tail,
        config.significance,
        *_fit_logistic_regression([(0.0, 0, 1), *sorted(histogram)]),
    )


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Return `doc_id`, `score` (the toxicity probability) and the significant `passages` for each row of `docs`.

    A passage has `start` and exclusive `end` offsets in code points, its summed `log_odds` and its `p_value`.
    Texts with no lexicon match score 0, including null and empty texts. Long texts are never truncated.
    Duplicate rows and rows with null ids are preserved, and other columns are ignored. No shuffle is required.
    """
    scanned_df = docs.select("doc_id", _scan([model.lexicon], F.lit(0)).alias("scan"))
    scan = F.col("scan")
    segments_with_p_values = F.transform(
        scan.segments,
        lambda segment: segment.withField(
            "p_value", F.exp(-model.tail.surprise(segment.log_odds, scan.n_tokens))
        ),
    )
    passages = F.filter(
        segments_with_p_values, lambda segment: segment.p_value <= model.significance
    )
    return scanned_df.select(
        "doc_id",
        _toxicity_probability(scan, model).alias("score"),
        passages.alias("passages"),
    )


def drop_toxic(docs: DataFrame, model: Model, threshold: float) -> DataFrame:
    """Keep the rows of `docs` whose toxicity `score` is below `threshold`, preserving all columns."""
    scanned_df = docs.select(
        F.struct("*").alias("row"), _scan([model.lexicon], F.lit(0)).alias("scan")
    )
    return scanned_df.filter(
        _toxicity_probability(F.col("scan"), model) < threshold
    ).select("row.*")


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the start, exclusive end and sum of every maximal-scoring segment, in order. Runs in linear time."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    # Each segment links to the nearest earlier one that starts at a lower prefix sum, which avoids rescanning.
    segments: list[tuple[int, int, int]] = []
    for start in np.flatnonzero(scores > 0).tolist():
        end, link = start + 1, len(segments) - 1
        while link >= 0:
            prev_start, prev_end, prev_link = segments[link]
            if prefix_sums[prev_start] < prefix_sums[start]:
                if prefix_sums[prev_end] >= prefix_sums[end]:
                    break
                start = prev_start
                del segments[link:]
            link = prev_link
        segments.append((start, end, link))
    return [
        (start, end, float(prefix_sums[end] - prefix_sums[start]))
        for start, end, _ in segments
    ]


def _tokenize(text: str) -> list[str]:
    return list(map(str.lower, _TOKEN_PATTERN.findall(text)))


def _scan_text(text: str, lexicon: Lexicon) -> tuple[int, list[tuple[int, int, float]]]:
    """Return the token count and the maximal segments, with offsets in code points."""
    scores = lexicon.scores(_tokenize(text))
    segments = find_maximal_segments(scores)
    spans = (
        [match.span() for match in _TOKEN_PATTERN.finditer(text)] if segments else []
    )
    return len(scores), [
        (spans[start][0], spans[end - 1][1], total) for start, end, total in segments
    ]


def _scan(lexicons: Sequence[Lexicon], lexicon_index: Column) -> Column:
    """Compute `n_tokens` and `segments` for the `text` column, using the lexicon at each row's `lexicon_index`."""

    @F.arrow_udf(
        "struct<n_tokens: int, segments: array<struct<start: int, end: int, log_odds: double>>>"
    )
    def scan_udf(texts: pa.Array, lexicon_indices: pa.Array) -> pa.Array:
        segment_type = pa.struct(
            {"start": pa.int32(), "end": pa.int32(), "log_odds": pa.float64()}
        )
        scans = [
            _scan_text(text.as_py(), lexicons[index])
            for text, index in zip(texts, lexicon_indices.to_pylist())
        ]
        return pa.array(
            scans,
            pa.struct({"n_tokens": pa.int32(), "segments": pa.list_(segment_type)}),
        )

    return scan_udf(text_or_empty(), lexicon_index)


def _fit_fold_lexicons(examples_df: DataFrame, config: TrainingConfig) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, followed by one on all examples.

    A token counts once per document, and a stem once per distinct form in that document. The last lexicon keeps
    only entries missing from at most one fold lexicon: the rest may be noise and are barely covered by calibration.
    """

    @F.arrow_udf("array<string>")
    def distinct_tokens_udf(texts: pa.Array) -> pa.Array:
        token_batches = (
            [list(set(_tokenize(text))) for text in batch.to_pylist()]
            for batch in slice_batches([texts])
        )
        return pa.concat_arrays(
            [pa.array(tokens, pa.list_(pa.string())) for tokens in token_batches]
        )

    def count_excluding_fold(fold: int) -> Column:
        toxic, clean = (
            F.when((F.col("fold") != fold) & (F.col("label") == label), F.col("count"))
            for label in (1, 0)
        )
        return build_struct(
            left_out=fold,
            toxic=coalesce_zero(F.sum(toxic)),
            clean=coalesce_zero(F.sum(clean)),
        )

    tokens_df = examples_df.select(
        "fold", "label", F.explode(distinct_tokens_udf("text")).alias("token")
    )
    token_counts_df = materialize(tokens_df.groupBy(*tokens_df.columns).count())
    fold_counts = explode_records(map(count_excluding_fold, range(_FOLDS + 1)))
    class_totals_df = token_counts_df.agg(fold_counts).toDF(
        "left_out", "all_toxic", "all_clean"
    )
    full_token = F.concat("token", F.lit(" "))
    prefixes = F.array_distinct(
        F.array(
            full_token,
            *(F.substring(full_token, 1, length) for length in _STEM_LENGTHS),
        )
    )
    entry_counts_df = (
        token_counts_df.withColumn("entry", F.explode(prefixes))
        .groupBy("entry")
        .agg(fold_counts)
    )

    toxic, clean = F.col("toxic"), F.col("clean")
    toxic_share = F.try_divide("all_toxic", F.col("all_toxic") + F.col("all_clean"))
    class_counts = [
        (toxic, F.try_divide(toxic, toxic_share)),
        (clean, F.try_divide(clean, 1 - toxic_share)),
    ]
    log_odds = F.log(class_counts[0][1] + config.prior) - F.log(
        class_counts[1][1] + config.prior
    )
    deviance = 2 * sum(
        coalesce_zero(count * F.log(F.try_divide(scaled, toxic + clean)))
        for count, scaled in class_counts
    )
    entries = (
        entry_counts_df.join(F.broadcast(class_totals_df), "left_out")
        .withColumns({"log_odds": log_odds, "deviance": deviance})
        .filter(toxic >= _MIN_TOKEN_SHARE * F.col("all_toxic"))
        .filter(
            (F.col("log_odds") >= config.min_log_odds)
            & (F.col("deviance") >= config.min_deviance)
        )
        .withColumn(
            "votes",
            F.count_if(F.col("left_out") < _FOLDS).over(Window.partitionBy("entry")),
        )
        .filter((F.col("left_out") < _FOLDS) | (F.col("votes") >= _FOLDS - 1))
        .toArrow()
    )
    return [
        _build_lexicon(entries.filter(pc.field("left_out") == fold), config)
        for fold in range(_FOLDS + 1)
    ]


def _build_lexicon(entries: pa.Table, config: TrainingConfig) -> Lexicon:
    """Build a lexicon. Each entry uses its own log-odds or a stem's, whichever has the highest deviance."""
    if not len(entries):
        return Lexicon({}, 0.0)
    entry_stats = {row["entry"]: row for row in entries.to_pylist()}
    log_odds, root_entries = {}, []
    for entry, row in entry_stats.items():
        stems = [
            entry_stats[entry[:length]]
            for length in _STEM_LENGTHS
            if length < len(entry) and entry[:length] in entry_stats
        ]
        log_odds[entry] = max([*stems, row], key=lambda stats: stats["deviance"])[
            "log_odds"
        ]
        if not stems:
            root_entries.append(row)

    def log_share_of_other_tokens(label: str) -> float:
        total = root_entries[0][f"all_{label}"] + config.prior
        return math.log1p(-sum(row[label] for row in root_entries) / total)

    return Lexicon(
        log_odds,
        log_share_of_other_tokens("toxic") - log_share_of_other_tokens("clean"),
    )


def _fit_tail(clean_df: DataFrame, default_threshold: float) -> TailDistribution:
    """Fit clean segment scores above the median. A pseudo-count shrinks decay towards 1, as for exact log-odds."""
    scores_df = clean_df.select(F.explode("segments.log_odds").alias("score"))
    threshold = scores_df.agg(F.median("score")).first()[0] or default_threshold
    excess = (F.col("score") - threshold).cast("decimal(28, 9)")
    n_exceedances, total_excess = (
        scores_df.filter(excess > 0)
        .agg(F.count("*"), coalesce_zero(F.sum(excess)))
        .first()
    )
    n_tokens = clean_df.agg(coalesce_zero(F.sum("n_tokens"))).first()[0]
    return TailDistribution(
        threshold,
        rate=(n_exceedances + 1) / (n_tokens + 1),
        decay=(n_exceedances + 1) / (float(total_excess) + 1),
    )


def _evidence_score(
    scan: Column, tail: TailDistribution, significance: float
) -> Column:
    """Sum the surprisal (-log p) of the significant segments, or return the maximum if none is significant."""
    surprisals = F.transform(
        scan.segments, lambda segment: tail.surprise(segment.log_odds, scan.n_tokens)
    )
    significant = F.filter(
        surprisals, lambda surprisal: surprisal >= -math.log(significance)
    )
    return F.greatest(
        F.aggregate(significant, F.lit(0.0), lambda acc, x: acc + x),
        F.array_max(surprisals),
    )


def _toxicity_probability(scan: Column, model: Model) -> Column:
    log_odds = model.intercept + model.slope * F.log1p(
        _evidence_score(scan, model.tail, model.significance)
    )
    return F.when(F.size(scan.segments) > 0, 1 / (1 + F.exp(-log_odds))).otherwise(0.0)


def _fit_logistic_regression(
    histogram: Sequence[tuple[float, int, int]], l2_penalty: float = 0.1
) -> tuple[float, float]:
    """Fit a logistic regression to (value, label, count) rows by Newton's method. Return its intercept and slope."""
    values, labels, counts = np.array(histogram, float).reshape(-1, 3).T
    design = np.column_stack([np.ones_like(values), values])
    coefs = np.zeros(2)
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -design @ coefs))
        gradient = design.T @ (counts * (probs - labels)) + l2_penalty * coefs
        step = np.linalg.solve(
            design.T * (counts * probs * (1 - probs)) @ design + l2_penalty * np.eye(2),
            gradient,
        )
        coefs -= step / max(1, np.abs(step).max())
    return float(coefs[0]), float(coefs[1])
