"""Heuristic quality rules with cutoffs calibrated to bound the false rejection rate on good documents.

The method is Learn then Test (Angelopoulos et al., 2021). A third of the labelled texts is used to propose one
cutoff per rule. Relaxing all cutoffs together, step by step, gives a nested family of filters. In each stratum,
that family is tested on the held-out two thirds from loosest to strictest with exact binomial tests, and the last
filter to pass is used. Fixed-sequence testing needs no correction within a stratum; a Bonferroni correction is
applied across strata. Everything runs as Spark SQL expressions, and the texts are scanned once.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmill.functions.columns import (
    explode_records,
    concat_matching_labels,
    quote_identifier,
    build_struct,
)
from lendmill.llm.columns import (
    WORD_PATTERN,
    evaluate_once,
    text_or_empty,
    map_sliding_windows,
    split_words,
)
from lendmill.llm.labels import clean_labels
from lendmill.operators.joins import lookup_join
from lendmill.runtime import materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

# Each rule sets an upper bound on a ratio of two counts, given as (numerator, denominator).
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "long_words": ("word_chars", "n_words"),
    "short_words": ("n_words", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}

# Cutoffs are powers of this factor, so a stratum of any size reduces to a histogram of a few hundred bins.
_CUTOFF_STEP_FACTOR = 1.05
_MIN_RATIO = 0.001


def filter_by_rules(
    docs: DataFrame, labels: DataFrame, strata: Sequence[str] = ("lang",)
) -> DataFrame:
    """Run `measure`, `calibrate` and `apply_cutoffs` to flag every row of `docs` as kept or rejected."""
    metrics = materialize(measure(docs, strata))
    return apply_cutoffs(metrics, calibrate(metrics, labels))


def measure(docs: DataFrame, strata: Sequence[str] = ("lang",)) -> DataFrame:
    """Return `doc_id`, `stratum`, `text_hash`, the counts used by `RULES`, and `base_failed` for each row of `docs`.

    `n_dup_lines` counts lines that contain a word and duplicate an earlier line. `n_repeat_words` counts the words
    in any repeated 8-word window. `base_failed` flags texts that are too short or too repetitive regardless of
    calibration. A null text is treated as empty and therefore fails. Null is a valid stratum value,
    duplicate rows are preserved, and other columns are ignored.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_counts(parsed: Column) -> Column:
        counts = {
            "n_words": F.size(parsed.words),
            "word_chars": F.length(F.concat_ws("", parsed.words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(parsed.lines)
            - F.size(F.array_distinct(parsed.lines)),
            "n_repeat_words": _count_repeated_words(parsed.words),
            "n_lines": F.size(parsed.lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return build_struct(
            **{name: count.cast("bigint") for name, count in counts.items()}
        )

    metrics = docs.select(
        "doc_id",
        F.array(*(F.col(quote_identifier(name)).cast("string") for name in strata))
        .cast("array<string>")
        .alias("stratum"),
        F.xxhash64(text).alias("text_hash"),
        explode_records(
            [
                evaluate_once(
                    build_struct(words=split_words(text), lines=lines), compute_counts
                )
            ]
        ),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def calibrate(
    metrics: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    error_probability: float = 0.05,
) -> DataFrame:
    """Return each `stratum`'s per-rule `cutoffs`, count of good held-out texts (`n_good`) and `allowed` rejections.

    With probability at least 1 - `error_probability`, jointly over all strata, the combined cutoffs reject at most
    `max_false_rejection` of the good texts (label 1) that pass the base rules. Duplicate texts are counted once.
    Strata with too few good texts to certify this bound are omitted.
    """
    labelled = metrics.filter("NOT base_failed").join(clean_labels(labels), "doc_id")
    texts = materialize(
        labelled.select("stratum", "text_hash", "label", *map(_step, RULES)).distinct()
    )
    is_train = F.pmod("text_hash", F.lit(3)) == 0
    proposed = _propose_cutoffs(
        texts.filter(is_train), cost_of_good=1 / max_false_rejection
    )

    # `excess` is the number of steps by which the cutoffs must be relaxed for a text to pass.
    excess = F.array_max(
        F.array(F.lit(0), *(F.col(rule) - step for rule, step in proposed.items()))
    )
    histogram = (
        texts.filter(~is_train & (F.col("label") == 1))
        .groupBy("stratum", excess.alias("excess"))
        .count()
    )
    stratum_sizes = histogram.groupBy("stratum").agg(F.sum("count").alias("n_good"))
    alpha = error_probability / max(1, stratum_sizes.count())
    budgets = stratum_sizes.withColumn(
        "allowed", allowed_failures(F.col("n_good"), max_false_rejection, alpha)
    )

    rejected_one_step_stricter = F.sum("count").over(
        Window.partitionBy("stratum").orderBy(F.desc("excess"))
    )
    candidates = histogram.withColumn("rejected", rejected_one_step_stricter).join(
        budgets, "stratum"
    )
    over_budget = candidates.filter("allowed >= 0 AND rejected > allowed")
    certified = over_budget.groupBy("stratum", "n_good", "allowed").agg(
        F.max("excess").alias("slack")
    )
    entries = [
        expr
        for rule, step in proposed.items()
        for expr in (F.lit(rule), F.pow(_CUTOFF_STEP_FACTOR, F.col("slack") + step))
    ]
    cutoffs = F.create_map(*entries).cast("map<string, double>")
    return materialize(
        certified.select("stratum", "n_good", "allowed", cutoffs.alias("cutoffs"))
    )


def apply_cutoffs(metrics: DataFrame, calibration: DataFrame) -> DataFrame:
    """Add a `kept` flag and comma-separated `broken_rules` (null if none) to `metrics`.

    A ratio equal to its cutoff passes. Only the base rules apply to strata without cutoffs.
    """
    joined = lookup_join(metrics, calibration.select("stratum", "cutoffs"), ["stratum"])
    violations = concat_matching_labels(
        {
            rule: F.pow(_CUTOFF_STEP_FACTOR, _step(rule)) > F.col("cutoffs")[rule]
            for rule in RULES
        }
    )
    result_columns = {
        "kept": ~F.col("base_failed") & violations.isNull(),
        "broken_rules": violations,
    }
    return joined.withColumns(result_columns).drop("cutoffs", "text_hash")


def allowed_failures(trials: Column, rate: float, alpha: float) -> Column:
    """Return the largest k with P(Binomial(`trials`, `rate`) <= k) <= `alpha`, or -1 if there is none.

    With at most k failures, the exact (Clopper-Pearson) upper bound on the failure rate does not exceed `rate`.
    """
    if not (0 < rate < 1 and 0 < alpha < 0.5):
        raise ValueError(
            "The rate must lie between 0 and 1, and the error probability between 0 and 0.5."
        )

    def add_term(acc: Column, k: Column) -> Column:
        log_sum = F.greatest(acc.log_sum, acc.log_term) + F.log1p(
            F.exp(-F.abs(acc.log_sum - acc.log_term))
        )
        return build_struct(
            log_term=acc.log_term + F.log((trials - k) / (k + 1) * (rate / (1 - rate))),
            log_sum=log_sum,
            allowed=F.when(log_sum <= math.log(alpha), k).otherwise(acc.allowed),
        )

    initial = build_struct(
        log_term=trials * math.log1p(-rate),
        log_sum=-math.inf,
        allowed=F.lit(-1).cast("bigint"),
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.floor(trials * rate)), initial, add_term
    ).allowed


def _step(rule: str) -> Column:
    """Return the exponent of the lowest cutoff for `rule` that a row passes."""
    ratio = F.greatest(F.try_divide(*RULES[rule]), F.lit(_MIN_RATIO))
    return F.ceil(F.log(_CUTOFF_STEP_FACTOR, ratio)).alias(rule)


def _propose_cutoffs(texts: DataFrame, cost_of_good: float) -> Mapping[str, int]:
    """For each rule with positive gain, return the midpoint between steps that best splits bad from good texts."""
    weight = F.when(F.col("label") == 0, 1).otherwise(-math.ceil(cost_of_good))
    steps = texts.select(
        explode_records(
            build_struct(rule=rule, step=F.col(rule), worth=weight) for rule in RULES
        )
    )
    step_window = Window.partitionBy("rule").orderBy(F.desc("step"))
    histogram = steps.groupBy("rule", "step").agg(F.sum("worth").alias("worth"))
    splits = histogram.select(
        "rule",
        F.sum("worth").over(step_window).alias("gain"),
        F.floor((F.col("step") + F.lead("step").over(step_window)) / 2).alias("cutoff"),
    )
    best = (
        splits.filter("gain > 0 AND cutoff IS NOT NULL")
        .groupBy("rule")
        .agg(F.max(F.struct("gain", "cutoff")).cutoff)
    )
    return dict(sorted(best.collect()))


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams. A hash prefilter skips most texts; the rest are compared exactly."""

    def find_repeat_starts(ordered: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (F.get(ordered, i - 1).words == ngram.words) | (
                F.get(ordered, i + 1).words == ngram.words
            )

        return F.sort_array(F.filter(ordered, is_duplicate).start)

    def count_covered(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    word_hashes = F.transform(words, lambda word: F.xxhash64(word))
    ngram_hashes = evaluate_once(
        word_hashes,
        lambda hashes: map_sliding_windows(hashes, REPEAT_WINDOW, F.xxhash64),
    )
    may_repeat = F.size(F.array_distinct(ngram_hashes)) <= F.size(words) - REPEAT_WINDOW
    ngrams = map_sliding_windows(
        words, REPEAT_WINDOW, lambda window: F.concat_ws(" ", window)
    )
    indexed = F.transform(
        ngrams, lambda ngram, start: build_struct(words=ngram, start=start)
    )
    return F.when(
        may_repeat,
        evaluate_once(
            evaluate_once(F.sort_array(indexed), find_repeat_starts), count_covered
        ),
    ).otherwise(0)
