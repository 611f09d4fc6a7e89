"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using only Spark SQL expressions.

If a source's target is 2.4 times its size, every document first gets two guaranteed copies. The remaining
0.4 is sampled without replacement: each document has an inclusion probability and is ranked by the odds of a
uniform random value divided by the odds of that probability, and the lowest ranks are selected. The sample
size is measured in words, like the target, so each source is within half a document of its target.

To avoid sorting a whole source, a histogram of the ranks locates the bin that contains the cutoff, and only
the documents in that bin are sorted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmill.functions.columns import is_true, coalesce_zero, build_struct
from lendmill.llm.columns import WORD_PATTERN, text_or_empty
from lendmill.operators.joins import lookup_join, union_all
from lendmill.operators.skew import WindowKey
from lendmill.operators.windows import with_row_number
from lendmill.runtime import materialize

_RANK_BINS = 2**14
_DRAW_BITS = 52


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    * `volume`: the output word count, as a multiple of the total input word count.
    * `max_copies`: the maximum copies of any source or document. A capped source's excess is redistributed.
    * `length_bias`: the exponent applied to a document's word count to weight its inclusion probability. 0 gives
      uniform probabilities within a source, and 1 makes them proportional to size.
    """

    volume: float = 1.0
    max_copies: int = 3
    length_bias: float = 0.5
    seed: int = 0


def allocate_copies(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return `doc_id`, `source`, `size`, `source_size`, `target`, `inclusion`, `copies` and `taken` per input row.

    `weights` has one positive `weight` per `source`; sources without one get no copies. Sizes, targets and `taken`
    are word counts, and `inclusion` is the probability of one extra copy beyond the guaranteed ones. A null source
    is its own group. Null and empty texts have size 0 and get only the guaranteed copies. Sampling hashes the id
    and text, so it is deterministic. Rows with the same id and text tie in rank; if they fall on the cutoff, the
    number selected is the one closest to the target. Other columns are ignored.
    """
    doc_sizes = materialize(docs.select("doc_id", *_sampling_columns(config)))
    allocations = _with_copies(
        doc_sizes, _build_sampling_plan(doc_sizes, weights, config), config
    )
    return allocations.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        _inclusion_probability(config).alias("inclusion"),
        "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row of `docs`, with all its columns, once per copy assigned by `allocate_copies`."""
    plan = _build_sampling_plan(
        materialize(docs.select(*_sampling_columns(config))), weights, config
    )
    allocations = _with_copies(
        docs.select(F.struct("*").alias("row"), *_sampling_columns(config)),
        plan,
        config,
    )
    return allocations.select(F.inline(F.array_repeat("row", "copies")))


def cyclic_weights(docs: DataFrame, period: int = 3) -> DataFrame:
    """Assign the weights 1, 2, ..., `period`, 1, ... to the sources in code point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return (
        docs.select("source").distinct().withColumn("weight", source_index % period + 1)
    )


def _sampling_columns(config: MixConfig) -> list[Column]:
    text = text_or_empty()
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id", text), 64 - _DRAW_BITS
    )
    word_count = F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")
    return [
        F.col("source"),
        word_count.alias("size"),
        ((hash_bits + 0.5) / 2**_DRAW_BITS).alias("draw"),
    ]


def _join_by_source(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    return lookup_join(df, lookup_df, ["source"], match_nulls=True)


def _sampling_weight(config: MixConfig) -> Column:
    return F.when(F.col("size") > 0, F.pow("size", config.length_bias)).otherwise(0.0)


def _inclusion_probability(config: MixConfig) -> Column:
    return F.least(F.col("scale") * _sampling_weight(config), F.lit(1.0))


def _sampling_rank(config: MixConfig) -> Column:
    """Map the odds ratio q to q / (1 + q) in [0, 1], preserving order. Null if the inclusion probability is 0."""
    draw = F.col("draw")
    inclusion = _inclusion_probability(config)
    return F.when(
        inclusion > 0,
        draw * (1 - inclusion) / (draw * (1 - inclusion) + inclusion * (1 - draw)),
    )


def _with_copies(df: DataFrame, plan: DataFrame, config: MixConfig) -> DataFrame:
    """Join the per-source plan and add `copies`. Row numbers are computed only for rows tied at the cutoff."""
    joined = _join_by_source(df, plan)
    is_sampled = _sampling_rank(config) < F.col("stop")
    if not plan.filter("tied > 0").isEmpty():
        is_tied = is_true(
            (F.col("tied") > 0) & (_sampling_rank(config) == F.col("stop"))
        )
        row_hash = F.xxhash64(F.to_json(F.struct(*df.columns)))
        ties = materialize(joined.filter(is_tied).withColumn("content", row_hash))
        numbered_ties = with_row_number(
            ties, WindowKey.measure(["source"], ties), ["content"], "turn"
        )
        joined = union_all([joined.filter(~is_tied), numbered_ties])
        is_sampled = is_sampled | (F.col("turn") <= F.col("tied"))
    return joined.withColumn(
        "copies", F.col("certain") + is_true(is_sampled).cast("int")
    )


def _build_sampling_plan(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's `source_size`, `target`, guaranteed (`certain`) copies, `scale` and rank cutoff."""
    size_histogram = materialize(
        doc_sizes.groupBy("source", "size").agg(F.sum("size").alias("words"))
    )
    quotas = materialize(_compute_quotas(size_histogram, weights, config))

    # Scale the inclusion probabilities, capped at 1, so that the expected sampled word count equals the remainder.
    word_count = F.col("words")
    scale = _water_filling_level(
        F.col("remainder"), word_count, word_count * _sampling_weight(config), "source"
    )
    levels = _join_by_source(size_histogram, quotas).withColumn("scale", scale)
    plan = materialize(
        levels.groupBy(*quotas.columns).agg(
            F.greatest(F.max("scale"), F.lit(0.0)).alias("scale")
        )
    )

    ranked = _join_by_source(doc_sizes, plan).select(
        "source", "remainder", "size", _sampling_rank(config).alias("rank")
    )
    return materialize(
        _join_by_source(plan, _find_rank_cutoffs(ranked.filter("rank IS NOT NULL")))
    )


def _compute_quotas(
    size_histogram: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    source_sizes = size_histogram.groupBy("source").agg(
        F.sum("words").alias("source_size")
    )
    sources = _join_by_source(
        source_sizes, weights.select("source", "weight").filter("weight > 0")
    )
    # Unpartitioned windows are safe here because there is only one row per source.
    global_window = Window.partitionBy()
    size = F.col("source_size")
    weight = coalesce_zero(F.col("weight").cast("double"))
    capacity = size * config.max_copies
    guaranteed_copies = coalesce_zero(F.floor(F.try_divide("target", size))).cast("int")
    return (
        sources.withColumn(
            "level",
            _water_filling_level(
                F.sum(size).over(global_window) * config.volume, capacity, weight
            ),
        )
        .withColumn(
            "target",
            F.least(
                coalesce_zero(F.max("level").over(global_window)) * weight, capacity
            ),
        )
        .select("source", size, "target", guaranteed_copies.alias("certain"))
        .withColumn("remainder", F.col("target") - F.col("certain") * size)
    )


def _water_filling_level(
    total: Column, capacity: Column, weight: Column, *partition_cols: str
) -> Column:
    """Compute candidates for the level at which the allocations `min(capacity, level * weight)` sum to `total`.

    Each row assumes that exactly the rows that saturate before it are at capacity. The true level is the maximum.
    """
    window = Window.partitionBy(*partition_cols).orderBy(
        F.try_divide(capacity, weight).desc_nulls_first()
    )
    saturated_total = F.sum(capacity).over(Window.partitionBy(*partition_cols)) - F.sum(
        capacity
    ).over(window)
    return F.try_divide(total - saturated_total, F.sum(weight).over(window))


def _find_rank_cutoffs(ranked: DataFrame) -> DataFrame:
    """Find the cutoff that best fits each source's remainder: all ranks below `stop`, plus `tied` rows equal to it."""

    def preceding_words(order_col: str) -> Column:
        return F.sum("words").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - F.col("words")

    binned = ranked.withColumn("bin", F.floor(F.col("rank") * _RANK_BINS))
    histogram = binned.groupBy("source", "remainder", "bin").agg(
        F.sum("size").alias("words")
    )
    eligible_bins = histogram.withColumn(
        "missing", F.col("remainder") - preceding_words("bin")
    ).filter("missing >= 0")
    cutoff_bins = materialize(
        eligible_bins.groupBy("source").agg(
            F.max("bin").alias("last_bin"), F.min("missing").alias("missing")
        )
    )

    cutoff_bin_rows = _join_by_source(binned, cutoff_bins).filter("bin = last_bin")
    by_rank = cutoff_bin_rows.groupBy("source", "last_bin", "missing", "rank")
    rank_totals = by_rank.agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
    rows_needed = F.floor(
        (F.col("missing") - preceding_words("rank")) * F.col("rows") / F.col("words")
        + 0.5
    )
    rank_cutoff = build_struct(stop=F.col("rank"), tied=rows_needed)
    bin_end_cutoff = build_struct(stop=(F.col("last_bin") + 1) / _RANK_BINS, tied=0)
    cutoffs = rank_totals.withColumn(
        "end",
        F.when(rows_needed < F.col("rows"), rank_cutoff).otherwise(bin_end_cutoff),
    )
    return (
        cutoffs.groupBy("source")
        .agg(F.min("end").alias("end"))
        .select("source", "end.*")
    )
