"""Distributed training and scoring of class-balanced gradient-boosted trees on MLlib."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.ml.binned import BinnedDataset
from lendmill.ml.encoding import INPUTS, Encoder
from lendmill.ml.splits import SEED, ClassCounts, Split
from lendmill.operators.sampling import repartition_by_content
from lendmill.runtime import get_checkpoint_root

# Number of quantile bins for numeric features, raised if a categorical feature has a higher cardinality.
MIN_BINS = 64
MIN_ROWS_PER_TRAINING_TASK = 10_000
MAX_ROWS_PER_TRAINING_TASK = 1_000_000
# With fewer training rows, starting Python tasks for every tree level costs more than binned blocks save.
MIN_ROWS_TO_BIN = 50_000


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters.

    `subsample` is the fraction of rows sampled per tree, and `feature_share` the fraction of features per split.
    With a validation set, boosting stops at the first tree whose relative loss improvement is below `min_gain`.
    """

    max_depth: int
    learning_rate: float
    max_trees: int
    min_leaf_rows: int = 1
    subsample: float = 1.0
    feature_share: float = 1.0
    min_gain: float = 0.0005


@dataclass(frozen=True)
class Booster:
    """A fitted tree ensemble, or a `constant` probability if the training data did not contain both classes."""

    trees: GBTClassificationModel | None
    constant: float = 0.0

    @property
    def trees_used(self) -> int:
        return self.trees.getNumTrees if self.trees else 0

    def save(self, path: str) -> None:
        if self.trees:
            self.trees.save(path)

    def score(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the positive-class probability as column `name`. `rows` must have the encoded `INPUTS` column."""
        if self.trees is None:
            return rows.withColumn(name, F.lit(self.constant))
        scored_df = self.trees.transform(
            rows.withColumn("_vector", array_to_vector(F.col(INPUTS)))
        )
        return scored_df.withColumn(name, vector_to_array(F.col("_classes"))[1]).drop(
            "_vector", "_classes"
        )


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed training data, reusable across fits. Rows marked `is_validation` are only used for early stopping.

    MLlib rejects categorical features with more values than there are rows, so tiny datasets are replicated
    `copies` times. Large datasets also have a `binned` form, which trains the same kind of trees faster.
    """

    rows: DataFrame
    training: ClassCounts
    validation: ClassCounts
    bins: int
    copies: int
    binned: BinnedDataset | None = None

    def fit(self, settings: BoostingParams, num_trees: int | None = None) -> Booster:
        """Fit exactly `num_trees` trees if given. Otherwise, stop early if the validation set has both classes."""
        if not self.training.has_both:
            return Booster(None, float(self.training.positives > 0))
        stops_early = self.validation.has_both and not num_trees
        if self.binned:
            model = self.binned.fit(
                settings, num_trees or settings.max_trees, stops_early
            ).setFeaturesCol("_vector")
            return Booster(
                model.setPredictionCol("")
                .setProbabilityCol("_classes")
                .setRawPredictionCol("")
            )
        classifier = GBTClassifier(
            featuresCol="_vector",
            weightCol="weight",
            predictionCol="",
            maxDepth=settings.max_depth,
            stepSize=settings.learning_rate,
            maxIter=num_trees or settings.max_trees,
            minInstancesPerNode=settings.min_leaf_rows * self.copies,
            subsamplingRate=settings.subsample,
            featureSubsetStrategy=str(float(settings.feature_share)),
            maxBins=self.bins,
            validationTol=settings.min_gain,
            seed=SEED,
        )
        classifier.setProbabilityCol("_classes").setRawPredictionCol("")
        if stops_early:
            return Booster(
                classifier.setValidationIndicatorCol("is_validation").fit(self.rows)
            )
        return Booster(classifier.fit(self.rows.filter("NOT is_validation")))


def build_training_set(
    encoder: Encoder, label: str, training: Split, validation: Split | None = None
) -> TrainingSet:
    """Encode, weight and checkpoint labelled rows.

    MLlib samples by position, so rows are partitioned and sorted by content. The same data then
    produces the same trees regardless of its storage layout.
    """

    def select_weighted_examples(split: Split, is_validation: bool) -> DataFrame:
        weight = F.when(
            F.col(label).cast("boolean"), split.counts.positive_weight
        ).otherwise(1.0)
        return split.rows.select(
            *encoder.features.names,
            F.col(label).cast("double").alias("label"),
            weight.alias("weight"),
            F.lit(is_validation).alias("is_validation"),
        )

    spark = training.rows.sparkSession
    validation_counts = validation.counts if validation else ClassCounts()
    examples_df = select_weighted_examples(training, False)
    if validation:
        examples_df = examples_df.union(select_weighted_examples(validation, True))
    num_tasks = _choose_task_count(spark, training.counts.rows + validation_counts.rows)
    partitioned_df = repartition_by_content(
        encoder.with_inputs(examples_df).drop(*encoder.features.names), num_tasks
    )
    feature_vector = array_to_vector(F.col(INPUTS)).alias(
        "_vector", metadata=_build_feature_metadata(encoder)
    )
    max_cardinality = max(encoder.category_sizes.values(), default=1)
    num_copies = math.ceil(max_cardinality / max(1, training.counts.rows))
    replicated_df = partitioned_df.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.lit(num_copies)))
    )
    # MLlib truncates the lineage of its residuals every few trees, but only if a checkpoint directory is set.
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_root(spark))
    # Truncate the plan, or every task at every tree level deserializes it and sends all its metrics to the driver.
    checkpointed_df = replicated_df.select(
        feature_vector, "label", "weight", "is_validation"
    ).checkpoint()
    max_bins = max(MIN_BINS, max_cardinality)
    binned = None
    if training.counts.has_both and training.counts.rows >= max(
        MIN_ROWS_TO_BIN, max_cardinality
    ):
        cardinalities = {
            encoder.features.names.index(name): size
            for name, size in encoder.category_sizes.items()
        }
        binned = BinnedDataset.of(
            checkpointed_df, cardinalities, max_bins, training.counts, validation_counts
        )
    return TrainingSet(
        checkpointed_df,
        training.counts,
        validation_counts,
        max_bins,
        num_copies,
        binned,
    )


def _choose_task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that fills the cores in as few waves as the task size limits allow.

    Extra waves are costly because every level of every tree launches all tasks again.
    """
    num_cores = spark.sparkContext.defaultParallelism
    num_waves = math.ceil(rows / MAX_ROWS_PER_TRAINING_TASK / num_cores)
    return max(
        1, min(math.ceil(rows / MIN_ROWS_PER_TRAINING_TASK), num_waves * num_cores)
    )


def _build_feature_metadata(encoder: Encoder) -> dict:
    """Build metadata marking categorical features as nominal, so MLlib splits on value sets instead of code order."""
    names = encoder.features.names
    nominal_attrs = [
        {"idx": names.index(name), "name": name, "num_vals": size}
        for name, size in sorted(encoder.category_sizes.items())
    ]
    return {
        "ml_attr": {
            "attrs": {"nominal": nominal_attrs} if nominal_attrs else {},
            "num_attrs": len(names),
        }
    }
