"""Hyperparameter tuning, model training, holdout evaluation and promotion to champion."""

from __future__ import annotations

import dataclasses
import logging
import random
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmill.ml.boosting import BoostingParams, build_training_set
from lendmill.ml.encoding import Encoder, category_codes
from lendmill.ml.models import ModelSpec
from lendmill.ml.registry import CHAMPION, ROW_KEY, ModelVersion, Registry
from lendmill.ml.splits import SEED, Splits
from lendmill.operators.joins import lookup_join
from lendmill.operators.ranking import (
    CURVE_COLUMNS,
    METRICS,
    compute_curve_metrics,
    ranking_metrics,
    compute_threshold_curves,
)
from lendmill.operators.skew import WindowKey
from lendmill.operators.windows import with_row_number
from lendmill.runtime import (
    map_concurrently,
    run_concurrently,
    create_local_dataframe,
    materialize,
)

DEFAULT_TRIALS = 50
# MLlib stops at the first tree without improvement. In early rounds that is often noise, so a model that
# stops sooner is compared with one trained for this many rounds.
EARLY_STOPPING_ROUNDS = 30

_TRIALS_SCHEMA = (
    "trial int, max_depth int, learning_rate double, max_trees int, min_leaf_rows int, subsample double, "
    "feature_share double, min_gain double, trees_used int, score double, is_best boolean"
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Trial:
    """The result of evaluating one hyperparameter candidate.

    `score` is the validation metric, or None unless the fit and validation sets each contain both classes.
    """

    number: int
    settings: BoostingParams
    trees_used: int
    score: float | None


def train(registry: Registry, rows: DataFrame, trials: int = 0) -> ModelVersion:
    """Train a model on a stored table of labelled rows, register it and assign it the champion alias.

    If `trials` is nonzero, run a hyperparameter search first and use its best result. Otherwise, compare the
    model's default candidates with the parameters from the last search, if any. The registered version stores
    its hyperparameters, test scores and metrics, and precision-recall curve.
    """
    spec = registry.spec
    artifacts = registry.new_artifacts()
    splits = spec.split(rows.select(*spec.columns))
    codes_df = artifacts.category_codes.replace(
        category_codes(splits.final.rows, spec.features)
    )
    encoder = Encoder(spec.features, codes_df)

    if trials:
        trial_results = _search_hyperparameters(registry, splits, encoder, trials)
    else:
        candidates = [
            params for params in (*spec.candidates, registry.tuned_settings()) if params
        ]
        trial_results = _run_trials(spec, splits, encoder, candidates)
    best_trial = _select_best_trial(trial_results)
    # If validation could not determine the number of trees, use the training set itself for early stopping.
    training_set = build_training_set(
        encoder,
        spec.label,
        splits.final,
        None if best_trial.trees_used else splits.final,
    )
    booster = training_set.fit(best_trial.settings, best_trial.trees_used)

    def evaluate_test_set() -> dict[str, float | None]:
        predictions_df = booster.score(
            encoder.with_inputs(splits.test.rows), spec.probability
        )
        scores_df = artifacts.test_scores.replace(
            predictions_df.withColumn(ROW_KEY, F.monotonically_increasing_id())
        )
        curve_df = compute_threshold_curves(scores_df, spec.label, [spec.probability])
        artifacts.test_curve.replace(curve_df.select(*CURVE_COLUMNS))
        return (
            compute_curve_metrics(curve_df, [spec.probability])
            .select(*METRICS)
            .first()
            .asDict()
        )

    metrics, _ = run_concurrently(
        rows.sparkSession, evaluate_test_set, lambda: booster.save(artifacts.trees_path)
    )
    model_card = {
        "input_schema": dict(rows.select(*spec.features.names).dtypes),
        "trials": [dataclasses.asdict(trial) for trial in trial_results],
        "best_trial": best_trial.number,
        "settings": dataclasses.asdict(best_trial.settings),
        "trees_used": booster.trees_used,
        "constant": booster.constant,
        "class_balance": {
            name: dataclasses.asdict(split.counts)
            for name, split in splits._asdict().items()
        },
        "validation": {spec.metric: best_trial.score},
        "test": metrics,
    }
    version = registry.register(artifacts, model_card)
    registry.set_alias(CHAMPION, version)
    log.info("%s version %d is the champion: %s", spec.name, version.number, model_card)
    return version


def search(
    registry: Registry, rows: DataFrame, trials: int = DEFAULT_TRIALS
) -> DataFrame:
    """Evaluate `trials` candidates without using the test set; save all results and the best parameters for `train`."""
    spec = registry.spec
    splits = spec.split(rows.select(*spec.columns))
    encoder = Encoder(
        spec.features, materialize(category_codes(splits.final.rows, spec.features))
    )
    _search_hyperparameters(registry, splits, encoder, trials)
    return registry.trials.read().orderBy("trial")


def get_recall_steps(version: ModelVersion) -> DataFrame:
    """Return the stored curve point for each positive test row, ranked by descending score.

    Each row also includes the version's tuning summary and test metrics.
    """
    spec, model_card = version.spec, version.card
    is_positive = F.col(spec.label).cast("boolean")
    threshold = F.col(spec.probability)
    positives_df = version.artifacts.test_scores.read().filter(is_positive)
    positives_df = positives_df.select(
        threshold.alias("threshold"), (-threshold).alias("descending")
    )
    window_key = WindowKey.whole_table(
        positives_df.sparkSession, model_card["class_balance"]["test"]["positives"]
    )
    ranked_df = with_row_number(
        positives_df, window_key, ["descending"], "positive_rank"
    )
    return lookup_join(
        ranked_df, version.artifacts.test_curve.read(), ["threshold"]
    ).select(
        "positive_rank",
        "threshold",
        "true_positives",
        "false_positives",
        "precision_at",
        F.lit(version.test_rows).cast("bigint").alias("test_rows"),
        F.lit(len(model_card["trials"])).alias("trials"),
        F.lit(model_card["best_trial"]).alias("best_trial"),
        *(
            F.lit(model_card["settings"][name]).alias(name)
            for name in ("max_depth", "learning_rate", "max_trees")
        ),
        *(
            F.lit(model_card["test"][name]).cast("double").alias(name)
            for name in ("roc_auc", "average_precision")
        ),
    )


def draw_settings(
    lowest: BoostingParams, highest: BoostingParams, count: int, seed: int
) -> list[BoostingParams]:
    """Generate hyperparameter candidates by Latin hypercube sampling.

    Each parameter's range is divided into `count` strata, and each stratum is used by one trial.
    Unlike in a sequential search, the trials are independent and can run in parallel.
    The learning rate is sampled on a log scale.
    """
    rng = random.Random(seed)

    def sample_param(name: str) -> list[float]:
        low = getattr(lowest, name)
        high = getattr(highest, name)
        quantiles = [
            (stratum + rng.random()) / count
            for stratum in rng.sample(range(count), count)
        ]
        if name == "learning_rate":
            return [low * (high / low) ** quantile for quantile in quantiles]
        if isinstance(low, int):
            return [low + int((high - low + 1) * quantile) for quantile in quantiles]
        return [low + (high - low) * quantile for quantile in quantiles]

    param_samples = [
        sample_param(field.name) for field in dataclasses.fields(BoostingParams)
    ]
    return [BoostingParams(*values) for values in zip(*param_samples, strict=True)]


def _search_hyperparameters(
    registry: Registry, splits: Splits, encoder: Encoder, count: int
) -> list[Trial]:
    spec = registry.spec
    trials = _run_trials(
        spec, splits, encoder, draw_settings(spec.lowest, spec.highest, count, SEED)
    )
    best_trial = _select_best_trial(trials)
    records = [
        {
            "trial": trial.number,
            **dataclasses.asdict(trial.settings),
            "trees_used": trial.trees_used,
            "score": trial.score,
            "is_best": trial is best_trial,
        }
        for trial in trials
    ]
    trials_df = create_local_dataframe(
        encoder.codes.sparkSession, records, _TRIALS_SCHEMA
    )
    registry.trials.replace(trials_df.withColumnRenamed("score", spec.metric))
    registry.save_tuned_settings(best_trial.settings)
    return trials


def _run_trials(
    spec: ModelSpec,
    splits: Splits,
    encoder: Encoder,
    candidates: Sequence[BoostingParams],
) -> list[Trial]:
    """Train and validate the candidates concurrently.

    Only the fit and early-stopping sets are copied. Each trained model reads the validation set from storage.
    """
    if not (splits.fit.counts.has_both and splits.validation.counts.has_both):
        return [
            Trial(trial_number, params, 0, None)
            for trial_number, params in enumerate(candidates, start=1)
        ]
    validation_df = encoder.with_inputs(splits.validation.rows)
    training_set = build_training_set(encoder, spec.label, splits.fit, splits.stopping)

    def fit_and_evaluate(trial_number: int, num_trees: int | None = None) -> Trial:
        booster = training_set.fit(candidates[trial_number - 1], num_trees)
        metrics_df = ranking_metrics(
            booster.score(validation_df, "score"), spec.label, ["score"]
        )
        return Trial(
            trial_number,
            candidates[trial_number - 1],
            booster.trees_used,
            metrics_df.first()[spec.metric],
        )

    def run_trial(trial_number: int) -> Trial:
        trial = fit_and_evaluate(trial_number)
        min_trees = min(EARLY_STOPPING_ROUNDS, candidates[trial_number - 1].max_trees)
        return (
            trial
            if trial.trees_used >= min_trees
            else _select_best_trial([trial, fit_and_evaluate(trial_number, min_trees)])
        )

    return map_concurrently(
        validation_df.sparkSession, run_trial, range(1, len(candidates) + 1)
    )


def _select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the highest-scoring trial, taking the first in case of a tie."""
    return max(trials, key=lambda trial: -1.0 if trial.score is None else trial.score)
