"""Standalone entry points for the modelling jobs. For `source` and `target`, see `lendmill.catalog`.

Jobs reuse the champion model or published scores in `target`, and create them if they are missing.
Without a `target`, jobs in the same Spark application share a scratch warehouse as long as
the data in `source` is unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.marts import loans
from lendmill.marts.behaviour import (
    INPUT_COLUMNS,
    compute_incremental_features,
    with_behaviour,
)
from lendmill.marts.customers import get_personas
from lendmill.marts.servicing import INSTALMENT_KEY
from lendmill.marts.transactions import FACT_INPUTS, get_fact_table
from lendmill.ml import (
    attribution,
    encoding,
    jobs,
    monitoring,
    panel,
    scoring,
    splits,
    training,
)
from lendmill.ml.models import DELINQUENCY, FRAUD, MODELS, ModelSpec
from lendmill.ml.registry import ModelVersion, Registry
from lendmill.operators import ranking
from lendmill.operators.joins import union_all
from lendmill.runtime import (
    get_application_dir,
    map_concurrently,
    run_concurrently,
    materialize,
)
from lendmill.sources import entities
from lendmill.sources.entities import BOUNCES, LOAN_CHANGES, REPAYMENTS, TRANSACTIONS
from lendmill.sources.raw import open_raw_tables
from lendmill.sources.staging import Staging
from lendmill.sources.warehouse import GOLD, ML, Warehouse

# Raw columns required by the fraud model's features and reports.
_FRAUD_INPUTS = tuple(
    name for name in FACT_INPUTS if name in (*INPUT_COLUMNS, *FRAUD.columns)
)


def rolling_payment_counts(spark: SparkSession, source: str) -> DataFrame:
    """Compute rolling counts of missed and partial payments over the previous three or six instalments."""
    return panel.build_payment_history(Staging.open(spark, source)[REPAYMENTS]).select(
        *INSTALMENT_KEY, *panel.ROLLING_COUNTS
    )


def escalation_labels(spark: SparkSession, source: str) -> DataFrame:
    """Label each instalment for serious delinquency within the next three, and count how many of those are observed."""
    payment_history = panel.build_payment_history(
        Staging.open(spark, source)[REPAYMENTS]
    )
    return payment_history.select(
        *INSTALMENT_KEY, panel.LABEL, "future_months_available"
    )


def bounce_count_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Return the loan's longest streak of failed debits as of each instalment's due date."""
    staging = Staging.open(spark, source)
    return panel.build_bounce_history(staging[REPAYMENTS], staging[BOUNCES]).select(
        *INSTALMENT_KEY, "due_date", panel.BOUNCE_STREAK
    )


def loan_month_context_features(spark: SparkSession, source: str) -> DataFrame:
    """Build point-in-time bounce, income and credit bureau features as of each due date."""
    staging = Staging.open(spark, source)
    input_entities = (
        REPAYMENTS,
        BOUNCES,
        entities.CUSTOMER_CHANGES,
        entities.BUREAU_PULLS,
    )
    return panel.build_context_features(*(staging[entity] for entity in input_entities))


def loan_month_features(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the escalation model's point-in-time training table and log its class balance."""
    return jobs.publish_loan_months(
        Warehouse.open(spark, target), _load_panel_sources(spark, source)
    )


def delinquency_scoring_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return the unlabelled feature row for each performing loan's latest instalment."""
    return panel.build_scoring_rows(_load_panel_sources(spark, source))


def loan_cohort_split(spark: SparkSession, source: str) -> DataFrame:
    """Assign each loan to the training, validation or test split based on when it was first observed."""
    return splits.assign_loan_splits(_load_labelled_months(spark, source))


def class_balance(spark: SparkSession, source: str) -> DataFrame:
    """Return the class distribution of the rows eligible for training each model."""
    datasets = {
        FRAUD: Staging.open(spark, source)[TRANSACTIONS],
        DELINQUENCY: _load_labelled_months(spark, source),
    }
    return union_all(
        splits.class_balance(df, spec.label).select(
            F.lit(spec.name).alias("model"),
            F.col(spec.label).cast("int").alias("label"),
            "row_count",
            "share",
        )
        for spec, df in datasets.items()
    )


def fraud_temporal_split(spark: SparkSession, source: str) -> DataFrame:
    """Return the train/test cutoff date for transactions and the class balance of each split."""
    return splits.summarize_temporal_split(Staging.open(spark, source)[TRANSACTIONS])


def fraud_undersample(
    spark: SparkSession, source: str, seed: int = splits.SEED
) -> DataFrame:
    """Build the fraud training and test sets from all fraudulent transactions and a deterministic sample of the rest."""
    output_cols = (
        "transaction_id",
        "customer_id",
        "transaction_date",
        "transaction_timestamp",
        "amount",
        "is_fraud",
    )
    return splits.undersample(
        Staging.open(spark, source)[TRANSACTIONS].select(*output_cols), seed
    )


def fraud_feature_prep(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Encode labelled transactions as numeric features for the fraud model, and save the category codes as a table."""
    transactions = _load_fraud_inputs(spark, source)
    is_labelled = F.isnotnull(FRAUD.label)
    codes = encoding.category_codes(transactions.filter(is_labelled), FRAUD.features)
    encoder = encoding.Encoder(
        FRAUD.features,
        Warehouse.open(spark, target).publish(ML, "fraud_category_codes", codes),
    )
    label = F.col(FRAUD.label).cast("int").alias("label")
    encoded_df = encoder.with_codes(with_behaviour(transactions).filter(is_labelled))
    return encoded_df.select(
        "transaction_id", "transaction_timestamp", *encoder.numbers(), label
    )


def ranking_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute baseline fraud ranking metrics, using amount and distance from home as standalone scores."""
    transactions = Staging.open(spark, source)[TRANSACTIONS]
    return ranking.ranking_metrics(
        transactions, FRAUD.label, ["amount", "distance_from_home_km"]
    )


def precision_recall_curve(
    spark: SparkSession, source: str, score: str = "amount"
) -> DataFrame:
    """Compute fraud alert precision, recall and false positive rate at every threshold of the `score` column."""
    transactions = Staging.open(spark, source)[TRANSACTIONS]
    return ranking.compute_threshold_curves(transactions, FRAUD.label, [score]).select(
        *ranking.CURVE_COLUMNS
    )


def train_fraud_model(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Train and register a new fraud champion, and return its scores on the out-of-time test set."""
    scores = _train(spark, source, target, FRAUD).artifacts.test_scores.read()
    return scores.select(
        "transaction_id",
        "transaction_timestamp",
        "amount",
        FRAUD.label,
        FRAUD.probability,
    )


def train_delinquency_model(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Train and register a new escalation champion, and return its scores for the latest cohort of loans."""
    scores = _train(spark, source, target, DELINQUENCY).artifacts.test_scores.read()
    return scores.select(*INSTALMENT_KEY, DELINQUENCY.label, DELINQUENCY.probability)


def fraud_parameter_search(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trials: int = training.DEFAULT_TRIALS,
) -> DataFrame:
    """Tune the fraud model's hyperparameters for average precision on the out-of-time validation set."""
    registry = Registry(open_model_warehouse(spark, source, target), FRAUD)
    results = training.search(
        registry, _build_training_table(spark, source, FRAUD), trials
    )
    return results.drop("min_leaf_rows", "feature_share", "min_gain")


def delinquency_parameter_search(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trials: int = training.DEFAULT_TRIALS,
) -> DataFrame:
    """Tune the escalation model's hyperparameters for ROC-AUC on the validation cohort."""
    registry = Registry(open_model_warehouse(spark, source, target), DELINQUENCY)
    results = training.search(
        registry, _build_training_table(spark, source, DELINQUENCY), trials
    )
    return results.drop("feature_share", "min_gain")


def retrain_champions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trials: int = training.DEFAULT_TRIALS,
) -> DataFrame:
    """Tune, train and register both models, and return their test precision at each threshold where recall increases."""

    def retrain(name: str) -> DataFrame:
        version = _train(spark, source, target, MODELS[name], trials)
        return training.get_recall_steps(version).select(
            F.lit(name).alias("model"), "*"
        )

    return union_all(map_concurrently(spark, retrain, MODELS))


def model_input_stability(spark: SparkSession, source: str) -> DataFrame:
    """Measure feature drift (PSI) between the training data and the current scoring data for both models."""

    def load_fraud_datasets() -> tuple[DataFrame, DataFrame]:
        facts = _build_training_table(spark, source, FRAUD)
        return splits.split_by_date(facts)[0].rows, facts.filter(
            scoring.scoring_window_filter(facts)
        )

    def load_delinquency_datasets() -> tuple[DataFrame, DataFrame]:
        cohorts = splits.cohort_splits(
            _build_training_table(spark, source, DELINQUENCY)
        )
        return cohorts.final.rows, delinquency_scoring_rows(spark, source)

    def compute_drift(name: str, datasets: tuple[DataFrame, DataFrame]) -> DataFrame:
        return monitoring.compute_psi(*datasets, MODELS[name].features).select(
            F.lit(name).alias("model"), "*"
        )

    tasks = (
        lambda: compute_drift("fraud", load_fraud_datasets()),
        lambda: compute_drift("delinquency", load_delinquency_datasets()),
    )
    return union_all(run_concurrently(spark, *tasks))


def fraud_case_detection(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Report the champion's alerts, first alert time and pre-alert amount for each fraud scenario in the test set."""
    return monitoring.summarize_fraud_cases(
        champion(spark, source, target, FRAUD).artifacts.test_scores.read()
    )


def model_evaluation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return each champion's version with its ROC-AUC, KS and average precision on the test set."""

    def evaluate(spec: ModelSpec) -> DataFrame:
        model = champion(spark, source, target, spec)
        metrics = ranking.ranking_metrics(
            model.artifacts.test_scores.read(), spec.label, [spec.probability]
        )
        id_cols = (
            F.lit(spec.name).alias("model"),
            F.lit(model.number).alias("version"),
        )
        return metrics.select(*id_cols, "positives", "negatives", *ranking.METRICS)

    return union_all(map_concurrently(spark, evaluate, MODELS.values()))


def fraud_feature_importance(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rank the fraud champion's features by importance on the test set."""
    return attribution.rank_features(champion(spark, source, target, FRAUD))


def delinquency_feature_importance(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rank the escalation champion's features by importance on the test set."""
    return attribution.rank_features(champion(spark, source, target, DELINQUENCY))


def score_attributions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compute Shapley values, in log-odds, for every feature and test row of both champions."""

    def explain(spec: ModelSpec) -> DataFrame:
        return attribution.compute_holdout_attributions(
            champion(spark, source, target, spec)
        )

    return union_all(map_concurrently(spark, explain, MODELS.values()))


def score_fraud(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Score the last 30 days of transactions with the champion and publish the predictions.

    If the fact table exists in `target`, features are read from its latest months. Otherwise they are computed from `source`.
    """
    model = champion(spark, source, target, FRAUD)
    warehouse = open_model_warehouse(spark, source, target)
    if get_fact_table(warehouse).exists():
        return jobs.score(warehouse, FRAUD)
    transactions = _load_fraud_inputs(spark, source)
    is_recent = scoring.scoring_window_filter(transactions)
    facts = compute_incremental_features(
        transactions.filter(~is_recent), transactions.filter(is_recent)
    )
    return jobs.publish_fraud_predictions(warehouse, model, facts)


def score_delinquency(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Score every performing loan's latest month with the champion and publish the risk scores."""
    model = champion(spark, source, target, DELINQUENCY)
    warehouse = open_model_warehouse(spark, source, target)
    return jobs.publish_risk_scores(
        warehouse, model, delinquency_scoring_rows(spark, source)
    )


def risk_by_status(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Average the published escalation scores by loan status, as a sanity check."""
    return scoring.summarize_risk_by_status(
        published(spark, source, target, scoring.RISK_SCORES)
    )


def top_risk_cases(
    spark: SparkSession, source: str, target: str | None = None, k: int = 1
) -> DataFrame:
    """Return the top `k` loans and top `k` transactions by published score, for analyst review."""
    table_names = (scoring.RISK_SCORES, scoring.FRAUD_PREDICTIONS)
    return scoring.get_top_cases(
        *map_concurrently(
            spark, lambda name: published(spark, source, target, name), table_names
        ),
        k,
    )


def champion(
    spark: SparkSession, source: str, target: str | None, spec: ModelSpec
) -> ModelVersion:
    """Return the model's champion version, training one if none exists."""
    return Registry(open_model_warehouse(spark, source, target), spec).find() or _train(
        spark, source, target, spec
    )


def published(
    spark: SparkSession, source: str, target: str | None, name: str
) -> DataFrame:
    """Read the named score table, running its scoring job if the table does not exist."""
    table = open_model_warehouse(spark, source, target).table(GOLD, name)
    scoring_job = {
        scoring.FRAUD_PREDICTIONS: score_fraud,
        scoring.RISK_SCORES: score_delinquency,
    }[name]
    return table.read() if table.exists() else scoring_job(spark, source, target)


def open_model_warehouse(
    spark: SparkSession, source: str, target: str | None
) -> Warehouse:
    """Open the warehouse where modelling jobs share tuned hyperparameters, champions and scores."""
    root = (
        target
        or f"{get_application_dir(spark)}/models_{open_raw_tables(spark, source).fingerprint()}"
    )
    return Warehouse(spark, root, is_scratch=not target)


def _train(
    spark: SparkSession,
    source: str,
    target: str | None,
    spec: ModelSpec,
    trials: int = 0,
) -> ModelVersion:
    registry = Registry(open_model_warehouse(spark, source, target), spec)
    return training.train(registry, _build_training_table(spark, source, spec), trials)


def _build_training_table(
    spark: SparkSession, source: str, spec: ModelSpec
) -> DataFrame:
    if spec is FRAUD:
        return materialize(
            with_behaviour(_load_fraud_inputs(spark, source)).select(*FRAUD.columns)
        )
    return materialize(panel.build_training_rows(_load_panel_sources(spark, source)))


def _load_fraud_inputs(spark: SparkSession, source: str) -> DataFrame:
    return Staging.open(spark, source)[TRANSACTIONS].select(*_FRAUD_INPUTS)


def _load_labelled_months(spark: SparkSession, source: str) -> DataFrame:
    staging = Staging.open(spark, source)
    return panel.build_labelled_months(
        staging[REPAYMENTS], loans.get_tracked_loans(staging[LOAN_CHANGES])
    )


def _load_panel_sources(spark: SparkSession, source: str) -> panel.PanelSources:
    staging = Staging.open(spark, source)
    return panel.PanelSources(
        repayments=staging[REPAYMENTS],
        bounces=staging[BOUNCES],
        loans=loans.get_tracked_loans(
            staging[LOAN_CHANGES], loans.get_loan_terms(staging)
        ),
        customers=get_personas(staging[entities.CUSTOMERS]),
    )
