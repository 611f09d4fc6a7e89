"""Tuning, training, explanation and scoring jobs that run on existing warehouse tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from lendmill.marts.transactions import get_fact_table, read_recent_facts
from lendmill.ml import attribution, panel, scoring, training
from lendmill.ml.models import FRAUD, ModelSpec
from lendmill.ml.registry import ModelVersion, Registry
from lendmill.ml.splits import class_balance
from lendmill.operators.snapshot import get_current_versions
from lendmill.runtime import materialize
from lendmill.serving import lookups
from lendmill.sources.warehouse import GOLD, ML, SILVER, Warehouse

LOAN_MONTH_FEATURES = "loan_month_features"

log = logging.getLogger(__name__)


def search(
    warehouse: Warehouse, spec: ModelSpec, trials: int = training.DEFAULT_TRIALS
) -> DataFrame:
    """Run a hyperparameter search. The best parameters become a candidate in the next training run."""
    return training.search(
        Registry(warehouse, spec), _prepare_training_table(warehouse, spec), trials
    )


def train(warehouse: Warehouse, spec: ModelSpec, trials: int = 0) -> ModelVersion:
    """Train a new model version and promote it to champion, tuning first if `trials` is nonzero."""
    return training.train(
        Registry(warehouse, spec), _prepare_training_table(warehouse, spec), trials
    )


def explain(warehouse: Warehouse, spec: ModelSpec) -> DataFrame:
    """Compute the champion's feature importance, save it as a model artifact, and return it."""
    return attribution.rank_features(Registry(warehouse, spec).champion())


def score(warehouse: Warehouse, spec: ModelSpec) -> DataFrame:
    """Publish the champion's scores for the last 30 days of transactions (fraud) or each performing loan (delinquency)."""
    model = Registry(warehouse, spec).champion()
    if spec is FRAUD:
        facts = read_recent_facts(
            get_fact_table(warehouse), scoring.SCORING_WINDOW_DAYS
        )
        return publish_fraud_predictions(warehouse, model, facts)
    return publish_risk_scores(
        warehouse, model, panel.build_scoring_rows(_load_panel_sources(warehouse))
    )


def publish_fraud_predictions(
    warehouse: Warehouse, model: ModelVersion, facts: DataFrame
) -> DataFrame:
    """Replace the published fraud scores, sorted so that the lookup of one id reads one file."""
    predictions = materialize(scoring.fraud_predictions(model, facts))
    published_df = warehouse.publish(
        GOLD, scoring.FRAUD_PREDICTIONS, predictions.orderBy(*predictions.columns)
    )
    lookups.register_in_catalog(warehouse, lookups.FRAUD_SCORE)
    return published_df


def publish_risk_scores(
    warehouse: Warehouse, model: ModelVersion, latest_months: DataFrame
) -> DataFrame:
    """Overwrite the escalation risk scores table."""
    published_df = warehouse.publish(
        GOLD, scoring.RISK_SCORES, scoring.predict_risk_scores(model, latest_months)
    )
    lookups.register_in_catalog(warehouse, lookups.LOAN_RISK_SCORE)
    return published_df


def publish_loan_months(warehouse: Warehouse, sources: panel.PanelSources) -> DataFrame:
    """Overwrite the escalation model's training table, log its class balance, and return the table."""
    warehouse.create_schema(ML)
    published_df = warehouse.publish(
        ML, LOAN_MONTH_FEATURES, panel.build_training_rows(sources)
    )
    for label, row_count, share in class_balance(published_df, panel.LABEL).collect():
        log.info(
            "%s has %d rows (%.1f %%) with %s = %s",
            LOAN_MONTH_FEATURES,
            row_count,
            100 * share,
            panel.LABEL,
            label,
        )
    return published_df


def _prepare_training_table(warehouse: Warehouse, spec: ModelSpec) -> DataFrame:
    if spec is FRAUD:
        return get_fact_table(warehouse).read()
    return publish_loan_months(warehouse, _load_panel_sources(warehouse))


def _load_panel_sources(warehouse: Warehouse) -> panel.PanelSources:
    return panel.PanelSources(
        repayments=warehouse.read(SILVER, "fct_repayment_events"),
        bounces=warehouse.read(SILVER, "fct_nach_bounces"),
        loans=warehouse.read(SILVER, "dim_loan_account").filter("is_current"),
        customers=get_current_versions(warehouse.read(SILVER, "customer_snapshot")),
    )
