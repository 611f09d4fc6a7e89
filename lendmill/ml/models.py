"""Specifications of the fraud and delinquency models: features, labels, splits and hyperparameters."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lendmill.ml import panel
from lendmill.ml.boosting import BoostingParams
from lendmill.ml.encoding import Features
from lendmill.ml.splits import Splits, cohort_splits, fraud_splits


@dataclass(frozen=True)
class ModelSpec:
    """A model's configuration. `identity` lists the columns that identify a row in reports; `probability` is the score column.

    Regular training selects among the `candidates` by the validation `metric`. A hyperparameter search samples
    values between `lowest` and `highest`. In both cases, the validation set determines the number of trees.
    """

    name: str
    features: Features
    label: str
    identity: tuple[str, ...]
    probability: str
    split: Callable[[DataFrame], Splits]
    metric: str
    candidates: tuple[BoostingParams, ...]
    lowest: BoostingParams
    highest: BoostingParams

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns required for training: identifiers, features and label."""
        return tuple(dict.fromkeys((*self.identity, *self.features.names, self.label)))


FRAUD = ModelSpec(
    name="fraud_classifier",
    features=Features(
        numbers=(
            "amount",
            "distance_from_home_km",
            "velocity_1hr",
            "velocity_24hr",
            "amount_vs_30d_avg_ratio",
            "time_since_last_txn_mins",
        ),
        flags=("is_new_device", "is_new_merchant_category", "is_night_transaction"),
        categories=("transaction_type", "transaction_mode", "channel"),
    ),
    label="is_fraud",
    identity=(
        "transaction_id",
        "transaction_date",
        "transaction_timestamp",
        "fraud_scenario_id",
    ),
    probability="fraud_probability",
    split=fraud_splits,
    # The classes are so imbalanced that ROC-AUC barely distinguishes between models.
    metric="average_precision",
    candidates=(
        BoostingParams(max_depth=3, learning_rate=0.3, max_trees=500, min_leaf_rows=5),
        BoostingParams(
            max_depth=4,
            learning_rate=0.25,
            max_trees=500,
            min_leaf_rows=10,
            feature_share=0.7,
        ),
    ),
    lowest=BoostingParams(
        max_depth=3,
        learning_rate=0.01,
        max_trees=100,
        min_leaf_rows=1,
        subsample=0.6,
        feature_share=0.6,
    ),
    highest=BoostingParams(
        max_depth=10, learning_rate=0.3, max_trees=500, min_leaf_rows=10
    ),
)

DELINQUENCY = ModelSpec(
    name="delinquency_escalation",
    features=Features(
        numbers=(
            "interest_rate",
            "tenure_months",
            "emi_amount",
            "disbursed_amount",
            "cibil_score_at_decision",
            "dpd_at_event",
            "consecutive_missed_at_event",
            *panel.ROLLING_COUNTS,
            panel.BOUNCE_STREAK,
        ),
        flags=("salary_credited_this_month",),
        categories=("loan_type", "persona", "loan_status_at_event"),
    ),
    label=panel.LABEL,
    identity=("loan_account_id", "due_date", "installment_number"),
    probability="escalation_probability",
    split=cohort_splits,
    metric="roc_auc",
    candidates=(
        BoostingParams(max_depth=2, learning_rate=0.2, max_trees=500, min_leaf_rows=20),
        BoostingParams(
            max_depth=3,
            learning_rate=0.15,
            max_trees=500,
            min_leaf_rows=40,
            feature_share=0.7,
        ),
    ),
    lowest=BoostingParams(
        max_depth=3,
        learning_rate=0.01,
        max_trees=100,
        min_leaf_rows=5,
        subsample=0.6,
        feature_share=0.6,
    ),
    highest=BoostingParams(
        max_depth=10, learning_rate=0.2, max_trees=500, min_leaf_rows=50
    ),
)

MODELS = {"fraud": FRAUD, "delinquency": DELINQUENCY}
