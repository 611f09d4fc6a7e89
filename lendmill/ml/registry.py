"""Warehouse-backed model registry with numbered versions and an alias that selects the version used for scoring."""

from __future__ import annotations

import dataclasses
import uuid
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession

from lendmill.files import Journal
from lendmill.ml.boosting import Booster, BoostingParams
from lendmill.ml.encoding import INPUTS, Encoder
from lendmill.ml.models import ModelSpec
from lendmill.sources.tables import Table
from lendmill.sources.warehouse import ML, Warehouse

CHAMPION = "champion"
# Surrogate key for a version's test rows, whose own IDs may not be unique.
ROW_KEY = "row_key"


class NoChampionError(LookupError):
    """Raised when a champion is requested for a model that has never been trained."""


@dataclass(frozen=True)
class Artifacts:
    """The stored artifacts of one model version."""

    spark: SparkSession
    folder: str

    @property
    def trees_path(self) -> str:
        return f"{self.folder}/trees"

    @property
    def category_codes(self) -> Table:
        return Table(self.spark, f"{self.folder}/category_codes")

    @property
    def test_scores(self) -> Table:
        """The test rows with their `ROW_KEY`, encoded features and scores."""
        return Table(self.spark, f"{self.folder}/test_scores")

    @property
    def test_curve(self) -> Table:
        """Precision, recall and false positive rate on the test set at every threshold."""
        return Table(self.spark, f"{self.folder}/test_curve")

    @property
    def feature_importance(self) -> Table:
        return Table(self.spark, f"{self.folder}/feature_importance")


@dataclass(frozen=True)
class ModelVersion:
    """A registered model version. Its `card` holds the input schema, hyperparameters, class counts and test metrics."""

    spec: ModelSpec
    number: int
    artifacts: Artifacts
    card: dict[str, Any]

    @property
    def test_rows(self) -> int:
        return sum(self.card["class_balance"]["test"].values())

    @cached_property
    def booster(self) -> Booster:
        if not self.card["trees_used"]:
            return Booster(None, self.card["constant"])
        return Booster(GBTClassificationModel.load(self.artifacts.trees_path))

    def score(self, df: DataFrame) -> DataFrame:
        """Validate `df` against the model's input schema and add the predicted probability column."""
        actual_types = dict(df.dtypes)
        if mismatches := [
            f"{name} {dtype}"
            for name, dtype in self.card["input_schema"].items()
            if actual_types.get(name) != dtype
        ]:
            raise ValueError(
                f"Version {self.number} of {self.spec.name} needs the columns {', '.join(mismatches)}."
            )
        encoded_df = Encoder(
            self.spec.features, self.artifacts.category_codes.read()
        ).with_inputs(df)
        return self.booster.score(encoded_df, self.spec.probability).drop(INPUTS)


class Registry:
    """Stores the versions, aliases and tuned hyperparameters of one model."""

    def __init__(self, warehouse: Warehouse, spec: ModelSpec) -> None:
        self.spec = spec
        self._spark = warehouse.spark
        self._root = f"{warehouse.root}/{ML}/_models/{spec.name}"
        self._versions = Journal(self._spark, f"{self._root}/versions")
        self._tuned_settings = Journal(self._spark, f"{self._root}/tuned_settings")

    @property
    def trials(self) -> Table:
        """Trial results from the latest hyperparameter search."""
        return Table(self._spark, f"{self._root}/trials")

    def new_artifacts(self) -> Artifacts:
        """Return a unique location for a new version's artifacts. They are ignored until registered."""
        return Artifacts(self._spark, f"{self._root}/{uuid.uuid4().hex}")

    def register(self, artifacts: Artifacts, card: dict[str, Any]) -> ModelVersion:
        card = {**card, "artifacts": artifacts.folder.rpartition("/")[2]}
        return ModelVersion(self.spec, self._versions.add(card), artifacts, card)

    def version(self, version_number: int) -> ModelVersion:
        card = self._versions.read(version_number)
        return ModelVersion(
            self.spec,
            version_number,
            Artifacts(self._spark, f"{self._root}/{card['artifacts']}"),
            card,
        )

    def set_alias(self, alias: str, version: ModelVersion) -> None:
        self._alias(alias).add(version.number)

    def find(self, alias: str = CHAMPION) -> ModelVersion | None:
        """Return the version that `alias` points to, or None if the alias is not set."""
        version_number = self._alias(alias).last()
        return self.version(version_number) if version_number else None

    def champion(self) -> ModelVersion:
        if version := self.find(CHAMPION):
            return version
        raise NoChampionError(
            f"{self.spec.name} has no {CHAMPION} yet; train it first."
        )

    def save_tuned_settings(self, params: BoostingParams) -> None:
        self._tuned_settings.add(dataclasses.asdict(params))

    def tuned_settings(self) -> BoostingParams | None:
        """Return the best hyperparameters from the latest search, or None if no search has run."""
        saved_params = self._tuned_settings.last()
        return BoostingParams(**saved_params) if saved_params else None

    def _alias(self, alias: str) -> Journal:
        return Journal(self._spark, f"{self._root}/aliases/{alias}")
