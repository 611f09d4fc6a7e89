"""End-to-end workflow from landing files to published scores, resumable after an interruption or failure."""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmill.files import Journal
from lendmill.ml import jobs
from lendmill.ml.models import DELINQUENCY, FRAUD
from lendmill.plans.build import build_warehouse
from lendmill.runtime import map_concurrently, create_local_dataframe, temporary_steps
from lendmill.sources.ingest import ingest_all
from lendmill.sources.maintenance import repair_raw_tables
from lendmill.sources.raw import BronzeTables
from lendmill.sources.staging import Staging
from lendmill.sources.warehouse import LAYERS, Warehouse

# Tasks within a stage run concurrently, once every task in the earlier stages has succeeded.
STAGES = (
    ("ingest",),
    ("build",),
    ("train_fraud_model", "train_delinquency_model"),
    ("score_fraud", "score_delinquency"),
)
TASKS = tuple(task for stage in STAGES for task in stage)

PENDING = "pending"
SUCCEEDED = "succeeded"
FAILED = "failed"
SKIPPED = "skipped"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TaskState:
    """The state of a task. `row_count` is the number of rows written, or the test set size for a training task."""

    task: str
    status: str = PENDING
    attempt: int | None = None
    row_count: int | None = None


@dataclass(frozen=True)
class Workflow:
    """A workflow run for the `as_of` timestamp. State is persisted in the warehouse, so any process can resume it.

    `repair` recovers rescued values after ingestion. `trials` enables a hyperparameter search before training each model.
    """

    warehouse: Warehouse
    landing: str
    as_of: datetime
    repair: bool = False
    trials: int = 0

    def run(self, stop_after: str | None = None) -> DataFrame:
        """Run unfinished tasks as a new attempt, through the stage containing `stop_after` if given, and return `report`.

        If a task fails, tasks in later stages are marked as skipped and the error is re-raised.
        """
        for layer in LAYERS:
            self.warehouse.create_schema(layer)
        attempt = self._journal("attempts").add({"stop_after": stop_after})
        for stage in STAGES:
            unfinished_tasks = [
                task for task in stage if self.state(task).status != SUCCEEDED
            ]
            try:
                map_concurrently(
                    self.warehouse.spark,
                    lambda task: self._attempt(task, attempt),
                    unfinished_tasks,
                )
            except Exception:
                for task in TASKS[TASKS.index(stage[-1]) + 1 :]:
                    self._record(TaskState(task, SKIPPED, attempt))
                raise
            if stop_after in stage:
                break
        return self.report()

    def state(self, task: str) -> TaskState:
        return TaskState(**(self._journal(task).last() or {"task": task}))

    def report(self) -> DataFrame:
        """Return one row per task with its latest state."""
        states = [dataclasses.asdict(self.state(task)) for task in TASKS]
        return create_local_dataframe(
            self.warehouse.spark,
            states,
            "task string, status string, attempt int, row_count bigint",
        )

    def _attempt(self, task: str, attempt: int) -> None:
        try:
            with temporary_steps():
                row_count = self._work()[task]()
        except Exception:
            self._record(TaskState(task, FAILED, attempt))
            raise
        self._record(TaskState(task, SUCCEEDED, attempt, row_count))

    def _work(self) -> dict[str, Callable[[], int]]:
        warehouse = self.warehouse
        return {
            "ingest": self._ingest,
            "build": lambda: _sum_row_counts(
                build_warehouse(warehouse, Staging(BronzeTables(warehouse)), self.as_of)
            ),
            "train_fraud_model": lambda: jobs.train(
                warehouse, FRAUD, self.trials
            ).test_rows,
            "train_delinquency_model": lambda: jobs.train(
                warehouse, DELINQUENCY, self.trials
            ).test_rows,
            "score_fraud": lambda: jobs.score(warehouse, FRAUD).count(),
            "score_delinquency": lambda: jobs.score(warehouse, DELINQUENCY).count(),
        }

    def _ingest(self) -> int:
        row_count = _sum_row_counts(ingest_all(self.warehouse, self.landing))
        if self.repair:
            repair_raw_tables(self.warehouse)
        return row_count

    def _record(self, state: TaskState) -> None:
        log.info("%s", state)
        self._journal(state.task).add(dataclasses.asdict(state))

    def _journal(self, name: str) -> Journal:
        run_dir = self.warehouse.progress_folder(f"workflow/{self.as_of:%Y%m%dT%H%M%S}")
        return Journal(self.warehouse.spark, f"{run_dir}/{name}")


def _sum_row_counts(counts_df: DataFrame) -> int:
    return counts_df.select(F.sum("row_count")).first()[0]
