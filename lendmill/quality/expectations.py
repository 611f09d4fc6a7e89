"""Column-level data quality tests. Warn-severity failures are reported; error-severity failures stop the build."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmill.functions.columns import explode_records, build_struct
from lendmill.operators.joins import lookup_join, union_all
from lendmill.sources.warehouse import INTERMEDIATE, Warehouse

PASS = "pass"
WARN = "warn"
ERROR = "error"

# Loads a model (a view or table) by name.
ModelLoader = Callable[[str], DataFrame]


@dataclass(frozen=True, eq=False)
class Expectation(ABC):
    """A data quality assertion on one column of a model."""

    test: ClassVar[str]
    column: str
    _: KW_ONLY
    severity: str = WARN

    @abstractmethod
    def failing_rows(self, df: DataFrame, load_model: ModelLoader) -> DataFrame:
        """Return one row per failure, with a failing record's ID in the first column."""

    def result(self, model: str, **fields: Column) -> Column:
        """Build a result struct with this expectation's metadata, followed by `fields`."""
        return build_struct(
            model=model,
            column_name=self.column,
            test=self.test,
            severity=self.severity,
            **fields,
        )


@dataclass(frozen=True, eq=False)
class RowExpectation(Expectation):
    """An expectation evaluated independently for each row, so several can share one scan."""

    @abstractmethod
    def is_failed(self) -> Column:
        """Return a predicate that is true for failing rows."""

    def failing_rows(self, df: DataFrame, load_model: ModelLoader) -> DataFrame:
        return df.filter(self.is_failed())


@dataclass(frozen=True, eq=False)
class NotNull(RowExpectation):
    """Expect the column to contain no nulls."""

    test = "not_null"

    def is_failed(self) -> Column:
        return F.isnull(self.column)


@dataclass(frozen=True, eq=False)
class Satisfies(RowExpectation):
    """Expect `condition` to be true or null for every row."""

    test = "expression"
    condition: Column

    def is_failed(self) -> Column:
        return ~self.condition


@dataclass(frozen=True, eq=False)
class Unique(Expectation):
    """Expect non-null values to be unique. Each duplicated value is one failure, reported with its lowest record ID."""

    test = "unique"

    def failing_rows(self, df: DataFrame, load_model: ModelLoader) -> DataFrame:
        grouped = df.filter(F.isnotnull(self.column)).groupBy(self.column)
        counts_df = grouped.agg(
            F.min(df.columns[0]).alias("record_id"), F.count("*").alias("count")
        )
        return counts_df.filter("count > 1").select("record_id", self.column, "count")


@dataclass(frozen=True, eq=False)
class ForeignKey(Expectation):
    """Expect every non-null value to exist in the same column of the `parent` model."""

    test = "relationship"
    parent: str

    def failing_rows(self, df: DataFrame, load_model: ModelLoader) -> DataFrame:
        parent_keys_df = load_model(self.parent).select(self.column).distinct()
        return lookup_join(
            df.filter(F.isnotnull(self.column)), parent_keys_df, [self.column], "anti"
        )


# Expectations keyed by model name.
Suite = Mapping[str, Sequence[Expectation]]


class ExpectationError(RuntimeError):
    """Raised when data fails a test that downstream jobs depend on."""


def evaluate_suite(suite: Suite, load_model: ModelLoader) -> DataFrame:
    """Return one row per expectation with its `failures` count and `status` (pass, or its severity on failure)."""
    result_dfs = []
    for model, expectations in suite.items():
        df, row_level_results = load_model(model), []
        for expectation in expectations:
            if isinstance(expectation, RowExpectation):
                row_level_results.append(
                    expectation.result(
                        model, failures=F.count_if(expectation.is_failed())
                    )
                )
            else:
                result = expectation.result(model, failures=F.count("*"))
                result_dfs.append(
                    expectation.failing_rows(df, load_model).select(
                        explode_records([result])
                    )
                )
        if row_level_results:
            result_dfs.append(df.select(explode_records(row_level_results)))
    return union_all(result_dfs).withColumn(
        "status", F.when(F.col("failures") == 0, PASS).otherwise(F.col("severity"))
    )


def failures(suite: Suite, load_model: ModelLoader) -> DataFrame:
    """Return one row per failure in the suite, with `record_id` and `failing_value` cast to strings."""

    def get_failure_records(model: str, expectation: Expectation) -> DataFrame:
        failing_df = expectation.failing_rows(load_model(model), load_model)
        record_id, value = (
            F.col(name).cast("string")
            for name in (failing_df.columns[0], expectation.column)
        )
        return failing_df.select(
            explode_records(
                [expectation.result(model, record_id=record_id, failing_value=value)]
            )
        )

    return union_all(
        get_failure_records(model, expectation)
        for model in suite
        for expectation in suite[model]
    )


def enforce_suite(
    warehouse: Warehouse, table_name: str, suite: Suite, load_model: ModelLoader
) -> DataFrame:
    """Evaluate a suite, publish the results to `table_name`, then raise `ExpectationError` if any has error status."""
    results_df = warehouse.publish(
        INTERMEDIATE, table_name, evaluate_suite(suite, load_model)
    )
    if errors := results_df.filter(F.col("status") == ERROR).collect():
        raise ExpectationError(
            "; ".join(
                f"{row.model}.{row.column_name} fails {row.test} {row.failures} times"
                for row in errors
            )
        )
    return results_df
