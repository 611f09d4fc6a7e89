"""Numeric feature encoding shared by training and scoring."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmill.operators.joins import lookup_join
from lendmill.operators.skew import WindowKey
from lendmill.operators.windows import with_row_number
from lendmill.runtime import materialize

INPUTS = "_inputs"
UNKNOWN_CODE = -1

# MLlib trees do not accept nulls. A sentinel below all real values lets a single split isolate the missing ones.
MISSING = -1e18


@dataclass(frozen=True)
class Features:
    """A model's numeric, boolean and categorical feature columns."""

    numbers: tuple[str, ...]
    flags: tuple[str, ...]
    categories: tuple[str, ...]

    @property
    def names(self) -> tuple[str, ...]:
        return (*self.numbers, *self.flags, *self.categories)


def category_codes(df: DataFrame, features: Features) -> DataFrame:
    """Assign a zero-based `code`, in sorted order, to each non-null `value` of each categorical `feature`.

    The mapping is a DataFrame rather than an in-memory list, so it scales to any cardinality.
    """
    values_df = materialize(
        df.unpivot([], list(features.categories), "feature", "value")
        .dropna()
        .distinct()
    )
    ranked_df = with_row_number(
        values_df, WindowKey.measure(["feature"], values_df), ["value"], "code"
    )
    return ranked_df.withColumn("code", F.col("code").cast("int") - 1)


@dataclass(frozen=True)
class Encoder:
    """Encodes the `features` with the stored `category_codes`."""

    features: Features
    codes: DataFrame

    @cached_property
    def category_sizes(self) -> dict[str, int]:
        """The cardinality of each categorical column with non-null values, including `UNKNOWN_CODE`."""
        return {
            feature: num_values + 1
            for feature, num_values in self.codes.groupBy("feature").count().collect()
        }

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add `<column>_code` for each categorical column, using `UNKNOWN_CODE` for null and unseen values."""
        for name in self.features.categories:
            lookup_df = self.codes.filter(F.col("feature") == name).select(
                "value", "code"
            )
            df = lookup_join(df, lookup_df.toDF(name, f"{name}_code"), [name])
        return df.fillna(
            UNKNOWN_CODE, [f"{name}_code" for name in self.features.categories]
        )

    def numbers(self) -> list[Column]:
        """Return a numeric expression per feature for the output of `with_codes`, keeping numeric and boolean nulls."""
        return [
            *(F.col(name).cast("double") for name in self.features.numbers),
            *(F.col(name).cast("int") for name in self.features.flags),
            *(F.col(f"{name}_code") for name in self.features.categories),
        ]

    def with_inputs(self, df: DataFrame) -> DataFrame:
        """Add the `INPUTS` feature array, with no nulls and zero-based category codes as MLlib requires."""
        feature_cols = (
            (
                value - UNKNOWN_CODE
                if name in self.features.categories
                else F.coalesce(value, F.lit(MISSING))
            )
            for name, value in zip(self.features.names, self.numbers(), strict=True)
        )
        return self.with_codes(df).select(
            *df.columns, F.array(*feature_cols).cast("array<double>").alias(INPUTS)
        )
