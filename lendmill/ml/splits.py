"""Train, validation and test splits that avoid temporal leakage."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmill.functions.columns import explode_records, coalesce_zero, build_struct
from lendmill.marts.loans import LOAN_KEY
from lendmill.ml.panel import LABEL
from lendmill.operators.joins import lookup_join, union_all
from lendmill.operators.sampling import sample_by_hash
from lendmill.operators.skew import WindowKey
from lendmill.operators.windows import with_row_number
from lendmill.runtime import materialize

SEED = 42
TRANSACTION_TRAIN_PERCENT = 85
NEGATIVES_PER_POSITIVE = 50
MAX_TEST_NEGATIVES = 500_000

# Cumulative cutoffs: train up to the first percentage, validation up to the second, and test for the rest.
LOAN_TRAIN_PERCENT = 70
LOAN_TRAIN_VALIDATION_PERCENT = 85


@dataclass(frozen=True)
class ClassCounts:
    positives: int = 0
    negatives: int = 0

    @property
    def rows(self) -> int:
        return self.positives + self.negatives

    @property
    def has_both(self) -> bool:
        return self.positives > 0 and self.negatives > 0

    @property
    def positive_weight(self) -> float:
        """The positive-class weight that balances the two classes."""
        return self.negatives / self.positives if self.has_both else 1.0


@dataclass(frozen=True)
class Split:
    """A DataFrame that is cheap to re-read, with its class `counts`."""

    rows: DataFrame
    counts: ClassCounts


class Splits(NamedTuple):
    """The datasets used to tune, train and evaluate a model.

    Hyperparameter candidates are trained on `fit` and compared on `validation`; the best is retrained on `final`.
    `stopping` is the subset of `validation` evaluated after every tree for early stopping. `test` is held out
    for the final model.
    """

    fit: Split
    stopping: Split
    validation: Split
    final: Split
    test: Split

    @classmethod
    def of(cls, label_col: str, **dfs: DataFrame) -> Splits:
        """Build the splits from named DataFrames, dropping unlabelled rows and counting each class."""
        is_positive = F.col(label_col).cast("boolean")
        labels_df = union_all(
            df.select(F.lit(name).alias("part"), label_col) for name, df in dfs.items()
        )
        counts_df = labels_df.groupBy("part").agg(
            F.count_if(is_positive), F.count_if(~is_positive)
        )
        counts = dict.fromkeys(dfs, ClassCounts()) | {
            name: ClassCounts(*totals) for name, *totals in counts_df.collect()
        }
        return cls(
            **{
                name: Split(df.filter(F.isnotnull(label_col)), counts[name])
                for name, df in dfs.items()
            }
        )


def class_balance(df: DataFrame, label_col: str) -> DataFrame:
    """Return the `row_count` and `share` of each label value, including null.

    The unpartitioned window only processes one row per label value.
    """
    counts_df = df.groupBy(label_col).agg(F.count("*").alias("row_count"))
    return counts_df.withColumn(
        "share", F.col("row_count") / F.sum("row_count").over(Window.partitionBy())
    )


def summarize_temporal_split(transactions: DataFrame) -> DataFrame:
    """Return train and test summary rows for a split at the first date by which 85% of all rows were booked.

    Aggregating by day gives an exact percentile at no extra cost: the unpartitioned window processes one row per day.
    """
    day = F.col("transaction_date")
    is_fraud = F.col("is_fraud")
    is_training = F.col("is_training")
    count_exprs = {
        "row_count": F.count("*"),
        "fraud_rows": F.count_if(is_fraud),
        "other_rows": F.count_if(~is_fraud),
        "unlabelled_rows": F.count_if(is_fraud.isNull()),
    }
    preceding_count = F.sum("row_count").over(Window.orderBy(day)) - F.col("row_count")
    total_count = F.sum("row_count").over(Window.partitionBy())

    def build_summary(name: str, in_split: Column) -> Column:
        return build_struct(
            split=name,
            split_date=F.max(F.when(is_training, day)),
            **{
                count_col: coalesce_zero(F.sum(F.when(in_split, F.col(count_col))))
                for count_col in count_exprs
            },
            first_date=F.min(F.when(in_split, day)),
            last_date=F.max(F.when(in_split, day)),
        )

    return (
        transactions.groupBy(day)
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .withColumn(
            "is_training",
            100 * preceding_count < TRANSACTION_TRAIN_PERCENT * total_count,
        )
        .select(
            explode_records(
                [
                    build_summary("train", is_training),
                    build_summary("test", ~is_training),
                ]
            )
        )
    )


def undersample(transactions: DataFrame, seed: int = SEED) -> DataFrame:
    """Return all fraud rows and a deterministic sample of non-fraud rows for each `split`.

    The training set keeps 50 negatives per positive so the model can learn the minority class. The test set
    keeps far more so that precision stays realistic.
    """
    train, test = split_by_date(transactions)
    samples = {
        "train": _sample_training_set(train, seed),
        "test": _downsample_negatives(test, MAX_TEST_NEGATIVES, seed),
    }
    return union_all(
        df.select(F.lit(name).alias("split"), "*") for name, df in samples.items()
    )


def fraud_splits(facts: DataFrame) -> Splits:
    """Hold out the latest dates for testing and the latest of the remaining dates for validation.

    Training and early stopping use a sample; validation and testing use all rows in their date ranges.
    """
    history, test = split_by_date(facts)
    sample_df = materialize(_sample_training_set(history, SEED))
    in_fit_period = _is_training(
        summarize_temporal_split(history.rows).first().split_date
    )
    return Splits.of(
        "is_fraud",
        fit=sample_df.filter(in_fit_period),
        stopping=sample_df.filter(~in_fit_period),
        validation=history.rows.filter(~in_fit_period),
        final=sample_df,
        test=test.rows,
    )


def split_by_date(transactions: DataFrame) -> tuple[Split, Split]:
    """Split into train and test at the date from `summarize_temporal_split`, keeping unlabelled rows."""
    summary = {
        row.split: row for row in summarize_temporal_split(transactions).collect()
    }
    is_training = _is_training(summary["train"].split_date)

    def build_split(name: str, in_split: Column) -> Split:
        return Split(
            transactions.filter(in_split),
            ClassCounts(summary[name].fraud_rows, summary[name].other_rows),
        )

    return build_split("train", is_training), build_split("test", ~is_training)


def _is_training(split_date: date | None) -> Column:
    return F.col("transaction_date") <= F.lit(split_date)


def _sample_training_set(split: Split, seed: int) -> DataFrame:
    return _downsample_negatives(
        split, NEGATIVES_PER_POSITIVE * split.counts.positives, seed
    )


def _downsample_negatives(split: Split, target_negatives: int, seed: int) -> DataFrame:
    """Keep all fraud rows and approximately `target_negatives` non-fraud rows."""
    if target_negatives >= split.counts.negatives:
        return split.rows.filter("is_fraud IS NOT NULL")
    negatives_df = sample_by_hash(
        split.rows.filter("NOT is_fraud"),
        target_negatives / split.counts.negatives,
        seed,
    )
    return split.rows.filter("is_fraud").union(negatives_df)


def assign_loan_splits(loan_months: DataFrame) -> DataFrame:
    """Return one row per loan with its `split`, assigned by first due date so that no loan leaks across splits."""
    loans_df = materialize(
        loan_months.groupBy(*LOAN_KEY).agg(
            F.min("due_date").alias("first_due_date"),
            F.count("*").alias("observations"),
            F.sum(LABEL).alias("positives"),
        )
    )
    loan_count = loans_df.count()
    position = F.col("loan_position")
    split = (
        F.when(position <= loan_count * LOAN_TRAIN_PERCENT // 100, "train")
        .when(
            position <= loan_count * LOAN_TRAIN_VALIDATION_PERCENT // 100, "validation"
        )
        .otherwise("test")
    )
    window_key = WindowKey.whole_table(loans_df.sparkSession, loan_count)
    ranked_df = with_row_number(
        loans_df, window_key, ["first_due_date", *LOAN_KEY], "loan_position"
    )
    return ranked_df.select(
        *LOAN_KEY,
        "first_due_date",
        position,
        split.alias("split"),
        "observations",
        "positives",
    )


def cohort_splits(loan_months: DataFrame) -> Splits:
    """Split loan months by loan cohort; the final model trains on both training and validation loans."""
    assigned_df = materialize(
        lookup_join(
            loan_months,
            assign_loan_splits(loan_months).select(*LOAN_KEY, "split"),
            LOAN_KEY,
            "inner",
        )
    )

    def filter_cohorts(*names: str) -> DataFrame:
        return assigned_df.filter(F.col("split").isin(*names)).drop("split")

    return Splits.of(
        LABEL,
        fit=filter_cohorts("train"),
        stopping=filter_cohorts("validation"),
        validation=filter_cohorts("validation"),
        final=filter_cohorts("train", "validation"),
        test=filter_cohorts("test"),
    )
