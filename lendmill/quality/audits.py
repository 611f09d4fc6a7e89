"""Cross-row and cross-table audits: freshness, accepted values, foreign keys, CDC gaps, amortization and feature drift."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmill.functions.clock import to_epoch_micros, moment, truncate_to_seconds
from lendmill.functions.columns import (
    any_of,
    explode_records,
    concat_matching_labels,
    coalesce_zero,
    build_struct,
)
from lendmill.marts.behaviour import (
    FEATURES,
    INPUT_COLUMNS,
    UNROUNDED_RATIO,
    with_behaviour,
)
from lendmill.marts.loans import LOAN_KEY, STATE_FIELDS
from lendmill.operators.joins import union_all
from lendmill.operators.rescue import rescued_text
from lendmill.operators.skew import WindowKey
from lendmill.operators.windows import with_previous_row
from lendmill.quality.expectations import ExpectationError
from lendmill.sources.entities import CHANGE_ORDER
from lendmill.sources.raw import RECORD_TIME_COLUMNS, RawTables
from lendmill.sources.staging import SOURCE_SUFFIX, MissingColumnsError

# Half a paisa, plus a small margin for floating-point error.
AMOUNT_TOLERANCE = 0.005 + 5e-7
RATIO_TOLERANCE = 0.0001


def compute_freshness(raw: RawTables, as_of: datetime) -> DataFrame:
    """Return each source table's row count, latest record timestamp, and that record's age in seconds at `as_of`."""
    stats_df = union_all(
        raw.table(name).select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.max(time_col).alias("newest_record_at"),
        )
        for name, time_col in RECORD_TIME_COLUMNS.items()
    )
    age = truncate_to_seconds(to_epoch_micros(moment(as_of))) - truncate_to_seconds(
        to_epoch_micros("newest_record_at")
    )
    return stats_df.withColumn("age_seconds", age)


def require_fresh(raw: RawTables, as_of: datetime, max_age: timedelta) -> None:
    """Raise `ExpectationError` if a source table is empty or its latest record is older than `max_age`."""
    is_stale = F.isnull("age_seconds") | (
        F.col("age_seconds") > max_age.total_seconds()
    )
    if stale_tables := sorted(
        row.table_name
        for row in compute_freshness(raw, as_of).filter(is_stale).collect()
    ):
        raise ExpectationError(
            f"Nothing was recorded within {max_age} in {', '.join(stale_tables)}."
        )


def count_unaccepted_values(
    raw: RawTables, accepted_values: Mapping[tuple[str, str], Sequence[str]]
) -> DataFrame:
    """Count occurrences of each non-null value outside the `accepted_values` for its table and column."""
    report_cols = ("table_name", "column_name", "bad_value")
    invalid_df = union_all(
        raw.table(table)
        .filter(~F.col(column).isin(*values))
        .select(F.lit(table), F.lit(column), column)
        .toDF(*report_cols)
        for (table, column), values in accepted_values.items()
    )
    return invalid_df.groupBy(*report_cols).agg(F.count("*").alias("row_count"))


def count_orphans(
    raw: RawTables, relationships: Mapping[tuple[str, str], Sequence[str]]
) -> DataFrame:
    """Count child rows with a non-null key, orphan rows and distinct orphan keys for each parent-child relationship.

    Parent and child keys are counted in a single aggregation, which avoids a potentially skewed join.
    """
    return union_all(
        _count_orphans_for_parent(raw, parent, key, children)
        for (parent, key), children in relationships.items()
    )


def _count_orphans_for_parent(
    raw: RawTables, parent: str, key: str, children: Sequence[str]
) -> DataFrame:
    tables = dict(enumerate((parent, *children)))
    key_counts_df = (
        union_all(
            raw.table(name).select(key, F.lit(index).alias("table"))
            for index, name in tables.items()
        )
        .filter(F.isnotnull(key))
        .groupBy(key)
        .agg(
            *(
                F.count_if(F.col("table") == index).alias(name)
                for index, name in tables.items()
            )
        )
    )

    def build_summary(child: str) -> Column:
        orphan_count = F.when(F.col(parent) == 0, F.col(child))
        return build_struct(
            child_table=child,
            column_name=key,
            parent_table=parent,
            checked_rows=coalesce_zero(F.sum(child)),
            orphan_rows=coalesce_zero(F.sum(orphan_count)),
            orphan_keys=F.count_if(orphan_count > 0),
        )

    return key_counts_df.select(explode_records(map(build_summary, children)))


def bureau_profile(rescued_pulls_df: DataFrame) -> DataFrame:
    """Return the pull count, score range, and null and rescued score counts per bureau, by descending pull count."""
    is_rescued = rescued_text("cibil_score").isNotNull()
    return (
        rescued_pulls_df.groupBy("bureau_name")
        .agg(
            F.count("*").alias("pull_count"),
            F.min("cibil_score").alias("min_score"),
            F.max("cibil_score").alias("max_score"),
            (F.count_if(F.isnull("cibil_score")) - F.count_if(is_rescued)).alias(
                "null_scores"
            ),
            F.count_if(is_rescued).alias("rescued_scores"),
        )
        .orderBy(F.desc("pull_count"))
    )


def find_cdc_gaps(loan_changes_df: DataFrame) -> DataFrame:
    """Find events whose before image differs from the previous event's after image, indicating a missing event."""
    before_cols, after_cols = (
        [f"{prefix}_{field}" for field in STATE_FIELDS]
        for prefix in ("before", "after")
    )
    mismatches = {
        field: ~F.equal_null(f"before_{field}", f"previous.after_{field}")
        for field in STATE_FIELDS
    }
    window_key = WindowKey.measure(LOAN_KEY, loan_changes_df)
    events_df = window_key.cluster(
        loan_changes_df.select(*LOAN_KEY, *CHANGE_ORDER, *before_cols, *after_cols)
    ).distinct()
    return (
        with_previous_row(
            events_df, window_key, CHANGE_ORDER, ["cdc_event_id", *after_cols]
        )
        .filter(any_of(mismatches.values()))
        .select(
            "cdc_event_id",
            *LOAN_KEY,
            "commit_timestamp",
            F.col("previous.cdc_event_id").alias("previous_event_id"),
            concat_matching_labels(mismatches).alias("differing_fields"),
        )
    )


def find_amortization_failures(schedules_df: DataFrame) -> DataFrame:
    """Return one row per scheduled instalment and failed `check_name`. Comparisons with a null amount pass."""
    id_cols = ("schedule_id", *LOAN_KEY, "installment_number")
    amount_cols = (
        "opening_principal",
        "emi_amount",
        "principal_component",
        "interest_component",
        "closing_principal",
    )
    opening, emi, principal, interest, closing = map(F.col, amount_cols)

    def exceeds_tolerance(actual: Column, expected: Column) -> Column:
        return F.abs(actual - expected) > AMOUNT_TOLERANCE

    installment_number = F.col("installment_number")
    is_consecutive = (
        installment_number == F.col("previous.installment_number").cast("bigint") + 1
    )
    checks = {
        "missing_amount": any_of(map(F.isnull, amount_cols)),
        "emi_not_positive": emi <= 0,
        "emi_split": exceeds_tolerance(emi, principal + interest),
        "closing_balance": exceeds_tolerance(closing, opening - principal),
        "numbering": ~F.coalesce(is_consecutive, installment_number == 1),
        "carry_over": is_consecutive
        & exceeds_tolerance(opening, F.col("previous.closing_principal")),
    }
    window_key = WindowKey.measure(LOAN_KEY, schedules_df)
    deduplicated_df = window_key.cluster(
        schedules_df.select(*id_cols, *amount_cols)
    ).distinct()
    lagged_df = with_previous_row(
        deduplicated_df,
        window_key,
        ["installment_number", "schedule_id"],
        ["installment_number", "closing_principal"],
    )
    return lagged_df.select(
        *id_cols,
        F.explode(F.split(concat_matching_labels(checks), ",")).alias("check_name"),
    )


def count_feature_mismatches(transactions_df: DataFrame) -> DataFrame:
    """Count mismatches between each behaviour feature's source value (`<feature>_source`) and its recomputed value."""
    source_cols = {name: name + SOURCE_SUFFIX for name in FEATURES}
    if missing := [
        name for name in FEATURES if source_cols[name] not in transactions_df.columns
    ]:
        raise MissingColumnsError(
            f"The transaction source does not send its own {', '.join(missing)}."
        )
    # Among exact duplicates, only the first has a non-zero time gap. Sorting by this flag keeps it first when recomputing.
    is_later_duplicate = (
        F.col(source_cols["time_since_last_txn_mins"])
        .eqNullSafe(0)
        .alias("_is_later_copy")
    )
    comparison_df = with_behaviour(
        transactions_df.select(
            *INPUT_COLUMNS, is_later_duplicate, *source_cols.values()
        )
    )

    mismatches = {name: ~F.equal_null(name, source_cols[name]) for name in FEATURES}
    ratio = F.col(UNROUNDED_RATIO)
    source_ratio = F.col(source_cols["amount_vs_30d_avg_ratio"])
    mismatches["amount_vs_30d_avg_ratio"] = F.coalesce(
        F.abs(ratio - source_ratio) > RATIO_TOLERANCE, ~ratio.eqNullSafe(source_ratio)
    )
    results = (
        build_struct(
            feature=name, compared_rows=F.count("*"), mismatches=F.count_if(condition)
        )
        for name, condition in mismatches.items()
    )
    return comparison_df.select(explode_records(results)).withColumn(
        "mismatch_rate", F.try_divide("mismatches", "compared_rows")
    )
