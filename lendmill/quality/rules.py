"""The twelve data quality rules. Violations are recorded for audit without modifying the source data.

All row-level rules for an entity are evaluated in a single scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmill.functions.clock import moment
from lendmill.functions.columns import (
    any_of,
    render_template,
    concat_matching_labels,
    build_struct,
)
from lendmill.functions.keys import surrogate_key
from lendmill.functions.lending import is_invalid_transition
from lendmill.operators.joins import lookup_join, union_all
from lendmill.quality import policy
from lendmill.runtime import map_concurrently, materialize
from lendmill.sources import entities
from lendmill.sources.entities import Entity
from lendmill.sources.staging import Staging

VIOLATION_COLUMNS = (
    "source_table",
    "record_id",
    "violation_type",
    "violation_details",
    "source_created_at",
)
DUPLICATE_TRANSACTION = "duplicate_txn_diff_amount"


@dataclass(frozen=True, eq=False)
class RowRule:
    """Row-level rule that flags rows where `is_broken` is true. Rows where it is null pass."""

    name: str
    is_broken: Column
    details: Column
    reported_time: str = "created_at"


@dataclass(frozen=True, eq=False)
class DuplicateRule:
    """Uniqueness rule that reports one violation per duplicated value of `column`, including null.

    `details` may reference the column, `row_count` and the aggregates in `measures`.
    """

    name: str
    column: str
    details: Column
    measures: tuple[Column, ...] = ()


@dataclass(frozen=True, eq=False)
class OrphanRule:
    """Referential integrity rule that flags rows whose `column` is null or missing from that column of `parent`."""

    name: str
    column: str
    parent: Entity
    details: Column


Rule = RowRule | DuplicateRule | OrphanRule


def build_transaction_row_rules(as_of: datetime) -> tuple[RowRule, ...]:
    """Build the row-level transaction rules for a run at `as_of`."""
    return (
        RowRule(
            "future_timestamp",
            ~policy.is_not_future_dated(as_of),
            render_template(
                "transaction_timestamp {transaction_timestamp} — occurs after current time"
            ),
        ),
        RowRule(
            "negative_amount",
            ~policy.amount_is_positive(),
            render_template("amount {amount} — must be > 0"),
        ),
    )


def build_rules_by_entity(as_of: datetime) -> dict[Entity, tuple[Rule, ...]]:
    """Build the rules for a run at `as_of`, keyed by entity. Entities without rules are omitted.

    Downstream consumers of the audit table match on these rule names and messages.
    """
    missing_fields = concat_matching_labels(
        {
            f"{name} is null": F.isnull(name)
            for name in policy.REQUIRED_APPLICATION_COLUMNS
        },
        ", ",
    )
    return {
        entities.CUSTOMERS: (
            DuplicateRule(
                "pan_checksum_failure",
                "customer_id",
                render_template(
                    "customer_id {customer_id} appears {row_count} times — PAN checksum mismatch injection"
                ),
            ),
            RowRule(
                "underage_customer",
                ~policy.is_adult(as_of),
                render_template("date_of_birth {date_of_birth} — customer under 18"),
            ),
        ),
        entities.TRANSACTIONS: (
            DuplicateRule(
                DUPLICATE_TRANSACTION,
                "transaction_id",
                render_template(
                    "transaction_id {transaction_id} has {distinct_amounts} distinct amounts across {row_count} rows"
                ),
                measures=(F.count_distinct("amount").alias("distinct_amounts"),),
            ),
            *build_transaction_row_rules(as_of),
        ),
        entities.BUREAU_PULLS: (
            RowRule(
                "cibil_out_of_range",
                ~policy.score_is_in_range(),
                render_template(
                    "cibil_score {cibil_score} — outside valid 300-900 range"
                ),
            ),
        ),
        entities.APPLICATIONS: (
            RowRule(
                "missing_required_field", missing_fields.isNotNull(), missing_fields
            ),
        ),
        entities.DISBURSEMENTS: (
            RowRule(
                "invalid_ifsc",
                ~policy.ifsc_is_well_formed(),
                render_template(
                    "beneficiary_ifsc {beneficiary_ifsc} — fails IFSC format"
                ),
            ),
            DuplicateRule(
                "utr_collision",
                "utr_number",
                render_template(
                    "utr_number {utr_number} used by {row_count} disbursements"
                ),
            ),
        ),
        entities.HOME_LOANS: (
            RowRule(
                "ltv_breach",
                ~policy.ltv_is_within_cap(),
                render_template("ltv_ratio {ltv_ratio} — exceeds RBI 0.90 cap"),
            ),
        ),
        entities.CUSTOMER_CHANGES: (
            OrphanRule(
                "orphan_cdc_customer",
                "customer_id",
                entities.CUSTOMERS,
                render_template(
                    "customer_id {customer_id} referenced in CDC but not found in customers dimension"
                ),
            ),
        ),
        entities.LOAN_CHANGES: (
            RowRule(
                "state_jump_violation",
                is_invalid_transition(),
                render_template(
                    "before_loan_status {before_loan_status} -> after_loan_status {after_loan_status} "
                    "is not a valid transition"
                ),
                reported_time="commit_timestamp",
            ),
        ),
    }


def find_violations(
    staging: Staging, as_of: datetime, entities_to_check: Iterable[Entity] | None = None
) -> DataFrame:
    """Return `VIOLATION_COLUMNS` and any `DuplicateRule` measures for `entities_to_check` (default: all)."""
    rules_by_entity = build_rules_by_entity(as_of)
    violation_dfs = map_concurrently(
        staging.spark,
        lambda entity: _find_entity_violations(
            staging, entity, rules_by_entity[entity]
        ),
        entities_to_check or rules_by_entity,
    )
    return union_all(violation_dfs)


def find_all_violations(staging: Staging, as_of: datetime) -> DataFrame:
    """Evaluate all rules and return the audit table rows."""
    return find_violations(staging, as_of).select(
        violation_id(), *VIOLATION_COLUMNS, moment(as_of).alias("detected_at")
    )


def violation_id() -> Column:
    """Return a surrogate key for a record and rule. It is not unique if the record ID is duplicated."""
    return surrogate_key("source_table", "record_id", "violation_type").alias(
        "violation_id"
    )


def with_quarantine_reasons(transactions_df: DataFrame, as_of: datetime) -> DataFrame:
    """Add a `reasons` column with the comma-separated names of the violated rules, or null for valid rows."""
    duplicate_ids_df = _find_duplicate_values(transactions_df, "transaction_id")
    violation_conditions = {
        rule.name: rule.is_broken for rule in build_transaction_row_rules(as_of)
    }
    reasons = concat_matching_labels(
        {DUPLICATE_TRANSACTION: F.isnotnull("_rows"), **violation_conditions}
    )
    return (
        lookup_join(transactions_df, duplicate_ids_df, ["transaction_id"])
        .withColumn("reasons", reasons)
        .drop("_rows")
    )


def _find_entity_violations(
    staging: Staging, entity: Entity, rules: Sequence[Rule]
) -> DataFrame:
    df = staging[entity]
    violation_dfs = [
        _find_duplicate_violations(df, entity, rule)
        for rule in rules
        if isinstance(rule, DuplicateRule)
    ]
    violation_dfs += [
        _find_orphan_violations(df, entity, rule, staging[rule.parent])
        for rule in rules
        if isinstance(rule, OrphanRule)
    ]
    if row_rules := [rule for rule in rules if isinstance(rule, RowRule)]:
        violation_dfs.append(_find_row_violations(df, entity, row_rules))
    return (
        union_all(violation_dfs)
        .select(F.lit(entity.staged_name).alias("source_table"), "*", "finding.*")
        .drop("finding")
    )


def _find_row_violations(
    df: DataFrame, entity: Entity, rules: Sequence[RowRule]
) -> DataFrame:
    violation_structs = (
        F.when(
            rule.is_broken,
            _build_violation_struct(rule, entity.id_column, rule.reported_time),
        )
        for rule in rules
    )
    invalid_df = df.filter(any_of(rule.is_broken for rule in rules))
    return invalid_df.select(
        F.explode(F.array(*violation_structs)).alias("finding")
    ).filter("finding IS NOT NULL")


def _find_duplicate_violations(
    df: DataFrame, entity: Entity, rule: DuplicateRule
) -> DataFrame:
    # min() on a string column prevents hash aggregation, so skip it when the grouping key is the ID.
    min_id = (
        F.col(rule.column)
        if rule.column == entity.id_column
        else F.min(entity.id_column)
    )
    candidates_df = (
        _filter_duplicate_candidates(df, rule.column) if rule.measures else df
    )
    aggregated_df = candidates_df.groupBy(rule.column).agg(
        min_id.alias("_first_id"),
        F.max("created_at").alias("_newest"),
        F.count("*").alias("row_count"),
        *rule.measures,
    )
    duplicates_df = aggregated_df.filter("row_count > 1").withColumn(
        "finding", _build_violation_struct(rule, "_first_id", "_newest")
    )
    return duplicates_df.drop(rule.column, "_first_id", "_newest")


def _filter_duplicate_candidates(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose `column` hash is duplicated. Counting hashes is far cheaper than computing measures per key."""
    hashed_df = df.withColumn("_hash", F.xxhash64(column))
    return lookup_join(
        hashed_df, _find_duplicate_values(hashed_df, "_hash"), ["_hash"], "semi"
    )


def _find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Count rows per duplicated value. Materialized so Spark knows whether the result is small enough to broadcast."""
    return materialize(
        df.groupBy(column).agg(F.count("*").alias("_rows")).filter("_rows > 1")
    )


def _find_orphan_violations(
    df: DataFrame, entity: Entity, rule: OrphanRule, parent_df: DataFrame
) -> DataFrame:
    orphans_df = lookup_join(
        df, parent_df.select(rule.column).distinct(), [rule.column], "anti"
    )
    return orphans_df.select(
        _build_violation_struct(rule, entity.id_column, entity.recorded_at).alias(
            "finding"
        )
    )


def _build_violation_struct(
    rule: Rule, id_column: str, timestamp_column: str
) -> Column:
    return build_struct(
        record_id=F.col(id_column),
        violation_type=rule.name,
        violation_details=rule.details,
        source_created_at=F.col(timestamp_column),
    )
