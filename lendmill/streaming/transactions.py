"""Streaming jobs for transaction velocities, rule violations, fraud incidence and fraud scores."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmill.functions.clock import DAY, HOUR, to_epoch_micros, moment
from lendmill.functions.columns import build_struct
from lendmill.marts.behaviour import (
    compute_incremental_features,
    get_first_and_last_device_uses,
    get_lookback_cutoff,
)
from lendmill.marts.customers import CUSTOMER_KEY
from lendmill.marts.transactions import (
    FACT_COLUMNS,
    FACT_INPUTS,
    FACT_LAYOUT,
    build_transaction_facts,
)
from lendmill.ml.registry import ModelVersion
from lendmill.ml.scoring import with_fraud_alert
from lendmill.operators.joins import lookup_join, union_all
from lendmill.operators.lookback import TrailingSum, with_lookback_features
from lendmill.operators.skew import WindowKey
from lendmill.quality.rules import (
    DUPLICATE_TRANSACTION,
    build_transaction_row_rules,
    violation_id,
)
from lendmill.runtime import materialize
from lendmill.sources.entities import TRANSACTIONS
from lendmill.sources.tables import PartitionLayout, Table
from lendmill.sources.warehouse import GOLD, INTERMEDIATE, SILVER, Warehouse
from lendmill.streaming.jobs import StreamingTable, staged_stream

_TIME_COLUMN = "transaction_timestamp"
_CUSTOMER_TIME_KEY = ("customer_id", _TIME_COLUMN)
_CUSTOMER_DEVICE_KEY = ("customer_id", "device_id")

# Keep state that grows with the data in RocksDB on executor disks, and checkpoint only each batch's changes.
_LARGE_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Use few partitions for state that grows only with the number of days, since each writes files in every batch.
_SMALL_STATE_CONFIG = {"spark.sql.shuffle.partitions": "4"}


def maintain_velocities(warehouse: Warehouse, landing: str) -> DataFrame:
    """Maintain rolling 1-hour and 24-hour counts per customer and transaction time, updating them for late rows."""
    events = staged_stream(warehouse, landing, TRANSACTIONS).select(*_CUSTOMER_TIME_KEY)
    table = StreamingTable(
        warehouse,
        SILVER,
        "live_transaction_velocity",
        PartitionLayout.by_month(_TIME_COLUMN, *_CUSTOMER_TIME_KEY),
    )
    return table.apply(events, revised_velocities, key=_CUSTOMER_TIME_KEY)


def revised_velocities(stored: Table | None, arrivals: DataFrame) -> DataFrame:
    """Recompute the counts for each customer and timestamp whose trailing 24 hours include a row of `arrivals`.

    An affected timestamp falls on a new row's day or the next, and looks back no further than the day before,
    so only those days of the customer's stored history are read into the windows.
    """
    inputs = [arrivals.withColumns({"transactions": F.lit(1), "arrived": F.lit(1)})]
    if stored is not None:
        cutoff = (
            arrivals.select(F.min(_TIME_COLUMN) - F.lit(timedelta(days=1))).first()[0]
            or datetime.max
        )
        recent = stored.read(cutoff).filter(F.col(_TIME_COLUMN) >= moment(cutoff))
        day = F.to_date(_TIME_COLUMN)
        customer_days = arrivals.select(
            *CUSTOMER_KEY, F.explode(F.array(day - 1, day, day + 1)).alias("day")
        ).distinct()
        history = lookup_join(
            recent.withColumn("day", day), customer_days, customer_days.columns, "semi"
        )
        inputs.append(materialize(history.select(*_CUSTOMER_TIME_KEY, "transactions")))

    by_customer = WindowKey.measure(CUSTOMER_KEY, *inputs)
    timestamp_counts = (
        by_customer.cluster(union_all(inputs))
        .groupBy(*_CUSTOMER_TIME_KEY)
        .agg(
            F.sum("transactions").alias("transactions"),
            F.sum("arrived").alias("arrived"),
        )
        .withColumn("time", to_epoch_micros(_TIME_COLUMN))
    )
    features = {
        "velocity_1hr": TrailingSum(F.col("transactions"), HOUR),
        "velocity_24hr": TrailingSum(F.col("transactions"), DAY),
        "arrived_24hr": TrailingSum(F.col("arrived"), DAY),
    }
    velocities = with_lookback_features(
        by_customer.rereadable(timestamp_counts), by_customer, ["time"], features
    )
    return velocities.filter("arrived_24hr > 0").select(
        *_CUSTOMER_TIME_KEY, "transactions", "velocity_1hr", "velocity_24hr"
    )


def maintain_violations(
    warehouse: Warehouse, landing: str, as_of: datetime
) -> DataFrame:
    """Maintain one row per transaction ID and violated rule, checking for future dates against `as_of`.

    The state store holds a few counters per ID, so duplicates are detected however late they arrive.
    """

    def build_violation(
        rule_name: str, is_violation: Column, max_allowed_rows: int
    ) -> Column:
        row_count = F.count_if(is_violation)
        latest_created_at = F.max(F.when(is_violation, F.col("created_at")))
        violation = build_struct(
            violation_type=rule_name,
            row_count=row_count,
            source_created_at=latest_created_at,
        )
        return F.when(row_count > max_allowed_rows, violation)

    rule_results = F.array(
        build_violation(DUPLICATE_TRANSACTION, F.lit(True), max_allowed_rows=1),
        *(
            build_violation(rule.name, rule.is_broken, max_allowed_rows=0)
            for rule in build_transaction_row_rules(as_of)
        ),
    )
    violations = (
        staged_stream(warehouse, landing, TRANSACTIONS)
        .groupBy(F.col("transaction_id").alias("record_id"))
        .agg(F.inline(rule_results))
        .filter("violation_type IS NOT NULL")
        .withColumn("source_table", F.lit(TRANSACTIONS.staged_name))
        .select(
            violation_id(),
            "record_id",
            "violation_type",
            "row_count",
            "source_created_at",
        )
    )
    table = StreamingTable(
        warehouse,
        INTERMEDIATE,
        "live_transaction_violations",
        PartitionLayout.by_key("record_id"),
    )
    return table.aggregate(
        violations, ["record_id", "violation_type"], _LARGE_STATE_CONFIG
    )


def maintain_fraud_incidence(warehouse: Warehouse, landing: str) -> DataFrame:
    """Maintain the fraud rate per transaction date and channel; late rows update their original date."""
    key = ("transaction_date", "channel")
    daily_rates = (
        staged_stream(warehouse, landing, TRANSACTIONS)
        .groupBy(*key)
        .agg(
            F.count("*").alias("total_transactions"),
            F.count_if("is_fraud").alias("fraud_transactions"),
        )
        .withColumn(
            "fraud_incidence_rate",
            F.col("fraud_transactions") / F.col("total_transactions"),
        )
    )
    table = StreamingTable(
        warehouse,
        GOLD,
        "live_fraud_incidence",
        PartitionLayout.by_month("transaction_date"),
    )
    return table.aggregate(daily_rates, key, _SMALL_STATE_CONFIG)


def maintain_fraud_scores(
    warehouse: Warehouse, landing: str, model: ModelVersion
) -> DataFrame:
    """Score every transaction once, as it arrives, with features from all transactions seen so far.

    The scored rows also serve as customer history: each batch reads a 90-day lookback plus the device usage table.
    Keeping both in tables rather than in Spark's per-key state lets a hot customer key be split across tasks.
    All available files are processed as one batch, because any of them may hold the history of a row in another.
    """
    device_table = warehouse.table(
        SILVER, "live_device_uses", PartitionLayout.by_key("customer_id")
    )

    def score_batch(scored_table: Table | None, arrivals: DataFrame) -> DataFrame:
        device_uses = get_first_and_last_device_uses(arrivals)
        if scored_table is None:
            device_table.replace(device_uses)
            return with_fraud_alert(model, build_transaction_facts(arrivals))
        # Every scan of a batch rereads all its columns, so reuse the small device usage summary,
        # which includes each customer's earliest timestamp.
        device_uses = materialize(device_uses)
        facts = compute_incremental_features(
            get_feature_history(device_uses, scored_table, device_table.read()),
            arrivals,
        )
        # Merging first and last uses is idempotent, so the batch can be replayed if the job fails after this write.
        existing_uses = lookup_join(
            device_table.read(),
            device_uses.select(*_CUSTOMER_DEVICE_KEY).distinct(),
            _CUSTOMER_DEVICE_KEY,
            "semi",
            match_nulls=True,
        )
        device_table.upsert(
            get_first_and_last_device_uses(existing_uses.unionByName(device_uses)),
            _CUSTOMER_DEVICE_KEY,
        )
        return with_fraud_alert(model, facts.select(*FACT_COLUMNS))

    transactions = staged_stream(warehouse, landing, TRANSACTIONS, at_once=True).select(
        *FACT_INPUTS
    )
    return StreamingTable(warehouse, GOLD, "live_fraud_predictions", FACT_LAYOUT).apply(
        transactions, score_batch
    )


def get_feature_history(
    arrivals: DataFrame, scored_table: Table, device_uses: DataFrame
) -> DataFrame:
    """Return the feature history for `arrivals`: scored rows from the lookback cutoff on, plus older `device_uses`.

    If a row arrives late and its customer's previous transaction predates the cutoff, later rows may have
    replaced that transaction as a device's last use. Older partitions are scanned only in that case.
    """
    cutoff = get_lookback_cutoff(arrivals)
    event_time = F.col(_TIME_COLUMN)
    is_before_cutoff = F.col(_TIME_COLUMN) < moment(cutoff)
    recent = scored_table.read(cutoff).filter(~is_before_cutoff)
    history = [recent, device_uses.filter(is_before_cutoff)]

    first_arrivals = arrivals.groupBy(*CUSTOMER_KEY).agg(
        F.min(event_time).alias("arrival")
    )
    activity = device_uses.groupBy(*CUSTOMER_KEY).agg(
        F.max(is_before_cutoff).alias("has_old"), F.max(event_time).alias("last")
    )
    late_arrivals = materialize(
        first_arrivals.join(activity, CUSTOMER_KEY).filter(
            "has_old AND arrival <= last"
        )
    )
    if not late_arrivals.isEmpty():
        active_customers = (
            lookup_join(recent, late_arrivals, CUSTOMER_KEY, "inner")
            .filter(event_time < F.col("arrival"))
            .select(*CUSTOMER_KEY)
            .distinct()
        )
        dormant_customers = materialize(
            late_arrivals.join(active_customers, CUSTOMER_KEY, "anti")
        )
        if not dormant_customers.isEmpty():
            history.append(
                lookup_join(
                    scored_table.read().filter(is_before_cutoff),
                    dormant_customers,
                    CUSTOMER_KEY,
                    "semi",
                )
            )
    return union_all(history)
