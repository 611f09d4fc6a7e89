"""Publish the analyst catalog and audit the data visible to a given reader."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmill.ml.scoring import FRAUD_PREDICTIONS, RISK_SCORES
from lendmill.operators.joins import union_all
from lendmill.plans.build import TABLES
from lendmill.serving import lookups
from lendmill.sources.entities import DISBURSEMENTS, TRANSACTIONS, Entity
from lendmill.sources.staging import Staging
from lendmill.sources.warehouse import GOLD, Warehouse

PUBLISHED_TABLES = (
    *((layer, name) for layer, names in TABLES.items() for name in names),
    (GOLD, FRAUD_PREDICTIONS),
    (GOLD, RISK_SCORES),
)

# Maps each function that takes an ID to the entity and column that supply its arguments during the audit.
_ARGUMENT_SOURCES: Mapping[lookups.TableFunction, tuple[Entity, str]] = {
    lookups.LOAN_RISK_SCORE: (DISBURSEMENTS, "loan_account_id"),
    lookups.LOAN_RISK_FACTORS: (DISBURSEMENTS, "loan_account_id"),
    lookups.FRAUD_SCORE: (TRANSACTIONS, "transaction_id"),
}


def publish_catalog(warehouse: Warehouse) -> None:
    """Register `PUBLISHED_TABLES` and the lookup functions in the catalog. The warehouse must be built and scored."""
    for layer, name in PUBLISHED_TABLES:
        warehouse.expose(layer, name)
    lookups.register_in_catalog(warehouse, *lookups.FUNCTIONS.values())


def audit_catalog(
    warehouse: Warehouse, source: str, reader: str
) -> list[dict[str, Any]]:
    """Query each published object by name as `reader` in a new session and return the row counts.

    Functions are called for every ID in `source`. For objects with PII columns, the result also includes the
    number of distinct PANs visible to the reader and the number of rows with both PAN and Aadhaar masked.
    """
    session = warehouse.spark.newSession()
    session.sql(f"USE {warehouse.catalog_schema(GOLD)}")
    staging = Staging.open(session, source)
    results = {
        name: session.table(warehouse.catalog_name(layer, name))
        for layer, name in PUBLISHED_TABLES
    }
    for name, function in lookups.FUNCTIONS.items():
        if function in _ARGUMENT_SOURCES:
            entity, column = _ARGUMENT_SOURCES[function]
            results[name] = function.call_for_each(staging[entity], column)
        else:
            results[name] = function.call(session)
    with acting_as(session, reader):
        return [
            row.asDict()
            for row in union_all(
                _summarize_object(name, df) for name, df in results.items()
            ).collect()
        ]


@contextmanager
def acting_as(spark: SparkSession, reader: str) -> Iterator[None]:
    """Impersonate `reader` by setting `current_user()` for this thread, as a SQL gateway does after login."""
    user_context = getattr(
        spark.sparkContext._jvm, "org.apache.spark.sql.catalyst.CurrentUserContext"
    ).CURRENT_USER()
    previous_user = user_context.get()
    user_context.set(reader)
    try:
        yield
    finally:
        user_context.set(previous_user)


def _summarize_object(name: str, df: DataFrame) -> DataFrame:
    count_exprs = [F.count("*").alias("row_count")]
    if "pan_number" in df.columns:
        is_masked = F.col("pan_number").startswith("XXXXXX") & (
            F.col("aadhaar_last4") == "XXXX"
        )
        count_exprs += [
            F.count_distinct("pan_number").alias("distinct_pans"),
            F.count_if(is_masked).alias("masked_rows"),
        ]
    return df.select(F.lit(name).alias("object_name"), *count_exprs)
