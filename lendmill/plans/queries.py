"""The warehouse build as a single job. For `source` and `target`, see `lendmill.catalog`."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lendmill.period import AS_OF
from lendmill.plans.build import build_warehouse
from lendmill.sources.staging import Staging
from lendmill.sources.warehouse import Warehouse


def warehouse_build(
    spark: SparkSession, source: str, target: str | None = None, as_of: datetime = AS_OF
) -> DataFrame:
    """Validate the sources, build all 14 warehouse tables, and return their row counts."""
    return build_warehouse(
        Warehouse.open(spark, target), Staging.open(spark, source), as_of
    )
