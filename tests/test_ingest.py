"""Tests for landing file ingestion, staging views and raw table maintenance."""

import json
import os
from datetime import date
from pathlib import Path

import pyarrow.parquet
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lendmill.marts.queries import kpi_fraud_incidence
from lendmill.operators.rescue import RESCUED
from lendmill.sources.entities import (
    BUREAU_PULLS,
    CREDIT_PROFILES,
    CUSTOMERS,
    KYC_PROFILES,
    LOAN_CHANGES,
    TRANSACTIONS,
)
from lendmill.sources.ingest import (
    INGEST_RUN,
    MISSING_COLUMNS,
    SOURCE_FILE,
    ingest,
    ingest_all,
)
from lendmill.sources.maintenance import cluster_by_range, repair_raw_tables
from lendmill.sources.queries import staging_views
from lendmill.sources.staging import MissingColumnsError, stage_records
from lendmill.sources.tables import LostProgressError, Table
from lendmill.sources.warehouse import BRONZE, Warehouse
from tests.comparison import assert_same_rows
from tests.data import (
    START,
    write_landing_file,
    make_loan_change_event,
    make_staging_view,
    make_transaction,
    write_extracts,
)


def test_each_file_is_ingested_once_with_duplicates_preserved(warehouse, landing):
    assert ingest(warehouse, landing, TRANSACTIONS).isEmpty()
    write_landing_file(
        landing, TRANSACTIONS, "monday", [make_transaction("T1", START)] * 2
    )
    Path(landing, TRANSACTIONS.landing_folder, "notes.txt").write_text("not data")
    ingest(warehouse, landing, TRANSACTIONS)
    write_landing_file(
        landing, TRANSACTIONS, "backfill", [make_transaction("T2", START, None)]
    )
    os.utime(Path(landing, TRANSACTIONS.landing_folder, "backfill.parquet"), (1e9, 1e9))
    ingest(warehouse, landing, TRANSACTIONS)

    raw_df = ingest(warehouse, landing, TRANSACTIONS).select(
        "transaction_id", "amount", SOURCE_FILE, INGEST_RUN
    )
    assert_same_rows(
        raw_df,
        [
            *[("T1", 100.0, "monday.parquet", 2)] * 2,
            ("T2", None, "backfill.parquet", 3),
        ],
    )


@pytest.mark.parametrize(
    "written", [False, True], ids=["before the write", "after the write"]
)
def test_ingestion_is_exactly_once_after_a_crash(
    warehouse, landing, monkeypatch, written
):
    write_landing_file(landing, TRANSACTIONS, "monday", [make_transaction("T1", START)])
    original_append = Table.append

    def failing_append(*args):
        if written:
            original_append(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "append", failing_append)
        ingest(warehouse, landing, TRANSACTIONS)
    assert ingest(warehouse, landing, TRANSACTIONS).count() == 1


def test_files_are_routed_to_entities_by_folder_and_name(warehouse, landing):
    write_landing_file(
        landing, CUSTOMERS, "customers_20240101_001", [{"customer_id": "C1"}] * 3
    )
    write_landing_file(
        landing, KYC_PROFILES, "customers_20240101_001_kyc", [{"customer_id": "C1"}] * 2
    )
    write_landing_file(
        landing,
        LOAN_CHANGES,
        "changes",
        [make_loan_change_event("E1", "L1", START, "ACTIVE")],
    )
    assert_same_rows(
        ingest_all(
            warehouse, landing, [CUSTOMERS, KYC_PROFILES, CREDIT_PROFILES, LOAN_CHANGES]
        ),
        [
            ("customers", 3),
            ("kyc_profiles", 2),
            ("credit_profiles", 0),
            ("cdc_loan_status", 1),
        ],
    )


@pytest.mark.parametrize("daily", [True, False], ids=["loaded daily", "loaded at once"])
def test_schema_evolution_adds_columns_and_casts_or_rescues_changed_types(
    warehouse, landing, daily
):
    records_by_schema = {
        "transaction_id string": [("T1",)],
        "transaction_id string, `risk.points` int": [("T2", 7)],
        "transaction_id string, `risk.points` double": [("T3", 8.0), ("T4", 8.5)],
    }
    for day, (schema, records) in enumerate(records_by_schema.items()):
        write_landing_file(landing, TRANSACTIONS, f"day {day}", records, schema)
        if daily:
            ingest(warehouse, landing, TRANSACTIONS)
    raw_df = ingest(warehouse, landing, TRANSACTIONS)
    assert dict(raw_df.dtypes)["risk.points"] == "int"
    assert_same_rows(
        raw_df.select("transaction_id", "`risk.points`", RESCUED),
        [
            ("T1", None, None),
            ("T2", 7, None),
            ("T3", 8, None),
            ("T4", None, '{"risk.points":"8.5"}'),
        ],
    )


def test_mismatched_types_are_cast_and_missing_columns_are_reported(
    warehouse, landing, caplog
):
    write_landing_file(
        landing,
        TRANSACTIONS,
        "as text [1]",
        [("T1", "12.5"), ("T2", "n/a")],
        "transaction_id string, amount string",
    )
    with pytest.raises(MissingColumnsError, match="is_fraud"):
        stage_records(ingest(warehouse, landing, TRANSACTIONS), TRANSACTIONS)
    assert "is_fraud" in caplog.text

    write_landing_file(
        landing, TRANSACTIONS, "as declared", [make_transaction("T3", START)]
    )
    raw_df = ingest(warehouse, landing, TRANSACTIONS)
    assert_same_rows(
        raw_df.select(
            "transaction_id",
            "amount",
            RESCUED,
            F.col(MISSING_COLUMNS).contains("is_fraud"),
        ),
        [
            ("T1", 12.5, None, True),
            ("T2", None, '{"amount":"n/a"}', True),
            ("T3", 100.0, None, None),
        ],
    )


def test_ingestion_fails_if_its_checkpoint_is_lost(warehouse, landing, monkeypatch):
    write_landing_file(landing, TRANSACTIONS, "monday", [make_transaction("T1", START)])
    ingest(warehouse, landing, TRANSACTIONS)
    write_landing_file(
        landing, TRANSACTIONS, "tuesday", [make_transaction("T2", START)]
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            Warehouse, "progress_folder", lambda self, job: f"{self.root}/_empty/{job}"
        )
        for _ in range(2):
            with pytest.raises(LostProgressError, match="ingest_bank_transactions"):
                ingest(warehouse, landing, TRANSACTIONS)
    assert ingest(warehouse, landing, TRANSACTIONS).count() == 2


def test_malformed_values_are_rescued_and_repaired_where_possible(warehouse, landing):
    # The malformed values are synthetic test data.
    malformed = {
        "cibil_score": "NH",
        "total_overdue_amount": "1,200.50",
        "report_date": "31/01/2025",
    }
    records = [
        {"bureau_pull_id": "B1", **malformed},
        {"bureau_pull_id": "B2", "cibil_score": " 700"},
    ]
    write_landing_file(
        landing,
        BUREAU_PULLS,
        "pulls",
        [*records, {"bureau_pull_id": "B3", "cibil_score": "650"}],
    )
    rescued = dict(
        ingest(warehouse, landing, BUREAU_PULLS)
        .select("bureau_pull_id", RESCUED)
        .collect()
    )
    assert json.loads(rescued["B1"]) == malformed and rescued["B3"] is None

    for expected_recovered in (3, 0):
        assert (
            repair_raw_tables(warehouse, [BUREAU_PULLS]).filter("is_recovered").count()
            == expected_recovered
        )
        assert_same_rows(
            ingest(warehouse, landing, BUREAU_PULLS).select(
                "bureau_pull_id", *malformed, RESCUED
            ),
            [
                ("B1", None, 1200.5, date(2025, 1, 31), '{"cibil_score":"NH"}'),
                ("B2", 700, None, None, None),
                ("B3", 650, None, None, None),
            ],
        )


def test_range_clustering_writes_narrow_ranges_and_splits_a_hot_key_across_files(
    spark, warehouse
):
    key = F.when(F.col("id") % 3 == 0, 500).otherwise(F.pmod(F.hash("id"), 1000))
    clustered_df = cluster_by_range(
        spark.range(30_000).withColumn("key", key), ["key"], "id", rows_per_file=3_000
    )
    published_df = warehouse.publish(BRONZE, "clustered", clustered_df)
    file_stats = sorted(
        row[1:]
        for row in published_df.groupBy("_metadata.file_name")
        .agg(F.min("key"), F.max("key"), F.count("*"))
        .collect()
    )
    assert (
        len(file_stats) >= 10
        and sum(row_count for *_, row_count in file_stats) == 30_000
    )
    assert all(
        previous[1] <= current[0]
        for previous, current in zip(file_stats, file_stats[1:])
    )
    assert max(row_count for *_, row_count in file_stats) < 1.5 * 30_000 / len(
        file_stats
    )


def test_staging_reports_columns_missing_from_an_extract(spark, tmp_path):
    source = write_extracts(tmp_path)
    path = tmp_path / "nach_bounces.parquet"
    pyarrow.parquet.write_table(
        pyarrow.parquet.read_table(path).drop_columns("return_code"), path
    )
    with pytest.raises(
        MissingColumnsError, match="nach_bounces lacks the declared columns return_code"
    ):
        staging_views(spark, source)


def test_report_fails_on_missing_column_instead_of_reading_nulls(spark, tmp_path):
    source = write_extracts(tmp_path)
    path = tmp_path / "bank_transactions.parquet"
    kpi_fraud_incidence(spark, source)
    pyarrow.parquet.write_table(
        pyarrow.parquet.read_table(path).drop_columns("is_fraud"), path
    )
    with pytest.raises(MissingColumnsError, match="is_fraud"):
        kpi_fraud_incidence(spark, source)


def test_staging_keeps_source_provided_features(spark):
    extra_columns = {"velocity_1hr": F.lit("3"), "undeclared": F.lit(0)}
    staged_df = stage_records(
        make_staging_view(
            spark, TRANSACTIONS, [make_transaction("T1", START)]
        ).withColumns(extra_columns),
        TRANSACTIONS,
    )
    assert staged_df.columns == [*TRANSACTIONS.types, "velocity_1hr_source"]
    assert staged_df.first().velocity_1hr_source == 3
