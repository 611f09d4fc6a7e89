"""Tests that warehouse table writes are atomic and batch replays are idempotent."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lendmill.files import Journal
from lendmill.runtime import get_checkpoint_root, materialize, session_settings
from lendmill.sources.tables import BatchId, PartitionLayout, quarantine_rows
from lendmill.sources.warehouse import CATALOG_PREFIX_KEY, GOLD, SILVER, Warehouse
from tests.comparison import assert_same_rows, get_physical_plan
from tests.data import frame


@pytest.fixture
def table(warehouse):
    return warehouse.table(SILVER, "balances")


@pytest.fixture
def rows(spark):
    return lambda *values: frame(spark, "key string, value int", values)


def test_overwriting_table_from_itself_preserves_reader_snapshots(table, rows):
    snapshot_df = table.replace(rows(("a", 1)))
    table.replace(table.read().withColumn("value", F.col("value") + 1))
    assert_same_rows(table.read(), [("a", 2)])
    assert_same_rows(snapshot_df, [("a", 1)])
    assert [Path(folder).is_dir() for folder in table.obsolete_folders()] == [True]


def test_failed_write_leaves_table_unchanged(table, rows):
    stored_df = table.replace(rows(("a", 1), ("b", 2)))
    with pytest.raises(PySparkException):
        table.replace(
            stored_df.withColumn(
                "value",
                F.when(F.col("key") == "b", F.raise_error("stopped")).otherwise(0),
            )
        )
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


def test_staged_write_is_not_visible_until_published(table, rows):
    staged_write = table.draft(rows(("a", 1)))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.publish(staged_write)
    assert_same_rows(table.read(), [("a", 1)])


def test_append_is_idempotent_per_batch_id(table, rows):
    for writer, batch_number in [
        ("feed", 0),
        ("feed", 0),
        ("feed", 1),
        ("backfill", 0),
        ("feed", 0),
    ]:
        table.append(rows((writer, batch_number)), BatchId(writer, batch_number))
    table.compact()
    table.append(rows(("feed", 1)), BatchId("feed", 1))
    assert_same_rows(table.read(), [("feed", 0), ("feed", 1), ("backfill", 0)])


def test_batch_can_be_reapplied_after_overwrite(table, rows):
    table.append(rows(("delivered", 1)), BatchId("delivery"))
    table.replace(rows(("rebuilt", 0)))
    table.append(rows(("delivered", 1)), BatchId("delivery"))
    assert_same_rows(table.read(), [("rebuilt", 0), ("delivered", 1)])


@pytest.mark.parametrize(
    "layout", [None, PartitionLayout.by_key("key")], ids=["one folder", "by key"]
)
def test_upsert_replaces_all_rows_with_matching_key(warehouse, rows, layout):
    table = warehouse.table(SILVER, "balances", layout)
    table.upsert(rows(("a", 1), ("a", 1), ("b", 1), (None, 1)), ["key"])
    table.upsert(rows(("a", 2), (None, 2)), ["key"])
    table.upsert(rows(("a", 3), ("a", 4), ("c", 5)), ["key"])
    table.compact()
    assert_same_rows(table.read(), [("a", 3), ("a", 4), ("b", 1), (None, 2), ("c", 5)])


def test_upsert_preserves_other_partitions_in_storage_and_catalog(spark, warehouse):
    def make_daily_df(*values):
        return frame(
            spark,
            "day date, value int",
            [(date(2025, month, day), value) for month, day, value in values],
        )

    warehouse.table(GOLD, "daily", PartitionLayout.by_month("day")).replace(
        make_daily_df((1, 5, 1), (2, 5, 1), (2, 6, 1), (3, 5, 1))
    )
    table = warehouse.table(GOLD, "daily")
    january_dir, february_dir, march_dir = table.live_folders()
    with session_settings(spark, {CATALOG_PREFIX_KEY: "monthly_"}):
        table.upsert(make_daily_df((2, 5, 2)), ["day"])
        warehouse.expose(GOLD, "daily")
    assert table.live_folders()[:2] == [
        january_dir,
        march_dir,
    ] and table.obsolete_folders() == [f"{table.path}/{february_dir}"]
    assert_same_rows(
        spark.table("monthly_gold.daily"),
        make_daily_df((1, 5, 1), (2, 5, 2), (2, 6, 1), (3, 5, 1)),
    )
    assert (
        "Join" not in get_physical_plan(table.read())
        and table.read(since=date(2025, 2, 28)).count() == 3
    )


def test_earlier_upsert_does_not_hide_appended_rows(table, rows):
    table.replace(rows(("a", 1)))
    table.upsert(rows(("a", 2)), ["key"])
    table.append(rows(("a", 3)))
    assert_same_rows(table.read(), [("a", 2), ("a", 3)])


def test_quarantine_creates_both_tables_even_if_one_is_empty(warehouse, table, rows):
    quarantine_table = warehouse.table(SILVER, "held")
    quarantine_rows(rows(("a", None), ("b", None)), "value", table, quarantine_table)
    assert_same_rows(table.read(), [("a",), ("b",)])
    assert (
        quarantine_table.read().columns == ["key", "value"]
        and quarantine_table.read().isEmpty()
    )


def test_journal_rejects_conflicting_write(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.last() is None
    assert [journal.add({"n": index}) for index in range(11)] == list(range(1, 12))
    with pytest.raises(FileExistsError):
        journal.write(11, {"n": "rival"})
    assert journal.last() == {"n": 10}


def test_published_tables_appear_in_the_catalog(spark, warehouse, rows):
    with session_settings(spark, {CATALOG_PREFIX_KEY: "trial_"}):
        warehouse.publish(GOLD, "totals", rows(("a", 1)))
        warehouse.table(GOLD, "totals").upsert(rows(("a", 2)), ["key"])
        warehouse.table(GOLD, "nothing").create_if_missing(rows().schema)
        for name in ("totals", "nothing"):
            warehouse.expose(GOLD, name)
        Warehouse.open(spark).publish(
            GOLD, "totals", rows(("from a scratch warehouse", 0))
        )
    assert_same_rows(spark.sql("SELECT * FROM trial_gold.totals"), [("a", 2)])
    assert spark.table("trial_gold.nothing").columns == ["key", "value"]


def test_materialize_writes_to_shared_checkpoint_directory(spark, rows):
    (path,) = materialize(rows(("a", 1))).inputFiles()
    assert get_checkpoint_root(spark).removeprefix("file:") in path
