"""Builders for small test datasets. All people, accounts and numbers in the tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendmill.sources.entities import Entity, to_ddl
from lendmill.sources.raw import TABLES, get_extract_schema
from lendmill.sources.staging import stage_records

Record = dict[str, Any]

START = datetime(2024, 3, 1)

# Columns that the source systems always populate, in addition to each table's ID.
_NON_NULL_COLUMNS = {
    "customers": ("pan_number", "updated_at"),
    "underwriting_decisions": ("application_id",),
    "disbursements": ("application_id", "loan_account_id"),
    "repayment_schedules": ("loan_account_id", "installment_number", "due_date"),
    "repayment_events": ("loan_account_id", "installment_number", "due_date"),
    "nach_bounces": ("loan_account_id",),
    "cdc_loan_status": ("loan_account_id",),
    "bank_transactions": ("customer_id", "transaction_date", "transaction_timestamp"),
}
_TABLES_WITH_UNIQUE_IDS = (
    "loan_applications",
    "bureau_pulls",
    "underwriting_decisions",
    "disbursements",
)


def make_arrow_table(
    schema: str, rows: Iterable[Mapping[str, Any] | Sequence]
) -> pyarrow.Table:
    """Build an Arrow table from tuples or mappings. Columns missing from a mapping are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pyarrow.Table.from_pylist(records, arrow_schema)


def frame(
    spark: SparkSession, schema: str, rows: Iterable[Mapping[str, Any] | Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_staging_view(
    spark: SparkSession, entity: Entity, records: Iterable[Record]
) -> DataFrame:
    """Build an entity's staging view from raw records."""
    return stage_records(frame(spark, to_ddl(entity.landed_types), records), entity)


def write_extracts(folder: Path, **tables: Sequence[Record]) -> str:
    """Write a Parquet extract for every source table and return the folder. Unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLES:
        pyarrow.parquet.write_table(
            make_arrow_table(get_extract_schema(name), tables.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_landing_file(
    landing: str,
    entity: Entity,
    name: str,
    records: Iterable[Record],
    schema: str | None = None,
) -> None:
    """Write one Parquet file to an entity's landing folder."""
    folder = Path(landing, entity.landing_folder)
    folder.mkdir(parents=True, exist_ok=True)
    pyarrow.parquet.write_table(
        make_arrow_table(schema or to_ddl(entity.landed_types), records),
        folder / f"{name}.parquet",
    )


def write_dirty_extracts(source_dir: str, target_dir: Path) -> str:
    """Copy extracts with added nulls, duplicates and skew: one customer and one loan get about a third of the rows."""
    rng = random.Random(7)
    tables = {
        name: pyarrow.parquet.read_table(Path(source_dir, f"{name}.parquet"))
        for name in TABLES
    }
    hot_keys = {
        column: tables["disbursements"][column][0].as_py()
        for column in ("customer_id", "loan_account_id")
    }
    for name, table in tables.items():
        required = (
            table.column_names[0],
            "created_at",
            "file_batch_timestamp",
            *_NON_NULL_COLUMNS.get(name, ()),
        )
        nullable = [
            column
            for column in table.column_names
            if column not in required and not column.startswith("__")
        ]
        rows = table.to_pylist()
        for row in rows:
            # Seed from the row's content so that duplicate rows stay identical.
            next_random = random.Random(repr(row)).random
            row |= {
                column: value
                for column, value in hot_keys.items()
                if column in row and next_random() < 1 / 3
            }
            row |= {column: None for column in nullable if next_random() < 0.05}
        if name not in _TABLES_WITH_UNIQUE_IDS:
            rows += rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 5)
        rng.shuffle(rows)
        pyarrow.parquet.write_table(
            pyarrow.Table.from_pylist(rows, table.schema),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def make_transaction(
    transaction_id: str, time: datetime, amount: float | None = 100.0, **columns: Any
) -> Record:
    return {
        "transaction_id": transaction_id,
        "customer_id": "C1",
        "amount": amount,
        "transaction_date": time.date(),
        "transaction_timestamp": time,
        "created_at": time,
        **columns,
    }


def make_edge_case_transactions(count: int, seed: int) -> list[Record]:
    """Generate transactions with skewed customer keys, tied timestamps, duplicates and gaps at window boundaries."""
    rng = random.Random(seed)
    gaps = [
        timedelta(0),
        timedelta(seconds=1),
        timedelta(hours=1),
        *map(timedelta, (1, 30, 90)),
    ]
    times, records = [START], []
    for index in range(count):
        if rng.random() < 0.25:
            time = START + timedelta(seconds=rng.uniform(0, 400 * 86_400))
        else:
            time = (
                rng.choice(times)
                + rng.choice(gaps)
                + timedelta(microseconds=rng.randint(-1, 1))
            )
        times.append(time)
        record = make_transaction(
            f"T{rng.randint(index - 1, index):04d}",
            time,
            rng.choice(
                [
                    None,
                    0.0,
                    -25.0,
                    25.0,
                    0.01,
                    0.000125,
                    round(rng.uniform(1, 9_000), 2),
                ]
            ),
            customer_id=rng.choice(
                ["busy", "busy", "busy", "also busy", f"C{rng.randrange(12)}"]
            ),
            device_id=rng.choice([None, "", "phone", f"D{rng.randrange(30)}"]),
            merchant_category=rng.choice(
                [None, "FUEL", "fuel ", f"M{rng.randrange(25)}"]
            ),
            channel=rng.choice([None, "ATM", "UPI"]),
            is_fraud=rng.choice([None, True, False, False, False]),
        )
        records += [record] * rng.choice([1] * 9 + [2])
    rng.shuffle(records)
    return records


def make_change_event(
    event_id: str, time: datetime, sequence: int = 0, **columns: Any
) -> Record:
    """Build a change event for either CDC feed."""
    return {
        "cdc_event_id": event_id,
        "__change_type": "UPDATE",
        "__commit_timestamp": time,
        "__sequence_number": sequence,
        "file_batch_timestamp": time,
        **columns,
    }


def make_loan_change_event(
    event_id: str, loan_id: str, time: datetime, status: str | None, **columns: Any
) -> Record:
    return make_change_event(
        event_id, time, loan_account_id=loan_id, after_loan_status=status, **columns
    )


def repayment(number: int, status: str | None = "CURRENT", **columns: Any) -> Record:
    """Build a repayment event for loan L1, whose instalments are due on the fifth of each month from January 2024."""
    due_date = date(2024 + (number - 1) // 12, (number - 1) % 12 + 1, 5)
    return {
        "repayment_event_id": f"R{number:03d}",
        "loan_account_id": "L1",
        "customer_id": "C1",
        "installment_number": number,
        "due_date": due_date,
        "loan_status_at_event": status,
        "created_at": datetime.combine(due_date, datetime.min.time()),
        **columns,
    }
