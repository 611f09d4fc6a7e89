"""Tests for SCD Type 2 customer history from snapshots and current state from the CDC feed."""

from datetime import datetime, timedelta

import pytest

from lendmill.marts import customers
from lendmill.operators.temporal import get_versions_as_of
from lendmill.sources.entities import CUSTOMER_CHANGES, CUSTOMERS
from lendmill.sources.warehouse import SILVER
from tests.comparison import assert_same_rows
from tests.data import make_change_event, make_staging_view

JANUARY, FEBRUARY, MARCH, APRIL = (datetime(2024, month, 1) for month in (1, 2, 3, 4))


def make_customer(customer_id, city, persona="PRIME"):
    return {
        "customer_id": customer_id,
        "city": city,
        "persona": persona,
        "updated_at": FEBRUARY,
    }


def test_only_tracked_column_changes_create_a_version(spark, warehouse):
    initial_records = [
        make_customer(name, "Pune")
        for name in ("same", "moved", "reclassed", "blanked", "vanished")
    ]
    updated_records = [
        make_customer("same", "Pune"),
        make_customer("moved", "Agra"),
        make_customer("reclassed", "Pune", "STRESSED"),
        make_customer("blanked", None),
        *[make_customer("new", "Goa")] * 2,
    ]
    table = warehouse.table(SILVER, "snapshot")
    for records, run_time in [
        (initial_records, MARCH),
        (updated_records, APRIL),
        (updated_records, APRIL),
        (initial_records, MARCH),
    ]:
        snapshot_df = customers.snapshot_customers(
            table, make_staging_view(spark, CUSTOMERS, records), run_time
        )

    assert_same_rows(
        snapshot_df.select("customer_id", "city", "persona", "valid_from", "valid_to"),
        [
            *(
                (name, "Pune", "PRIME", MARCH, None)
                for name in ("same", "reclassed", "vanished")
            ),
            *((name, "Pune", "PRIME", MARCH, APRIL) for name in ("moved", "blanked")),
            ("moved", "Agra", "PRIME", APRIL, None),
            ("blanked", None, "PRIME", APRIL, None),
            ("new", "Goa", "PRIME", APRIL, None),
        ],
    )
    assert snapshot_df.select("scd_id").distinct().count() == 8
    assert_same_rows(
        get_versions_as_of(
            snapshot_df.filter("customer_id = 'moved'"), [JANUARY, MARCH, APRIL]
        ).select("as_of", "city"),
        [(MARCH, "Pune"), (APRIL, "Agra")],
    )


@pytest.mark.usefixtures("either_route")
def test_hot_key_versions_are_numbered_without_gaps(spark):
    timestamps = [JANUARY + timedelta(days=i // 3) for i in range(200)]
    events = [
        make_change_event(f"E{i}", timestamp, i, customer_id="busy")
        for i, timestamp in enumerate(timestamps, start=1)
    ]
    history_df = customers.build_customer_history(
        make_staging_view(spark, CUSTOMER_CHANGES, [*reversed(events), *events[:50]])
    )
    expected = [
        (f"E{i}", i, valid_to)
        for i, valid_to in enumerate([*timestamps[1:], None], start=1)
    ]
    assert_same_rows(
        history_df.select("cdc_event_id", "version_number", "valid_to"), expected
    )


def test_merge_ignores_stale_and_duplicate_events_and_quarantines_orphans(
    spark, warehouse
):
    current = warehouse.table(SILVER, "current")
    quarantine = warehouse.table(SILVER, "quarantine")
    current.replace(
        customers.build_initial_state(
            make_staging_view(
                spark, CUSTOMERS, [make_customer(name, "Pune") for name in "ABC"]
            )
        )
    )
    on_time_events = [
        make_change_event("newest", APRIL, customer_id="A", after_city=None),
        make_change_event(
            "with the master", FEBRUARY, customer_id="B", after_city="Agra"
        ),
        *[make_change_event("unknown", MARCH, customer_id="Z")] * 2,
    ]
    late_events = [
        make_change_event("overtaken", MARCH, customer_id="A", after_city="Goa"),
        make_change_event(
            "before the master", JANUARY, customer_id="C", after_city="Goa"
        ),
        make_change_event("anonymous", MARCH),
    ]
    for batch in (on_time_events, late_events, on_time_events):
        customers.merge_changes(
            current, quarantine, make_staging_view(spark, CUSTOMER_CHANGES, batch)
        )

    assert_same_rows(
        current.read().select("customer_id", "city", "state_time", "last_event_id"),
        [
            ("A", None, APRIL, "newest"),
            ("B", "Agra", FEBRUARY, "with the master"),
            ("C", "Pune", FEBRUARY, None),
        ],
    )
    assert_same_rows(
        quarantine.read().select("cdc_event_id"), [("unknown",), ("anonymous",)]
    )
