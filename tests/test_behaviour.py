"""Tests for behaviour features against their definitions, in full builds and incremental refreshes."""

import random
from datetime import timedelta

import pytest

from lendmill.marts.behaviour import FEATURES, recompute_affected_features
from lendmill.marts.transactions import (
    FACT_INPUTS,
    get_fact_table,
    read_recent_facts,
    refresh_transaction_facts,
    build_transaction_facts,
)
from lendmill.sources.entities import TRANSACTIONS
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.data import (
    START,
    make_edge_case_transactions,
    make_staging_view,
    make_transaction,
)


def assert_features_match(facts, records):
    assert_same_rows(
        facts.select(*brute_force.IDENTITY_COLUMNS, *FEATURES),
        brute_force.compute_behaviour_features(records),
    )


def test_window_frames_include_both_bounds(spark):
    records = [
        make_transaction(
            "first", START, 100.0, device_id="D1", merchant_category="FUEL"
        ),
        make_transaction("hour", START + timedelta(hours=1), 300.0, device_id="D1"),
        make_transaction(
            "blink", START + timedelta(hours=1, milliseconds=500), 50.0, device_id=""
        ),
        make_transaction("month", START + timedelta(days=30), 15.0),
        make_transaction(
            "quarter", START + timedelta(days=90), 0.0, merchant_category="FUEL"
        ),
        make_transaction(
            "later",
            START + timedelta(days=180, hours=5),
            None,
            merchant_category="FUEL",
        ),
    ]
    assert_same_rows(
        build_transaction_facts(make_staging_view(spark, TRANSACTIONS, records)).select(
            "transaction_id", *FEATURES
        ),
        [
            ("first", 1, 1, 1.0, True, True, True, None),
            ("hour", 2, 2, 3.0, False, False, True, 60.0),
            ("blink", 2, 3, 0.5, True, False, True, 0.0),
            ("month", 1, 1, 0.1, False, False, True, 43_140.0),
            ("quarter", 1, 1, None, False, False, True, 86_400.0),
            ("later", 1, 1, None, False, True, False, 129_900.0),
        ],
    )


@pytest.mark.usefixtures("either_route")
def test_extreme_amounts_have_a_ratio_and_do_not_affect_later_windows(spark):
    amounts = {"tiny": [1e-7, 3e-7, 1e-6], "huge": [1e19, 5e18, 5e18, 5e18, 0.1, 7e18]}
    null_columns = {"device_id": None, "merchant_category": None}
    records = [
        make_transaction(
            f"T{day}",
            START + timedelta(days=day),
            amount,
            customer_id=customer_id,
            **null_columns,
        )
        for customer_id, extreme_amounts in amounts.items()
        for day, amount in [
            *enumerate(extreme_amounts),
            *((day, day / 10) for day in range(40, 90)),
        ]
    ]
    assert_features_match(
        build_transaction_facts(make_staging_view(spark, TRANSACTIONS, records)),
        records,
    )


@pytest.mark.usefixtures("either_route")
@pytest.mark.parametrize("seed", [1, 2])
def test_features_handle_ties_duplicates_and_window_boundaries(spark, seed):
    records = make_edge_case_transactions(500, seed)
    assert_features_match(
        build_transaction_facts(make_staging_view(spark, TRANSACTIONS, records)),
        records,
    )


@pytest.mark.usefixtures("split_hot_keys")
@pytest.mark.parametrize("crowd", ["exact copies", "one moment", "two seconds"])
def test_features_handle_a_burst_on_a_hot_key(spark, crowd):
    records = make_edge_case_transactions(300, seed=3)
    template = sorted(records, key=lambda row: row["transaction_timestamp"])[150] | {
        "customer_id": "busy"
    }
    for i in range(160):
        delay = timedelta(milliseconds=12 * i if crowd == "two seconds" else 0)
        overrides = {
            "transaction_id": f"X{i}",
            "transaction_timestamp": template["transaction_timestamp"] + delay,
        }
        records.append(
            template
            if crowd == "exact copies"
            else template | overrides | {"device_id": f"D{i % 50}"}
        )
    assert_features_match(
        build_transaction_facts(make_staging_view(spark, TRANSACTIONS, records)),
        records,
    )


@pytest.mark.usefixtures("either_route")
def test_late_and_replayed_batches_match_full_build(spark, warehouse):
    records = make_edge_case_transactions(300, seed=4)
    table = get_fact_table(warehouse)
    batches = {"first": records[:200], "empty": [], "late": records[200:]}
    for name in ("first", "empty", "late", "late", "first"):
        refresh_transaction_facts(
            table, make_staging_view(spark, TRANSACTIONS, batches[name]), name
        )
    assert_features_match(table.read(), records)


def test_refresh_handles_one_very_late_row_in_an_on_time_batch(spark, warehouse):
    rng = random.Random(5)
    cutoff = START + timedelta(days=500)

    def make_purchase(index, day):
        columns = {
            "customer_id": f"C{index % 150}",
            "device_id": f"D{rng.randrange(3)}",
        }
        return make_transaction(
            f"T{index}",
            START + timedelta(days=day),
            merchant_category="FUEL",
            **columns,
        )

    records = [make_purchase(i, rng.uniform(0, 510)) for i in range(1_500)]
    on_time_records = [make_purchase(i, 505) for i in range(1_500, 1_650)]
    late_record = make_purchase(9_000, -1)
    existing_records = [row for row in records if row["created_at"] < cutoff]
    batch = [
        *(row for row in records if row["created_at"] >= cutoff),
        *on_time_records,
        late_record,
    ]

    table = get_fact_table(warehouse)
    refresh_transaction_facts(
        table, make_staging_view(spark, TRANSACTIONS, existing_records), "stored"
    )
    refresh_transaction_facts(
        table, make_staging_view(spark, TRANSACTIONS, batch), "delivery"
    )
    assert_features_match(table.read(), existing_records + batch)


def test_late_row_updates_only_affected_rows_and_partitions(spark, warehouse):
    def make_purchase(transaction_id, day, device_id, customer_id="C1"):
        columns = {
            "device_id": device_id,
            "merchant_category": "FUEL",
            "customer_id": customer_id,
        }
        return make_transaction(transaction_id, START + timedelta(day), **columns)

    existing_records = [
        make_purchase(f"day {day}", day, "phone") for day in range(200, 700, 20)
    ]
    existing_records += [
        make_purchase("first use", 505, "tablet"),
        make_purchase("unrelated", 1, "tablet", "C2"),
    ]
    late_records = [make_purchase("late", 0, "tablet")]
    table = get_fact_table(warehouse)
    batch_df = make_staging_view(spark, TRANSACTIONS, late_records)
    refresh_transaction_facts(
        table, make_staging_view(spark, TRANSACTIONS, existing_records), "stored"
    )
    recomputed_df = recompute_affected_features(
        table.read(), batch_df.select(*FACT_INPUTS)
    )
    assert_same_rows(
        recomputed_df.select("transaction_id"),
        [("late",), ("day 200",), ("first use",)],
    )

    folders_before = set(table.live_folders())
    refresh_transaction_facts(table, batch_df, "late")
    assert_features_match(table.read(), existing_records + late_records)
    assert len(folders_before - set(table.live_folders())) == 3


def test_read_recent_facts_prunes_older_partitions(spark, warehouse):
    records = [
        make_transaction(f"T{day}", START + timedelta(day)) for day in range(0, 361, 10)
    ]
    misdated = [
        records[i] | {"transaction_timestamp": START + timedelta(days)}
        for i, days in ((0, 700), (-1, 500))
    ]
    table = get_fact_table(warehouse)
    table.replace(
        build_transaction_facts(
            make_staging_view(spark, TRANSACTIONS, records + misdated)
        )
    )
    recent_df = read_recent_facts(table, 30)
    assert_same_rows(
        recent_df.select("transaction_id"),
        [("T330",), ("T340",), ("T350",), ("T360",), ("T360",)],
    )
    assert len(recent_df.inputFiles()) == 4 and len(table.live_folders()) == 14
