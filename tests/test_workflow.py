"""Tests for the warehouse build, the end-to-end workflow and the CLI."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lendmill import cli
from lendmill.catalog import JOBS
from lendmill.expected import expected_sql
from lendmill.ml.models import DELINQUENCY, FRAUD
from lendmill.ml.registry import Registry
from lendmill.period import AS_OF
from lendmill.plans.queries import warehouse_build
from lendmill.plans.workflow import TASKS, Workflow
from lendmill.quality import suites
from lendmill.quality.expectations import ERROR, ExpectationError, Satisfies
from lendmill.runtime import session_settings
from lendmill.serving.analysts import acting_as
from lendmill.serving.queries import publish_analyst_catalog
from lendmill.sources.entities import (
    BUREAU_PULLS,
    CUSTOMER_CHANGES,
    CUSTOMERS,
    ENTITIES,
    TRANSACTIONS,
    to_ddl,
)
from lendmill.sources.raw import ExtractTables
from lendmill.sources.staging import SOURCE_FEATURES
from lendmill.sources.warehouse import (
    BRONZE,
    CATALOG_PREFIX_KEY,
    GOLD,
    SILVER,
    Warehouse,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.data import (
    START,
    make_change_event,
    write_landing_file,
    make_transaction,
    write_extracts,
)


def command(warehouse, *args):
    """Run a CLI command against the warehouse and return its exit code."""
    return cli.main([*args, "--warehouse", warehouse.root], warehouse.spark)


@pytest.fixture(scope="module")
def finished(spark, small_extracts, tmp_path_factory):
    """Return a completed workflow over all entities, stopped after the build and then resumed."""
    base_dir = tmp_path_factory.mktemp("workflow")
    workflow = Workflow(
        Warehouse(spark, str(base_dir / "warehouse")), str(base_dir / "landing"), AS_OF
    )
    for entity in ENTITIES:
        records = (
            ExtractTables(spark, small_extracts).records(entity).toArrow().to_pylist()
        )
        suffix = {"kyc_profiles": "_kyc", "credit_profiles": "_credit"}.get(
            entity.name, ""
        )
        write_landing_file(workflow.landing, entity, f"customers_1{suffix}", records)
    run_args = ("run", "--landing", workflow.landing, "--as-of", AS_OF.isoformat())
    assert command(workflow.warehouse, *run_args, "--stop-after", "build") == 0
    assert command(workflow.warehouse, *run_args) == 0
    return workflow


def test_resumed_workflow_does_not_rerun_completed_tasks(finished):
    expected = [
        (task, "succeeded", 1 if task in ("ingest", "build") else 2) for task in TASKS
    ]
    assert_same_rows(finished.run().drop("row_count"), expected)
    assert Registry(finished.warehouse, FRAUD).champion().number == 1
    assert (
        finished.state("score_fraud").row_count
        == finished.warehouse.read(GOLD, "fraud_predictions").count()
        > 0
    )


@pytest.mark.parametrize(
    ("layer", "name"),
    [
        (SILVER, "dim_loan_home"),
        (SILVER, "fct_nach_bounces"),
        (GOLD, "kpi_dq_violation_summary"),
    ],
)
def test_tables_built_from_landing_files_match_reference_sql(
    finished, small_extracts, layer, name
):
    assert_matches_sql(
        finished.warehouse.read(layer, name), expected_sql[name], small_extracts
    )


@pytest.mark.parametrize(
    "name",
    [
        "bureau_profile",
        "rescued_values_audit",
        "source_freshness",
        "origination_funnel",
    ],
)
def test_reports_run_on_ingested_tables(finished, small_extracts, name):
    assert command(finished.warehouse, "job", name, "--publish", GOLD) == 0
    assert_matches_sql(
        finished.warehouse.read(GOLD, name), expected_sql[name], small_extracts
    )


def test_cli_runs_lookup_and_explains_model(finished, capsys):
    loan = (
        finished.warehouse.read(SILVER, "dim_loan_account").filter("is_current").first()
    )
    assert (
        command(
            finished.warehouse, "lookup", "get_loan_risk_factors", loan.loan_account_id
        )
        == 0
    )
    assert loan.dpd_category in capsys.readouterr().out
    artifacts = Registry(finished.warehouse, FRAUD).champion().artifacts
    assert artifacts.test_curve.exists()
    assert (
        command(finished.warehouse, "explain", "fraud") == 0
        and artifacts.feature_importance.exists()
    )


def test_catalog_is_visible_in_new_sessions_and_masks_pans_for_unauthorised_users(
    spark, finished
):
    warehouse = finished.warehouse
    root = finished.warehouse.root
    with session_settings(spark, {CATALOG_PREFIX_KEY: "served_"}):
        assert command(warehouse, "authorise", "o'brien") == 0
        audit = publish_analyst_catalog(spark, root, root).collect()
        warehouse.expose(BRONZE, CUSTOMERS.name)
    report = {(row.object_name, row.authorised): row for row in audit}
    assert len(report) == 42 and all(
        row.row_count == report[row.object_name, True].row_count > 0 for row in audit
    )
    pans = {
        row.pan_number for row in warehouse.read(SILVER, "customer_snapshot").collect()
    }
    unmasked = report["customer_snapshot", True]
    masked = report["customer_snapshot", False]
    assert (unmasked.distinct_pans, unmasked.masked_rows, masked.masked_rows) == (
        len(pans),
        0,
        masked.row_count,
    )
    assert (
        report["get_fraud_score", False].row_count
        == report["fraud_predictions", False].row_count
    )

    session = spark.newSession()
    listings = (
        session.sql(f"SHOW VIEWS IN served_{layer}") for layer in (BRONZE, SILVER, GOLD)
    )
    views = [view for listing in listings for view in listing.collect()]
    with acting_as(session, "stranger"):
        view_contents = str(
            [
                session.table(f"{view.namespace}.{view.viewName}").collect()
                for view in views
            ]
        )
    assert "XXXXXX" in view_contents and not any(pan in view_contents for pan in pans)


def test_new_catalog_trains_without_recomputing_features(
    spark, empty_extracts, warehouse, monkeypatch
):
    monkeypatch.setattr(
        "lendmill.ml.queries.with_behaviour",
        lambda _: pytest.fail("The features are computed twice."),
    )
    with session_settings(spark, {CATALOG_PREFIX_KEY: "new_"}):
        assert (
            publish_analyst_catalog(spark, empty_extracts, warehouse.root).count() == 42
        )
    assert Registry(warehouse, FRAUD).champion().number == 1


@pytest.mark.usefixtures("shallow_searches")
def test_cli_tunes_retrains_and_rolls_back_model(finished):
    warehouse = finished.warehouse
    registry = Registry(finished.warehouse, DELINQUENCY)
    assert command(warehouse, "search", "delinquency", "--trials", "1") == 0
    assert command(warehouse, "train", "delinquency", "--trials", "2") == 0
    assert registry.trials.read().count() == 2
    assert registry.tuned_settings() and registry.champion().number == 2
    assert (
        command(warehouse, "promote", "delinquency", "1")
        == command(warehouse, "score", "delinquency")
        == 0
    )
    assert registry.champion().number == 1


def test_clustering_retains_obsolete_files(finished, capsys):
    table = finished.warehouse.table(BRONZE, TRANSACTIONS.name)
    original_df, (old_folder,) = table.read(), table.live_folders()
    assert (
        command(finished.warehouse, "cluster")
        == command(finished.warehouse, "obsolete")
        == 0
    )
    assert old_folder in capsys.readouterr().out
    assert_same_rows(table.read(), original_df)


def test_failed_build_skips_training_and_exits_nonzero(warehouse, landing):
    write_landing_file(
        landing, CUSTOMERS, "customers_1", [{"customer_id": "without a tax number"}]
    )
    assert command(warehouse, "run", "--landing", landing, "--as-of", "2026-01-01") == 1
    statuses = [
        row.status
        for row in Workflow(warehouse, landing, datetime(2026, 1, 1)).report().collect()
    ]
    assert statuses == ["succeeded", "failed", *["skipped"] * 4]
    assert not warehouse.tables(SILVER) and not warehouse.tables(GOLD)


def test_run_supports_schema_evolution_and_value_repair(warehouse, landing):
    write_landing_file(
        landing,
        BUREAU_PULLS,
        "pulls",
        [("B1", " 700", 3)],
        "bureau_pull_id string, cibil_score string, pages int",
    )
    options = ("--repair", "--stop-after", "ingest")
    assert (
        command(
            warehouse, "run", "--landing", landing, "--as-of", "2026-01-01", *options
        )
        == 0
    )
    assert_same_rows(
        warehouse.read(BRONZE, BUREAU_PULLS.name).select("cibil_score", "pages"),
        [(700, 3)],
    )
    assert command(warehouse, "repair") == 0


def test_source_features_are_ingested_and_checked_for_drift(warehouse, landing, capsys):
    source_features = {
        "velocity_1hr": 1,
        "velocity_24hr": 9,
        "amount_vs_30d_avg_ratio": 1.0,
    }
    schema = to_ddl(TRANSACTIONS.types | SOURCE_FEATURES)
    write_landing_file(
        landing,
        TRANSACTIONS,
        "monday",
        [make_transaction("T1", START, **source_features)],
        schema,
    )
    assert (
        command(
            warehouse, "ingest", "--landing", landing, "--entities", TRANSACTIONS.name
        )
        == 0
    )
    assert command(warehouse, "drift") == 0
    output = capsys.readouterr().out.replace(" ", "")
    assert "|velocity_1hr|1|0|" in output and "|velocity_24hr|1|1|" in output


def test_features_failing_an_expectation_are_not_published(
    spark, warehouse, tmp_path, monkeypatch
):
    failing_expectation = Satisfies(
        "velocity_1hr", F.col("velocity_1hr") > 1, severity=ERROR
    )
    monkeypatch.setattr(
        suites, "feature_suite", lambda: {suites.FEATURES_MODEL: [failing_expectation]}
    )
    extracts_dir = write_extracts(
        tmp_path / "extracts", bank_transactions=[make_transaction("T1", START)]
    )
    with pytest.raises(ExpectationError, match="velocity_1hr"):
        warehouse_build(spark, extracts_dir, warehouse.root)
    assert not warehouse.table(SILVER, "fct_transactions").exists()
    assert not warehouse.table(GOLD, "kpi_fraud_incidence").exists()


def test_cli_merges_incremental_deliveries(warehouse, landing, tmp_path):
    extracts_dir = write_extracts(
        tmp_path / "extracts", customers=[{"customer_id": "C1", "updated_at": START}]
    )
    write_landing_file(landing, TRANSACTIONS, "new", [make_transaction("T1", START)])
    write_landing_file(
        landing,
        CUSTOMER_CHANGES,
        "new",
        [make_change_event("E1", START, customer_id="C1", after_city="Agra")],
    )
    transactions_dir, cdc_dir = (
        f"{landing}/{entity.landing_folder}"
        for entity in (TRANSACTIONS, CUSTOMER_CHANGES)
    )
    for _ in range(2):
        assert command(warehouse, "refresh-facts", "--delivery", transactions_dir) == 0
    assert (
        command(
            warehouse,
            "merge-customers",
            "--delivery",
            cdc_dir,
            "--extracts",
            extracts_dir,
        )
        == 0
    )
    assert command(warehouse, "compact", SILVER, "current_customers") == 0
    assert (
        command(
            warehouse,
            "stream",
            "fraud-incidence",
            "--landing",
            landing,
            "--as-of",
            "2026-01-01",
        )
        == 0
    )
    assert warehouse.read(GOLD, "live_fraud_incidence").first().total_transactions == 1
    assert warehouse.read(SILVER, "fct_transactions").count() == 1
    assert warehouse.read(SILVER, "current_customers").first().city == "Agra"


def test_cli_exits_nonzero_on_unmet_preconditions(warehouse, empty_extracts):
    assert command(warehouse, "score", "fraud") == 1
    assert command(warehouse, "promote", "fraud", "3") == 1
    stale_source_args = ("--extracts", empty_extracts, "--max-age-hours", "9")
    assert command(warehouse, "build", "--as-of", "2026-01-01", *stale_source_args) == 1
    with pytest.raises(SystemExit):
        command(warehouse, "job", "bureau_profile", "--trials", "3")


def test_cli_lists_all_jobs_with_descriptions(capsys):
    assert cli.main(["jobs"]) == 0
    job_descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert job_descriptions.keys() == JOBS.keys() and "champion" not in job_descriptions
