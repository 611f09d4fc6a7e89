"""The command line. A command exits with status 1 if the data fails a test or lacks something that it needs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from lendmill import catalog
from lendmill.marts import customers
from lendmill.marts.transactions import FACTS, get_fact_table, refresh_transaction_facts
from lendmill.ml import jobs
from lendmill.ml.models import FRAUD, MODELS
from lendmill.ml.registry import CHAMPION, NoChampionError, Registry
from lendmill.ml.training import DEFAULT_TRIALS
from lendmill.plans.build import build_warehouse
from lendmill.plans.workflow import TASKS, Workflow
from lendmill.quality import audits
from lendmill.quality.expectations import ExpectationError
from lendmill.runtime import build_session
from lendmill.serving import lookups
from lendmill.sources import maintenance
from lendmill.sources.entities import (
    CUSTOMER_CHANGES,
    CUSTOMERS,
    ENTITIES_BY_NAME,
    TRANSACTIONS,
)
from lendmill.sources.ingest import ingest_all
from lendmill.sources.staging import MissingColumnsError, Staging, stage_records
from lendmill.sources.tables import LostProgressError
from lendmill.sources.warehouse import BRONZE, LAYERS, SILVER, Warehouse
from lendmill.streaming import loan_history, transactions

MAX_DISPLAY_ROWS = 100

Command = Callable[[Warehouse, Namespace], DataFrame | None]

_STREAMS: dict[str, Command] = {
    "loan-history": lambda warehouse, args: loan_history.maintain_loan_history(
        warehouse, args.landing
    ),
    "velocities": lambda warehouse, args: transactions.maintain_velocities(
        warehouse, args.landing
    ),
    "violations": lambda warehouse, args: transactions.maintain_violations(
        warehouse, args.landing, args.as_of
    ),
    "fraud-incidence": lambda warehouse, args: transactions.maintain_fraud_incidence(
        warehouse, args.landing
    ),
    "fraud-scores": lambda warehouse, args: transactions.maintain_fraud_scores(
        warehouse, args.landing, Registry(warehouse, FRAUD).champion()
    ),
}

# The optional parameters of single jobs that the command line can set, with the way to read each.
_JOB_OPTIONS = {
    "as_of": datetime.fromisoformat,
    "first_month": date.fromisoformat,
    "last_month": date.fromisoformat,
    "times": lambda text: [datetime.fromisoformat(time) for time in text.split(",")],
    "trials": int,
    "k": int,
}

log = logging.getLogger(__name__)


def run(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Ingest, build, train and score. Run again with the same --as-of to resume after a stop."""
    return Workflow(warehouse, args.landing, args.as_of, args.repair, args.trials).run(
        args.stop_after
    )


def ingest(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Append newly landed files to the raw tables, exactly once."""
    return ingest_all(
        warehouse, args.landing, [ENTITIES_BY_NAME[name] for name in args.entities]
    )


def repair(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Move rescued values that were only badly formatted back into the raw tables."""
    return (
        maintenance.repair_raw_tables(warehouse)
        .groupBy("source_table", "column_name", "is_recovered")
        .count()
    )


def cluster(warehouse: Warehouse, args: Namespace) -> None:
    """Rewrite the raw transactions clustered by customer and day."""
    maintenance.cluster_raw_transactions(
        warehouse, warehouse.read(BRONZE, TRANSACTIONS.name)
    )


def build(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Test the raw tables, then write the violations, dimensions, facts and KPIs."""
    staging = _open_staging(warehouse, args)
    if args.max_age_hours is not None:
        audits.require_fresh(
            staging.raw, args.as_of, timedelta(hours=args.max_age_hours)
        )
    return build_warehouse(warehouse, staging, args.as_of)


def refresh_facts(warehouse: Warehouse, args: Namespace) -> None:
    """Add a delivery of transactions to the fact table without a rebuild. A path is applied only once."""
    delivery = stage_records(warehouse.spark.read.parquet(args.delivery), TRANSACTIONS)
    refresh_transaction_facts(get_fact_table(warehouse), delivery, args.delivery)
    warehouse.expose(SILVER, FACTS)


def merge_customers(warehouse: Warehouse, args: Namespace) -> None:
    """Merge a delivery of the customer change feed into the table of current customers."""
    current, quarantine = customers.get_merge_tables(warehouse)
    if not current.exists():
        current.replace(
            customers.build_initial_state(_open_staging(warehouse, args)[CUSTOMERS])
        )
    delivery = stage_records(
        warehouse.spark.read.parquet(args.delivery), CUSTOMER_CHANGES
    )
    customers.merge_changes(current, quarantine, delivery)
    warehouse.expose(SILVER, customers.CURRENT_CUSTOMERS)


def drift(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Compare the behaviour features that the transaction source sends with the recomputed ones."""
    return audits.count_feature_mismatches(_open_staging(warehouse, args)[TRANSACTIONS])


def stream(warehouse: Warehouse, args: Namespace) -> None:
    """Bring one of the live tables up to date with the landed files."""
    _STREAMS[args.table](warehouse, args)


def search(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Search a model's settings; the next training considers the best."""
    return jobs.search(warehouse, MODELS[args.model], args.trials)


def train(warehouse: Warehouse, args: Namespace) -> None:
    """Train a new version of a model, make it the champion, and print its model card."""
    version = jobs.train(warehouse, MODELS[args.model], args.trials)
    print(json.dumps({"version": version.number, **version.card}, indent=2))


def promote(warehouse: Warehouse, args: Namespace) -> None:
    """Point a model's champion alias at another version, for instance to roll back."""
    registry = Registry(warehouse, MODELS[args.model])
    registry.set_alias(CHAMPION, registry.version(args.version))


def explain(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Store and show the champion's feature ranking."""
    return jobs.explain(warehouse, MODELS[args.model])


def score(warehouse: Warehouse, args: Namespace) -> None:
    """Publish the champion's scores."""
    jobs.score(warehouse, MODELS[args.model])


def lookup(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Call one of the SQL lookup functions on the published tables."""
    function = lookups.FUNCTIONS[args.function]
    lookups.register_session_functions(warehouse, function)
    return function.call(warehouse.spark, *args.id)


def job(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run a single job or report; `lendmill jobs` lists them."""
    function = catalog.JOBS[args.name]
    options = {
        name: value for name, value in vars(args).items() if name in _JOB_OPTIONS
    }
    if "target" in inspect.signature(function).parameters:
        options["target"] = warehouse.root
    result = function(warehouse.spark, args.extracts or warehouse.root, **options)
    return (
        warehouse.publish(args.publish, args.name, result) if args.publish else result
    )


def compact(warehouse: Warehouse, args: Namespace) -> None:
    """Rewrite a table that many small writes have scattered in few files."""
    warehouse.table(args.layer, args.table).compact()
    warehouse.expose(args.layer, args.table)


def authorise(warehouse: Warehouse, args: Namespace) -> None:
    """Name all users to whom the catalog shows tax and identity numbers unmasked."""
    warehouse.authorise(args.user)


def obsolete(warehouse: Warehouse, args: Namespace) -> None:
    """List the folders that no table needs any more, for a retention job to remove."""
    for table in (table for layer in LAYERS for table in warehouse.tables(layer)):
        for folder in table.obsolete_folders():
            print(folder)


def _open_staging(warehouse: Warehouse, args: Namespace) -> Staging:
    return Staging.open(warehouse.spark, args.extracts or warehouse.root)


def _build_option_parser(*names: str, **settings: object) -> ArgumentParser:
    """An option that several commands share."""
    parent = ArgumentParser(add_help=False)
    parent.add_argument(*names, **settings)
    return parent


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="lendmill",
        description="A retail lender's warehouse and risk models as Spark jobs.",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    warehouse = _build_option_parser(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    landing = _build_option_parser(
        "--landing",
        required=True,
        help="folder that the source systems deliver files to",
    )
    extracts = _build_option_parser(
        "--extracts",
        help="read this folder of extracts in place of the warehouse's raw tables",
    )
    as_of = _build_option_parser(
        "--as-of",
        required=True,
        type=datetime.fromisoformat,
        help="time of the run, lender's clock",
    )
    delivery = _build_option_parser(
        "--delivery", required=True, help="Parquet file or folder with the new rows"
    )
    tuning = _build_option_parser(
        "--trials", type=int, default=0, help="search so many settings before training"
    )
    model = _build_option_parser("model", choices=MODELS)

    def add(command: Command, *options: ArgumentParser) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = catalog.summary(command)
        subparser = commands.add_parser(
            name, help=summary, description=summary, parents=[*options, warehouse]
        )
        subparser.set_defaults(command=command)
        return subparser

    workflow = add(run, landing, as_of, tuning)
    workflow.add_argument(
        "--repair", action="store_true", help="recover rescued values before the build"
    )
    workflow.add_argument(
        "--stop-after", choices=TASKS, help="stop once this task's stage is done"
    )
    ingestion = add(ingest, landing)
    ingestion.add_argument(
        "--entities",
        nargs="+",
        choices=ENTITIES_BY_NAME,
        default=ENTITIES_BY_NAME,
        metavar="NAME",
    )
    add(repair)
    add(cluster)
    add(build, as_of, extracts).add_argument(
        "--max-age-hours", type=float, help="fail if a source is staler than this"
    )
    add(refresh_facts, delivery)
    add(merge_customers, delivery, extracts)
    add(drift, extracts)
    add(stream, landing, as_of).add_argument("table", choices=_STREAMS)
    add(search, model).add_argument("--trials", type=int, default=DEFAULT_TRIALS)
    add(train, model, tuning)
    add(promote, model).add_argument("version", type=int)
    add(explain, model)
    add(score, model)
    add(
        lookup, _build_option_parser("function", choices=lookups.FUNCTIONS)
    ).add_argument("id", nargs="*")
    single = add(job, extracts)
    single.add_argument("name", choices=catalog.JOBS, metavar="NAME")
    single.add_argument(
        "--publish",
        choices=LAYERS,
        help="also store the result in this layer, under the job's name",
    )
    for name, read in _JOB_OPTIONS.items():
        single.add_argument(
            f"--{name.replace('_', '-')}", type=read, default=argparse.SUPPRESS
        )
    add(compact, _build_option_parser("layer", choices=LAYERS)).add_argument("table")
    add(authorise).add_argument("user", nargs="*")
    add(obsolete)
    commands.add_parser("jobs", help="List the single jobs and reports.").set_defaults(
        command=None
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the command in `argv` and return the exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command is None:
        for name, function in catalog.JOBS.items():
            print(f"{name:34}{catalog.summary(function)}")
        return 0
    if args.command is job:
        accepted = inspect.signature(catalog.JOBS[args.name]).parameters
        if unknown := [
            name for name in _JOB_OPTIONS if name in args and name not in accepted
        ]:
            parser.error(f"{args.name} takes no {', '.join(unknown)}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lendmill").setLevel(logging.INFO)
    try:
        result = args.command(Warehouse(spark or build_session(), args.warehouse), args)
    except (
        ExpectationError,
        LostProgressError,
        MissingColumnsError,
        NoChampionError,
        FileNotFoundError,
    ) as error:
        log.error("%s", error)
        return 1
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0
