"""Build, update and query a marketplace order warehouse."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from starmill import schemas
from starmill.incremental import customers, fact_loads
from starmill.operators.constraints import ConstraintViolation
from starmill.operators.reconcile import ReconciliationError
from starmill.plans import publish, star_load
from starmill.plans.refresh import (
    open_layers,
    build_monthly_overview,
    refresh_staging,
    refresh_warehouse,
)
from starmill.plans.resumable import load_star_in_stages
from starmill.plans.routine import update_warehouse
from starmill.reports import periods
from starmill.session import build_session
from starmill.sources.ingest import LOAD_COUNTS
from starmill.sources.staging import Staging
from starmill.sources.store import Store
from starmill.star.dimensions import MEMBER_BUILDERS
from starmill.star.views import create_views

_JOB_PACKAGES = (
    "sources",
    "quality",
    "star",
    "plans",
    "reports",
    "incremental",
    "streaming",
    "models",
)


def job_name(job: Callable) -> str:
    """Return a job's package-qualified name, such as ``reports.top_sellers``."""
    return f"{job.__module__.split('.')[1]}.{job.__name__}"


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions in the ``jobs`` modules that return a DataFrame."""
    modules = [import_module(f"starmill.{package}.jobs") for package in _JOB_PACKAGES]
    return {
        job_name(job): job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and not name.startswith("_")
        and job.__annotations__["return"] == "DataFrame"
    }


def _open(spark: SparkSession, location: str) -> tuple[Staging, Store]:
    staging_layer, warehouse = open_layers(spark, location)
    snapshot = staging_layer.snapshot()
    if not snapshot.tables:
        raise FileNotFoundError(f"Nothing has been staged under {location}")
    return Staging.from_store(snapshot), warehouse


def refresh(
    spark: SparkSession, csv_folder: str, location: str, strict: bool
) -> DataFrame:
    """Rebuild staging, the star schema and the reports from a folder of CSV files."""
    return build_monthly_overview(
        refresh_warehouse(spark, csv_folder, location, strict)
    )


def stage(spark: SparkSession, csv_folder: str, location: str) -> DataFrame:
    """Overwrite the staging layer from a folder of CSV files, then profile and clean it."""
    staging_layer, _ = open_layers(spark, location)
    return refresh_staging(staging_layer, csv_folder)[LOAD_COUNTS]


def load(spark: SparkSession, location: str, run_id: str) -> DataFrame:
    """Rebuild the star schema from staging. Reuse a run id to resume an interrupted load."""
    staging, warehouse = _open(spark, location)
    load_star_in_stages(warehouse, staging, run_id, on_progress=print)
    return warehouse.read(star_load.STAR_COUNTS)


def increment(spark: SparkSession, location: str) -> None:
    """Append new dimension members, then the orders purchased after the watermark."""
    staging, warehouse = _open(spark, location)
    with warehouse.load() as transaction:
        if schemas.DIM_DATE.name not in transaction.tables:
            star_load.write_dimension(transaction, staging, schemas.DIM_DATE)
        for dimension in MEMBER_BUILDERS:
            fact_loads.add_members(transaction, staging, dimension)
    print(f"{fact_loads.load_increment(warehouse, staging)} line(s) added")


def update(
    spark: SparkSession, location: str, logs: str, cutoff: date | None
) -> DataFrame:
    """Update the dimensions, fact table and reports from new orders and both CDC logs."""
    staging, warehouse = _open(spark, location)
    cdc_staging = Staging.from_parquet(spark, logs)
    changes = {
        table: cdc_staging[table]
        for table in (schemas.CDC_ORDERS, schemas.CDC_CUSTOMERS)
    }
    update_warehouse(warehouse, staging.replacing(changes), cutoff)
    return warehouse.read(publish.REPORT_TOTALS)


def merge_orders(spark: SparkSession, location: str, changes: str) -> None:
    """Merge order CDC records from Parquet into the fact table."""
    staging, warehouse = _open(spark, location)
    batch = spark.read.schema(schemas.CDC_ORDERS.schema).parquet(changes)
    fact_loads.merge_order_changes(warehouse, staging, batch)


def merge_customers(spark: SparkSession, location: str, changes: str) -> None:
    """Upsert customer CDC records from Parquet into the customer dimension."""
    _, warehouse = _open(spark, location)
    batch = spark.read.schema(schemas.CDC_CUSTOMERS.schema).parquet(changes)
    customers.upsert_customers(warehouse, batch)


def merge_reviews(spark: SparkSession, location: str) -> None:
    """Update review scores in the fact table where staging has a higher score."""
    staging, warehouse = _open(spark, location)
    updated_lines = fact_loads.merge_reviews(warehouse, staging[schemas.STG_REVIEWS])
    print(f"{updated_lines.count()} score(s) raised")


def reload(spark: SparkSession, location: str, months: Sequence[int]) -> None:
    """Overwrite the given purchase month partitions (yyyymm) of the fact table from staging."""
    staging, warehouse = _open(spark, location)
    fact_loads.reload_months(warehouse, staging, months)


def report(spark: SparkSession, location: str, export: bool) -> DataFrame:
    """Republish the nine reports from the current star schema."""
    _, warehouse = _open(spark, location)
    with warehouse.load() as transaction:
        publish.publish_reports(transaction, star=transaction)
        if export:
            publish.export_sales(transaction, star=transaction)
    return warehouse.read(publish.REPORT_TOTALS)


def period(
    spark: SparkSession, location: str, first_day: date, last_day: date
) -> DataFrame:
    """Report on a date range by customer state, reading only the month partitions it overlaps."""
    return periods.from_star(_open(spark, location)[1].snapshot(), first_day, last_day)


def sql(spark: SparkSession, location: str, query: str) -> DataFrame:
    """Run Spark SQL over the published tables of both layers."""
    for layer in reversed(open_layers(spark, location)):
        create_views(layer.snapshot())
    return spark.sql(query)


def run(spark: SparkSession, job: str, data_dir: str, output: str | None) -> DataFrame:
    """Run one of the jobs on a folder of Parquet tables."""
    options = {"output": output} if output else {}
    return all_jobs()[job](spark, data_dir, **options)


_COMMANDS = (
    refresh,
    stage,
    load,
    increment,
    update,
    merge_orders,
    merge_customers,
    merge_reviews,
    reload,
    report,
    period,
    sql,
    run,
)
# Each command accepts the arguments that match its function's parameter names.
_ARGUMENTS = {
    "csv_folder": dict(help="folder of delivered CSV files"),
    "location": dict(help="folder of the staging and warehouse layers"),
    "run_id": dict(help="a name for this load"),
    "changes": dict(help="Parquet file or folder of captured changes"),
    "logs": dict(help="folder of cdc_orders.parquet and cdc_customers.parquet"),
    "first_day": dict(type=date.fromisoformat, help="as yyyy-mm-dd"),
    "last_day": dict(type=date.fromisoformat, help="as yyyy-mm-dd, included"),
    "--cutoff": dict(
        type=date.fromisoformat, help="leave out this day and all later ones"
    ),
    "months": dict(nargs="+", type=int, metavar="yyyymm"),
    "query": dict(help="a Spark SQL statement"),
    "job": dict(help="a name from 'starmill jobs'"),
    "data_dir": dict(help="folder of <table>.parquet inputs"),
    "--output": dict(help="where a job that takes one publishes its tables or model"),
    "--strict": dict(
        action="store_true", help="fail on bad data instead of quarantining it"
    ),
    "--export": dict(action="store_true", help="also write the flat sales table"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("jobs", help="List the jobs that 'run' takes.").set_defaults(
        action=None
    )
    for action in _COMMANDS:
        name = action.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for argument, options in _ARGUMENTS.items():
            if argument.lstrip("-") in inspect.signature(action).parameters:
                command.add_argument(argument, **options)
        if action.__annotations__["return"] == "DataFrame":
            command.add_argument("--show", type=int, default=50, help="rows to print")
            command.add_argument(
                "--save", help="write the whole result to this new folder instead"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    arguments = vars(parser.parse_args(argv))
    action, show, save = (
        arguments.pop(name, None) for name in ("action", "show", "save")
    )
    if action is None:
        for name, job in all_jobs().items():
            print(f"{name:40} {job.__doc__}")
        return 0
    if action is run:
        job = all_jobs().get(arguments["job"]) or parser.error(
            f"no job {arguments['job']}"
        )
        if arguments["output"] and "output" not in inspect.signature(job).parameters:
            parser.error(
                f"{arguments['job']} takes no --output; use --save to keep its result"
            )

    try:
        result = action(SparkSession.getActiveSession() or build_session(), **arguments)
    except (ConstraintViolation, ReconciliationError, FileNotFoundError) as error:
        print(f"starmill: {error}", file=sys.stderr)
        return 1
    if save:
        result.write.parquet(save)
    elif result is not None:
        result.show(show, truncate=False)
    return 0
