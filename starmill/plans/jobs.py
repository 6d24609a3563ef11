"""End-to-end jobs over a directory of Parquet tables.

Tables are published under ``output``, which defaults to a new path in the shared scratch directory.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from starmill.functions.numbers import total
from starmill.plans import publish, refresh, routine, star_load
from starmill.plans.resumable import load_star_in_stages
from starmill.reports import periods
from starmill.reports.revenue import aggregate_sales_by_day
from starmill.schemas import FACT_SALES, SALES_EXPORT
from starmill.session import union_by_name
from starmill.sources.jobs import materialize_landing_files
from starmill.sources.replay import CUTOFFS
from starmill.sources.scratch import new_scratch_path
from starmill.sources.staging import Staging
from starmill.sources.store import Store
from starmill.star.sales import StoredSales

# Inclusive date ranges: a promotion day, its month, a year boundary, and a month without sales.
DASHBOARD_PERIODS = (
    (date(2017, 11, 24), date(2017, 11, 24)),
    (date(2017, 11, 1), date(2017, 11, 30)),
    (date(2017, 12, 18), date(2018, 1, 7)),
    (date(2016, 11, 1), date(2016, 11, 30)),
)


def full_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the whole warehouse from the landing CSV files and summarise it by month."""
    csv_dir = materialize_landing_files(spark, data_dir).folder
    output = output or new_scratch_path(spark, "warehouse")
    return refresh.build_monthly_overview(
        refresh.refresh_warehouse(spark, csv_dir, output)
    )


def load_star(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load and validate the star schema; return each table's row, key and used-member counts."""
    with Store(spark, output).load(fresh=True) as load:
        star_load.load_star(load, Staging.from_parquet(spark, data_dir))
    return load.read(star_load.STAR_COUNTS)


def publish_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the nine reports from one star schema snapshot; return their row counts and revenue."""
    star = star_load.build_validated_star(Staging.from_parquet(spark, data_dir))
    with Store(spark, output).load() as load:
        publish.publish_reports(load, star)
    return load.read(publish.REPORT_TOTALS)


def sales_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the fact table with its dimension attributes as one denormalized table."""
    star = star_load.build_validated_star(Staging.from_parquet(spark, data_dir))
    with Store(spark, output).load() as load:
        publish.export_sales(load, star)
    return load.read(SALES_EXPORT)


def period_sales(
    spark: SparkSession,
    data_dir: str,
    date_ranges: Sequence[tuple[date, date]] = DASHBOARD_PERIODS,
) -> DataFrame:
    """Report sales by customer state for each date range, from both the star schema and the export.

    Only the month partitions that overlap each range are read.
    """
    with Store(spark).load() as load:
        star_load.load_star(load, Staging.from_parquet(spark, data_dir))
        publish.export_sales(load, star=load)
    reports_by_source = {
        FACT_SALES.name: periods.from_star,
        SALES_EXPORT: periods.from_export,
    }
    return union_by_name(
        build_report(load, first_day, last_day).selectExpr(
            f"'{name}' AS source",
            f"DATE '{first_day}' AS first_day",
            f"DATE '{last_day}' AS last_day",
            "*",
        )
        for name, build_report in reports_by_source.items()
        for first_day, last_day in date_ranges
    )


def routine_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run an initial load, three incremental loads and a rerun of the last one.

    Returns the monthly totals by customer state after each run.
    """
    staging = Staging.from_parquet(spark, data_dir)
    store = Store(spark, output)
    routine.start_warehouse(store, staging, date(2017, 7, 1))
    snapshots = []
    for cutoff in (*CUTOFFS, None):
        snapshots.append(store.snapshot())
        routine.update_warehouse(store, staging, cutoff)
    routine.update_warehouse(store, staging)
    return union_by_name(
        StoredSales(star)
        .orders("annee", "mois", "etat_client", "est_livree", "nb_lignes", "ca")
        .selectExpr(f"{run_no} AS run_no", "*", "etat_client AS etat")
        .groupBy("run_no", "annee", "mois", "etat")
        .agg(
            F.sum("nb_lignes").alias("nb_lignes"),
            count("*").alias("nb_commandes"),
            expr("sum(est_livree * nb_lignes)").alias("nb_livrees"),
            total("ca").alias("ca"),
        )
        for run_no, star in enumerate([*snapshots, store.snapshot()])
    )


def restart_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failures in a resumable load, then finish it and return daily sales.

    The load is interrupted after the dimensions stage and again before the fact stage commits.
    """
    store = Store(spark)
    run_load = partial(
        load_star_in_stages, store, Staging.from_parquet(spark, data_dir), "drill"
    )

    def interrupt_at(failure_point: str, event: str) -> None:
        if event == failure_point:
            raise InterruptedError(event)

    for failure_point in ("dimensions finished", "fact written"):
        with suppress(InterruptedError):
            run_load(partial(interrupt_at, failure_point))
    run_load()
    return aggregate_sales_by_day(StoredSales(store.snapshot()))
