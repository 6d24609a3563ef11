"""Full refresh of the star schema and its reports from a directory of CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from starmill.plans.publish import publish_reports
from starmill.plans.star_load import load_star
from starmill.quality.audit import audit_staging
from starmill.quality.cleaning import write_cleaned
from starmill.quality.profile import staging_profile
from starmill.reports.measures import line_count
from starmill.schemas import DIM_PRODUCT, FACT_SALES
from starmill.session import run_concurrently
from starmill.sources.files import HadoopFileSystem
from starmill.sources.ingest import ingest_all_datasets, report_unread_files
from starmill.sources.landing import LandingZone
from starmill.sources.scratch import working_scope
from starmill.sources.staging import Staging
from starmill.sources.store import Snapshot, Store
from starmill.star.dimensions import NO_TRANSLATION


def open_layers(spark: SparkSession, output_dir: str) -> tuple[Store, Store]:
    """Return the staging and warehouse stores under ``output_dir``."""
    return Store(spark, f"{output_dir}/staging"), Store(
        spark, f"{output_dir}/warehouse"
    )


def refresh_staging(store: Store, csv_dir: str, strict: bool = False) -> Staging:
    """Overwrite the staging layer with the CSV records, then profile and clean them."""
    if not HadoopFileSystem(store.spark, csv_dir).exists():
        raise FileNotFoundError(f"There is no folder {csv_dir}")
    landing = LandingZone(store.spark, csv_dir)
    with working_scope(), store.load(fresh=True) as load:
        report_unread_files(load, landing, strict)
        ingest_all_datasets(load, landing.cut_large_files())

    raw_staging = Staging.from_store(store.snapshot())
    with store.load() as load:
        write_profile = partial(
            load.replace_all, {"staging_profile": staging_profile(raw_staging)}
        )
        run_concurrently(
            store.spark, [write_profile, partial(write_cleaned, load, raw_staging)]
        )
    return Staging.from_store(store.snapshot())


def refresh_warehouse(
    spark: SparkSession, csv_dir: str, output_dir: str, strict: bool = False
) -> Snapshot:
    """Rebuild both layers from the raw files and return the published warehouse snapshot.

    The star schema, its quarantine tables and the reports are published atomically once all
    checks pass; until then readers see the previous refresh. With ``strict``, a constraint
    violation or an unread CSV file fails the refresh instead of being reported.
    """
    staging_store, warehouse = open_layers(spark, output_dir)
    staging = refresh_staging(staging_store, csv_dir, strict)
    if strict:
        audit_staging(staging_store, staging, strict=True)
    with warehouse.load(fresh=True) as load:
        load_star(load, staging)
        publish_reports(load, star=load)
    return warehouse.snapshot()


def build_monthly_overview(warehouse: Snapshot) -> DataFrame:
    """Return revenue, trend and order line completeness by month."""
    month_cols = ["annee", "mois"]
    product_counts = (
        warehouse.read(FACT_SALES)
        .selectExpr(
            "*",
            "int(date_key DIV 10000) AS annee",
            "int(date_key DIV 100 % 100) AS mois",
        )
        .groupBy(*month_cols, "product_key")
        .agg(
            line_count(),
            expr("count(payment_key) paid"),
            expr("count(note_avis) rated"),
        )
    )
    translated_count = when(
        col("categorie_en") != NO_TRANSLATION, col("nb_lignes")
    ).otherwise(0)
    completeness = (
        product_counts.join(warehouse.read(DIM_PRODUCT), "product_key", "left")
        .groupBy(*month_cols)
        .agg(
            F.sum("nb_lignes").alias("nb_lignes"),
            F.sum("paid").alias("nb_payees"),
            F.sum("rated").alias("nb_notees"),
            F.sum(translated_count).alias("nb_traduites"),
        )
    )
    return (
        warehouse.read("q61_revenue_by_month")
        .join(warehouse.read("q68_monthly_trend").drop("ca"), month_cols)
        .join(completeness, month_cols)
        .orderBy(*month_cols)
    )
