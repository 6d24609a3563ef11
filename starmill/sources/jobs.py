"""Ingestion jobs. Each takes a directory whose ``csv_lines`` table holds the source files.

Tables are published to the store at ``output``, by default a new store in the shared directory.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmill.schemas import CSV_DAMAGED_LINES, CSV_LINES, DATASETS
from starmill.session import run_concurrently, union_by_name
from starmill.sources import ingest
from starmill.sources.landing import LandingZone, write_landing_files
from starmill.sources.recovery import recover_reviews
from starmill.sources.scratch import create_working_folder
from starmill.sources.staging import Staging
from starmill.sources.store import Store


def materialize_landing_files(
    spark: SparkSession, data_dir: str, datasets: Collection[str] = tuple(DATASETS)
) -> LandingZone:
    """Write the files stored in ``csv_lines`` to a new landing zone."""
    lines = Staging.from_parquet(spark, data_dir)[CSV_LINES]
    return write_landing_files(lines, create_working_folder(spark), datasets)


def _ingest(store: Store, data_dir: str, dataset: str) -> DataFrame:
    with store.load() as load:
        ingest.land_dataset(
            load, materialize_landing_files(store.spark, data_dir, [dataset]), dataset
        )
    return load.read(DATASETS[dataset])


def load_staging(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest all eight datasets into staging and count files, loaded records and rejects."""
    with Store(spark, output).load(fresh=True) as load:
        ingest.ingest_all_datasets(load, materialize_landing_files(spark, data_dir))
    return load.read(ingest.LOAD_COUNTS)


def file_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile each source file, from physical lines to loaded rows."""
    audit = ingest.audit_files(materialize_landing_files(spark, data_dir))
    return Store(spark, output).save("file_audit", audit)


def redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate records from an earlier file."""
    return ingest.find_redeliveries(materialize_landing_files(spark, data_dir))


def ingest_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the customer files, preserving leading zeros in zip prefixes."""
    return _ingest(Store(spark, output), data_dir, "customers")


def ingest_sellers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the seller files, preserving leading zeros in zip prefixes."""
    return _ingest(Store(spark, output), data_dir, "sellers")


def ingest_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the product files. Sizes and counts remain strings until the dimension load."""
    return _ingest(Store(spark, output), data_dir, "products")


def ingest_translations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the English translations of the product category names."""
    return _ingest(Store(spark, output), data_dir, "category_translation")


def ingest_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the order files. Timestamps remain strings, so malformed ones cause no rejects."""
    return _ingest(Store(spark, output), data_dir, "orders")


def ingest_order_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the order line files, with integer item numbers and decimal amounts."""
    return _ingest(Store(spark, output), data_dir, "order_items")


def ingest_payments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the payment files, with integer counts and decimal amounts."""
    return _ingest(Store(spark, output), data_dir, "order_payments")


def ingest_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the review files, preserving line breaks, quotes and commas in comments."""
    return _ingest(Store(spark, output), data_dir, "order_reviews")


def recovered_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all review files, including ``csv_damaged_lines``, tolerating malformed quoting."""
    staging = Staging.from_parquet(spark, data_dir)
    tables = [
        staging[t].filter("dataset = 'order_reviews'")
        for t in (CSV_LINES, CSV_DAMAGED_LINES)
    ]
    return union_by_name(
        run_concurrently(spark, [partial(recover_reviews, lines) for lines in tables])
    )
