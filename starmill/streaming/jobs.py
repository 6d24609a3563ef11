"""Streaming jobs. Each replays a folder's recorded input in batches, with one restart."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starmill import schemas
from starmill.functions.times import parse_time
from starmill.incremental.customers import HISTORY
from starmill.plans.star_load import write_dimensions
from starmill.schemas import CDC_ORDERS, Table
from starmill.sources.files import HadoopFileSystem
from starmill.sources.landing import write_landing_files
from starmill.sources.replay import split_into_batches
from starmill.sources.scratch import create_working_folder
from starmill.sources.staging import Staging
from starmill.sources.store import Snapshot, Store
from starmill.star.dimensions import MEMBER_BUILDERS
from starmill.star.sales import StoredSales
from starmill.streaming import customers, fact, landing, orders, revenue
from starmill.streaming.runner import StreamJob, read_parquet_stream


def _replay_with_restart(
    staging: Staging,
    source: Table,
    build_job: Callable[[DataFrame], StreamJob],
    store: Store | None = None,
    arrival: Column | str = "captured_at",
) -> Snapshot:
    """Write ``source`` to an input folder in batches, restarting the job after the first one."""
    spark = staging.spark
    store = store or Store(spark)
    input_dir = create_working_folder(spark)
    first_batch, *remaining_batches = split_into_batches(staging[source], arrival)
    first_batch.write.mode("append").parquet(input_dir)
    job = build_job(read_parquet_stream(spark, input_dir, source))
    job.catch_up(store)
    with job.running(store) as query:
        for batch in remaining_batches:
            batch.write.mode("append").parquet(input_dir)
            query.processAllAvailable()
    return store.snapshot()


def csv_landing(
    spark: SparkSession, data_dir: str, dataset: str = "order_items"
) -> DataFrame:
    """Ingest CSV files that arrive in two batches, processing each file exactly once."""
    staging = Staging.from_parquet(spark, data_dir)
    lines = staging[schemas.CSV_LINES].filter(col("dataset") == dataset)
    file_hash = F.hash("file_name").cast("bigint")
    midpoint = lines.agg((F.min(file_hash) + F.max(file_hash)) / 2).first()[0] or 0

    store = Store(spark)
    landing_fs = HadoopFileSystem(spark, create_working_folder(spark))
    landing_fs.make_folder(f"dataset={dataset}")
    for batch_filter in (file_hash <= midpoint, file_hash > midpoint):
        write_landing_files(lines.filter(batch_filter), landing_fs.root, [dataset])
        landing.csv_landing(spark, landing_fs.root, dataset).catch_up(store)
    return store.read(landing.build_landing_table(dataset))


def fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table from a stream of order lines, replayed in shipping deadline order."""
    staging = Staging.from_parquet(spark, data_dir)
    store = Store(spark)
    with store.load() as load:
        write_dimensions(load, staging)
        fact.write_resolved_orders(load, staging)
    deadline = parse_time("shipping_limit_date")
    snapshot = _replay_with_restart(
        staging, schemas.STG_ITEMS, fact.fact_load, store, arrival=deadline
    )
    keys = ("sales_key", *schemas.GRAIN, "date_key")
    attributes = ("customer_id", "product_id", "seller_id", "statut", "type_paiement")
    amounts = ("prix_unitaire", "frais_port", "montant_total")
    order_metrics = ("delai_livraison", "retard_livraison", "note_avis")
    return StoredSales(snapshot).lines(*keys, *attributes, *amounts, *order_metrics)


def order_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current state of every order from the CDC stream."""
    staging = Staging.from_parquet(spark, data_dir)
    return _replay_with_restart(staging, CDC_ORDERS, orders.order_states).read(
        orders.ORDER_STATES
    )


def daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and late-arriving order changes by day, operation and status."""
    staging = Staging.from_parquet(spark, data_dir)
    return _replay_with_restart(staging, CDC_ORDERS, orders.daily_changes).read(
        orders.DAILY_CHANGES
    )


def lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead times by joining order placement events to delivery events."""
    staging = Staging.from_parquet(spark, data_dir)
    return _replay_with_restart(staging, CDC_ORDERS, orders.lead_times).read(
        orders.LEAD_TIMES
    )


def overdue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when an order passes its estimated delivery date; resolve it on delivery."""
    staging = Staging.from_parquet(spark, data_dir)
    return _replay_with_restart(staging, CDC_ORDERS, orders.overdue_alerts).read(
        orders.ALERTS
    )


def booked_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain booked revenue by day and customer state from newly placed orders."""
    staging = Staging.from_parquet(spark, data_dir)
    store = Store(spark)
    with store.load() as load:
        members = MEMBER_BUILDERS[schemas.DIM_CUSTOMER](staging)
        revenue.write_lookups(load, staging[schemas.STG_ITEMS], members)
    return _replay_with_restart(
        staging, CDC_ORDERS, revenue.booked_revenue, store
    ).read(revenue.BOOKED_REVENUE)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain effective-dated customer history from CDC, handling late-arriving changes."""
    staging = Staging.from_parquet(spark, data_dir)
    store = Store(spark)
    with store.load() as load:
        customers.initialize_history(
            load, MEMBER_BUILDERS[schemas.DIM_CUSTOMER](staging)
        )
    return _replay_with_restart(
        staging, schemas.CDC_CUSTOMERS, customers.customer_history, store
    ).read(HISTORY)
