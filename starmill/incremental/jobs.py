"""Incremental jobs. Each replays the history in a folder of Parquet tables into a new store."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr

from starmill import schemas
from starmill.functions.times import parse_time
from starmill.incremental import customers, fact_loads, orders, summaries
from starmill.incremental.stored_fact import DuplicateLoad, append_lines
from starmill.operators.diff import diff_tables
from starmill.plans import star_load
from starmill.reports.measures import compute_control_totals, line_count, revenue
from starmill.schemas import DIM_CUSTOMER, FACT_SALES, GRAIN, TIME, TOTAL
from starmill.session import run_concurrently, create_local_dataframe, union_by_name
from starmill.sources.replay import split_into_batches
from starmill.sources.scratch import materialize
from starmill.sources.staging import Staging
from starmill.sources.store import Store
from starmill.star.dimensions import CUSTOMER_ATTRIBUTES, MEMBER_BUILDERS
from starmill.star.fact import LINE_COLUMNS, accepted, keyed_lines
from starmill.star.sales import StagedSales, StoredSales

_CONTROL_TOTALS = f"lignes_fait bigint, ca_total {TOTAL}"


def _create_dimension_store(staging: Staging) -> Store:
    store = Store(staging.spark)
    with store.load() as load:
        star_load.write_dimensions(load, staging)
    return store


def _batch_with_redelivery(changes: DataFrame) -> list[DataFrame]:
    """Split a CDC log into batches by capture time, repeating the last to simulate redelivery."""
    batches = split_into_batches(changes)
    return [*batches, batches[-1]]


def guarded_appends(
    spark: SparkSession, data_dir: str, split_date_key: int = 20180101
) -> DataFrame:
    """Append early fact lines twice, then all, then the rest; batches with duplicates must fail."""
    staging = Staging.from_parquet(spark, data_dir)
    store = _create_dimension_store(staging)
    lines = materialize(
        accepted(keyed_lines(staging, store.snapshot())).selectExpr(*LINE_COLUMNS)
    )
    early_lines = lines.filter(f"date_key < {split_date_key}")
    late_lines = lines.filter(f"date_key >= {split_date_key}")

    attempts = []
    for attempt, batch in enumerate(
        [early_lines, early_lines, lines, late_lines], start=1
    ):
        try:
            with store.load() as load:
                append_lines(load, batch)
            n_conflicts = 0
        except DuplicateLoad as error:
            n_conflicts = error.n_conflicts
        control_totals = compute_control_totals(store.read(FACT_SALES))
        batch_size, totals = run_concurrently(
            spark, [batch.count, control_totals.first]
        )
        attempts.append((attempt, batch_size, n_conflicts, n_conflicts == 0, *totals))
    attempt_schema = (
        "attempt int, n_offered bigint, n_conflicts bigint, accepted boolean"
    )
    return create_local_dataframe(
        spark, attempts, f"{attempt_schema}, {_CONTROL_TOTALS}"
    )


def watermark_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table in four runs using a purchase time watermark; the last is a no-op."""
    staging = Staging.from_parquet(spark, data_dir)
    store = _create_dimension_store(staging)
    cutoffs = (date(2017, 7, 1), date(2018, 1, 1), date.max, date.max)
    runs = []
    for run_no, cutoff in enumerate(cutoffs, start=1):
        n_added = fact_loads.load_increment(store, staging, cutoff)
        snapshot = store.snapshot()
        totals = compute_control_totals(snapshot.read(FACT_SALES)).first()
        runs.append((run_no, n_added, *totals, fact_loads.watermark(snapshot)))
    schema = f"run_no int, n_added bigint, {_CONTROL_TOTALS}, watermark {TIME}"
    return create_local_dataframe(spark, runs, schema)


def merged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order CDC log into the stored orders, batch by batch."""
    staging = Staging.from_parquet(spark, data_dir)
    store = Store(spark)
    orders.initialize_orders(store, staging[schemas.STG_ORDERS])
    for batch in _batch_with_redelivery(staging[schemas.CDC_ORDERS]):
        orders.merge_order_changes(store, batch)
    return orders.get_current_orders(store.snapshot())


def merged_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order CDC log into the fact table and return the merge action for each line."""
    staging = Staging.from_parquet(spark, data_dir)
    store = star_load.create_temp_star_store(staging)
    fact_before = store.read(FACT_SALES)
    fact_loads.merge_order_changes(store, staging, staging[schemas.CDC_ORDERS])

    snapshot = store.snapshot()
    delay_columns = ("delai_livraison", "retard_livraison")
    compare_columns = ("date_key", "customer_key", "status_key", *delay_columns)
    columns = (*GRAIN, *compare_columns, "montant_total")
    lines = (
        diff_tables(
            fact_before.select(*columns),
            snapshot.read(FACT_SALES).select(*columns),
            GRAIN,
            compare_columns,
        )
        .selectExpr(*GRAIN, "action", "coalesce(new, old) AS line")
        .select(*GRAIN, "action", "line.*")
    )
    output_columns = (
        "action",
        "date_key",
        "customer_id",
        "statut",
        *delay_columns,
        "montant_total",
    )
    return StoredSales(snapshot).described(lines, *GRAIN, *output_columns)


def late_reviews(spark: SparkSession, data_dir: str, grace_days: int = 7) -> DataFrame:
    """Merge late-arriving reviews into the fact table; return the lines whose score increased."""
    staging = Staging.from_parquet(spark, data_dir)
    reviews = staging[schemas.STG_REVIEWS]
    response_days = datediff(
        parse_time("review_answer_timestamp"), parse_time("review_creation_date")
    )
    is_late = (response_days > grace_days).eqNullSafe(True)
    initial_staging = staging.replacing({schemas.STG_REVIEWS: reviews.filter(~is_late)})
    store = star_load.create_temp_star_store(initial_staging)
    updated_lines = fact_loads.merge_reviews(store, reviews.filter(is_late))
    return updated_lines.join(
        store.read(FACT_SALES).select(*GRAIN, "note_avis"), list(GRAIN)
    )


def reloaded_months(
    spark: SparkSession, data_dir: str, months: Collection[int] = (201711, 201712)
) -> DataFrame:
    """Backfill selected fact table months from corrected orders; return totals for all months."""
    staging = Staging.from_parquet(spark, data_dir)
    store = star_load.create_temp_star_store(staging)
    corrected_orders = orders.apply_change_log(
        staging[schemas.STG_ORDERS], staging[schemas.CDC_ORDERS]
    )
    staging = staging.replacing({schemas.STG_ORDERS: materialize(corrected_orders)})
    fact_loads.reload_months(store, staging, months)
    return (
        StoredSales(store.snapshot())
        .lines("annee", "mois", "est_livree", "montant_total")
        .groupBy("annee", "mois")
        .agg(
            expr("annee * 100 + mois").isin(list(months)).alias("reloaded"),
            line_count(),
            F.sum("est_livree").alias("nb_livrees"),
            revenue(),
        )
    )


def adjusted_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update revenue by month and status from the order CDC log; return a snapshot per batch."""
    staging = Staging.from_parquet(spark, data_dir)
    store = Store(spark)
    summaries.initialize_monthly_revenue(store, staging)
    batches = split_into_batches(staging[schemas.CDC_ORDERS])
    snapshots = []
    for batch in batches:
        snapshots.append(store.read(summaries.MONTHLY_REVENUE))
        summaries.adjust_monthly_revenue(store, batch)
    summaries.adjust_monthly_revenue(store, batches[-1])
    snapshots.append(store.read(summaries.MONTHLY_REVENUE))
    return union_by_name(
        df.selectExpr(f"{n} AS batch_no", "*") for n, df in enumerate(snapshots)
    )


def upserted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customer dimension from its CDC log; return the merge action for each member."""
    staging = Staging.from_parquet(spark, data_dir)
    store = Store(spark)
    with store.load() as load:
        star_load.write_dimension(load, staging, DIM_CUSTOMER)
    dim_before = store.read(DIM_CUSTOMER)
    for batch in _batch_with_redelivery(staging[schemas.CDC_CUSTOMERS]):
        customers.upsert_customers(store, batch)
    dim_after = store.read(DIM_CUSTOMER)
    return diff_tables(
        dim_before, dim_after, ["customer_id"], CUSTOMER_ATTRIBUTES
    ).selectExpr(
        "new.customer_key",
        "old.customer_key AS first_key",
        "customer_id",
        *[f"new.{attribute}" for attribute in CUSTOMER_ATTRIBUTES],
        "action",
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the SCD Type 2 history of customer addresses."""
    staging = Staging.from_parquet(spark, data_dir)
    members = MEMBER_BUILDERS[DIM_CUSTOMER](staging)
    with Store(spark).load() as load:
        customers.write_history(load, members, staging[schemas.CDC_CUSTOMERS])
    return load.read(customers.HISTORY)


def sales_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each sale to the customer's location as of the purchase time."""
    staging = Staging.from_parquet(spark, data_dir)
    states = customers.all_states(
        MEMBER_BUILDERS[DIM_CUSTOMER](staging), staging[schemas.CDC_CUSTOMERS]
    )
    return customers.sales_as_of(
        StagedSales(staging), customers.build_scd2_versions(states)
    )
