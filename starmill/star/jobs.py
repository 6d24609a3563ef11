"""Jobs that each build one star schema table from a directory of staged Parquet tables.

Tables are published to the store at ``output``, which defaults to a new store in the shared folder.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmill import schemas
from starmill.operators.constraints import enforce
from starmill.plans import star_load
from starmill.session import run_concurrently
from starmill.sources.scratch import materialize, working_scope
from starmill.sources.staging import Staging
from starmill.sources.store import Store
from starmill.star import dimensions, fact, orders
from starmill.star.geography import DIM_GEOGRAPHY, conform_geography
from starmill.star.sales import StagedSales, StoredSales


def _load_dimension(store: Store, data_dir: str, dimension: schemas.Table) -> DataFrame:
    staging = Staging.from_parquet(store.spark, data_dir)
    with store.load() as load:
        if schemas.FACT_SALES.name in load.tables:
            raise ValueError(
                f"A stored fact points to {dimension.name}: reload the whole star"
            )
        star_load.write_dimension(load, staging, dimension)
        steps = [partial(enforce, load.read, [dimension])]
        if dimension in dimensions.STAGING_TABLE_BY_DIMENSION:
            steps.append(
                partial(star_load.write_dimension_rejects, load, staging, dimension)
            )
        run_concurrently(store.spark, steps)
    return load.read(dimension)


def dim_customer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load one cleaned member per customer account, quarantining blank and conflicting ids."""
    return _load_dimension(Store(spark, output), data_dir, schemas.DIM_CUSTOMER)


def dim_seller(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load one cleaned member per seller, quarantining blank and conflicting ids."""
    return _load_dimension(Store(spark, output), data_dir, schemas.DIM_SELLER)


def dim_product(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load one member per product, with Portuguese and English categories and numeric measures."""
    return _load_dimension(Store(spark, output), data_dir, schemas.DIM_PRODUCT)


def dim_order_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load one member per normalized order status, with the delivered flag."""
    return _load_dimension(Store(spark, output), data_dir, schemas.DIM_STATUS)


def dim_payment_type(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load one member per normalized payment type."""
    return _load_dimension(Store(spark, output), data_dir, schemas.DIM_PAYMENT)


def dim_geography(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load one row per zip prefix, with its median coordinates and most frequent city and state."""
    points = Staging.from_parquet(spark, data_dir)[schemas.STG_GEOLOCATION]
    with Store(spark, output).load() as load:
        load.replace(DIM_GEOGRAPHY, conform_geography(points))
        enforce(load.read, [DIM_GEOGRAPHY])
    return load.read(DIM_GEOGRAPHY)


def order_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each staged order's five timestamps and count the unparseable ones."""
    staged = Staging.from_parquet(spark, data_dir)[schemas.STG_ORDERS]
    return orders.with_parsed_times(staged).select(
        "order_id", *orders.ORDER_TIMES, "n_unreadable"
    )


def main_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments to order grain, keeping the payment type with the highest total."""
    return orders.get_main_payment_types(
        Staging.from_parquet(spark, data_dir)[schemas.STG_PAYMENTS]
    )


def best_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reviews to order grain, keeping the highest score."""
    return orders.get_max_review_scores(
        Staging.from_parquet(spark, data_dir)[schemas.STG_REVIEWS]
    )


def fact_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load and validate the fact table, and return it with its dimensions' natural keys."""
    with Store(spark, output).load(fresh=True) as load:
        star_load.write_star(load, Staging.from_parquet(spark, data_dir))
        enforce(load.read, [schemas.FACT_SALES])
    natural_keys = ("customer_id", "product_id", "seller_id", "statut", "type_paiement")
    return StoredSales(load).lines(*schemas.FACT_SALES.columns, *natural_keys)


def fact_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine every staged order line that produces no fact row, with its rejection reason."""
    staging = Staging.from_parquet(spark, data_dir)
    items = staging[schemas.STG_ITEMS]
    lines = fact.with_rejection_reason(StagedSales(staging).candidate_lines())
    with working_scope(), Store(spark, output).load() as load:
        checked_lines = materialize(lines.select(*schemas.GRAIN, "n_rows", "reason"))
        load.replace(fact.FACT_REJECTS, fact.find_rejected_lines(items, checked_lines))
        rejects = load.read(fact.FACT_REJECTS)
        star_load.reconcile_lines(
            items, checked_lines.filter("reason IS NULL"), rejects
        )
    return rejects
