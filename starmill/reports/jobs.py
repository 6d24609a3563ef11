"""Report jobs. Each computes its report directly from a directory of staged Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmill import schemas
from starmill.reports import (
    customers,
    delivery,
    orders,
    products,
    revenue,
    sellers,
    standard,
)
from starmill.session import union_by_name
from starmill.sources.scratch import materialize
from starmill.sources.staging import Staging
from starmill.sources.store import Store
from starmill.star.dimensions import MEMBER_BUILDERS
from starmill.star.geography import clean_address_points, compute_prefix_centres
from starmill.star.sales import StagedSales


def reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's row count and total revenue."""
    return standard.reconciliation(StagedSales.from_parquet(spark, data_dir))


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue by purchase month."""
    return standard.revenue_by_month(StagedSales.from_parquet(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by revenue."""
    return standard.top_categories(StagedSales.from_parquet(spark, data_dir))


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of purchasing accounts and revenue by customer state."""
    return standard.revenue_by_state(StagedSales.from_parquet(spark, data_dir))


def delivery_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean delivery time and the share of late order lines by customer state."""
    return standard.delivery_by_state(StagedSales.from_parquet(spark, data_dir))


def score_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean review score by delivery delay."""
    return standard.score_by_lateness(StagedSales.from_parquet(spark, data_dir))


def revenue_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and its share of the total by primary payment type."""
    return standard.revenue_by_payment(StagedSales.from_parquet(spark, data_dir))


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sellers by revenue."""
    return standard.top_sellers(StagedSales.from_parquet(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with its running total and growth."""
    return standard.monthly_trend(StagedSales.from_parquet(spark, data_dir))


def trend_without_test_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly and yearly growth, excluding months with only test traffic."""
    return revenue.compute_trend_without_test_months(
        StagedSales.from_parquet(spark, data_dir)
    )


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series of orders and revenue for identifying promotion peaks."""
    return revenue.compute_daily_revenue(StagedSales.from_parquet(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and distinct orders by year, state, category and payment type, with subtotals."""
    return revenue.build_revenue_cube(StagedSales.from_parquet(spark, data_dir))


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fact table to one row per order."""
    return orders.summarize_orders(StagedSales.from_parquet(spark, data_dir))


def payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's payments across its lines, exact to the cent."""
    staging = Staging.from_parquet(spark, data_dir)
    return orders.allocate_payments(StagedSales(staging), staging[schemas.STG_PAYMENTS])


def instalment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each payment type's value by number of instalments."""
    return orders.compute_instalment_mix(
        Staging.from_parquet(spark, data_dir)[schemas.STG_PAYMENTS]
    )


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohort retention by month of first purchase."""
    return customers.compute_cohorts(StagedSales.from_parquet(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value."""
    return customers.compute_rfm_scores(
        customers.compute_rfm_metrics(StagedSales.from_parquet(spark, data_dir))
    )


def distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save HyperLogLog sketches and estimate distinct orders and buyers by month and state."""
    sketches = customers.buyer_sketches(StagedSales.from_parquet(spark, data_dir))
    return customers.estimate_distinct_buyers(
        Store(spark).save("buyer_sketches", sketches)
    )


def identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts by buyer using their current and historical person ids."""
    staging = Staging.from_parquet(spark, data_dir)
    return customers.resolve_identity_groups(
        union_by_name([staging[schemas.STG_CUSTOMERS], staging[schemas.CDC_CUSTOMERS]])
    )


def seller_cumulative_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure revenue concentration with each seller's rank, share and cumulative share."""
    return sellers.compute_cumulative_share(StagedSales.from_parquet(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate every seller on revenue, shipping deadlines, late deliveries and reviews."""
    staging = Staging.from_parquet(spark, data_dir)
    return sellers.build_scorecard(
        StagedSales(staging), MEMBER_BUILDERS[schemas.DIM_SELLER](staging)
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products for each category and year."""
    return products.rank_top_products(StagedSales.from_parquet(spark, data_dir))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs frequently bought together, with their lift."""
    return products.find_frequent_product_pairs(
        StagedSales.from_parquet(spark, data_dir)
    )


def stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly median and 90th percentile of approval, handling, transit and total time."""
    return delivery.compute_stage_duration_quantiles(
        Staging.from_parquet(spark, data_dir)[schemas.STG_ORDERS]
    )


def route_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return p50, p90 and p99 delivery days for each route (seller state to customer state)."""
    return delivery.compute_route_quantiles(StagedSales.from_parquet(spark, data_dir))


def delivery_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return freight, delivery time and late rate by distance between seller and customer."""
    staging = Staging.from_parquet(spark, data_dir)
    prefix_centres = materialize(
        compute_prefix_centres(clean_address_points(staging[schemas.STG_GEOLOCATION]))
    )
    return delivery.summarize_by_distance(StagedSales(staging), prefix_centres)


def open_orders_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily delivery backlog: open orders, overdue orders and open order revenue."""
    return delivery.compute_daily_backlog(StagedSales.from_parquet(spark, data_dir))
