"""Reduce orders, payments and reviews to order grain before they are joined to order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starmill.functions.numbers import total
from starmill.functions.text import folded, is_not_blank
from starmill.functions.times import parse_time
from starmill.operators.dedup import (
    deduplicate_by_key,
    deduplicate_and_drop_conflicts,
    with_row_hash,
)
from starmill.star.calendar import with_day_attributes
from starmill.star.dimensions import DELIVERED

ORDER_TIMES = {
    "purchased_at": "order_purchase_timestamp",
    "approved_at": "order_approved_at",
    "shipped_at": "order_delivered_carrier_date",
    "delivered_at": "order_delivered_customer_date",
    "estimated_at": "order_estimated_delivery_date",
}
# Terminal statuses: no delivery is pending.
CLOSED_STATUSES = (DELIVERED, "canceled", "out_of_stock")


def order_time_columns() -> dict[str, Column]:
    """Return expressions that parse a raw order's five timestamps, keyed by output column name."""
    return {name: parse_time(raw_col) for name, raw_col in ORDER_TIMES.items()}


def with_parsed_times(orders: DataFrame) -> DataFrame:
    """Add the five parsed timestamps and a count of non-blank values that failed to parse."""
    n_unparseable = " + ".join(
        f"IF(trim({raw_col}) != '' AND {name} IS NULL, 1, 0)"
        for name, raw_col in ORDER_TIMES.items()
    )
    return orders.withColumns(order_time_columns()).selectExpr(
        "*", f"{n_unparseable} AS n_unreadable"
    )


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate raw orders by ``order_id``, dropping blank and conflicting ids."""
    return deduplicate_and_drop_conflicts(
        orders.filter(is_not_blank("order_id")), ["order_id"]
    )


def parse_orders(orders: DataFrame) -> DataFrame:
    """Drop rows with a blank id, hash the raw values, then parse the status and timestamps."""
    status_cols = {
        "statut": folded("order_status"),
        "has_status": is_not_blank("order_status"),
    }
    return (
        with_row_hash(orders.filter(is_not_blank("order_id")), ["order_id"])
        .withColumns(status_cols | order_time_columns())
        .drop("order_status", *ORDER_TIMES.values())
    )


def with_order_days(parsed_orders: DataFrame) -> DataFrame:
    """Add the purchase date, its attributes, and delivery lead time and delay in calendar days."""
    return with_day_attributes(
        parsed_orders.selectExpr(
            "*",
            "date(purchased_at) AS full_date",
            "datediff(delivered_at, purchased_at) AS delai_livraison",
            "datediff(delivered_at, estimated_at) AS retard_livraison",
        )
    )


def build_order_headers(parsed_orders: DataFrame) -> DataFrame:
    """Deduplicate ``parse_orders`` output by id, adding date columns and ``order_conflicting``."""
    orders = deduplicate_by_key(parsed_orders, ["order_id"]).withColumnRenamed(
        "conflicting", "order_conflicting"
    )
    return with_order_days(orders.drop("n_rows"))


def sum_payments_by_type(payments: DataFrame) -> DataFrame:
    """Sum payments by order and payment type; blank types are grouped under null."""
    return (
        payments.filter(is_not_blank("order_id"))
        .groupBy("order_id", folded("payment_type").alias("type_paiement"))
        .agg(total("payment_value").alias("montant"))
    )


def get_main_payment_types(payments: DataFrame) -> DataFrame:
    """Return the payment type with the highest total for each order.

    Ties are broken lexicographically by type. Null totals and the null type sort last.
    """
    sort_key = (
        "isnull(montant), -montant AS negated, isnull(type_paiement), type_paiement"
    )
    return (
        sum_payments_by_type(payments)
        .groupBy("order_id")
        .agg(expr(f"min(struct({sort_key})) AS main"))
        .selectExpr("order_id", "main.type_paiement", "-main.negated AS montant")
    )


def get_max_review_scores(reviews: DataFrame) -> DataFrame:
    """Return the highest review score for each order."""
    return (
        reviews.filter(is_not_blank("order_id"))
        .groupBy("order_id")
        .agg(F.max("review_score").alias("review_score"))
    )
