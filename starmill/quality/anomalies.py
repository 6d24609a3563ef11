"""Row-level anomaly reports for source data owners."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    shiftright,
    when,
)

from starmill.functions.numbers import ratio, total
from starmill.functions.text import folded, is_blank, is_not_blank
from starmill.functions.times import parse_time
from starmill.operators.joins import lookup_join
from starmill.operators.quantiles import quantile_position, compute_order_statistics
from starmill.operators.windows import max_before, with_running
from starmill.schemas import (
    DIM_DATE,
    GRAIN,
    STG_ITEMS,
    STG_ORDERS,
    STG_PRODUCTS,
    STG_REVIEWS,
    TOTAL,
)
from starmill.session import union_by_name
from starmill.sources.staging import Staging
from starmill.star.calendar import build_calendar
from starmill.star.dimensions import DELIVERED, unparseable_measure_flags
from starmill.star.orders import with_parsed_times
from starmill.star.sales import Sales

_ORDER_STAGE_COLUMNS = ("purchased_at", "approved_at", "shipped_at", "delivered_at")


def rule_violations(staging: Staging) -> DataFrame:
    """Return one row per raw record and business rule it violates."""
    out_of_order_conditions = [
        col(later) < col(earlier)
        for earlier, later in combinations(_ORDER_STAGE_COLUMNS, 2)
    ]
    item_rules = {
        "price_not_positive": col("price") <= 0,
        "freight_negative": col("freight_value") < 0,
    }
    product_rules = {
        "no_category": is_blank("product_category_name"),
        "unreadable_number": reduce(or_, unparseable_measure_flags().values()),
    }
    order_rules = {
        "unreadable_time": col("n_unreadable") > 0,
        "times_out_of_order": reduce(or_, out_of_order_conditions),
        "delivered_without_time": isnull("delivered_at")
        & (folded("order_status") == DELIVERED),
    }
    review_rules = {"score_out_of_range": ~col("review_score").between(1, 5)}
    return union_by_name(
        [
            _find_rule_violations(
                staging[STG_ITEMS], item_rules, item_no="order_item_id"
            ),
            _find_rule_violations(staging[STG_PRODUCTS], product_rules),
            _find_rule_violations(with_parsed_times(staging[STG_ORDERS]), order_rules),
            _find_rule_violations(staging[STG_REVIEWS], review_rules),
        ]
    ).filter("rule IS NOT NULL")


def _find_rule_violations(
    df: DataFrame, rules: Mapping[str, Column], item_no: str = "int(NULL)"
) -> DataFrame:
    violated_rules = array(
        *[when(is_violated, rule) for rule, is_violated in rules.items()]
    )
    return df.select(
        explode(violated_rules).alias("rule"),
        col(df.columns[0]).alias("row_id"),
        expr(item_no).alias("item_no"),
    )


def find_city_spelling_variants(addresses: DataFrame) -> DataFrame:
    """Find cities with multiple spellings within a state, and the most frequent spelling of each."""
    return (
        addresses.filter("ville IS NOT NULL")
        .groupBy("etat", "ville")
        .agg(count("*").alias("n"))
        .groupBy("etat", folded("ville").alias("ville_pliee"))
        .agg(
            count("*").alias("n_spellings"),
            F.sum("n").alias("n_members"),
            expr("min(struct(-n, ville)).ville AS ville_usuelle"),
            F.max("n").alias("n_usual"),
        )
        .filter("n_spellings > 1")
    )


def find_price_outliers(items: DataFrame, factor: int = 20) -> DataFrame:
    """Find raw order lines priced at least ``factor`` times their product's median price.

    A misplaced decimal point passes every other check and inflates revenue. The median is exact
    and computed over positive prices, using the lower middle value for an even count.
    """
    priced_items = items.filter(is_not_blank("product_id") & (col("price") > 0))
    median_prices = compute_order_statistics(
        priced_items,
        ["product_id"],
        "price",
        bins=[expr("price DIV 1000")],
        usual_price=quantile_position(1, 2),
    )
    return (
        lookup_join(
            priced_items.select(*GRAIN, "product_id", "seller_id", "price"),
            median_prices,
            "product_id",
        )
        .filter(col("price") >= col("usual_price") * factor)
        .withColumn("times_usual", ratio("price", "usual_price"))
    )


def find_change_log_gaps(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Find missing ``change_id`` ranges in each CDC log, which indicate uncaptured changes."""
    change_ids = union_by_name(
        log.select(lit(name).alias("log_name"), "change_id")
        for name, log in logs.items()
    )
    return (
        with_running(
            change_ids.distinct(),
            ["log_name"],
            ["change_id"],
            shiftright("change_id", 16),
            previous=max_before("change_id"),
        )
        .selectExpr(
            "log_name",
            "previous + 1 AS first_missing",
            "change_id - 1 AS last_missing",
            "change_id - previous - 1 AS n_missing",
        )
        .filter("n_missing > 0")
    )


def find_payment_mismatches(sales: Sales, payments: DataFrame) -> DataFrame:
    """Find orders whose total payments do not exactly match their revenue."""
    payment_totals = (
        payments.filter(is_not_blank("order_id"))
        .groupBy("order_id")
        .agg(total("payment_value").alias("paid"))
    )
    return (
        sales.orders("order_id", "ca")
        .join(payment_totals, "order_id", "full")
        .filter("ca IS DISTINCT FROM paid")
        .selectExpr(
            "*",
            f"CAST(coalesce(paid, 0) - coalesce(ca, 0) AS {TOTAL}) AS difference",
            """CASE WHEN ca IS NULL THEN 'no_fact_rows' WHEN paid IS NULL THEN 'no_payment'
                    WHEN paid > ca THEN 'overpaid' ELSE 'underpaid' END AS finding""",
        )
    )


def compute_calendar_coverage(orders: DataFrame) -> DataFrame:
    """Return the date dimension with the number of staged order rows per purchase date.

    Dates with no orders suggest missing source extracts.
    """
    purchase_date = (
        parse_time("order_purchase_timestamp").cast("date").alias("full_date")
    )
    daily_counts = orders.groupBy(purchase_date).agg(count("*").alias("n_orders"))
    return (
        build_calendar(orders.sparkSession)
        .join(daily_counts, "full_date", "left")
        .selectExpr(*DIM_DATE.columns, "coalesce(n_orders, 0) AS n_orders")
    )
