"""Revenue time series and multidimensional aggregates."""

from __future__ import annotations

from decimal import Decimal
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    grouping,
    isnotnull,
    lag,
    lit,
    when,
)

from starmill.functions.numbers import growth, ratio, total
from starmill.reports.measures import line_count, order_and_revenue_aggregates, revenue
from starmill.reports.standard import revenue_by_month
from starmill.schemas import TOTAL
from starmill.star.calendar import build_calendar
from starmill.star.sales import Sales, payment_mode


def compute_trend_without_test_months(
    sales: Sales, min_share: float = 0.01
) -> DataFrame:
    """Compute MoM and YoY growth, excluding months below ``min_share`` of peak monthly orders."""
    min_orders = F.max("nb_commandes").over(Window.partitionBy()) * Decimal(
        str(min_share)
    )
    month_window = Window.orderBy(col("annee") * 12 + col("mois"))
    prior_year_revenue = F.max("ca").over(month_window.rangeBetween(-12, -12))
    previous_orders = lag("nb_commandes").over(month_window)
    return (
        revenue_by_month(sales)
        .withColumn("floor", min_orders)
        .filter("nb_commandes >= floor")
        .drop("nom_mois", "floor")
        .withColumns(
            {
                "croissance_pct": growth("ca", lag("ca").over(month_window)),
                "croissance_commandes_pct": growth("nb_commandes", previous_orders),
                "croissance_annuelle_pct": growth("ca", prior_year_revenue),
            }
        )
    )


def aggregate_sales_by_day(sales: Sales) -> DataFrame:
    """Aggregate lines, orders, distinct customer accounts and revenue for each day with sales."""
    return (
        sales.orders("date_key", "customer_id", "nb_lignes", "ca")
        .groupBy("date_key")
        .agg(
            F.sum("nb_lignes").alias("nb_lignes"),
            count("*").alias("nb_commandes"),
            count_distinct("customer_id").alias("nb_clients"),
            total("ca").alias("ca"),
        )
    )


def compute_daily_revenue(sales: Sales) -> DataFrame:
    """Compute rolling 7-day revenue and orders vs. the prior 28-day mean for each calendar day."""
    daily_sales = (
        sales.orders("full_date", "ca")
        .groupBy("full_date")
        .agg(*order_and_revenue_aggregates())
    )
    days = build_calendar(daily_sales.sparkSession).select("full_date", "est_weekend")
    date_window = Window.orderBy("full_date")
    prior_28_days = date_window.rowsBetween(-28, -1)
    order_ratio = ratio(
        col("nb_commandes") * 28, F.sum("nb_commandes").over(prior_28_days)
    )
    return (
        days.join(daily_sales, "full_date", "left")
        .fillna(0, ["nb_commandes", "ca"])
        .withColumns(
            {
                "ca_7j": F.sum("ca").over(date_window.rowsBetween(-6, 0)).cast(TOTAL),
                "ratio_28j": when(count("*").over(prior_28_days) == 28, order_ratio),
            }
        )
    )


def build_revenue_cube(sales: Sales) -> DataFrame:
    """Build a cube of lines, distinct orders and revenue by year, state, category and payment.

    An order has one year, state and payment type, so distinct counts are additive across those
    three, but it can span categories. Distinct orders are therefore counted twice, with and without
    the category, instead of for all 16 grouping sets. The other subtotals sum that small result.
    """
    additive_dims = ("annee", "etat", "mode_paiement")
    dimensions = ("annee", "etat", "categorie_en", "mode_paiement")
    order_columns = ("order_id", "annee", "etat_client", "type_paiement")
    base_aggregates = (
        sales.lines(*order_columns, "categorie_en", "montant_total")
        .withColumn("categorie_en", explode(array("categorie_en", lit(None))))
        .groupBy(
            "annee", col("etat_client").alias("etat"), "categorie_en", payment_mode()
        )
        .agg(line_count(), count_distinct("order_id").alias("nb_commandes"), revenue())
    )
    grouping_sets = [
        [*dims, "categorie_en"]
        for n in range(4)
        for dims in combinations(additive_dims, n)
    ]
    grouping_flags = [
        1 - grouping(name) if name in additive_dims else isnotnull(name).cast("int")
        for name in dimensions
    ]
    return (
        base_aggregates.groupingSets(grouping_sets, *dimensions)
        .agg(
            concat_ws("", *grouping_flags).alias("niveau"),
            F.sum("nb_lignes").alias("nb_lignes"),
            F.sum("nb_commandes").alias("nb_commandes"),
            total("ca").alias("ca"),
        )
        .select("niveau", *dimensions, "nb_lignes", "nb_commandes", "ca")
    )
