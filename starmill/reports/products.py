"""Product ranking and market basket analysis reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, expr, rank

from starmill.functions.numbers import percent
from starmill.operators.pairs import find_frequent_pairs
from starmill.sources.scratch import materialize
from starmill.star.sales import Sales


def rank_top_products(sales: Sales, limit: int = 10) -> DataFrame:
    """Return the top products per category and year, with their share of the group's revenue.

    Spark applies the limit in every task before the window's shuffle, so even a skewed category
    shuffles only a few rows per task.
    """
    group_keys = ["annee", "categorie_en"]
    totals = sales.totals(*group_keys, "product_id").withColumnRenamed(
        "nb_lignes", "articles_vendus"
    )
    products = materialize(
        totals.select(*group_keys, "product_id", "articles_vendus", "ca")
    )
    category_totals = products.groupBy(*group_keys).agg(F.sum("ca").alias("whole"))
    category_window = Window.partitionBy(*group_keys)
    row_number = F.row_number().over(category_window.orderBy(desc("ca"), "product_id"))
    return (
        products.withColumn("place", row_number)
        .filter(f"place <= {limit}")
        .withColumn(
            "rang", rank().over(category_window.orderBy(desc("ca"))).cast("bigint")
        )
        .join(category_totals, group_keys)
        .select(*products.columns, "rang", percent("ca", "whole").alias("part_pct"))
    )


def find_frequent_product_pairs(sales: Sales, min_orders: int = 2) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    baskets = materialize(
        sales.lines("order_id", "product_id").toDF("basket", "item").distinct()
    )
    n_baskets = baskets.agg(count_distinct("basket").cast("double")).scalar()
    return (
        find_frequent_pairs(baskets, min_orders)
        .select("a", "b", "n_both", "n_a", "n_b")
        .withColumn("lift", col("n_both") * n_baskets / expr("double(n_a) * n_b"))
        .toDF("product_a", "product_b", "nb_ensemble", "nb_a", "nb_b", "lift")
    )
