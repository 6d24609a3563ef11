"""Revenue share and scorecard reports covering all sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, row_number

from starmill.functions.numbers import mean, percent, total
from starmill.functions.times import parse_time
from starmill.operators.windows import (
    SLICE,
    with_range_slices,
    sum_before,
    with_running,
)
from starmill.reports.measures import late_rate, line_count, revenue
from starmill.schemas import TOTAL
from starmill.star.sales import Sales


def compute_cumulative_share(sales: Sales) -> DataFrame:
    """Compute each seller's rank, revenue share and cumulative share, by descending revenue.

    Sellers are range-partitioned evenly, which also splits large groups of ties. Running totals
    are computed over distinct revenue values, then offset by each seller's position within its tie.
    """
    sellers = sales.totals("seller_id").select("seller_id", "ca")
    sellers = with_range_slices(
        sellers.selectExpr("*", "-ca AS standing"), ["standing", "seller_id"]
    )
    tie_keys = [SLICE, "standing"]
    running_totals = with_running(
        sellers.groupBy(*tie_keys).agg(
            count("*").alias("n_tied"), F.sum("ca").alias("ca_tied")
        ),
        [],
        ["standing"],
        col(SLICE),
        n_ahead=sum_before("n_tied"),
        ca_ahead=sum_before("ca_tied"),
    ).withColumn("rang", F.min("n_ahead").over(Window.partitionBy("standing")) + 1)
    tie_position = row_number().over(Window.partitionBy(*tie_keys).orderBy("seller_id"))
    total_revenue = lit(sellers.agg(total("ca")).first()[0]).cast(TOTAL)
    return (
        sellers.join(running_totals, tie_keys)
        .withColumn(
            "ca_cumule", (col("ca_ahead") + col("ca") * tie_position).cast(TOTAL)
        )
        .select("seller_id", "ca", "rang", "ca_cumule")
        .withColumn("part_pct", percent("ca", total_revenue))
        .withColumn("part_cumulee_pct", percent("ca_cumule", total_revenue))
    )


def build_scorecard(sales: Sales, sellers: DataFrame) -> DataFrame:
    """Summarize revenue, missed shipping deadlines, late deliveries and reviews per seller.

    Sellers with no sales are included. Delivery delay and review score are order-level
    attributes, so each of a seller's orders counts once.
    """
    group_keys = ("seller_id", "order_id", "retard_livraison", "note_avis")
    missed_deadline = col("shipped_at") > parse_time("shipping_limit_date")
    seller_metrics = (
        sales.lines(*group_keys, "montant_total", "shipped_at", "shipping_limit_date")
        .groupBy(*group_keys)
        .agg(line_count(), revenue(), count_if(missed_deadline).alias("n_missed"))
        .groupBy("seller_id")
        .agg(
            F.sum("nb_lignes").alias("nb_lignes"),
            total("ca").alias("ca"),
            F.sum("n_missed").alias("nb_envois_tardifs"),
            count("*").alias("nb_commandes"),
            late_rate(among="retard_livraison"),
            mean("note_avis").alias("note_moyenne"),
        )
    )
    return (
        sellers.select("seller_id", "etat")
        .join(seller_metrics, "seller_id", "left")
        .fillna(0, ["nb_lignes", "ca", "nb_envois_tardifs", "nb_commandes"])
    )
