"""Aggregation and allocation between the order grain and the order line grain."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, shiftright, when

from starmill.functions.numbers import percent, ratio, prorate, total
from starmill.functions.text import folded
from starmill.operators.skew import hot_keys, salted_join
from starmill.operators.windows import sum_before, with_running
from starmill.reports.measures import line_count
from starmill.schemas import GRAIN, TOTAL
from starmill.sources.scratch import materialize
from starmill.star.orders import sum_payments_by_type
from starmill.star.sales import Sales, payment_mode

_ORDER_LEVEL_COLUMNS = (
    "order_id",
    "date_key",
    "customer_id",
    "statut",
    "type_paiement",
    "delai_livraison",
    "retard_livraison",
    "note_avis",
)


def summarize_orders(sales: Sales) -> DataFrame:
    """Return one row per order with its order-level attributes and totals across its lines."""
    measures = (
        "nb_lignes",
        "nb_produits",
        "nb_vendeurs",
        "total_prix",
        "total_port",
        "ca",
    )
    return sales.orders(*_ORDER_LEVEL_COLUMNS, *measures).withColumnRenamed(
        "nb_lignes", "nb_articles"
    )


def compute_instalment_mix(payments: DataFrame) -> DataFrame:
    """Break down each payment type's value by number of instalments, which delay cash collection.

    All payments with a non-null value are included. Missing or non-positive instalment counts are null.
    """
    instalments = expr(
        "IF(payment_installments > 0, payment_installments, NULL) AS nb_echeances"
    )
    payment_type_total = F.sum("montant").over(Window.partitionBy("mode_paiement"))
    return (
        payments.filter("payment_value IS NOT NULL")
        .withColumn("type_paiement", folded("payment_type"))
        .groupBy(payment_mode(), instalments)
        .agg(count("*").alias("nb_paiements"), total("payment_value").alias("montant"))
        .withColumn("montant_moyen", ratio("montant", "nb_paiements"))
        .withColumn("part_pct", percent("montant", payment_type_total))
    )


def allocate_payments(sales: Sales, payments: DataFrame) -> DataFrame:
    """Allocate each order's total per payment type across its lines pro rata, exact to the cent.

    A line's allocation is the difference between the truncated cumulative shares after and before
    it. Allocations sum exactly to the payment, and each is within a cent of the exact share.
    Negative amounts have zero weight; if all weights are zero, the payment is split equally.
    """
    lines = materialize(
        sales.lines(*GRAIN, "montant_total").selectExpr(
            *GRAIN, "bigint(greatest(montant_total, 0) * 100) AS weight"
        )
    )
    hot_order_keys = hot_keys(lines.select("order_id"))
    line_bucket = shiftright("order_item_id", 16) if hot_order_keys else None
    running_totals = dict(
        weight_before=sum_before("weight"), lines_before=sum_before(lit(1))
    )
    lines_with_totals = with_running(
        lines, ["order_id"], ["order_item_id"], line_bucket, **running_totals
    )
    order_totals = lines.groupBy("order_id").agg(
        F.sum("weight").alias("order_weight"), line_count()
    )
    payment_totals = (
        sum_payments_by_type(payments)
        .filter("montant IS NOT NULL")
        .selectExpr("*", "bigint(montant * 100) AS cents")
        .join(order_totals, "order_id")
    )

    def prorate_cents(running_weight: Column, n_lines: Column) -> Column:
        has_weight = col("order_weight") > 0
        numerator = when(has_weight, running_weight).otherwise(n_lines)
        denominator = when(has_weight, col("order_weight")).otherwise(col("nb_lignes"))
        return prorate(col("cents"), numerator, denominator)

    running_weight = col("weight_before")
    n_lines = col("lines_before")
    line_cents = prorate_cents(
        running_weight + col("weight"), n_lines + 1
    ) - prorate_cents(running_weight, n_lines)
    line_payments = salted_join(
        lines_with_totals, payment_totals, "order_id", hot_order_keys, spread_by=GRAIN
    )
    return line_payments.filter("montant IS NOT NULL").select(
        *GRAIN,
        "type_paiement",
        col("montant").alias("total_paye"),
        (line_cents * Decimal("0.01")).cast(TOTAL).alias("montant_alloue"),
    )
