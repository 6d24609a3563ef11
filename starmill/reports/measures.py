"""Shared aggregate expressions that keep measure definitions consistent across reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from starmill.functions.numbers import mean, percent, total


def revenue(alias: str = "ca") -> Column:
    """Return the exact sum of price and freight."""
    return total("montant_total").alias(alias)


def line_count(alias: str = "nb_lignes") -> Column:
    return count("*").alias(alias)


def compute_control_totals(lines: DataFrame) -> DataFrame:
    """Return a single row with the order line count and total revenue."""
    return lines.agg(line_count("lignes_fait"), revenue("ca_total"))


def order_and_revenue_aggregates() -> list[Column]:
    """Return the order count and ``ca`` sum aggregates. The input must have one row per order."""
    return [count("*").alias("nb_commandes"), total("ca").alias("ca")]


def mean_delivery_days() -> Column:
    """Return the mean calendar days from purchase to delivery, for delivered rows only."""
    return mean("delai_livraison", places=1).alias("delai_moyen_jours")


def late_rate(among: str) -> Column:
    """Return deliveries after the estimated date as a percentage of rows with non-null ``among``."""
    late_count = count_if(col("retard_livraison") > 0)
    return percent(late_count, count(among)).alias("taux_retard_pct")
