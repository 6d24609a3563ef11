"""The nine reports that every warehouse refresh publishes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    desc,
    isnotnull,
    lag,
    lit,
    make_date,
    rank,
    when,
)

from starmill.functions.numbers import growth, mean, percent, ratio, total
from starmill.reports.measures import (
    compute_control_totals,
    late_rate,
    line_count,
    mean_delivery_days,
    order_and_revenue_aggregates,
    revenue,
)
from starmill.schemas import TOTAL
from starmill.star.sales import Sales, payment_mode

# Dashboard labels for the delivery segments: on time, 1-7 days late, more than 7 days late.
ON_TIME = "A l heure"
LATE = "Retard 1-7j"
VERY_LATE = "Retard > 7j"


def reconciliation(sales: Sales) -> DataFrame:
    """Return a load's control totals: row count and revenue."""
    return compute_control_totals(sales.lines("montant_total"))


def revenue_by_month(sales: Sales) -> DataFrame:
    """Return the order count and revenue for each purchase month with sales."""
    month_name = date_format(make_date("annee", "mois", lit(1)), "MMMM")
    return (
        sales.orders("annee", "mois", "ca")
        .groupBy("annee", "mois")
        .agg(month_name.alias("nom_mois"), *order_and_revenue_aggregates())
        .orderBy("annee", "mois")
    )


def top_categories(sales: Sales, limit: int = 10) -> DataFrame:
    """Return the top categories by revenue. The mean price excludes freight."""
    mean_price = ratio("total_prix", "nb_lignes").alias("panier_moyen_article")
    return (
        sales.totals("categorie_en")
        .select(
            "categorie_en", col("nb_lignes").alias("articles_vendus"), "ca", mean_price
        )
        .orderBy(desc("ca"), "categorie_en")
        .limit(limit)
    )


def revenue_by_state(sales: Sales) -> DataFrame:
    """Return revenue by customer state. ``nb_clients`` counts accounts, not people."""
    return (
        sales.totals("customer_id", "etat_client")
        .groupBy(col("etat_client").alias("etat"))
        .agg(count("*").alias("nb_clients"), total("ca").alias("ca"))
        .orderBy(desc("ca"), "etat")
    )


def delivery_by_state(sales: Sales) -> DataFrame:
    """Return the mean delivery time and late rate of delivered lines by customer state.

    Lines with no estimated delivery date count as on time.
    """
    return (
        sales.lines("etat_client", "delai_livraison", "retard_livraison")
        .filter(isnotnull("delai_livraison"))
        .groupBy(col("etat_client").alias("etat"))
        .agg(mean_delivery_days(), late_rate(among="delai_livraison"))
        .orderBy(desc("taux_retard_pct"), "etat")
    )


def score_by_lateness(sales: Sales) -> DataFrame:
    """Return the mean review score by delivery segment, weighting each order by its line count."""
    days_late = col("retard_livraison")
    segment = (
        when(days_late > 7, VERY_LATE).when(days_late > 0, LATE).otherwise(ON_TIME)
    )
    return (
        sales.lines("retard_livraison", "note_avis")
        .filter(days_late.isNotNull() & isnotnull("note_avis"))
        .groupBy(segment.alias("segment_livraison"))
        .agg(line_count("nb"), mean("note_avis").alias("note_moyenne"))
    )


def revenue_by_payment(sales: Sales) -> DataFrame:
    """Return revenue by main payment type. The total sums the groups to avoid a second scan."""
    return (
        sales.lines("type_paiement", "montant_total")
        .groupBy(payment_mode())
        .agg(line_count(), revenue())
        .withColumn("part_pct", percent("ca", F.sum("ca").over(Window.partitionBy())))
        .orderBy(desc("ca"), "mode_paiement")
    )


def top_sellers(sales: Sales, limit: int = 10) -> DataFrame:
    """Return the top sellers by revenue.

    Ranking after the limit is safe because every higher-ranked seller is also in the result.
    """
    return (
        sales.totals("seller_id", "etat_vendeur")
        .selectExpr("seller_id", "etat_vendeur AS etat", "ca")
        .orderBy(desc("ca"), "seller_id")
        .limit(limit)
        .withColumn("rang", rank().over(Window.orderBy(desc("ca"))).cast("bigint"))
        .orderBy(desc("ca"), "seller_id")
    )


def monthly_trend(sales: Sales) -> DataFrame:
    """Return monthly and year-to-date revenue, and growth over the previous month with sales."""
    lines = sales.lines("annee", "mois", "montant_total")
    return compute_trend_from_monthly_revenue(
        lines.groupBy("annee", "mois").agg(revenue())
    )


def compute_trend_from_monthly_revenue(monthly_revenue: DataFrame) -> DataFrame:
    """Compute the ``monthly_trend`` report from revenue already aggregated by month."""
    previous_revenue = lag("ca").over(Window.orderBy("annee", "mois"))
    year_to_date = F.sum("ca").over(Window.partitionBy("annee").orderBy("mois"))
    return (
        monthly_revenue.withColumn("croissance_pct", growth("ca", previous_revenue))
        .withColumn("ca_cumule", year_to_date.cast(TOTAL))
        .select("annee", "mois", "ca", "ca_cumule", "croissance_pct")
        .orderBy("annee", "mois")
    )


# Reports keyed by the published table names that the dashboards read.
STANDARD_REPORTS = {
    "q60_reconciliation": reconciliation,
    "q61_revenue_by_month": revenue_by_month,
    "q62_top_categories": top_categories,
    "q63_revenue_by_state": revenue_by_state,
    "q64_delivery_by_state": delivery_by_state,
    "q65_late_vs_review": score_by_lateness,
    "q66_revenue_by_payment": revenue_by_payment,
    "q67_top_sellers": top_sellers,
    "q68_monthly_trend": monthly_trend,
}
