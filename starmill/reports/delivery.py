"""Delivery reports: durations by stage, route and distance, and the daily order backlog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    count,
    expr,
    floor,
    isnotnull,
    sin,
    sqrt,
    when,
    zeroifnull,
)

from starmill.functions.numbers import mean
from starmill.functions.times import seconds_between
from starmill.operators.joins import lookup_join
from starmill.operators.quantiles import quantile_position, compute_order_statistics
from starmill.reports.measures import late_rate, line_count, mean_delivery_days
from starmill.schemas import TOTAL
from starmill.sources.scratch import materialize
from starmill.star.calendar import IN_CALENDAR, LAST_DAY, build_calendar
from starmill.star.orders import CLOSED_STATUSES, build_order_headers, parse_orders
from starmill.star.sales import Sales

EARTH_RADIUS_KM = 6371
STAGES = {
    "approval": ("purchased_at", "approved_at"),
    "handling": ("approved_at", "shipped_at"),
    "transit": ("shipped_at", "delivered_at"),
    "total": ("purchased_at", "delivered_at"),
}


def compute_stage_duration_quantiles(orders: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile duration in seconds by purchase month and stage."""
    group_keys = ["annee", "mois", "stage"]
    order_durations = materialize(
        build_order_headers(parse_orders(orders))
        .filter(f"NOT order_conflicting AND full_date {IN_CALENDAR}")
        .withColumns(
            {
                stage: seconds_between(*time_columns)
                for stage, time_columns in STAGES.items()
            }
        )
        .select("annee", "mois", *STAGES)
    )
    stage_durations = order_durations.unpivot(
        ["annee", "mois"], list(STAGES), "stage", "seconds"
    ).dropna()
    counts = stage_durations.groupBy(*group_keys).agg(
        expr("count_if(seconds >= 0) AS n"), expr("count_if(seconds < 0) AS n_negative")
    )
    quantiles = compute_order_statistics(
        stage_durations.filter("seconds >= 0"),
        group_keys,
        "seconds",
        bins=[expr("seconds DIV 3600")],
        median_s=quantile_position(1, 2),
        p90_s=quantile_position(9, 10),
    )
    return counts.join(quantiles, group_keys, "left")


def compute_route_quantiles(sales: Sales) -> DataFrame:
    """Compute p50, p90 and p99 delivery days for each route (seller state to customer state).

    Delivery days are integers, so each route has a small, mergeable histogram. It is cheaper
    to build than a quantile sketch and gives exact results.
    """
    route_keys = ["etat_vendeur", "etat_client"]
    cumulative_window = Window.partitionBy(*route_keys).orderBy("delai_livraison")
    route_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    quantiles = [
        expr(f"min(IF(100 * reached >= {p} * n, delai_livraison, NULL)) AS p{p}")
        for p in (50, 90, 99)
    ]
    return (
        sales.lines(*route_keys, "delai_livraison")
        .filter("delai_livraison IS NOT NULL")
        .groupBy(*route_keys, "delai_livraison")
        .count()
        .withColumn("reached", F.sum("count").over(cumulative_window))
        .withColumn("n", F.sum("count").over(route_window))
        .groupBy(*route_keys, "n")
        .agg(*quantiles)
    )


def summarize_by_distance(
    sales: Sales, prefix_centres: DataFrame, band_km: int = 250
) -> DataFrame:
    """Aggregate freight, delivery time and late rate by distance band (null if coordinates are missing)."""
    measures = ("frais_port", "delai_livraison", "retard_livraison")
    lines = sales.lines("code_postal_vendeur", "code_postal_client", *measures)
    for role in ("vendeur", "client"):
        coordinates = prefix_centres.selectExpr(
            f"code_postal AS code_postal_{role}",
            f"struct(radians(lat) AS lat, radians(lng) AS lng) AS {role}",
        )
        lines = lookup_join(lines, coordinates, f"code_postal_{role}", "left")
    distance_band = (
        floor(_great_circle_km(col("vendeur"), col("client")) / band_km) * band_km
    )
    return lines.groupBy(distance_band.cast("int").alias("bande_km")).agg(
        line_count(),
        mean("frais_port").alias("frais_port_moyen"),
        count("delai_livraison").alias("nb_livrees"),
        mean_delivery_days(),
        late_rate(among="delai_livraison"),
    )


def _great_circle_km(start: Column, end: Column) -> Column:
    def haversine(axis: str) -> Column:
        return sin((end[axis] - start[axis]) / 2) ** 2

    half_chord = sqrt(
        haversine("lat") + cos(start["lat"]) * cos(end["lat"]) * haversine("lng")
    )
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1).otherwise(half_chord))


def compute_daily_backlog(sales: Sales) -> DataFrame:
    """Compute open orders, overdue orders and open order revenue for each calendar day.

    Instead of exploding to one row per day, each order emits three events (opened, overdue,
    closed). A running sum of their deltas over the calendar gives each day's backlog.
    """
    orders = (
        sales.orders("statut", "full_date", "delivered_at", "estimated_at", "ca")
        .filter(isnotnull("delivered_at") | ~col("statut").isin(*CLOSED_STATUSES))
        .selectExpr(
            "ca",
            "full_date AS opened",
            f"greatest(opened, coalesce(date(delivered_at), DATE '{LAST_DAY}' + 1)) AS closed",
            "least(closed, greatest(opened, coalesce(date(estimated_at) + 1, closed))) AS overdue",
        )
    )
    daily_deltas = (
        orders.selectExpr(
            """inline(array(
                   struct(opened AS full_date, 1 AS n_open, 0 AS n_overdue, ca),
                   struct(overdue AS full_date, 0 AS n_open, 1 AS n_overdue, 0 AS ca),
                   struct(closed AS full_date, -1 AS n_open, -1 AS n_overdue, -ca AS ca)))"""
        )
        .groupBy("full_date")
        .agg(*[F.sum(column).alias(column) for column in ("n_open", "n_overdue", "ca")])
    )

    def running_total(column: str) -> Column:
        return F.sum(zeroifnull(column)).over(Window.orderBy("full_date"))

    return (
        build_calendar(daily_deltas.sparkSession)
        .join(daily_deltas, "full_date", "left")
        .select(
            "full_date",
            running_total("n_open").alias("nb_ouvertes"),
            running_total("n_overdue").alias("nb_en_retard"),
            running_total("ca").cast(TOTAL).alias("ca_ouvert"),
        )
    )
