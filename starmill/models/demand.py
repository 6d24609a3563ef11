"""Forecast daily units sold by category."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    dayofweek,
    expr,
    greatest,
    least,
    lit,
    percentile,
    try_divide,
    zeroifnull,
)

from starmill.sources.scratch import materialize
from starmill.star.calendar import build_calendar
from starmill.star.sales import Sales

CUTOFF = date(2018, 10, 1)


@dataclass(frozen=True)
class LookbackConfig:
    """Lookback windows and weighting of the sales history used in a forecast."""

    # Lookback windows for the overall demand level and for weekly seasonality.
    level_days: int = 56
    rhythm_days: int = 182
    # Half-life of the exponential decay applied to sales when computing category shares.
    mix_half_life_days: int = 120
    # Daily totals are capped at this quantile so that promotions are not mistaken for growth.
    peak_quantile: float = 0.9


def forecast_demand(
    sales: Sales,
    cutoff: date = CUTOFF,
    horizon_days: int = 28,
    lookback: LookbackConfig = LookbackConfig(),
) -> DataFrame:
    """Return forecast and actual daily units per category, starting at the cutoff.

    Most categories are too sparse to model individually, so the forecast is top-down: total
    demand is forecast and then allocated by each category's recent share of sales.
    """
    key_cols = ["categorie_en", "full_date"]
    daily_sales = materialize(
        sales.totals(*key_cols).selectExpr(*key_cols, "nb_lignes AS units")
    )
    cutoff_sql = f"DATE '{cutoff}'"
    history = daily_sales.filter(f"full_date < {cutoff_sql}")
    half_lives = f"datediff({cutoff_sql}, full_date) / {lookback.mix_half_life_days}"
    decayed_units = expr(f"sum(units * pow(0.5, {half_lives}))")
    return (
        history.groupBy("categorie_en")
        .agg(decayed_units.alias("recent"))
        .withColumn("share", col("recent") / history.agg(decayed_units).scalar())
        .selectExpr(
            "*",
            f"explode(sequence({cutoff_sql}, {cutoff_sql} + {horizon_days - 1})) AS full_date",
        )
        .withColumn("jour_semaine", dayofweek("full_date"))
        .join(_forecast_weekday_totals(history, cutoff, lookback), "jour_semaine")
        .join(daily_sales, key_cols, "left")
        .selectExpr(
            "categorie_en",
            "full_date",
            "coalesce(units, 0) AS articles_vendus",
            "share * expected AS articles_prevus",
        )
    )


def _forecast_weekday_totals(
    history: DataFrame, cutoff: date, lookback: LookbackConfig
) -> DataFrame:
    """Forecast total units per weekday as the recent level times the weekday's seasonal index."""
    seasonality_start, level_start = (
        cutoff - timedelta(n) for n in (lookback.rhythm_days, lookback.level_days)
    )
    calendar = build_calendar(
        history.sparkSession, seasonality_start, cutoff - timedelta(1)
    )
    global_window = Window.partitionBy()
    recent_units = expr(f"IF(full_date >= DATE '{level_start}', units, NULL)")
    cap = greatest(
        percentile("units", lookback.peak_quantile).over(global_window), lit(1)
    )
    level = avg("recent").over(global_window)
    seasonal_index = try_divide("usual", avg("usual").over(global_window))
    return (
        calendar.join(
            history.groupBy("full_date").agg(F.sum("units").alias("units")),
            "full_date",
            "left",
        )
        .fillna(0, "units")
        .withColumn("units", least("units", cap))
        .groupBy("jour_semaine")
        .agg(avg("units").alias("usual"), avg(recent_units).alias("recent"))
        .select("jour_semaine", zeroifnull(level * seasonal_index).alias("expected"))
    )
