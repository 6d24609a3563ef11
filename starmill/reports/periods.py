"""Date-range dashboard queries that read only the relevant monthly partitions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, count_if

from starmill.reports.measures import line_count, revenue
from starmill.schemas import FACT_SALES, SALES_EXPORT
from starmill.sources.store import Snapshot
from starmill.star.sales import StoredSales


def from_star(star: Snapshot, first_day: date, last_day: date) -> DataFrame:
    """Aggregate lines, orders, late lines and revenue by customer state for a date range."""
    months = [100 * year + month for year, month in _list_months(first_day, last_day)]
    sales = StoredSales(star.with_partitions(FACT_SALES, months))
    lines = sales.lines(
        "date_key", "etat_client", "order_id", "retard_livraison", "montant_total"
    )
    return _aggregate_by_state(
        lines.filter(f"date_key BETWEEN {first_day:%Y%m%d} AND {last_day:%Y%m%d}")
    )


def from_export(published: Snapshot, first_day: date, last_day: date) -> DataFrame:
    """Compute the same metrics as ``from_star`` from the denormalized sales table."""
    months = [f"{year}/{month}" for year, month in _list_months(first_day, last_day)]
    lines = published.read_partitions(SALES_EXPORT, months)
    return _aggregate_by_state(
        lines.filter(f"full_date BETWEEN '{first_day}' AND '{last_day}'")
    )


def _list_months(first_day: date, last_day: date) -> list[tuple[int, int]]:
    first, last = (12 * day.year + day.month - 1 for day in (first_day, last_day))
    return [(index // 12, index % 12 + 1) for index in range(first, last + 1)]


def _aggregate_by_state(lines: DataFrame) -> DataFrame:
    return lines.groupBy(col("etat_client").alias("etat")).agg(
        line_count(),
        count_distinct("order_id").alias("nb_commandes"),
        count_if(col("retard_livraison") > 0).alias("nb_retards"),
        revenue(),
    )
