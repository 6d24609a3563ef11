"""Stored order aggregates that are updated incrementally when orders change."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from starmill.functions.numbers import total
from starmill.operators.changes import (
    DELETE,
    POSITION,
    with_null_position,
    get_unapplied_changes,
)
from starmill.operators.skew import hot_keys
from starmill.schemas import DIM_CUSTOMER, ID, TOTAL, Table
from starmill.session import run_concurrently, union_by_name
from starmill.sources.scratch import materialize
from starmill.sources.staging import Staging
from starmill.sources.store import Store
from starmill.star import fact
from starmill.star.dimensions import MEMBER_BUILDERS
from starmill.star.orders import parse_orders, with_order_days
from starmill.star.sales import StagedSales, line_totals

LINE_TOTALS = dict(nb_lignes="bigint", ca=TOTAL)
ORDER_TOTALS = dict(nb_commandes="bigint", **LINE_TOTALS)

_GROUP_COLUMNS = dict(annee="int", mois="int", statut="string")
MONTHLY_REVENUE = Table("monthly_status_revenue", _GROUP_COLUMNS | ORDER_TOTALS)
# One row per order with valid lines: its line totals and its current summary group, if any.
CONTRIBUTIONS = Table(
    "monthly_status_contributions",
    {"order_id": ID, **POSITION, **_GROUP_COLUMNS, **LINE_TOTALS},
    natural_key=("order_id",),
)
KNOWN_ACCOUNTS = Table("monthly_status_accounts", dict(customer_id=ID))


def apply_summary_deltas(
    summary: DataFrame,
    group: Collection[str],
    added: DataFrame,
    retracted: DataFrame | None = None,
) -> DataFrame:
    """Update a summary's order count, line count and revenue with added and retracted orders."""

    def to_deltas(orders: DataFrame, sign: int) -> DataFrame:
        totals = [f"{sign} * {name} AS {name}" for name in LINE_TOTALS]
        return orders.selectExpr(*group, f"{sign}L AS nb_commandes", *totals)

    dfs = [summary, to_deltas(added, 1)]
    if retracted is not None:
        dfs.append(to_deltas(retracted, -1))
    return (
        union_by_name(dfs)
        .groupBy(*group)
        .agg(
            F.sum("nb_commandes").alias("nb_commandes"),
            F.sum("nb_lignes").alias("nb_lignes"),
            total("ca").alias("ca"),
        )
        .filter("nb_commandes > 0")
    )


def initialize_monthly_revenue(store: Store, staging: Staging) -> None:
    """Rebuild revenue by purchase month and status, and store the state for incremental updates."""
    items, orders = map(fact.accepted, StagedSales(staging).candidates())
    contributions = (
        items.groupBy("order_id").agg(*line_totals()).join(orders, "order_id", "left")
    )
    with store.load() as load:
        run_concurrently(
            load.spark,
            [
                partial(load.replace, CONTRIBUTIONS, with_null_position(contributions)),
                partial(
                    load.replace, KNOWN_ACCOUNTS, MEMBER_BUILDERS[DIM_CUSTOMER](staging)
                ),
            ],
        )
        empty_summary = load.read(MONTHLY_REVENUE).filter("false")
        load.replace(
            MONTHLY_REVENUE,
            apply_summary_deltas(
                empty_summary,
                _GROUP_COLUMNS,
                _filter_active_contributions(load.read(CONTRIBUTIONS)),
            ),
        )


def adjust_monthly_revenue(store: Store, changes: DataFrame) -> None:
    """Apply a CDC batch, moving each changed order's totals from its old group to its new one."""
    with store.load() as load:
        unapplied_changes = get_unapplied_changes(
            changes, load.read(CONTRIBUTIONS), "order_id"
        )
        orders = with_order_days(
            parse_orders(unapplied_changes.filter("stored IS NOT NULL"))
        )
        members = {DIM_CUSTOMER: load.read(KNOWN_ACCOUNTS)}
        skewed_keys = hot_keys(changes.select("customer_id"))
        orders = fact.join_dimension_members(orders, members, skewed_keys, DIM_CUSTOMER)
        is_active = fact.passes_quality_checks(orders.columns) & (col("op") != DELETE)
        updates = materialize(
            orders.select(
                "order_id",
                *POSITION,
                *[
                    when(is_active, col(column)).alias(column)
                    for column in _GROUP_COLUMNS
                ],
                *[f"stored.{name}" for name in LINE_TOTALS],
                "stored",
            )
        )
        if updates.isEmpty():
            return
        added = _filter_active_contributions(updates)
        retracted = _filter_active_contributions(updates.select("stored.*"))
        summary = apply_summary_deltas(
            load.read(MONTHLY_REVENUE), _GROUP_COLUMNS, added, retracted
        )
        run_concurrently(
            load.spark,
            [
                partial(load.replace, MONTHLY_REVENUE, summary),
                partial(load.upsert, CONTRIBUTIONS, updates),
            ],
        )


def _filter_active_contributions(contributions: DataFrame) -> DataFrame:
    return contributions.filter("statut IS NOT NULL")
