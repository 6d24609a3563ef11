"""Apply change data capture (CDC) events to raw orders."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmill.operators.changes import (
    DELETE,
    POSITION,
    with_null_position,
    get_latest_changes,
    get_unapplied_changes,
)
from starmill.operators.joins import prefiltered_lookup_join
from starmill.schemas import STG_ORDERS, Table
from starmill.sources.store import Snapshot, Store
from starmill.star.orders import deduplicate_orders

# Deletes are kept as tombstones so that a late-arriving older change cannot restore the order.
ORDERS = Table(
    "orders",
    {**STG_ORDERS.declared, **POSITION, "op": "string"},
    natural_key=("order_id",),
)


def initialize_orders(store: Store, staged_orders: DataFrame) -> None:
    """Load the initial orders from staging with null log positions, so any change supersedes them."""
    orders = with_null_position(deduplicate_orders(staged_orders)).selectExpr(
        "*", "NULL AS op"
    )
    with store.load() as load:
        load.replace(ORDERS, orders)


def merge_order_changes(store: Store, changes: DataFrame) -> None:
    """Upsert the batch's latest change for each order, unless a newer one is already stored."""
    with store.load() as load:
        load.upsert(
            ORDERS, get_unapplied_changes(changes, load.read(ORDERS), "order_id")
        )


def get_current_orders(snapshot: Snapshot) -> DataFrame:
    """Return the non-deleted stored orders, each with its latest ``change_id``, if any."""
    return changes_to_orders(snapshot.read(ORDERS), "change_id")


def changes_to_orders(changes: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert each order's latest change to a raw order row, dropping deletes."""
    return changes.filter(f"op IS DISTINCT FROM '{DELETE}'").selectExpr(
        *STG_ORDERS.columns, *extra_columns
    )


def apply_change_log(staged_orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a full change log to staged orders without persisting the result."""
    return apply_latest_changes(staged_orders, get_latest_changes(changes, "order_id"))


def apply_latest_changes(
    staged_orders: DataFrame, latest_changes: DataFrame
) -> DataFrame:
    """Apply each order's latest change to the staged orders as an upsert or delete."""
    unchanged = prefiltered_lookup_join(
        staged_orders, latest_changes.select("order_id"), "order_id", "anti"
    )
    return unchanged.unionByName(changes_to_orders(latest_changes))
