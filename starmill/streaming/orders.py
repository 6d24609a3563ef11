"""Views of the order CDC stream: current states, daily volumes, lead times and alerts."""

from __future__ import annotations

from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, expr, struct, when

from starmill.functions.text import folded, is_not_blank
from starmill.operators.changes import (
    DELETE,
    INSERT,
    POSITION,
    UPDATE,
    get_latest_changes,
)
from starmill.operators.dedup import deduplicate_stream
from starmill.operators.joins import narrowed
from starmill.operators.skew import hot_keys, tiled_join
from starmill.schemas import ID, TIME, Table
from starmill.session import run_concurrently, union_by_name
from starmill.sources.scratch import materialize
from starmill.sources.store import LoadTransaction, get_target_partitions
from starmill.star.dimensions import DELIVERED
from starmill.star.orders import CLOSED_STATUSES, order_time_columns
from starmill.streaming.runner import StreamJob

ORDER_STATES = Table(
    "order_states",
    dict(
        order_id=ID,
        statut="string",
        deleted="boolean",
        change_id="bigint",
        changed_at=TIME,
        first_changed_at=TIME,
        n_changes="bigint",
    ),
    natural_key=("order_id",),
)
DAILY_CHANGES = Table(
    "daily_order_changes",
    dict(
        change_date="date",
        op="string",
        statut="string",
        n_changes="bigint",
        n_late="bigint",
        last_captured_at=TIME,
    ),
)
LEAD_TIMES = Table(
    "lead_times",
    dict(
        order_id=ID,
        placed_id="bigint",
        delivered_id="bigint",
        placed_at=TIME,
        delivered_at=TIME,
        lead_days="int",
    ),
)
_PERIOD_DAYS = 64
MILESTONES = Table(
    "order_milestones",
    dict(order_id=ID, **POSITION, op="string"),
    folders={"period": f"floor(unix_date(date(changed_at)) / {_PERIOD_DAYS})"},
)
ALERTS = Table(
    "overdue_alerts",
    dict(order_id=ID, estimated_date="date", resolved="boolean", retard_jours="int"),
    natural_key=("order_id",),
)
PENDING_ORDERS = Table(
    "awaited_orders",
    dict(order_id=ID, estimated_date="date"),
    natural_key=("order_id",),
)


def _get_distinct_change_envelopes(changes: DataFrame) -> DataFrame:
    """Deduplicate by ``change_id``, keeping only the order ID, CDC metadata and status."""
    status = folded("order_status").alias("statut")
    envelopes = changes.select("order_id", *POSITION, "captured_at", "op", status)
    return deduplicate_stream(envelopes, ["change_id"])


def order_states(changes: DataFrame) -> StreamJob:
    """Build a job that tracks each order's latest state, upserting only changed orders."""
    states = (
        _get_distinct_change_envelopes(changes.filter(is_not_blank("order_id")))
        .groupBy("order_id")
        .agg(
            F.max(struct(*POSITION, "op", "statut")).alias("latest"),
            F.min("changed_at").alias("first_changed_at"),
            count("*").alias("n_changes"),
        )
        .selectExpr("*", "latest.*", f"latest.op = '{DELETE}' AS deleted")
        .withColumn("statut", expr("IF(deleted, NULL, statut)"))
    )
    return StreamJob(
        "order_states",
        states,
        lambda load, batch: load.upsert(ORDER_STATES, batch),
        "update",
    )


def daily_changes(changes: DataFrame, late_after_hours: int = 24) -> StreamJob:
    """Build a job that counts total and late changes by event date, operation and status."""
    captured_late = expr(
        f"captured_at > changed_at + INTERVAL {late_after_hours} HOURS"
    )
    counts = (
        _get_distinct_change_envelopes(changes)
        .groupBy(col("changed_at").cast("date").alias("change_date"), "op", "statut")
        .agg(
            count("*").alias("n_changes"),
            count_if(captured_late).alias("n_late"),
            F.max("captured_at").alias("last_captured_at"),
        )
    )
    return StreamJob(
        "daily_changes",
        counts,
        lambda load, batch: load.replace(DAILY_CHANGES, batch),
        "complete",
    )


def lead_times(changes: DataFrame, max_days: int = 60) -> StreamJob:
    """Build a job that joins each order placement to its deliveries in the next ``max_days``.

    Both event types go to a time-partitioned log, so a batch reads only the partitions within its
    join window. Events are matched with a batch join, which can split a skewed order ID.
    """
    keyed_changes = changes.filter(is_not_blank("order_id"))
    placements = keyed_changes.filter(col("op") == INSERT)
    deliveries = keyed_changes.filter(
        (col("op") == UPDATE) & (folded("order_status") == DELIVERED)
    )
    events = _get_distinct_change_envelopes(placements.union(deliveries))
    return StreamJob("lead_times", events, partial(_merge_milestones, max_days))


def _merge_milestones(max_days: int, load: LoadTransaction, batch: DataFrame) -> None:
    new_events = materialize(batch.select(*MILESTONES.columns), load.spark)
    period_offsets = range(
        -ceil(max_days / _PERIOD_DAYS), ceil(max_days / _PERIOD_DAYS) + 1
    )
    periods = {
        int(period) + offset
        for period in get_target_partitions(MILESTONES, new_events)
        for offset in period_offsets
    }
    order_ids = new_events.select("order_id").distinct()
    existing_events = materialize(
        narrowed(load.read_partitions(MILESTONES, periods), order_ids, "order_id")
    )
    skewed_keys = hot_keys(new_events.union(existing_events).select("order_id"))

    def select_events(events: DataFrame, op: str, prefix: str) -> DataFrame:
        columns = f"change_id AS {prefix}_id", f"changed_at AS {prefix}_at"
        return events.filter(col("op") == op).selectExpr("order_id", *columns)

    pairs = (
        union_by_name(
            tiled_join(
                select_events(left, INSERT, "placed"),
                select_events(right, UPDATE, "delivered"),
                "order_id",
                skewed_keys,
            )
            for left, right in [
                (new_events, new_events.union(existing_events)),
                (existing_events, new_events),
            ]
        )
        .filter(
            f"delivered_at BETWEEN placed_at AND placed_at + INTERVAL {max_days} DAYS"
        )
        .withColumn("lead_days", datediff("delivered_at", "placed_at"))
    )
    appends = [
        partial(load.append, LEAD_TIMES, pairs),
        partial(load.append, MILESTONES, new_events),
    ]
    run_concurrently(load.spark, appends)


def overdue_alerts(changes: DataFrame) -> StreamJob:
    """Build a job that raises overdue alerts, resolves them on delivery and retracts false ones.

    The current date is that of the latest change seen. Pending orders are kept in a small separate
    table, so advancing the date raises their alerts without scanning completed orders. While the
    date is unchanged, a batch reads no stored orders and writes only those it changes.
    """
    time_columns = order_time_columns()
    delivery_states = changes.select(
        "order_id",
        *POSITION,
        when(col("op") != DELETE, time_columns["estimated_at"].cast("date")).alias(
            "estimated_date"
        ),
        time_columns["delivered_at"].cast("date").alias("delivered_date"),
        folded("order_status").isin(*CLOSED_STATUSES).alias("closed"),
    )
    latest_states = get_latest_changes(delivery_states, "order_id")
    return StreamJob("overdue_alerts", latest_states, _merge_alerts, "update")


def _merge_alerts(load: LoadTransaction, batch: DataFrame) -> None:
    changed_orders = materialize(batch, load.spark)
    max_event_date = changed_orders.selectExpr("string(date(max(changed_at)))").first()[
        0
    ]
    if max_event_date is None:
        return
    is_new_day = max_event_date > load.notes.get("today", "")
    if is_new_day:
        load.notes["today"] = max_event_date

    pending_orders = (
        [load.read(PENDING_ORDERS).join(changed_orders, "order_id", "anti")]
        if is_new_day
        else []
    )
    orders = union_by_name([changed_orders, *pending_orders]).selectExpr(
        "order_id",
        "estimated_date",
        "change_id IS NOT NULL AS changed",
        "delivered_date IS NOT NULL AS resolved",
        "estimated_date IS NOT NULL AND NOT resolved AND closed IS NOT TRUE AS awaited",
        f"IF(awaited, DATE '{load.notes['today']}', delivered_date) AS counted_until",
        "datediff(counted_until, estimated_date) AS retard_jours",
        "(retard_jours > 0) IS TRUE AS overdue",
    )
    run_concurrently(
        load.spark,
        [
            partial(
                load.upsert,
                ALERTS,
                orders.filter("changed OR overdue"),
                removed="NOT overdue",
            ),
            partial(
                load.upsert,
                PENDING_ORDERS,
                orders.filter("changed"),
                removed="NOT awaited",
            ),
        ],
    )
