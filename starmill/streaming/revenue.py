"""Streaming aggregation of booked revenue by day and customer state."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from starmill.functions.numbers import total
from starmill.functions.text import is_not_blank
from starmill.incremental.summaries import (
    LINE_TOTALS,
    ORDER_TOTALS,
    apply_summary_deltas,
)
from starmill.operators.changes import INSERT, POSITION
from starmill.operators.dedup import deduplicate_and_drop_conflicts
from starmill.operators.joins import lookup_join, narrowed, left_join_stored_tables
from starmill.reports.measures import line_count
from starmill.schemas import GRAIN, ID, Table
from starmill.session import run_concurrently
from starmill.sources.scratch import materialize
from starmill.sources.store import LoadTransaction, get_target_partitions
from starmill.star.fact import is_missing_key
from starmill.streaming.runner import StreamJob, bucket_partition_spec

_GROUP_COLUMNS = dict(booking_date="date", etat="string")
BOOKED_REVENUE = Table("booked_revenue", _GROUP_COLUMNS | ORDER_TOTALS)
BOOKINGS = Table(
    "bookings",
    {"order_id": ID, **POSITION, **_GROUP_COLUMNS, **LINE_TOTALS},
    natural_key=("order_id",),
    folders=bucket_partition_spec("order_id"),
)
ORDER_VALUES = Table(
    "order_values", {"order_id": ID, **LINE_TOTALS}, folders=BOOKINGS.folders
)
CUSTOMER_STATES = Table(
    "buyer_states",
    dict(customer_id=ID, etat="string"),
    folders=bucket_partition_spec("customer_id"),
)


def order_values(items: DataFrame) -> DataFrame:
    """Count and sum each order's deduplicated lines, excluding conflicts and null amounts."""
    amount = col("price") + col("freight_value")
    return (
        deduplicate_and_drop_conflicts(items.filter(~is_missing_key()), GRAIN)
        .filter(amount.isNotNull())
        .groupBy("order_id")
        .agg(line_count(), total(amount).alias("ca"))
    )


def write_lookups(
    load: LoadTransaction, items: DataFrame, customers: DataFrame
) -> None:
    """Write the order value and customer state lookup tables used to enrich bookings."""
    lookups = {ORDER_VALUES: order_values(items), CUSTOMER_STATES: customers}
    run_concurrently(
        load.spark, [partial(load.replace, *lookup) for lookup in lookups.items()]
    )


def booked_revenue(changes: DataFrame) -> StreamJob:
    """Build a job that books each order once, on the date of its earliest insert.

    Order values come from ``write_lookups``. If an earlier insert arrives late, the booking is
    retracted and recomputed. A batch reads only the buckets of its own orders and customers.
    """
    inserts = changes.filter((col("op") == INSERT) & is_not_blank("order_id"))
    placed_orders = inserts.select("order_id", *POSITION, "customer_id")
    return StreamJob("booked_revenue", placed_orders, _merge_bookings)


def _merge_bookings(load: LoadTransaction, batch: DataFrame) -> None:
    earliest_inserts = materialize(
        batch.groupBy("order_id")
        .agg(F.min(struct(*POSITION, "customer_id")).alias("first"))
        .selectExpr("order_id", "first.*", "date(first.changed_at) AS booking_date"),
        load.spark,
    )
    buckets = get_target_partitions(BOOKINGS, earliest_inserts)
    existing_bookings = load.read_partitions(BOOKINGS, buckets).selectExpr(
        "order_id", "struct(*) AS old"
    )
    orders_with_totals = (
        left_join_stored_tables(
            earliest_inserts,
            ["order_id"],
            existing_bookings,
            load.read_partitions(ORDER_VALUES, buckets),
        )
        .filter(
            "old IS NULL OR (changed_at, change_id) < (old.changed_at, old.change_id)"
        )
        .fillna(0, list(LINE_TOTALS))
    )
    states = load.read_partitions(
        CUSTOMER_STATES, get_target_partitions(CUSTOMER_STATES, earliest_inserts)
    )
    states = narrowed(
        states, earliest_inserts.select("customer_id").distinct(), "customer_id"
    )
    bookings = materialize(
        lookup_join(orders_with_totals, states, "customer_id", "left")
    )
    retractions = bookings.filter("old IS NOT NULL").select("old.*")
    revenue = apply_summary_deltas(
        load.read(BOOKED_REVENUE), _GROUP_COLUMNS, bookings, retractions
    )
    run_concurrently(
        load.spark,
        [
            partial(load.replace, BOOKED_REVENUE, revenue),
            partial(load.upsert, BOOKINGS, bookings),
        ],
    )
