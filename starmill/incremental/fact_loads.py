"""Incremental fact table loads: new orders, CDC merges, late-arriving reviews and backfills.

Each filters staging to the affected orders before any shuffle, and commits its rows atomically
with its progress state, so an interrupted load never loses or duplicates an order line.

They can run in any order. Merged changes are recorded and reapplied to staging by all later
loads, so a stale staged row never reverts one. Only ``load_increment`` advances the watermark,
and it skips lines that are already loaded.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, trim

from starmill.incremental import stored_fact
from starmill.incremental.orders import ORDERS, apply_latest_changes, changes_to_orders
from starmill.operators.changes import POSITION, get_unapplied_changes
from starmill.operators.joins import lookup_join
from starmill.operators.keys import fill_missing_surrogate_keys
from starmill.schemas import DIM_STATUS, FACT_SALES, GRAIN, STG_ORDERS, TIME, Table
from starmill.session import run_concurrently
from starmill.sources.scratch import materialize
from starmill.sources.staging import Staging
from starmill.sources.store import LoadTransaction, Snapshot, Store
from starmill.star.calendar import IN_CALENDAR
from starmill.star.dimensions import MEMBER_BUILDERS
from starmill.star.fact import LINE_COLUMNS, PURCHASE_MONTH, accepted, keyed_lines
from starmill.star.orders import ORDER_TIMES, get_max_review_scores

WATERMARK = "watermark"
# The latest applied change for each changed order, including deletes.
APPLIED_CHANGES = replace(ORDERS, name="fact_sales_applied_changes")


def watermark(star: Snapshot) -> datetime | None:
    """Return the latest purchase time written by a full or incremental load."""
    value = star.notes.get(WATERMARK)
    return datetime.fromisoformat(value) if value else None


def advance_watermark(load: LoadTransaction, lines: DataFrame) -> None:
    """Advance the watermark to the latest ``purchased_at`` in ``lines``; it never moves back."""
    (latest,) = lines.selectExpr("string(max(purchased_at))").first()
    if latest and latest > (load.notes.get(WATERMARK) or ""):
        load.notes[WATERMARK] = latest


def record_changes(load: LoadTransaction, changes: DataFrame) -> DataFrame:
    """Record and return the latest unapplied change per order, adding any new status members."""
    applied = load.read(APPLIED_CHANGES).select("order_id", *POSITION)
    latest_changes = materialize(
        get_unapplied_changes(changes, applied, "order_id").drop("stored")
    )
    if not latest_changes.isEmpty():
        cdc_staging = Staging(
            load.spark, {STG_ORDERS: changes_to_orders(latest_changes)}.get
        )
        add_statuses = partial(add_members, load, cdc_staging, DIM_STATUS)
        run_concurrently(
            load.spark,
            [add_statuses, partial(load.upsert, APPLIED_CHANGES, latest_changes)],
        )
    return latest_changes


def apply_recorded_changes(staging: Staging, star: Snapshot) -> Staging:
    """Return staging with each order's latest recorded change applied."""
    if APPLIED_CHANGES.name not in star.tables:
        return staging
    orders = apply_latest_changes(staging[STG_ORDERS], star.read(APPLIED_CHANGES))
    return staging.replacing({STG_ORDERS: orders})


def add_members(load: LoadTransaction, staging: Staging, dimension: Table) -> None:
    """Append staged members missing from a dimension, leaving existing members unchanged."""
    staged_members = MEMBER_BUILDERS[dimension](staging)
    new_members = staged_members.join(
        load.read(dimension), list(dimension.natural_key), "anti"
    )
    if not new_members.isEmpty():
        load.append(
            dimension, fill_missing_surrogate_keys(new_members, dimension, load.notes)
        )


def load_increment(store: Store, staging: Staging, before: date = date.max) -> int:
    """Append the lines of orders purchased after the watermark; return the number added."""
    with store.load() as load:
        staging = apply_recorded_changes(staging, load)
        period_filter = f"purchased_at > '{watermark(load) or date.min}' AND purchased_at < '{before}'"
        order_ids = get_order_ids_in_period(staging, period_filter)
        if order_ids.isEmpty():
            return 0
        lines = accepted(keyed_lines(staging, load, of_orders=order_ids)).filter(
            period_filter
        )
        lines = materialize(lines.selectExpr(*LINE_COLUMNS, "purchased_at"))
        if lines.isEmpty():
            return 0
        advance_watermark(load, lines)
        lines = stored_fact.exclude_lines(
            lines, stored_fact.get_stored_order_lines(load, order_ids)
        )
        added_lines = load.append(
            FACT_SALES, stored_fact.with_sales_keys(load, lines), rebalance=False
        )
        validate = partial(stored_fact.check_fact, load, order_ids, foreign_keys=False)
        n_added, _ = run_concurrently(load.spark, [added_lines.count, validate])
    return n_added


def merge_order_changes(store: Store, staging: Staging, changes: DataFrame) -> None:
    """Merge a CDC batch into the fact table, inserting, updating and deleting order lines.

    Changed orders are rebuilt, so ``staging`` must contain their lines, payments and reviews.
    """
    with store.load() as load:
        latest_changes = record_changes(load, changes)
        if latest_changes.isEmpty():
            return
        cdc_staging = staging.replacing({STG_ORDERS: changes_to_orders(latest_changes)})
        existing_lines = stored_fact.get_stored_order_lines(load, latest_changes)
        new_lines = accepted(keyed_lines(cdc_staging, load, of_orders=latest_changes))
        new_lines = materialize(new_lines.selectExpr(*LINE_COLUMNS))
        stored_fact.replace_lines(
            load,
            existing_lines,
            stored_fact.with_sales_keys(load, new_lines, existing_lines),
        )
        stored_fact.check_fact(load, latest_changes)


def merge_reviews(store: Store, reviews: DataFrame) -> DataFrame:
    """Apply higher scores from late-arriving reviews, rewriting only affected month partitions.

    Returns the lines whose score increased, with the previous score as ``note_avant``.
    """
    scores = materialize(get_max_review_scores(reviews))
    max_score = greatest("note_avis", "review_score")
    with store.load() as load:
        updated_lines = materialize(
            lookup_join(load.read(FACT_SALES), scores, "order_id")
            .filter(~max_score.eqNullSafe(col("note_avis")))
            .selectExpr(*GRAIN, "date_key", "note_avis AS note_avant")
        )
        if months := stored_fact.get_purchase_months(updated_lines):
            rows = lookup_join(
                load.read_partitions(FACT_SALES, months), scores, "order_id", "left"
            )
            load.append(
                FACT_SALES, rows.withColumn("note_avis", max_score), replacing=months
            )
    return updated_lines.drop("date_key")


def reload_months(store: Store, staging: Staging, months: Collection[int]) -> None:
    """Overwrite the given purchase month partitions (yyyymm) from ``staging``.

    Lines that still exist in another month's partition are skipped to avoid duplicates.
    """
    if not months:
        return
    in_clause = f"IN ({', '.join(str(int(month)) for month in months)})"
    with store.load() as load:
        staging = apply_recorded_changes(staging, load)
        add_members(load, staging, DIM_STATUS)
        period_filter = f"year(purchased_at) * 100 + month(purchased_at) {in_clause}"
        order_ids = get_order_ids_in_period(staging, period_filter)
        lines = accepted(keyed_lines(staging, load, of_orders=order_ids)).filter(
            period_filter
        )
        lines = materialize(lines.selectExpr(*LINE_COLUMNS))
        existing_lines = stored_fact.get_stored_order_lines(load, order_ids)
        other_month_lines = existing_lines.filter(f"{PURCHASE_MONTH} NOT {in_clause}")
        rows = stored_fact.with_sales_keys(
            load, stored_fact.exclude_lines(lines, other_month_lines), existing_lines
        )
        load.append(FACT_SALES, rows, replacing=months)
        stored_fact.check_fact(load, order_ids)


def get_order_ids_in_period(staging: Staging, period_filter: str) -> DataFrame:
    """Return the distinct order ids selected by ``filter_ids_by_purchase_time``.

    Filtering by id keeps all rows of an order, so conflicts outside the period are still detected.
    """
    return materialize(
        filter_ids_by_purchase_time(staging[STG_ORDERS], period_filter).distinct()
    )


def filter_ids_by_purchase_time(orders: DataFrame, period_filter: str) -> DataFrame:
    """Return the id of each row whose ``purchased_at`` (a fast, lenient cast) matches the filter."""
    return (
        orders.withColumn(
            "purchased_at", trim(ORDER_TIMES["purchased_at"]).try_cast(TIME)
        )
        .filter(f"{period_filter} AND date(purchased_at) {IN_CALENDAR}")
        .select("order_id")
    )
