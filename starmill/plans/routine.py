"""Incremental warehouse loads from new orders and the customer and order CDC logs.

A run processes purchases made and changes captured before its cutoff. It reloads only orders that
are new, changed, or have a late-arriving customer, and atomically publishes the dimensions, fact
table, reports and its own progress metadata.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starmill.functions.times import time_literal
from starmill.incremental import customers, fact_loads, stored_fact
from starmill.incremental.orders import apply_latest_changes, changes_to_orders
from starmill.operators.constraints import enforce
from starmill.operators.joins import lookup_join, narrowed, prefiltered_lookup_join
from starmill.plans.publish import publish_reports
from starmill.plans.star_load import load_star
from starmill.schemas import (
    CDC_CUSTOMERS,
    CDC_ORDERS,
    DIM_CUSTOMER,
    DIM_STATUS,
    STG_ITEMS,
    STG_ORDERS,
)
from starmill.session import run_concurrently, union_by_name
from starmill.sources.scratch import materialize, working_scope
from starmill.sources.staging import Staging
from starmill.sources.store import Store
from starmill.star.fact import LINE_COLUMNS, accepted, keyed_lines

CUTOFF = "cutoff"


@working_scope()
def start_warehouse(store: Store, staging: Staging, cutoff: date) -> None:
    """Load and validate the star schema: full dimensions, but only lines purchased before ``cutoff``."""
    later_order_ids = fact_loads.filter_ids_by_purchase_time(
        staging[STG_ORDERS], f"purchased_at >= '{cutoff}'"
    )
    order_ids = materialize(_subtract_order_ids(staging[STG_ITEMS], later_order_ids))
    items = materialize(
        prefiltered_lookup_join(staging[STG_ITEMS], order_ids, "order_id", "semi")
    )
    with store.load(fresh=True) as load:
        load_star(load, staging.replacing({STG_ITEMS: items}), of_orders=order_ids)
        publish_reports(load, star=load)
        load.notes[CUTOFF] = str(cutoff)


@working_scope()
def update_warehouse(
    store: Store, staging: Staging, cutoff: date | None = None
) -> None:
    """Incrementally update the warehouse up to ``cutoff``, or with all staged data if omitted.

    ``staging`` must contain both CDC logs. Retained dimension and fact rows keep their surrogate
    keys. Nothing is published if there is no new data or a check fails.
    """
    captured_before_cutoff = (
        col("captured_at") < time_literal(cutoff) if cutoff else lit(True)
    )
    with store.load() as load:
        changed_customers, changed_orders = run_concurrently(
            load.spark,
            [
                partial(
                    customers.overwrite_members,
                    load,
                    staging[CDC_CUSTOMERS].filter(captured_before_cutoff),
                ),
                partial(
                    fact_loads.record_changes,
                    load,
                    staging[CDC_ORDERS].filter(captured_before_cutoff),
                ),
            ],
        )
        # The run reads both tables many times, so compact their upserts once up front.
        upserts_by_table = {
            DIM_CUSTOMER: changed_customers,
            fact_loads.APPLIED_CHANGES: changed_orders,
        }
        changed_tables = [
            table for table, df in upserts_by_table.items() if not df.isEmpty()
        ]
        run_concurrently(
            load.spark, [partial(load.compact, table) for table in changed_tables]
        )

        applied_changes = load.read(fact_loads.APPLIED_CHANGES)
        purchased_before_cutoff = f"purchased_at < '{cutoff or date.max}'"
        period_filter = f"purchased_at > '{fact_loads.watermark(load) or date.min}' AND {purchased_before_cutoff}"
        new_customers = changed_customers.filter("is_new").select("customer_id")
        orders = materialize(
            _select_orders_to_process(
                staging[STG_ORDERS],
                applied_changes,
                changed_orders,
                new_customers,
                period_filter,
            )
        )

        relevant_changes = materialize(narrowed(applied_changes, orders, "order_id"))
        updated_staging = staging.replacing(
            {STG_ORDERS: apply_latest_changes(staging[STG_ORDERS], relevant_changes)}
        )
        lines = materialize(
            accepted(
                keyed_lines(
                    updated_staging, load, of_orders=orders, carrying=["is_changed"]
                )
            )
            .filter(
                f"is_changed IS NOT NULL AND (is_changed OR {purchased_before_cutoff})"
            )
            .selectExpr(
                *LINE_COLUMNS, "IF(is_changed, NULL, purchased_at) AS purchased_at"
            )
        )
        stale_flags = changed_orders.selectExpr("order_id", "true AS is_stale")
        existing_lines = materialize(
            lookup_join(
                stored_fact.get_stored_order_lines(load, orders),
                stale_flags,
                "order_id",
                "left",
            )
        )
        stale_lines = existing_lines.filter("is_stale")
        unchanged_lines = existing_lines.filter("is_stale IS NULL")
        lines_to_insert = stored_fact.exclude_lines(lines, unchanged_lines)
        if not changed_tables and lines_to_insert.isEmpty():
            return

        stored_fact.replace_lines(
            load,
            stale_lines,
            stored_fact.with_sales_keys(load, lines_to_insert, stale_lines),
        )
        fact_loads.advance_watermark(load, lines_to_insert)
        load.notes[CUTOFF] = cutoff and str(cutoff)
        tasks = [
            partial(stored_fact.check_fact, load, orders),
            partial(enforce, load.read, [DIM_CUSTOMER, DIM_STATUS]),
            partial(publish_reports, load, star=load),
        ]
        run_concurrently(load.spark, tasks)


def _select_orders_to_process(
    staged_orders: DataFrame,
    applied_changes: DataFrame,
    changed_orders: DataFrame,
    new_customers: DataFrame,
    period_filter: str,
) -> DataFrame:
    """Select orders that changed in this run, match ``period_filter`` or belong to a new customer.

    An order in ``applied_changes`` is flagged ``is_changed`` and evaluated on that record alone.
    """

    def select_eligible_ids(orders: DataFrame) -> DataFrame:
        new_customer_order_ids = prefiltered_lookup_join(
            orders, new_customers, "customer_id", "semi"
        ).select("order_id")
        return new_customer_order_ids.union(
            fact_loads.filter_ids_by_purchase_time(orders, period_filter)
        )

    cdc_order_ids = (
        changed_orders.select("order_id")
        .union(select_eligible_ids(changes_to_orders(applied_changes)))
        .distinct()
    )
    return cdc_order_ids.selectExpr("order_id", "true AS is_changed").union(
        _subtract_order_ids(
            select_eligible_ids(staged_orders), applied_changes
        ).selectExpr("order_id", "false AS is_changed")
    )


def _subtract_order_ids(df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the distinct order IDs in ``df`` but not in ``excluded_df``, using a single shuffle."""
    combined_df = union_by_name(
        [df.select("order_id"), excluded_df.selectExpr("order_id", "true AS excluded")]
    )
    order_ids = combined_df.groupBy("order_id").agg(F.max("excluded").alias("excluded"))
    return order_ids.filter("excluded IS NULL").select("order_id")
