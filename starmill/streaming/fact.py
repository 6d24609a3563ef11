"""Streaming fact load that joins order lines to the stored orders and dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmill.incremental.stored_fact import (
    get_purchase_months,
    exclude_lines,
    replace_lines,
    with_sales_keys,
)
from starmill.operators.joins import (
    try_prefilter_by_keys,
    prefiltered_lookup_join,
    prefiltered_join_with_duplicate_counts,
)
from starmill.operators.skew import hot_keys
from starmill.schemas import FACT_SALES, GRAIN, STG_ITEMS, STG_ORDERS, Table
from starmill.session import run_concurrently
from starmill.sources.scratch import materialize
from starmill.sources.staging import Staging
from starmill.sources.store import LoadTransaction, get_target_partitions
from starmill.star import fact
from starmill.streaming.runner import LOG_BUCKETS, StreamJob, bucket_partition_spec

RECEIVED_ITEMS = Table(
    "received_order_items",
    STG_ITEMS.declared,
    folders=bucket_partition_spec("order_id"),
)
RESOLVED_ORDERS = "resolved_orders"


def write_resolved_orders(load: LoadTransaction, staging: Staging) -> None:
    """Write orders enriched with keys, payment and review, so micro-batches can reuse them."""
    skewed_keys = hot_keys(staging[STG_ORDERS].select("customer_id"))
    orders = fact.build_candidate_orders(
        staging, fact.read_dimension_keys(load), skewed_keys
    )
    required_columns = {
        *fact.LINE_COLUMNS,
        *(column for column, _ in fact.QUALITY_CHECKS.values()),
    }
    orders = orders.selectExpr(
        *[column for column in orders.columns if column in required_columns]
    )
    table = Table.like(RESOLVED_ORDERS, orders, folders=RECEIVED_ITEMS.folders)
    load.replace(table, orders, rebalance=False)


def fact_load(items: DataFrame) -> StreamJob:
    """Build a job that keeps the fact table equal to a full load of all lines received so far.

    Exact duplicates add no fact rows. A line that conflicts with an earlier one permanently
    rejects their key and deletes the earlier line from the fact table. Every line not in the fact
    table is quarantined with the reason that applied when it was rejected.
    """
    return StreamJob("fact_load", items, _merge_order_items)


def _merge_order_items(load: LoadTransaction, batch: DataFrame) -> None:
    """Validate the batch's keys against all their rows received so far and write the delta.

    Reads only the buckets of the batch's orders, and only the fact table months that contain
    previously received keys. Earlier lines are prefiltered, so few with other keys are shuffled.
    """
    previous_snapshot = load.with_partitions(RECEIVED_ITEMS, range(LOG_BUCKETS))
    batch = load.append(RECEIVED_ITEMS, batch, rebalance=False)
    buckets = get_target_partitions(RECEIVED_ITEMS, batch)
    previous_items = _get_previously_received_rows(
        previous_snapshot.read_partitions(RECEIVED_ITEMS, buckets), batch
    )
    resolved_orders = load.read_partitions(RESOLVED_ORDERS, buckets)

    def validate_lines() -> DataFrame:
        skewed_keys = hot_keys(batch.select(*fact.ITEM_IDS))
        items = fact.build_candidate_items(
            batch.unionByName(previous_items),
            fact.read_dimension_keys(load),
            skewed_keys,
        )
        lines = fact.candidate_lines(
            items,
            try_prefilter_by_keys(resolved_orders, batch, "order_id"),
            skewed_keys,
        )
        return materialize(
            fact.with_rejection_reason(lines).select(
                *fact.LINE_COLUMNS, "n_rows", "reason"
            )
        )

    def find_existing_keys() -> DataFrame:
        orders = prefiltered_lookup_join(
            fact.accepted(resolved_orders),
            _select_distinct_order_ids(previous_items),
            "order_id",
            "semi",
        )
        fact_keys = load.read_partitions(
            FACT_SALES, get_purchase_months(orders)
        ).select(*GRAIN)
        return materialize(
            prefiltered_lookup_join(
                fact_keys, previous_items.select(*GRAIN).distinct(), GRAIN, "semi"
            )
        )

    validated_lines, existing_keys = run_concurrently(
        load.spark, [validate_lines, find_existing_keys]
    )
    validation_results = validated_lines.select(*GRAIN, "date_key", "reason")
    existing_lines = materialize(
        prefiltered_lookup_join(validation_results, existing_keys, GRAIN, "semi")
    )

    def update_fact() -> None:
        new_lines = with_sales_keys(
            load,
            exclude_lines(validated_lines.filter("reason IS NULL"), existing_lines),
        )
        replace_lines(load, existing_lines.filter("reason IS NOT NULL"), new_lines)

    def update_quarantine() -> None:
        reject_candidates = batch.unionByName(
            previous_items.join(existing_lines, list(GRAIN), "semi")
        )
        load.append(
            fact.FACT_REJECTS,
            fact.find_rejected_lines(reject_candidates, validated_lines),
        )

    run_concurrently(load.spark, [update_fact, update_quarantine])


def _get_previously_received_rows(
    received_items: DataFrame, batch: DataFrame
) -> DataFrame:
    """Return the distinct previously received rows whose key also appears in the batch."""
    batch_keys = batch.filter(~fact.is_missing_key()).select(*GRAIN)
    candidate_keys = materialize(
        try_prefilter_by_keys(received_items.select(*GRAIN), batch_keys, GRAIN)
    )
    repeated_keys = materialize(
        try_prefilter_by_keys(batch_keys, candidate_keys, GRAIN).distinct()
    )
    return materialize(
        prefiltered_join_with_duplicate_counts(
            received_items, repeated_keys, GRAIN
        ).drop("n_copies")
    )


def _select_distinct_order_ids(lines: DataFrame) -> DataFrame:
    return lines.select("order_id").distinct()
