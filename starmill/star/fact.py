"""Build the sales fact table: one row per order line that passes the quality checks.

Raw lines and orders are joined to their dimensions first. This replaces long string ids with
numeric keys, so deduplication runs as a hash aggregation over narrow rows. Payments and reviews are
aggregated to order grain to prevent join fan-out, and join to the orders without another shuffle.
Lines are joined to the enriched orders last. Joins on hot keys are salted.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, isnull, lit, row_number

from starmill.functions.text import is_blank
from starmill.operators.dedup import deduplicate_by_key, with_row_hash
from starmill.operators.joins import (
    try_prefilter_by_keys,
    prefiltered_join_with_duplicate_counts,
)
from starmill.operators.reconcile import count_table_rows
from starmill.operators.repeat import repeat_rows
from starmill.operators.skew import HotKeys, hot_keys, salted_join
from starmill.schemas import (
    AMOUNT,
    DIM_CUSTOMER,
    DIM_PAYMENT,
    DIM_PRODUCT,
    DIM_SELLER,
    DIM_STATUS,
    FACT_SALES,
    GRAIN,
    STG_ITEMS,
    STG_ORDERS,
    STG_PAYMENTS,
    STG_REVIEWS,
    Table,
)
from starmill.session import fits_broadcast
from starmill.sources.scratch import materialize
from starmill.sources.staging import Staging
from starmill.sources.store import Snapshot
from starmill.star.calendar import IN_CALENDAR
from starmill.star.orders import (
    get_max_review_scores,
    get_main_payment_types,
    build_order_headers,
    parse_orders,
)

FACT_REJECTS = Table("fact_sales_rejects", {**STG_ITEMS.declared, "reason": "string"})
LINE_COLUMNS = [
    column for column in FACT_SALES.columns if column != FACT_SALES.primary_key
]
ITEM_IDS = ("order_id", "product_id", "seller_id")
MISSING_KEY = "missing_key"
EXACT_COPY = "exact_copy"
PURCHASE_MONTH = FACT_SALES.folders["annee_mois"]
# Each task keys and writes about 1/1000 of the fact table, clamped to keep file sizes reasonable.
MIN_LANE_ROWS, MAX_LANE_ROWS = 50_000, 5_000_000

# Rejection reasons in priority order, each with a column and the predicate it must satisfy.
QUALITY_CHECKS = {
    "conflicting_line": ("line_conflicting", "= false"),
    "bad_amount": ("montant_total", "IS NOT NULL"),
    "no_order": ("order_conflicting", "IS NOT NULL"),
    "conflicting_order": ("order_conflicting", "= false"),
    "bad_purchase_time": ("full_date", "IS NOT NULL"),
    "outside_calendar": ("full_date", IN_CALENDAR),
    "no_customer": ("in_dim_customer", "IS TRUE"),
    "no_product": ("in_dim_product", "IS TRUE"),
    "no_seller": ("in_dim_seller", "IS TRUE"),
    "no_status": ("has_status", "IS TRUE"),
}

# Maps each dimension to its members: the natural key plus any columns to add to the lines.
Members = Mapping[Table, DataFrame]


def is_missing_key() -> Column:
    """Return a predicate for raw lines missing ``order_id`` or ``order_item_id``."""
    return is_blank("order_id") | isnull("order_item_id")


def read_dimension_keys(star: Snapshot) -> Members:
    """Read the natural and surrogate keys of the stored dimensions."""
    return {
        dimension: star.read(dimension).selectExpr(
            dimension.primary_key, *dimension.natural_key
        )
        for dimension in (
            DIM_CUSTOMER,
            DIM_SELLER,
            DIM_PRODUCT,
            DIM_STATUS,
            DIM_PAYMENT,
        )
    }


def prune_unreferenced_members(members: Members, staging: Staging) -> Members:
    """Filter out most members that no staged row references, when doing so avoids a shuffle."""

    def prune(dimension: Table, df: DataFrame) -> DataFrame:
        keys = members[dimension]
        if fits_broadcast(keys):
            return keys
        n_members, n_rows = count_table_rows(keys, df)
        return (
            try_prefilter_by_keys(keys, df, dimension.natural_key)
            if 2 * n_rows < n_members
            else keys
        )

    referenced_by = {DIM_CUSTOMER: staging[STG_ORDERS]}
    referenced_by |= dict.fromkeys((DIM_SELLER, DIM_PRODUCT), staging[STG_ITEMS])
    return {
        **members,
        **{dimension: prune(dimension, df) for dimension, df in referenced_by.items()},
    }


def find_staging_hot_keys(staging: Staging) -> HotKeys:
    """Find hot order, product and seller ids in the items, and hot customer ids in the orders."""
    return hot_keys(
        staging[STG_ITEMS].select(*ITEM_IDS), staging[STG_ORDERS].select("customer_id")
    )


def join_dimension_members(
    df: DataFrame, members: Members, skewed_keys: HotKeys, *dimensions: Table
) -> DataFrame:
    """Join each given dimension present in ``members``; ``in_<dimension>`` flags a match."""
    grain_cols = [column for column in GRAIN if column in df.columns]
    for dimension in dimensions:
        if dimension in members:
            lookup = members[dimension].selectExpr("*", f"true AS in_{dimension.name}")
            df = salted_join(
                df, lookup, dimension.natural_key[0], skewed_keys, spread_by=grain_cols
            )
    return df


def build_candidate_items(
    items: DataFrame, members: Members, skewed_keys: HotKeys
) -> DataFrame:
    """Return one row per order item, with its amounts, product and seller.

    Unless ``order_id`` is skewed, deduplication and the join to orders share a single shuffle.
    """
    raw_items = with_row_hash(items.filter(~is_missing_key()), GRAIN)
    raw_items = join_dimension_members(
        raw_items, members, skewed_keys, DIM_SELLER, DIM_PRODUCT
    )
    renames = dict(
        conflicting="line_conflicting",
        price="prix_unitaire",
        freight_value="frais_port",
    )
    return (
        deduplicate_by_key(
            (
                raw_items
                if "order_id" in skewed_keys
                else raw_items.repartition("order_id")
            ),
            GRAIN,
        )
        .selectExpr(
            "*",
            "1 AS quantite",
            f"try_cast(price + freight_value AS {AMOUNT}) AS montant_total",
        )
        .withColumnsRenamed(renames)
    )


def build_candidate_orders(
    staging: Staging,
    members: Members,
    skewed_keys: HotKeys,
    payments: bool = True,
    reviews: bool = True,
) -> DataFrame:
    """Return one row per order, with timestamps, customer, main payment and max review score."""
    parsed_orders = parse_orders(staging[STG_ORDERS])
    orders = build_order_headers(
        join_dimension_members(
            parsed_orders, members, skewed_keys, DIM_STATUS, DIM_CUSTOMER
        )
    )
    if reviews:
        scores = get_max_review_scores(staging[STG_REVIEWS]).withColumnRenamed(
            "review_score", "note_avis"
        )
        orders = orders.join(scores, "order_id", "left")
    if payments:
        with_payments = orders.join(
            get_main_payment_types(staging[STG_PAYMENTS]), "order_id", "left"
        )
        orders = join_dimension_members(
            with_payments, members, skewed_keys, DIM_PAYMENT
        )
    return orders


def candidate_lines(
    items: DataFrame, orders: DataFrame, skewed_keys: HotKeys
) -> DataFrame:
    """Join candidate items to their candidate orders.

    All joins up to this point keep unmatched rows so the quality checks can report what is missing.
    When ``accepted`` is applied, the optimizer rewrites this join as an inner join.
    """
    return salted_join(
        items, orders, "order_id", skewed_keys, spread_by=["order_item_id"]
    )


def keyed_lines(
    staging: Staging,
    star: Snapshot,
    of_orders: DataFrame | None = None,
    carrying: Collection[str] = (),
) -> DataFrame:
    """Return candidate lines with the surrogate keys of the dimensions stored in ``star``.

    If ``of_orders`` is given, staging is prefiltered with ``Staging.for_orders``. The ``carrying``
    columns are joined from ``of_orders`` and are null for lines of any other order.
    """
    members = read_dimension_keys(star)
    skewed_keys = find_staging_hot_keys(staging)
    if of_orders is not None:
        staging = staging.for_orders(of_orders)
        members = prune_unreferenced_members(members, staging)
    items = build_candidate_items(staging[STG_ITEMS], members, skewed_keys)
    orders = build_candidate_orders(staging, members, skewed_keys)
    if carrying:
        orders = orders.join(
            of_orders.select("order_id", *carrying), "order_id", "left"
        )
    return candidate_lines(items, orders, skewed_keys)


def assign_month_buckets(n_lines: Mapping[int, int]) -> tuple[Column, int]:
    """Return a bucket id expression and the total number of buckets.

    Each month (yyyymm) gets enough buckets for its line count in ``n_lines``.
    """
    bucket_size = min(max(sum(n_lines.values()) // 1000, MIN_LANE_ROWS), MAX_LANE_ROWS)
    hash_expr = f"xxhash64({', '.join(GRAIN)})"
    cases = []
    n_buckets = 0
    for month, count in sorted(n_lines.items()):
        cases.append(
            f"WHEN {month} THEN {n_buckets} + pmod({hash_expr}, {ceil(count / bucket_size)})"
        )
        n_buckets += ceil(count / bucket_size)
    return (
        expr(f"CASE {PURCHASE_MONTH} {' '.join(cases)} END" if cases else hash_expr),
        n_buckets,
    )


def assign_sales_keys_by_month(
    lines: DataFrame, n_lines: Mapping[int, int]
) -> DataFrame:
    """Assign ``sales_key`` to accepted lines, in a shuffle that also partitions them for writing.

    Lines are bucketed by ``assign_month_buckets``, and each file holds at least one whole bucket.
    Rows are numbered within their bucket, so keys are deterministic across task retries.
    """
    bucket, n_buckets = assign_month_buckets(n_lines)
    row_index = row_number().over(Window.partitionBy("lane").orderBy(*GRAIN)) - 1
    key = row_index.cast("bigint") * n_buckets + col("lane") + 1
    return lines.withColumn("lane", bucket).withColumn("sales_key", key).drop("lane")


def passes_quality_checks(columns: Collection[str]) -> Column:
    """Return a predicate combining all quality checks that apply to the given columns."""
    conditions = [
        f"{column} {predicate}"
        for column, predicate in QUALITY_CHECKS.values()
        if column in columns
    ]
    return expr(" AND ".join(conditions))


def accepted(candidates: DataFrame) -> DataFrame:
    """Return the candidate lines, items or orders that pass the quality checks."""
    return candidates.filter(passes_quality_checks(candidates.columns))


def with_rejection_reason(lines: DataFrame) -> DataFrame:
    """Add a ``reason`` column naming each line's first failed check, or null if all pass."""
    cases = [
        f"WHEN NOT ({column} {predicate}) THEN '{reason}'"
        for reason, (column, predicate) in QUALITY_CHECKS.items()
    ]
    return lines.selectExpr("*", f"CASE {' '.join(cases)} END AS reason")


def find_rejected_lines(items: DataFrame, checked_lines: DataFrame) -> DataFrame:
    """Return the raw ``items`` that produce no fact row, given ``with_rejection_reason`` output.

    Rejected and duplicate keys are materialized first, so Spark knows how few there are and can
    look up their raw rows without shuffling the rest.
    """
    flagged_keys = checked_lines.filter("reason IS NOT NULL OR n_rows > 1").select(
        *GRAIN, "reason"
    )
    reject_counts = (
        prefiltered_join_with_duplicate_counts(items, materialize(flagged_keys), GRAIN)
        .selectExpr(
            *FACT_REJECTS.columns, "n_copies - int(reason IS NULL) AS n_rejected"
        )
        .fillna(EXACT_COPY, "reason")
    )
    missing_key_rows = items.filter(is_missing_key()).withColumn(
        "reason", lit(MISSING_KEY)
    )
    return missing_key_rows.unionByName(repeat_rows(reject_counts, "n_rejected"))
