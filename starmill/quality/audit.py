"""Pre-load audit of the star schema constraints that would be violated if no rows were rejected."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, isnull

from starmill.functions.text import is_blank, is_not_blank
from starmill.functions.times import parse_time
from starmill.operators.constraints import ConstraintViolation
from starmill.operators.dedup import deduplicate_by_key, with_row_hash
from starmill.operators.skew import salted_join
from starmill.schemas import (
    AMOUNT,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT_SALES,
    GRAIN,
    STG_ITEMS,
    STG_ORDERS,
    Table,
)
from starmill.session import union_by_name
from starmill.sources.staging import Staging
from starmill.sources.store import Store
from starmill.star import dimensions
from starmill.star.calendar import IN_CALENDAR
from starmill.star.fact import find_staging_hot_keys, join_dimension_members


def audit_staging(store: Store, staging: Staging, strict: bool = False) -> DataFrame:
    """Save and return the constraint audit. If ``strict``, raise on any violation after saving."""
    audit_df = store.save("constraint_audit", constraint_audit(staging))
    if strict:
        assert_audit_passed(audit_df)
    return audit_df


def assert_audit_passed(audit_df: DataFrame) -> None:
    """Raise ``ConstraintViolation`` listing the failed audit checks, if there are any."""
    failed_checks = audit_df.filter("NOT passed").collect()
    if violations := {
        f"{row.table_name} {row.check_name}": row.n_violations for row in failed_checks
    }:
        raise ConstraintViolation(violations)


def constraint_audit(staging: Staging) -> DataFrame:
    """Return one row per constraint with the number of staged rows or keys that would violate it."""
    candidates = {
        DIM_CUSTOMER: dimensions.customer_candidates(staging),
        DIM_SELLER: dimensions.seller_candidates(staging),
        DIM_PRODUCT: dimensions.product_candidates(staging, translated=False),
    }
    deduplicated = {}
    for dimension, df in candidates.items():
        key = dimension.natural_key
        deduplicated[dimension] = deduplicate_by_key(
            with_row_hash(df.filter(is_not_blank(*key)), key), key
        )
    products_without_id = (
        candidates[DIM_PRODUCT].filter(is_blank("product_id")).distinct()
    )
    counts = [
        _count_violations(df, dimension, unique="int(conflicting)")
        for dimension, df in deduplicated.items()
    ]
    counts.append(_count_violations(products_without_id, DIM_PRODUCT, not_null="1"))
    counts.append(_count_fact_violations(staging, deduplicated))
    return union_by_name(counts).selectExpr("*", "n_violations = 0 AS passed")


def _count_fact_violations(
    staging: Staging, dimension_dfs: Mapping[Table, DataFrame]
) -> DataFrame:
    """Count fact constraint violations in the join of raw order lines and raw orders.

    Duplicates on both sides would make the join fan out, so each side is pre-aggregated by key
    and the number of joined rows is computed as the product of the two counts.
    """
    hot_keys = find_staging_hot_keys(staging)
    members = {
        dim: df.filter("NOT conflicting").select(*dim.natural_key)
        for dim, df in dimension_dfs.items()
    }
    dated_orders = (
        staging[STG_ORDERS]
        .filter(is_not_blank("order_id"))
        .withColumn("full_date", parse_time("order_purchase_timestamp").cast("date"))
        .filter("full_date IS NOT NULL")
    )
    order_counts = (
        join_dimension_members(dated_orders, members, hot_keys, DIM_CUSTOMER)
        .groupBy("order_id")
        .agg(
            count("*").alias("n_orders"),
            count_if(expr(f"full_date NOT {IN_CALENDAR}")).alias("no_date"),
            count_if(isnull("in_dim_customer")).alias("no_customer"),
            count_if(is_blank("order_status")).alias("no_status"),
        )
    )
    amount = col("price") + col("freight_value")
    line_counts = (
        join_dimension_members(
            staging[STG_ITEMS], members, hot_keys, DIM_SELLER, DIM_PRODUCT
        )
        .groupBy(*GRAIN)
        .agg(
            count("*").alias("n_lines"),
            count_if(isnull("order_item_id") | amount.isNull()).alias("incomplete"),
            count_if(amount.isNotNull() & amount.try_cast(AMOUNT).isNull()).alias(
                "too_large"
            ),
            count_if(isnull("in_dim_product")).alias("no_product"),
            count_if(isnull("in_dim_seller")).alias("no_seller"),
        )
    )
    return _count_violations(
        salted_join(line_counts, order_counts, "order_id", hot_keys, GRAIN).filter(
            "n_orders IS NOT NULL"
        ),
        FACT_SALES,
        unique="int(order_item_id IS NOT NULL AND (n_lines > 1 OR n_orders > 1))",
        not_null="incomplete * n_orders",
        amount_range="too_large * n_orders",
        fk_date="n_lines * no_date",
        fk_customer="n_lines * no_customer",
        fk_product="no_product * n_orders",
        fk_seller="no_seller * n_orders",
        fk_status="n_lines * no_status",
    )


def _count_violations(df: DataFrame, table: Table, **check_exprs: str) -> DataFrame:
    sum_exprs = [
        f"coalesce(sum({row_expr}), 0) AS `{check}`"
        for check, row_expr in check_exprs.items()
    ]
    return df.selectExpr(f"'{table.name}' AS table_name", *sum_exprs).unpivot(
        "table_name", list(check_exprs), "check_name", "n_violations"
    )
