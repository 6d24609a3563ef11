"""Tests that a hot key with a third of all rows is spread across tasks without changing results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from starmill.incremental import jobs as incremental
from starmill.operators import skew
from starmill.operators.joins import join_with_duplicate_counts, lookup_join
from starmill.quality import jobs as quality
from starmill.reports import jobs as reports
from starmill.schemas import (
    STG_CUSTOMERS,
    STG_ITEMS,
    STG_ORDERS,
    STG_PRODUCTS,
    STG_SELLERS,
)
from starmill.session import changed_settings, run_concurrently
from starmill.sources import jobs as sources
from starmill.star import fact
from starmill.star import jobs as star
from starmill.star.sales import StagedSales
from starmill.streaming import jobs as streaming
from tests.support import (
    NO_BROADCAST_CONF,
    to_multiset,
    get_physical_plan,
    build_shop_staging,
)

N_ROWS = 60_000
# Make Spark plan a few thousand rows like tables that are too large to broadcast.
SKEW_JOIN_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.shuffle.partitions": "24",
}


def get_max_partition_row_count(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def table(table_def, **column_exprs):
    columns = [
        f"CAST({column_exprs.get(c, 1)} AS {dtype}) AS {c}"
        for c, dtype in table_def.types.items()
    ]
    return table_def, columns


def a_third(which: int) -> str:
    return f"IF(id % 3 = {which}, 0, id)"


@pytest.mark.parametrize(
    "copies", [False, True], ids=["distinct lines", "copies of one line"]
)
def test_all_fact_joins_spread_hot_keys_across_partitions(
    spark, monkeypatch, hot_from, copies
):
    order_expr, seller_expr, product_expr = (
        [a_third(0)] * 3 if copies else map(a_third, range(3))
    )
    item_expr = order_expr if copies else "id"
    tables = [
        table(STG_CUSTOMERS, customer_id="id"),
        table(STG_SELLERS, seller_id="id"),
        table(STG_PRODUCTS, product_id="id"),
        table(
            STG_ORDERS,
            order_id="id",
            customer_id=order_expr,
            order_purchase_timestamp="'2017-1-1'",
        ),
        table(
            STG_ITEMS,
            order_id=order_expr,
            order_item_id=item_expr,
            seller_id=seller_expr,
            product_id=product_expr,
        ),
    ]
    ids_df = spark.range(N_ROWS, numPartitions=24)
    staging = build_shop_staging(spark).replacing(
        {table_def: ids_df.selectExpr(*columns) for table_def, columns in tables}
    )
    joined_dfs = []

    def spy_salted_join(*args, **kwargs):
        joined_dfs.append(skew.salted_join(*args, **kwargs))
        return joined_dfs[-1]

    hot_from(1000)
    monkeypatch.setattr(fact, "salted_join", spy_salted_join)
    with changed_settings(spark, SKEW_JOIN_CONF):
        n_lines = StagedSales(staging).lines("order_id").count()
        max_partition_sizes = run_concurrently(
            spark, [lambda df=df: get_max_partition_row_count(df) for df in joined_dfs]
        )
    assert n_lines == (N_ROWS * 2 // 3 + 1 if copies else N_ROWS)
    assert len(max_partition_sizes) == 4 and max(max_partition_sizes) < N_ROWS / 10


def test_aqe_skew_join_applies_to_aggregated_lookup(spark):
    df = spark.range(N_ROWS, numPartitions=24).selectExpr("id", f"{a_third(0)} AS key")
    with changed_settings(spark, SKEW_JOIN_CONF):
        total_df = lookup_join(df, df.groupBy("key").count(), "key").selectExpr(
            "sum(id + count)"
        )
        total_df.collect()
        assert "Join(skew=true)" in get_physical_plan(total_df)


def test_only_keys_above_threshold_are_hot(spark, hot_from):
    hot_from(1000)
    df = spark.range(N_ROWS).selectExpr(
        "id % 300 AS even", f"nullif({a_third(0)}, 0) AS skewed"
    )
    assert {column: len(keys) for column, keys in skew.hot_keys(df).items()} == {
        "skewed": 1
    }


def test_detects_hot_keys_in_highly_compressed_input(spark, tmp_path):
    spark.range(20_000_000).selectExpr("'s1' AS seller_id").write.parquet(
        str(tmp_path / "rows")
    )
    hot_keys = skew.hot_keys(spark.read.parquet(str(tmp_path / "rows")))
    assert [len(hashes) for _, hashes in hot_keys["seller_id"]] == [1]


def test_salt_count_scales_with_key_frequency(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_WHOLE_GROUP", 100)
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 30 = 1 THEN -2 ELSE id % 299 END AS key"
    )
    with changed_settings(spark, SKEW_JOIN_CONF):
        hot_keys = skew.hot_keys(spark.range(N_ROWS).selectExpr(key_expr))
    (max_salts, high_skew_hashes), (min_salts, low_skew_hashes) = hot_keys["key"]
    assert len(high_skew_hashes) == len(low_skew_hashes) == 1
    assert 32 <= max_salts <= 64 and 2 <= min_salts <= 4


@pytest.mark.parametrize(
    "threshold", ["10m", "1"], ids=["small members", "large members"]
)
def test_replicated_dimension_rows_are_never_broadcast(spark, hot_from, threshold):
    hot_from(100)
    fact_df = spark.range(N_ROWS).selectExpr("id", "id % 300 AS seller_id")
    sellers_df = spark.range(300).selectExpr("id AS seller_id", "-id AS seller_key")
    conf = {
        "spark.sql.shuffle.partitions": "20000",
        "spark.sql.autoBroadcastJoinThreshold": threshold,
    }
    hot_keys = skew.hot_keys(fact_df.select("seller_id"))
    with changed_settings(spark, conf):
        plan = get_physical_plan(
            skew.salted_join(fact_df, sellers_df, "seller_id", hot_keys, ["id"])
        )
    assert sum(len(hashes) for _, hashes in hot_keys["seller_id"]) == 300
    assert ("BroadcastExchange" in plan, "Generate" in plan) == (
        threshold != "1",
        threshold == "1",
    )


def test_tiled_join_handles_skew_on_both_sides(spark, hot_from):
    hot_from(100)
    left_df, right_df = (
        spark.range(3000).selectExpr(f"id AS {n}", f"{a_third(0)} AS key") for n in "ab"
    )
    with changed_settings(spark, SKEW_JOIN_CONF):
        joined_df = skew.tiled_join(
            left_df, right_df, "key", skew.hot_keys(left_df.select("key"))
        )
        assert (
            joined_df.count() == 1000**2 + 2000
            and get_max_partition_row_count(joined_df) < 1000**2 / 5
        )


def test_duplicates_are_aggregated_before_shuffle(spark):
    df = spark.range(N_ROWS, numPartitions=24).selectExpr(f"{a_third(0)} AS key")
    with changed_settings(spark, SKEW_JOIN_CONF):
        counts_df = join_with_duplicate_counts(df, spark.range(2).toDF("key"), ["key"])
        assert (
            "partial_count" in get_physical_plan(counts_df).partition(") Exchange")[0]
        )
        assert to_multiset(counts_df) == to_multiset([(0, N_ROWS // 3), (1, 1)])


def test_skew_handling_preserves_results(spark, awkward_dir, hot_from):
    jobs = [
        star.fact_sales,
        star.fact_rejects,
        quality.constraint_audit,
        reports.payment_allocation,
        sources.recovered_reviews,
        incremental.customer_history,
        incremental.sales_as_of,
        streaming.fact_load,
        streaming.lead_times,
    ]
    job_runners = [lambda job=job: to_multiset(job(spark, awkward_dir)) for job in jobs]
    baseline_results = run_concurrently(spark, job_runners)
    hot_from(5)
    with changed_settings(spark, NO_BROADCAST_CONF):
        assert run_concurrently(spark, job_runners) == baseline_results
