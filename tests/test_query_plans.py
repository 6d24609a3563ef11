"""Check physical plan properties that only matter at scale."""

import re
from datetime import date
from pathlib import Path

import pytest

from starmill import cli
from starmill.operators.constraints import ConstraintViolation
from starmill.plans import jobs as plans
from starmill.plans import publish, star_load
from starmill.plans.refresh import open_layers
from starmill.reports import jobs as reports
from starmill.reports import periods
from starmill.schemas import FACT_SALES
from starmill.session import changed_settings
from starmill.sources.staging import Staging
from starmill.star import fact, sales
from tests.support import (
    NO_BROADCAST_CONF,
    item,
    order,
    get_physical_plan,
    build_shop_staging,
    build_shop_tables,
    write_tables,
)


def test_report_prunes_inputs_and_avoids_expensive_operators(spark, sample_dir):
    plan = get_physical_plan(reports.score_by_lateness(spark, sample_dir)).partition(
        "Subqueries"
    )[0]
    assert "ReadSchema: struct<order_id:string,review_score:int>" in plan
    assert "stg_order_payments" not in plan
    assert not re.search("SortAggregate|Cartesian|NestedLoop|Python", plan)


def test_top_n_reports_apply_limit_before_shuffle(spark, sample_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        reports.top_sellers(spark, sample_dir)
    )
    assert "row_number(), 10, Partial" in get_physical_plan(
        reports.top_products(spark, sample_dir)
    )


@pytest.mark.parametrize("job", [reports.top_categories, reports.top_sellers])
def test_top_n_reports_use_hash_aggregation_for_order_lines(spark, sample_dir, job):
    nodes = get_physical_plan(job(spark, sample_dir)).split("\n\n")
    order_line_nodes = [
        node for node in nodes if re.search(r"Keys .*order_item_id", node)
    ]
    assert order_line_nodes and all(
        "HashAggregate" in node for node in order_line_nodes
    )


def test_fact_build_shuffles_order_lines_four_times(spark, awkward_dir, monkeypatch):
    def count_order_line_shuffles(node) -> list[int]:
        children = [node.children().apply(n) for n in range(node.children().size())]
        if not children:
            return [0] if "order_item_id" in node.output().toString() else []
        is_shuffle = node.nodeName() == "Exchange"
        return [
            n + is_shuffle
            for child in children
            for n in count_order_line_shuffles(child)
        ]

    staging = Staging.from_parquet(spark, awkward_dir)
    star = star_load.create_temp_star_store(staging).snapshot()
    counts_by_month = dict(
        star.read(FACT_SALES, with_levels=True).groupBy("annee_mois").count().collect()
    )
    monkeypatch.setattr(fact, "MIN_LANE_ROWS", 2)
    with changed_settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        fact_df = fact.assign_sales_keys_by_month(
            fact.accepted(fact.keyed_lines(staging, star)), counts_by_month
        )
        assert count_order_line_shuffles(
            fact_df._jdf.queryExecution().executedPlan()
        ) == [4]
        keys = [row.sales_key for row in fact_df.collect()]
    assert len(set(keys)) == star.read(FACT_SALES).count() and min(keys) > 0


def test_month_filter_prunes_other_partitions(spark, tmp_path):
    staging = build_shop_staging(
        spark, [order("o1"), order("o2", "2017-04-01")], [item("o1"), item("o2")]
    )
    with open_layers(spark, str(tmp_path))[1].load() as load:
        star_load.write_star(load, staging)
        publish.export_sales(load, star=load)
    # Corrupt the March files so that any query that reads them fails.
    march_files = tmp_path.glob("**/*mois=*3/*.parquet")
    assert [file.write_bytes(b"broken" * 9) for file in march_files] == [54, 54]
    april_filters = [
        ("fact_sales", "annee_mois = 201704"),
        ("fact_sales", "date_key BETWEEN 20170401 AND 20170430"),
        ("fact_sales", "date_key DIV 100 = 201704"),
        ("sales_wide", "annee = 2017 AND mois = 4"),
        ("sales_wide", "full_date BETWEEN '2017-04-01' AND '2017-04-30'"),
    ]
    for table, predicate in april_filters:
        actual_df = cli.sql(
            spark, str(tmp_path), f"SELECT order_id FROM {table} WHERE {predicate}"
        )
        assert re.search(r"PartitionFilters: \[.*mois", get_physical_plan(actual_df))
        assert actual_df.collect() == [("o2",)]
    for report in (periods.from_star, periods.from_export):
        assert report(load, date(2017, 4, 1), date(2017, 5, 9)).collect() == [
            ("AA", 1, 1, 0, 11)
        ]


def test_hot_key_detection_on_stored_fact_runs_only_for_shuffle_joins(
    spark, monkeypatch
):
    star = star_load.create_temp_star_store(
        build_shop_staging(spark, [order("o1")], [item("o1")])
    ).snapshot()
    scanned_columns = []
    monkeypatch.setattr(
        sales, "hot_keys", lambda keys_df: scanned_columns.extend(keys_df.columns) or {}
    )
    sales.StoredSales(star).lines("seller_id")
    assert not scanned_columns
    with changed_settings(spark, NO_BROADCAST_CONF):
        sales.StoredSales(star).lines("seller_id")
    assert scanned_columns == ["seller_key"]


def test_report_runs_with_only_required_tables(spark, tmp_path: Path, sample_dir):
    for name in ("order_items", "orders", "customers", "products", "sellers"):
        (tmp_path / f"stg_{name}.parquet").symlink_to(
            f"{sample_dir}/stg_{name}.parquet"
        )
    actual_df, expected_df = (
        reports.reconciliation(spark, str(data_dir))
        for data_dir in (tmp_path, sample_dir)
    )
    assert actual_df.first() == expected_df.first()


def test_duplicate_order_line_blocks_report_publishing(spark, tmp_path, monkeypatch):
    def duplicate_lines(*args, keyed_lines=fact.keyed_lines):
        lines_df = keyed_lines(*args)
        return lines_df.union(lines_df)

    monkeypatch.setattr(fact, "keyed_lines", duplicate_lines)
    data_dir = write_tables(tmp_path, build_shop_tables([order("o1")], [item("o1")]))
    with pytest.raises(ConstraintViolation):
        plans.publish_reports(spark, data_dir, output=f"{tmp_path}/reports")
    assert not (tmp_path / "reports").exists()
