"""End-to-end CLI tests for refreshing, updating and querying a warehouse."""

import pytest

from starmill import schemas
from starmill.cli import main
from starmill.plans.refresh import open_layers
from tests.support import (
    to_multiset,
    make_cdc_row,
    create_df,
    item,
    order,
    build_shop_tables,
    write_csv_files,
)

REVENUE_BY_CITY_SQL = """
    SELECT ville, statut, max(note_avis), sum(montant_total)
    FROM fact_sales NATURAL JOIN dim_customer NATURAL JOIN dim_order_status
    GROUP BY ALL
"""


def test_warehouse_refresh_update_and_query(spark, tmp_path):
    location = str(tmp_path / "warehouse")
    _, warehouse = open_layers(spark, location)
    initial_csv_dir = write_csv_files(
        tmp_path / "monday", build_shop_tables([order("o1")], [item("o1")])
    )
    assert main(["refresh", initial_csv_dir, location, "--strict"]) == 0
    assert to_multiset(warehouse.read("q60_reconciliation")) == to_multiset([(1, 11)])

    updated_tables = build_shop_tables(
        [order("o1"), order("o2", "2017-04-01", customer="c2")],
        [item("o1"), item("o2", price="20.00")],
        reviews=[("r1", "o1", 4, None, None, None, None)],
    )
    updated_tables[schemas.STG_CUSTOMERS].append(("c2", "u2", "03003", "Serra", "CC"))
    changes_by_table = {
        schemas.CDC_ORDERS: order("o1", status="canceled"),
        schemas.CDC_CUSTOMERS: ("c1", "u1", "02002", "Porto", "BB"),
    }
    for cdc_table, row in changes_by_table.items():
        cdc_df = create_df(spark, cdc_table, [make_cdc_row(1, "U", "2017-04-02", row)])
        cdc_df.write.parquet(f"{tmp_path}/{cdc_table.name}.parquet")
    for command in [
        ["stage", write_csv_files(tmp_path / "tuesday", updated_tables), location],
        ["increment", location],
        ["merge-reviews", location],
        ["merge-orders", location, f"{tmp_path}/cdc_orders.parquet"],
        ["merge-customers", location, f"{tmp_path}/cdc_customers.parquet"],
        ["reload", location, "201704"],
        ["update", location, str(tmp_path), "--cutoff", "2018-01-01"],
        ["report", location, "--export"],
        ["period", location, "2017-04-01", "2017-04-30"],
        ["sql", location, REVENUE_BY_CITY_SQL, "--save", f"{tmp_path}/answer"],
    ]:
        assert main(command) == 0
    assert to_multiset(spark.read.parquet(f"{tmp_path}/answer")) == to_multiset(
        [("porto", "canceled", 4, 11), ("serra", "delivered", None, 21)]
    )
    assert to_multiset(warehouse.read("q60_reconciliation")) == to_multiset([(2, 32)])

    assert main(["refresh", initial_csv_dir, location]) == 0
    assert to_multiset(warehouse.read("q60_reconciliation")) == to_multiset([(1, 11)])
    assert warehouse.snapshot().notes["watermark"] == "2017-03-05 10:00:00"


def test_strict_refresh_reports_violations_and_loads_nothing(spark, tmp_path, capsys):
    tables = build_shop_tables([order("o1")], [item("o1", seller="nobody")])
    location = str(tmp_path / "warehouse")
    assert (
        main(
            ["refresh", write_csv_files(tmp_path / "in", tables), location, "--strict"]
        )
        == 1
    )
    assert "fact_sales fk_seller: 1 violation(s)" in capsys.readouterr().err
    _, warehouse = open_layers(spark, location)
    assert not warehouse.snapshot().tables

    assert main(["load", location, "lenient"]) == 0
    assert to_multiset(
        warehouse.read("fact_sales_rejects").select("reason")
    ) == to_multiset([("no_seller",)])


def test_missing_input_directory_fails_without_writing(spark, tmp_path, capsys):
    assert main(["refresh", str(tmp_path / "typo"), str(tmp_path / "warehouse")]) == 1
    assert "typo" in capsys.readouterr().err
    assert main(["load", str(tmp_path / "warehouse"), "night"]) == 1
    assert not list(tmp_path.iterdir())


def test_jobs_are_listed_and_run_by_name(spark, sample_dir, capsys):
    assert main(["jobs"]) == 0
    assert "reports.monthly_trend" in capsys.readouterr().out
    assert main(["run", "quality.missing_category_count", sample_dir]) == 0
    assert "produits_sans_categorie" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["run", "quality.nothing", sample_dir])
