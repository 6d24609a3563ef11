"""Loads do not shuffle unneeded rows, even with broadcast joins disabled.

Each load has one column padded with long random strings. The padding dominates the row size, so
the size of the shuffle files shows how many times that column was shuffled.
"""

from datetime import date
from functools import partial
from random import Random

import pytest

from starmill import schemas
from starmill.incremental import fact_loads
from starmill.operators import bloom
from starmill.operators.joins import lookup_join, narrowed, prefiltered_lookup_join
from starmill.plans import routine, star_load
from starmill.plans.resumable import load_star_in_stages
from starmill.session import changed_settings
from starmill.sources.staging import Staging
from starmill.sources.store import Store
from starmill.star.fact import FACT_REJECTS
from starmill.star.sales import StoredSales
from starmill.streaming import fact as streamed
from starmill.streaming.runner import read_parquet_stream
from tests.support import (
    NO_BROADCAST_CONF,
    to_multiset,
    make_cdc_row,
    create_df,
    item,
    order,
    build_shop_tables,
    measure_shuffle_bytes,
    write_tables,
)

N_ROWS, WIDTH = 400, 8000
SINGLE_SHUFFLE_BYTES = N_ROWS * WIDTH


def generate_padding(n: int) -> str:
    return Random(n).randbytes(WIDTH // 2).hex()


def heavy_item(n: int, **values) -> tuple:
    line = item(f"o{n}", **values)
    return (*line[:4], generate_padding(n), *line[5:])


def build_tables_with_wide_customers() -> dict:
    orders = [
        order(f"o{n}", f"2017-0{n % 3 + 1}-05", customer=f"c{n}") for n in range(N_ROWS)
    ]
    customers = [
        (f"c{n}", generate_padding(n), None, None, "AA") for n in range(N_ROWS)
    ]
    items = [item(f"o{n}") for n in range(N_ROWS)]
    return build_shop_tables(orders, items) | {schemas.STG_CUSTOMERS: customers}


@pytest.mark.parametrize("limits", [{}, {"MAX_WORDS": 1}, {"MAX_KEYS": 1}])
def test_prefiltered_join_is_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(bloom, name, value)
    df = spark.range(2000).selectExpr("nullif(int(id % 1000), 3) AS key", "id")
    lookup_df = spark.range(0, 1500, 7).selectExpr(
        "nullif(id, 7) AS key", "-id AS label"
    )
    for how in ("inner", "left", "semi", "anti"):
        expected = to_multiset(lookup_join(df, lookup_df, "key", how))
        with changed_settings(spark, NO_BROADCAST_CONF):
            assert (
                to_multiset(prefiltered_lookup_join(df, lookup_df, "key", how))
                == expected
            )


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    with changed_settings(spark, NO_BROADCAST_CONF):
        filtered_rows = narrowed(spark.range(50_000), spark.range(5000), "id").collect()
    assert (
        set(range(5000)) <= {key for (key,) in filtered_rows}
        and len(filtered_rows) < 6500
    )


def test_routine_runs_do_not_shuffle_all_staged_lines(spark, tmp_path):
    orders = [
        order(f"o{n}", "2017-03-05" if n < 20 else "2017-09-05")
        for n in range(1, N_ROWS)
    ]
    tables = build_shop_tables(
        [order("o0", customer="c2"), *orders], [*map(heavy_item, range(N_ROWS))]
    )
    tables[schemas.CDC_ORDERS] = [
        make_cdc_row(1, "U", "2017-07-02", order("o1", status="Lost")),
        make_cdc_row(2, "D", "2017-07-02", order("o2")),
        make_cdc_row(3, "D", "2017-07-02", order("o30")),
    ]
    tables[schemas.CDC_CUSTOMERS] = [
        make_cdc_row(1, "I", "2017-07-02", ("c2", "u2", None, None, "BB"))
    ]
    staging = Staging.from_parquet(spark, write_tables(tmp_path, tables))
    store = Store(spark)

    run_initial_load = partial(
        routine.start_warehouse, store, staging, date(2017, 7, 1)
    )
    assert measure_shuffle_bytes(spark, run_initial_load) < SINGLE_SHUFFLE_BYTES / 2
    assert (
        measure_shuffle_bytes(spark, partial(routine.update_warehouse, store, staging))
        < SINGLE_SHUFFLE_BYTES / 2
    )
    assert to_multiset(
        StoredSales(store.snapshot()).lines("mois", "statut", "etat_client")
    ) == {
        (3, "delivered", "BB"): 1,
        (3, "lost", "AA"): 1,
        (3, "delivered", "AA"): 17,
        (9, "delivered", "AA"): N_ROWS - 21,
    }


def test_micro_batch_does_not_shuffle_previously_ingested_lines(spark, tmp_path):
    tables = build_shop_tables([order(f"o{n}") for n in range(N_ROWS + 1)])
    staging = Staging.from_parquet(spark, write_tables(tmp_path, tables))
    store = Store(spark)
    with store.load() as load:
        star_load.write_dimensions(load, staging)
        streamed.write_resolved_orders(load, staging)

    def ingest_batch(*lines) -> None:
        source_dir = str(tmp_path / "inbox")
        create_df(spark, schemas.STG_ITEMS, lines).write.mode("append").parquet(
            source_dir
        )
        streamed.fact_load(
            read_parquet_stream(spark, source_dir, schemas.STG_ITEMS)
        ).catch_up(store)

    ingest_batch(*map(heavy_item, range(N_ROWS)))
    second_batch = (
        *map(heavy_item, range(20)),
        heavy_item(20, price="9.00"),
        heavy_item(N_ROWS),
    )
    assert (
        measure_shuffle_bytes(spark, partial(ingest_batch, *second_batch))
        < SINGLE_SHUFFLE_BYTES / 2
    )
    expected = [(f"o{n}",) for n in range(N_ROWS + 1) if n != 20]
    assert to_multiset(
        store.read(schemas.FACT_SALES).select("order_id")
    ) == to_multiset(expected)
    reasons = to_multiset(store.read(FACT_REJECTS).select("reason"))
    assert reasons == {("exact_copy",): 20, ("conflicting_line",): 2}


def test_incremental_load_shuffles_only_its_own_lines_and_customers(spark, tmp_path):
    days = ["2017-03-05"] * 10 + ["2017-09-05"] * (N_ROWS - 10)
    orders = [
        order(f"o{n}", day, customer=generate_padding(n)) for n, day in enumerate(days)
    ]
    tables = build_shop_tables(orders, [*map(heavy_item, range(N_ROWS))])
    tables[schemas.STG_CUSTOMERS] = [
        (generate_padding(n), "u", None, None, "AA") for n in range(N_ROWS)
    ]
    staging = Staging.from_parquet(spark, write_tables(tmp_path, tables))
    store = Store(spark)
    with store.load() as load:
        star_load.write_dimensions(load, staging)

    run_incremental_load = partial(
        fact_loads.load_increment, store, staging, date(2017, 7, 1)
    )
    assert measure_shuffle_bytes(spark, run_incremental_load) < SINGLE_SHUFFLE_BYTES / 2
    lines_df = StoredSales(store.snapshot()).lines("order_id", "customer_id")
    assert to_multiset(lines_df) == to_multiset(
        (f"o{n}", generate_padding(n)) for n in range(10)
    )


def test_resumable_load_shuffles_customers_only_to_assign_surrogate_keys(
    spark, tmp_path
):
    tables = build_tables_with_wide_customers()
    customers = tables[schemas.STG_CUSTOMERS]
    customers += [
        customers[0],
        *[(customer_id, "u", None, None, "BB") for customer_id in ("c1", " ", None)],
    ]
    staging = Staging.from_parquet(spark, write_tables(tmp_path, tables))
    store = Store(spark)

    run_load = partial(load_star_in_stages, store, staging, "run")
    assert measure_shuffle_bytes(spark, run_load) < 1.5 * SINGLE_SHUFFLE_BYTES
    assert to_multiset(
        store.read(schemas.DIM_CUSTOMER).select("customer_id")
    ) == to_multiset((f"c{n}",) for n in range(N_ROWS) if n != 1)
    assert to_multiset(
        store.read("dim_customer_rejects").select("customer_id", "reason")
    ) == {
        ("c1", "conflicting_id"): 2,
        (" ", "blank_id"): 1,
        (None, "blank_id"): 1,
    }
