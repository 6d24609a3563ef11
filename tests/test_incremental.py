"""Tests that updates preserve surrogate keys and grain, and are restartable and idempotent."""

from datetime import date, datetime
from functools import partial

import pytest

from starmill.incremental import customers, fact_loads, orders, stored_fact
from starmill.operators.constraints import ConstraintViolation
from starmill.plans import routine, star_load
from starmill.schemas import (
    CDC_CUSTOMERS,
    CDC_ORDERS,
    DIM_CUSTOMER,
    FACT_SALES,
    STG_ORDERS,
    STG_REVIEWS,
)
from starmill.session import create_local_dataframe
from starmill.sources.store import Store
from starmill.star.sales import StoredSales
from tests.support import (
    to_multiset,
    make_cdc_row,
    create_df,
    item,
    order,
    build_shop_staging,
    build_shop_tables,
    staged,
)

ORDERS = [
    order("march"),
    order("april", "2017-04-01"),
    order("may", "2017-05-01 08:00:00"),
]
ITEMS = [item(name) for name in ("march", "april", "may", "june")]


@pytest.fixture(scope="module")
def staging(spark):
    return build_shop_staging(spark, ORDERS, ITEMS)


@pytest.fixture(scope="module")
def loaded(staging):
    return star_load.create_temp_star_store(staging)


@pytest.fixture
def store(request, loaded):
    """Return a per-test copy of the loaded star schema that is safe to modify."""
    store_copy = loaded.draft(request.node.name)
    with store_copy.load() as load:
        load.adopt(loaded.snapshot())
    return store_copy


def get_sales_keys(store) -> dict:
    rows = store.read(FACT_SALES).select("order_id", "sales_key").collect()
    assert len(dict(rows)) == len({key for _, key in rows}) == len(rows)
    return dict(rows)


def test_duplicate_append_reports_key_and_does_not_commit(store):
    snapshot_before = store.snapshot()
    with pytest.raises(
        stored_fact.DuplicateLoad, match=r"order_item_id.*'april', 1"
    ) as exc_info:
        with store.load() as load:
            stored_fact.append_lines(load, snapshot_before.read(FACT_SALES))
    assert exc_info.value.n_conflicts == 3
    assert store.snapshot().version == snapshot_before.version


def test_retry_after_interrupted_increment_does_not_duplicate_rows(
    spark, store, monkeypatch
):
    new_staging = build_shop_staging(
        spark, [*ORDERS, order("june", "2017-06-02")], ITEMS
    )
    keys_before = get_sales_keys(store)

    def interrupt_load(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stored_fact, "check_fact", interrupt_load)
        fact_loads.load_increment(store, new_staging)
    assert [fact_loads.load_increment(store, new_staging) for _ in range(2)] == [1, 0]
    assert fact_loads.watermark(store.snapshot()) == datetime(2017, 6, 2)
    assert keys_before.items() < get_sales_keys(store).items()


def test_incremental_load_detects_conflicts_after_cutoff(spark, store):
    conflicting_orders = [order("june", "2017-06-02"), order("june", "2018-06-02")]
    assert (
        fact_loads.load_increment(
            store,
            build_shop_staging(spark, conflicting_orders, ITEMS),
            date(2018, 1, 1),
        )
        == 0
    )


def test_cdc_merge_preserves_keys_and_is_idempotent(spark, store, staging):
    changes = [
        make_cdc_row(
            1, "U", "2017-07-01", order("march", "2017-07-01", status="Lost ")
        ),
        make_cdc_row(2, "D", "2017-07-01", order("april")),
        make_cdc_row(3, "I", "2017-07-01", order("june", "2017-06-02")),
    ]
    stale_change = make_cdc_row(9, "U", "2017-06-30", order("april"))
    keys_before = get_sales_keys(store)
    may_files = store.snapshot().read_partitions(FACT_SALES, [201705]).inputFiles()
    fact_loads.merge_order_changes(
        store, staging, create_df(spark, CDC_ORDERS, changes)
    )
    merged_snapshot = store.snapshot()
    keys_after = get_sales_keys(store)

    assert to_multiset(
        StoredSales(merged_snapshot).lines("order_id", "mois", "statut")
    ) == to_multiset(
        [("march", 7, "lost"), ("may", 5, "delivered"), ("june", 6, "delivered")]
    )
    assert (
        keys_after["march"] == keys_before["march"]
        and keys_after["june"] not in keys_before.values()
    )
    assert (
        merged_snapshot.read_partitions(FACT_SALES, [201705]).inputFiles() == may_files
    )

    fact_loads.merge_order_changes(
        store, staging, create_df(spark, CDC_ORDERS, [*changes, stale_change])
    )
    assert store.snapshot().version == merged_snapshot.version


def test_review_merge_only_increases_scores(spark, store):
    def merge_score(score):
        reviews = [
            ("r", order_id, score, None, None, None, None)
            for order_id in ("march", "unknown")
        ]
        return to_multiset(
            fact_loads.merge_reviews(store, create_df(spark, STG_REVIEWS, reviews))
        )

    rows_before = to_multiset(store.read(FACT_SALES).drop("note_avis"))
    assert merge_score(4) == to_multiset([("march", 1, None)])
    version = store.snapshot().version
    assert not merge_score(2) and store.snapshot().version == version
    assert to_multiset(store.read(FACT_SALES).drop("note_avis")) == rows_before
    assert to_multiset(store.read(FACT_SALES).select("note_avis")) == {
        (4,): 1,
        (None,): 2,
    }


def test_reload_overwrites_months_and_skips_lines_in_other_partitions(spark, store):
    corrected_staging = build_shop_staging(
        spark, [order("march"), order("may"), order("june")], ITEMS
    )
    keys_before, results = get_sales_keys(store), []
    for _ in range(2):
        fact_loads.reload_months(store, corrected_staging, [201703, 201704])
        results.append(to_multiset(store.read(FACT_SALES)))
    assert results[0] == results[1]
    assert to_multiset(
        store.read(FACT_SALES).select("order_id", "date_key")
    ) == to_multiset([("march", 20170305), ("june", 20170305), ("may", 20170501)])
    assert get_sales_keys(store)["march"] == keys_before["march"]


@pytest.mark.parametrize(
    "steps",
    [
        "refresh merge increment reload",
        "early reload increment merge",
        "merge early reload increment",
    ],
)
def test_fact_table_is_independent_of_load_order(spark, store, steps):
    staging = build_shop_staging(spark, [*ORDERS, order("june", "2017-06-02")], ITEMS)
    changes = [
        make_cdc_row(1, "D", "2017-07-01", order("june")),
        make_cdc_row(2, "U", "2017-07-01", order("april", "2017-08-01")),
    ]

    def run_full_refresh():
        with store.load(fresh=True) as load:
            star_load.write_star(load, staging)

    actions = {
        "refresh": run_full_refresh,
        "early": partial(fact_loads.load_increment, store, staging, date(2017, 4, 1)),
        "increment": partial(fact_loads.load_increment, store, staging),
        "reload": partial(fact_loads.reload_months, store, staging, [201704, 201706]),
        "merge": partial(
            fact_loads.merge_order_changes,
            store,
            staging,
            create_df(spark, CDC_ORDERS, changes),
        ),
    }
    with store.load() as load:
        load.replace(FACT_SALES, create_df(spark, FACT_SALES, []))
    for step in steps.split():
        actions[step]()
    assert to_multiset(
        store.read(FACT_SALES).select("order_id", "date_key")
    ) == to_multiset([("march", 20170305), ("april", 20170801), ("may", 20170501)])


def test_warehouse_update_preserves_keys_and_is_idempotent(spark):
    tables = build_shop_tables(
        [*ORDERS, order("june", "2017-01-02", customer="c2")], ITEMS
    )
    tables[CDC_ORDERS] = [
        make_cdc_row(1, "U", "2017-07-01", order("march", status="Lost"))
    ]
    tables[CDC_CUSTOMERS] = [
        make_cdc_row(1, "I", "2017-07-01", ("c2", "u2", None, None, "BB"))
    ]
    staging = staged(spark, tables)
    store = Store(spark)
    routine.start_warehouse(store, staging, date(2017, 5, 1))
    keys_before = get_sales_keys(store)
    routine.update_warehouse(store, staging)
    updated_snapshot = store.snapshot()
    assert len(keys_before) == 2 and keys_before.items() < get_sales_keys(store).items()
    assert to_multiset(updated_snapshot.read("q60_reconciliation")) == to_multiset(
        [(4, 44)]
    )
    routine.update_warehouse(store, staging)
    assert store.snapshot().version == updated_snapshot.version


def test_out_of_order_update_does_not_restore_deleted_order(spark):
    store = Store(spark)
    orders.initialize_orders(store, create_df(spark, STG_ORDERS, ORDERS[:2]))
    for change in [(1, "D", "2017-06-02"), (2, "U", "2017-06-01")]:
        orders.merge_order_changes(
            store, create_df(spark, CDC_ORDERS, [make_cdc_row(*change, ORDERS[0])])
        )
    assert to_multiset(orders.get_current_orders(store.snapshot())) == to_multiset(
        [(*ORDERS[1], None)]
    )


def test_customer_upsert_preserves_keys_and_ignores_deletes(spark, store):
    (original,) = store.read(DIM_CUSTOMER).collect()
    changes = [
        make_cdc_row(1, "U", "2017-06-01", ("c1", "u1", "02002", " Porto ", "bb")),
        make_cdc_row(2, "D", "2017-06-02", ("c1", None, None, None, None)),
        make_cdc_row(3, "I", "2017-06-02", ("c2", " ", None, None, None)),
    ]
    customers.upsert_customers(store, create_df(spark, CDC_CUSTOMERS, changes))
    updated, inserted = store.read(DIM_CUSTOMER).orderBy("customer_id").collect()
    assert updated == (original.customer_key, "c1", "u1", "02002", "porto", "BB")
    assert inserted.customer_key != original.customer_key


@pytest.mark.parametrize(
    ("first_ends", "complaint"),
    [
        (datetime(2017, 3, 1), "overlapping versions"),
        (None, "several current versions"),
    ],
)
def test_invalid_scd2_history_is_rejected(spark, first_ends, complaint):
    versions = [
        ("c1", None, first_ends, not first_ends),
        ("c1", datetime(2017, 2, 1), None, True),
    ]
    validity_schema = (
        "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
    )
    with pytest.raises(ConstraintViolation, match=complaint):
        customers.check_history(
            create_local_dataframe(
                spark, versions, f"customer_id string, {validity_schema}"
            )
        )
