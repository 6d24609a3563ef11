"""Tests for streaming table state across micro-batches and after crash recovery."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starmill.incremental.customers import HISTORY
from starmill.plans.star_load import write_dimensions
from starmill.schemas import (
    CDC_CUSTOMERS,
    CDC_ORDERS,
    DIM_CUSTOMER,
    FACT_SALES,
    STG_ITEMS,
)
from starmill.session import changed_settings
from starmill.sources.files import HadoopFileSystem
from starmill.sources.ingest import QUARANTINE_TABLES
from starmill.sources.store import Snapshot, Store
from starmill.star.dimensions import MEMBER_BUILDERS
from starmill.star.fact import FACT_REJECTS
from starmill.streaming import customers, fact, landing, orders, revenue
from starmill.streaming.runner import read_parquet_stream
from tests.support import (
    to_multiset,
    make_cdc_row,
    create_df,
    item,
    order,
    build_shop_staging,
)


@pytest.fixture
def store(spark):
    return Store(spark)


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Append rows to the source directory and run the job until all input is processed."""

    def append_and_run(job, source, rows):
        create_df(spark, source, rows).write.mode("append").parquet(str(tmp_path))
        job(read_parquet_stream(spark, str(tmp_path), source)).catch_up(store)

    return append_and_run


@pytest.fixture
def buckets_read(monkeypatch):
    """Record the partition directories included in the latest read of each table."""
    original_read = Snapshot.read
    buckets_by_table = {}

    def spy_read(snapshot, table):
        df = original_read(snapshot, table)
        buckets_by_table[table.name] = {
            Path(file).parent.name for file in df.inputFiles()
        }
        return df

    monkeypatch.setattr(Snapshot, "read", spy_read)
    return buckets_by_table


def test_batch_replay_after_crash_is_idempotent(store, deliver, monkeypatch):
    original_create_text = HadoopFileSystem.create_text

    def commit_then_crash(*args):
        original_create_text(*args)
        raise InterruptedError

    first_batch = [
        make_cdc_row(1, "I", "2017-01-01", order("o1")),
        make_cdc_row(2, "U", "2017-01-05", order("o1")),
        make_cdc_row(4, "U", "2017-03-02", order("o2")),
    ]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(HadoopFileSystem, "create_text", commit_then_crash)
        deliver(orders.lead_times, CDC_ORDERS, first_batch)
    deliver(
        orders.lead_times,
        CDC_ORDERS,
        [make_cdc_row(3, "I", "2017-01-01", order("o2")), *first_batch],
    )
    lead_times_df = store.read(orders.LEAD_TIMES).select(
        "placed_id", "delivered_id", "lead_days"
    )
    assert to_multiset(lead_times_df) == to_multiset([(1, 2, 4), (3, 4, 60)])


def test_overdue_alerts_fire_on_event_time_and_are_resolved_or_retracted(
    store, deliver
):
    def get_alerts_after(*changes):
        deliver(orders.overdue_alerts, CDC_ORDERS, changes)
        return to_multiset(store.read(orders.ALERTS))

    def make_shipped_order(order_id, promised="2017-03-10", **timestamps):
        return order(order_id, status="shipped", promised=promised, **timestamps)

    due_date = date(2017, 3, 10)
    inserts = [
        make_cdc_row(n, "I", "2017-03-05", make_shipped_order(f"o{n}")) for n in (1, 2)
    ]
    assert not get_alerts_after(*inserts)
    assert get_alerts_after(
        make_cdc_row(3, "I", "2017-03-12", order("other"))
    ) == to_multiset([("o1", due_date, False, 2), ("o2", due_date, False, 2)])
    assert get_alerts_after(
        make_cdc_row(
            4, "U", "2017-03-14", make_shipped_order("o1", delivered="2017-03-13")
        ),
        make_cdc_row(
            5, "U", "2017-03-06", make_shipped_order("o2", promised="2017-03-20")
        ),
    ) == to_multiset([("o1", due_date, True, 3)])


def test_batch_writes_only_changed_pending_orders(spark, store, deliver):
    def make_shipped_insert(order_number):
        row = order(f"o{order_number}", status="shipped", promised="2017-03-10")
        return make_cdc_row(order_number, "I", "2017-03-05", row)

    deliver(
        orders.overdue_alerts, CDC_ORDERS, [make_shipped_insert(n) for n in range(5)]
    )
    files_before = set(store.read(orders.PENDING_ORDERS).inputFiles())
    cancellation = make_cdc_row(6, "U", "2017-03-05", order("o0", status="canceled"))
    deliver(orders.overdue_alerts, CDC_ORDERS, [make_shipped_insert(5), cancellation])
    pending_df = store.read(orders.PENDING_ORDERS)
    assert to_multiset(pending_df.select("order_id")) == to_multiset(
        (f"o{n}",) for n in range(1, 6)
    )
    assert spark.read.parquet(*set(pending_df.inputFiles()) - files_before).count() == 2


def test_conflicting_line_item_retracts_existing_fact_row(spark, store, deliver):
    staging = build_shop_staging(spark, [order("o1")])
    with store.load() as load:
        write_dimensions(load, staging)
        fact.write_resolved_orders(load, staging)
    deliver(fact.fact_load, STG_ITEMS, [item("o1", 1), item("o1", 2), item("o9")])
    expected_rows = to_multiset(store.read(FACT_SALES).filter("order_item_id = 1"))
    assert store.read(FACT_SALES).count() == 2

    deliver(
        fact.fact_load,
        STG_ITEMS,
        [item("o1", 1), item("o1", 2, price="9.00"), item(" ")],
    )
    assert to_multiset(store.read(FACT_SALES)) == expected_rows
    assert to_multiset(store.read(FACT_REJECTS).select("reason")) == {
        ("no_order",): 1,
        ("exact_copy",): 1,
        ("conflicting_line",): 2,
        ("missing_key",): 1,
    }


def test_late_change_splits_scd2_version_and_preserves_surrogate_keys(
    spark, store, deliver
):
    def get_history_after(change_id, changed_at, city):
        change = make_cdc_row(
            change_id, "U", changed_at, ("c1", "u1", "01001", city, "AA")
        )
        deliver(customers.customer_history, CDC_CUSTOMERS, [change])
        return (
            store.read(HISTORY)
            .orderBy("version_no")
            .select("ville", "customer_key")
            .collect()
        )

    with store.load() as load:
        customers.initialize_history(
            load, MEMBER_BUILDERS[DIM_CUSTOMER](build_shop_staging(spark))
        )
    history_before = get_history_after(2, "2017-06-01", "porto")
    first, inserted, last = get_history_after(1, "2017-03-01", "serra")
    assert [first, last] == history_before
    assert (
        inserted.ville == "serra"
        and inserted.customer_key not in dict(history_before).values()
    )


def test_customer_change_reads_only_affected_history_bucket(
    spark, store, deliver, buckets_read
):
    def make_city_update(change_id: int, customer_number: int):
        customer_row = (f"c{customer_number}", "u1", "01001", f"city {change_id}", "AA")
        return make_cdc_row(change_id, "U", "2017-03-01", customer_row)

    deliver(
        customers.customer_history,
        CDC_CUSTOMERS,
        [make_city_update(n, n) for n in range(20)],
    )
    deliver(customers.customer_history, CDC_CUSTOMERS, [make_city_update(20, 1)])
    (bucket,) = buckets_read[HISTORY.name] | buckets_read[customers.STATES.name]
    assert bucket.startswith("bucket=")
    cities = to_multiset(store.read(HISTORY).select("ville"))
    assert cities == to_multiset((f"city {n}",) for n in range(21) if n != 1)


def test_late_insert_updates_booking_date_and_reads_one_bucket(
    spark, store, deliver, buckets_read
):
    items_df = create_df(spark, STG_ITEMS, [item(f"o{n}") for n in range(20)])
    customers_df = create_df(
        spark, revenue.CUSTOMER_STATES, [(f"c{n}", "AA") for n in range(20)]
    )
    with store.load() as load:
        revenue.write_lookups(load, items_df, customers_df)
    inserts = [make_cdc_row(n, "I", "2017-03-05", order(f"o{n}")) for n in range(20)]
    deliver(revenue.booked_revenue, CDC_ORDERS, inserts)
    deliver(
        revenue.booked_revenue,
        CDC_ORDERS,
        [make_cdc_row(20, "I", "2017-03-01", order("o7"))],
    )
    for table in (revenue.BOOKINGS, revenue.ORDER_VALUES, revenue.CUSTOMER_STATES):
        (bucket,) = buckets_read[table.name]
        assert bucket.startswith("bucket=")
    revenue_df = store.read(revenue.BOOKED_REVENUE).select(
        "booking_date", "etat", "nb_lignes"
    )
    assert to_multiset(revenue_df) == to_multiset(
        [(date(2017, 3, 1), "AA", 1), (date(2017, 3, 5), "AA", 19)]
    )


def test_each_file_is_ingested_once_and_bad_records_are_quarantined(
    spark, store, tmp_path: Path
):
    for name, records in [
        ("a.csv", "o1,1,p1,s1,,10,1\nshort\n"),
        ("b.csv", "o1,1,p1,s1,,10,1\n"),
    ]:
        (tmp_path / name).write_text(f"header\n{records}")
        landing.csv_landing(spark, str(tmp_path), "order_items").catch_up(store)
    landing_df = store.read(landing.build_landing_table("order_items"))
    assert to_multiset(landing_df) == to_multiset(
        (name, *item("o1")) for name in ("a.csv", "b.csv")
    )
    assert to_multiset(store.read(QUARANTINE_TABLES["order_items"])) == to_multiset(
        [("a.csv", "bad_width", "short")]
    )


def test_large_file_ingestion_is_split_across_tasks(spark, store, tmp_path: Path):
    records = "".join(f'"o\n{n}",1,p1,s1,,10,1\n' for n in range(300))
    (tmp_path / "big [1].csv").write_text(f"header\n{records}{',' * 25_000}\n")
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "900",
        "spark.sql.adaptive.enabled": "false",
    }
    with changed_settings(spark, split_conf):
        landing.csv_landing(spark, str(tmp_path), "order_items", 1000).catch_up(store)
    landing_df = store.read(landing.build_landing_table("order_items"))
    assert to_multiset(landing_df) == to_multiset(
        ("big [1].csv", *item(f"o\n{n}")) for n in range(300)
    )
    assert (
        len(landing_df.inputFiles()) > 5
        and store.read(QUARANTINE_TABLES["order_items"]).count() == 1
    )
