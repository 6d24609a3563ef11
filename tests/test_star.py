"""Test star schema business rules on hand-written rows, and failed or interrupted loads."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

from starmill import schemas
from starmill.operators.constraints import ConstraintViolation
from starmill.operators.reconcile import ReconciliationError
from starmill.plans import star_load
from starmill.plans.resumable import load_star_in_stages
from starmill.reports import orders
from starmill.sources.staging import Staging
from starmill.sources.store import Store
from starmill.star import dimensions, fact
from starmill.star.calendar import build_calendar
from starmill.star.orders import get_main_payment_types
from starmill.star.sales import StagedSales, StoredSales
from tests.support import (
    to_multiset,
    create_df,
    item,
    order,
    build_shop_staging,
    staged,
)


def payment(order_id, payment_type, amount):
    return (order_id, 1, payment_type, 1, amount and Decimal(amount))


def test_calendar_uses_full_names_iso_weeks_and_sunday_as_day_one(spark):
    days = build_calendar(spark).select(*schemas.DIM_DATE.columns).collect()
    assert len(days) == 1461
    assert days[2] == (
        20160103,
        date(2016, 1, 3),
        2016,
        1,
        1,
        "January",
        3,
        1,
        "Sunday",
        53,
        1,
    )
    assert (days[-1].date_key, days[-1].semaine_annee, days[-1].est_weekend) == (
        20191231,
        1,
        0,
    )


def test_main_payment_type_has_highest_total_with_ties_broken_by_name(spark):
    payments = [
        *[
            payment("sum", "Vale ", "6"),
            payment("sum", "valé", "6"),
            payment("sum", "card", "10"),
        ],
        *[payment("tie", "b", "5"), payment("tie", "a", "5"), payment("tie", " ", "5")],
        *[payment("null", "a", None), payment("null", "b", "-1")],
    ]
    actual_df = get_main_payment_types(create_df(spark, schemas.STG_PAYMENTS, payments))
    assert to_multiset(actual_df) == to_multiset(
        [("sum", "vale", 12), ("tie", "a", 5), ("null", "b", -1)]
    )


def test_payment_and_review_joins_do_not_fan_out_order_lines(spark):
    staging = build_shop_staging(
        spark,
        [
            order(
                "o1",
                "2017-03-05 23:59:59",
                delivered="2017-03-06 00:00:01",
                promised="2017-3-9",
            )
        ],
        [item("o1"), item("o1"), item("o1", 2, price="-3.00")],
        [payment("o1", "a", "1"), payment("o1", "b", "2")],
        [("r", "o1", score, None, None, None, None) for score in (2, None, 4)],
    )
    columns = (
        "montant_total",
        "delai_livraison",
        "retard_livraison",
        "type_paiement",
        "note_avis",
    )
    assert to_multiset(StagedSales(staging).lines(*columns)) == to_multiset(
        (amount, 1, -3, "b", 4) for amount in (11, -2)
    )


@pytest.mark.parametrize("translated", [True, False])
def test_product_rows_conflict_when_only_english_category_differs(spark, translated):
    categories = [("p1", None), ("p1", "inconnu"), ("p2", None), ("p2", " ")]
    tables = {
        schemas.STG_PRODUCTS: [(*category, *["1"] * 7) for category in categories],
        schemas.STG_TRANSLATIONS: [("Inconnu", "mystery")],
    }
    products_df = dimensions.members(
        dimensions.product_candidates(staged(spark, tables), translated)
    )
    assert to_multiset(products_df.select("product_id", "categorie_en")) == to_multiset(
        [("p2", "unknown")]
    )


def test_load_with_duplicate_lines_is_not_published(spark, monkeypatch):
    keyed_lines = fact.keyed_lines
    store = Store(spark)
    monkeypatch.setattr(
        fact, "keyed_lines", lambda *args: keyed_lines(*args).union(keyed_lines(*args))
    )
    with pytest.raises(
        ConstraintViolation, match="fact_sales unique key"
    ), store.load() as load:
        star_load.load_star(
            load, build_shop_staging(spark, [order("o1")], [item("o1")])
        )
    assert not store.snapshot().tables


def test_load_with_missing_lines_is_not_published(spark, monkeypatch):
    keyed_lines = fact.keyed_lines
    store = Store(spark)
    monkeypatch.setattr(
        fact,
        "keyed_lines",
        lambda *args: keyed_lines(*args).filter("order_item_id = 1"),
    )
    with pytest.raises(
        ReconciliationError, match="expected 2, found 1"
    ), store.load() as load:
        star_load.load_star(
            load, build_shop_staging(spark, [order("o1")], [item("o1"), item("o1", 2)])
        )
    assert not store.snapshot().tables


def test_task_retries_do_not_change_rows_or_keys(spark, awkward_dir, hot_from):
    @udf("boolean")
    def fail_on_first_attempt(order_item_id):
        if order_item_id == 3 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a failure made up for the test")
        return True

    def load_fact_rows(staging):
        return to_multiset(
            star_load.create_temp_star_store(staging).read(schemas.FACT_SALES)
        )

    hot_from(5)
    baseline = Staging.from_parquet(spark, awkward_dir)
    flaky_items_df = baseline[schemas.STG_ITEMS].filter(
        fail_on_first_attempt("order_item_id")
    )
    assert load_fact_rows(
        baseline.replacing({schemas.STG_ITEMS: flaky_items_df})
    ) == load_fact_rows(baseline)


def test_restart_reruns_only_incomplete_stage(spark):
    store = Store(spark)
    staging = build_shop_staging(spark, [order("o1")], [item("o1")])
    events = []

    def interrupt_fact_stage(event):
        if event == "fact written":
            raise InterruptedError

    with pytest.raises(InterruptedError):
        load_star_in_stages(store, staging, "night", interrupt_fact_stage)
    assert not store.snapshot().tables
    dimension_files = store.draft("night").read(schemas.DIM_CUSTOMER).inputFiles()

    for _ in range(2):
        load_star_in_stages(store, staging, "night", events.append)
        assert events == ["fact written", "fact finished"]
        assert store.snapshot().version == 1
    assert store.read(schemas.FACT_SALES).count() == 1
    assert store.read(schemas.DIM_CUSTOMER).inputFiles() == dimension_files
