"""Check the nine standard reports against hand-computed values and row order on a small dataset."""

from decimal import Decimal

import pytest

from starmill import schemas
from starmill.plans import star_load
from starmill.reports import standard
from starmill.star.sales import StagedSales, StoredSales
from tests.support import item, order, build_shop_staging, staged

# Order ID -> (customer ID, purchase date, delivery date, promised date, payment type, review score).
ORDERS = {
    "nov": ("north", "2017-11-10", "2017-11-20 23:00:00", "2017-11-20", "vale", 5),
    "feb": ("north", "2018-02-01", "2018-02-18", "2018-02-11", "cartao", 3),
    "mar": ("south", "2018-03-01", "2018-03-19", "2018-03-11", "cartao", 1),
    "mar2": ("nowhere", "2018-03-31", "2018-04-02", None, None, 4),
    "open": ("south", "2018-03-31", None, "2018-04-09", None, None),
}
# Order lines as (order ID, seller/product number, price). Freight is always 1.00.
LINES = [
    ("nov", 1, 99),
    ("nov", 2, 99),
    ("feb", 3, 49),
    ("mar", 4, 29),
    ("mar2", 5, 19),
]
LINES += [("open", number, 4) for number in range(6, 13)]
TABLES = {
    schemas.STG_CUSTOMERS: [
        (customer_id, customer_id, None, None, state)
        for customer_id, state in [("north", "AA"), ("south", "BB"), ("nowhere", None)]
    ],
    schemas.STG_SELLERS: [
        (f"s{n:02}", None, None, "CC" if n > 1 else None) for n in range(1, 13)
    ],
    schemas.STG_PRODUCTS: [(f"p{n}", f"pt{n}", *[None] * 7) for n in range(1, 13)],
    schemas.STG_TRANSLATIONS: [(f"pt{n}", f"en{n:02}") for n in range(3, 13)],
    schemas.STG_ORDERS: [
        order(
            order_id,
            purchased,
            customer=customer_id,
            delivered=delivered,
            promised=promised,
        )
        for order_id, (
            customer_id,
            purchased,
            delivered,
            promised,
            *_,
        ) in ORDERS.items()
    ],
    schemas.STG_ITEMS: [
        item(order_id, n, str(price), product=f"p{n}", seller=f"s{n:02}")
        for order_id, n, price in LINES
    ],
    schemas.STG_PAYMENTS: [
        (order_id, 1, fields[4], 1, Decimal(1))
        for order_id, fields in ORDERS.items()
        if fields[4]
    ],
    schemas.STG_REVIEWS: [
        ("r", order_id, fields[5], *[None] * 4) for order_id, fields in ORDERS.items()
    ],
}
EXPECTED = {
    standard.reconciliation: ["12 335.00"],
    standard.revenue_by_month: [
        "2017 11 November 1 200.00",
        "2018 2 February 1 50.00",
        "2018 3 March 3 85.00",
    ],
    standard.top_categories: [
        *("unknown 2 200.00 99.00", "en03 1 50.00 49.00", "en04 1 30.00 29.00"),
        *("en05 1 20.00 19.00", *[f"en{n:02} 1 5.00 4.00" for n in range(6, 12)]),
    ],
    standard.revenue_by_state: ["AA 1 250.00", "BB 1 65.00", "None 1 20.00"],
    standard.delivery_by_state: ["BB 18.0 100.00", "AA 12.3 33.33", "None 2.0 0.00"],
    standard.score_by_lateness: [
        "A l heure 2 5.00",
        "Retard 1-7j 1 3.00",
        "Retard > 7j 1 1.00",
    ],
    standard.revenue_by_payment: [
        "vale 2 200.00 59.70",
        "cartao 2 80.00 23.88",
        "non renseigne 8 55.00 16.42",
    ],
    standard.top_sellers: [
        *("s01 None 100.00 1", "s02 CC 100.00 1", "s03 CC 50.00 3", "s04 CC 30.00 4"),
        *("s05 CC 20.00 5", *[f"s{n:02} CC 5.00 6" for n in range(6, 11)]),
    ],
    standard.monthly_trend: [
        "2017 11 200.00 200.00 None",
        "2018 2 50.00 50.00 -75.00",
        "2018 3 85.00 135.00 70.00",
    ],
}


def format_rows(df) -> list[str]:
    return [" ".join(map(str, row)) for row in df.collect()]


@pytest.fixture(scope="module", params=["staged", "stored"])
def sales(request, spark):
    staging = staged(spark, TABLES)
    if request.param == "staged":
        return StagedSales(staging)
    return StoredSales(star_load.create_temp_star_store(staging).snapshot())


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report_returns_expected_rows_in_order(sales, report):
    actual = format_rows(report(sales))
    assert (
        sorted(actual) if report is standard.score_by_lateness else actual
    ) == EXPECTED[report]


def test_share_and_growth_are_null_when_total_is_zero(spark):
    orders = [order("o1"), order("o2", "2017-04-01")]
    sales = StagedSales(
        build_shop_staging(
            spark, orders, [item(row[0], price="-1.00") for row in orders]
        )
    )
    assert format_rows(standard.revenue_by_payment(sales)) == [
        "non renseigne 2 0.00 None"
    ]
    assert format_rows(standard.monthly_trend(sales))[1] == "2017 4 0.00 0.00 None"
