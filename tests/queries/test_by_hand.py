"""Test queries on small synthetic datasets against hand-calculated results."""

import math
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import tiny_shop
from tests.support.compare import texts
from tests.support.datasets import (
    WAREHOUSE_SCHEMAS,
    make_feed_line,
    write_dataset,
    write_rows,
)
from tillwise.operators import merchandising
from tillwise.queries import audits, customers, dashboards, forecasting, reports


def make_sale_line(
    order_id,
    order_date,
    net,
    customer_id="C1",
    region="East",
    product="Kettle",
    units=1,
    gross=None,
):
    amounts = f"{units},0,{net if gross is None else gross},0,{net}"
    return (
        f"{order_id},{order_date},{customer_id},{region},{product},Kitchen,1,{amounts}"
    )


def shop(folder: Path, lines: list[str], inactive_customers=(), **other_tables) -> str:
    """Write a dataset from the sales lines, assigning product IDs in order of first appearance."""
    customers_by_id = {}
    products = {}
    orders = {}
    items = []
    for (
        order_id,
        order_date,
        customer_id,
        region,
        name,
        category,
        price,
        *measures,
    ) in map(tiny_shop.typed, lines):
        customers_by_id.setdefault(
            customer_id, (customer_id, customer_id, None, region, order_date)
        )
        products.setdefault(name, (len(products) + 1, name, category, price))
        orders.setdefault(order_id, (order_id, customer_id, order_date))
        items.append((len(items) + 1, order_id, products[name][0], *measures))
    return write_dataset(
        folder,
        shop_customers=[*customers_by_id.values(), *inactive_customers],
        shop_products=products.values(),
        shop_orders=orders.values(),
        order_items=items,
        **other_tables,
    )


@pytest.fixture(scope="module")
def tiny(tmp_path_factory) -> str:
    """Write the tiny shop dataset. Default centroids label C1 and C3 Champions, and C2 At Risk."""
    filters = [
        (1, "February", date(2024, 1, 31), date(2024, 2, 29), None, None, None),
        (2, "Nothing", None, None, [], None, None),
    ]
    inactive_customers = [("C5", "C5", None, "South", date(2020, 1, 1))]
    return shop(
        tmp_path_factory.mktemp("tiny"),
        tiny_shop.LINES,
        inactive_customers,
        report_filters=filters,
    )


@pytest.fixture(scope="module")
def steady(tmp_path_factory) -> str:
    """Write a dataset with revenue of 100 for 24 months, then 200 (final level 130, trend 3)."""
    months = [date(2023 + (9 + n) // 12, (9 + n) % 12 + 1, 15) for n in range(25)]
    lines = [
        make_sale_line(f"O{n}", order_date, 100 + 100 * (n == 24))
        for n, order_date in enumerate(months)
    ]
    filters = [
        (n, "", None, None, [], [], horizon)
        for n, horizon in enumerate([2, -5, None, 99])
    ]
    feed = [
        make_feed_line(line_id, order_date=date(2025, 12, 31)) for line_id in (1, 1, 2)
    ]
    return shop(
        tmp_path_factory.mktemp("steady"),
        lines,
        report_filters=filters,
        order_feed=feed,
    )


def test_cohort_retention(spark, tiny):
    assert texts(customers.cohort_retention(spark, tiny)) == [
        "2024-01-01 0 2 2 139.65 1",
        "2024-01-01 1 2 1 27.00 0.5",
        "2024-01-01 2 2 0 0.00 0",
        "2024-01-01 3 2 1 63.49 0.5",
        "2024-02-01 0 1 1 60.00 1",
        "2024-02-01 1 1 0 0.00 0",
        "2024-02-01 2 1 0 0.00 0",
        "2024-04-01 0 1 1 7.50 1",
    ]


def test_rfm_snapshots(spark, tiny):
    assert texts(customers.rfm_snapshots(spark, tiny)) == [
        "C1 2024-03-31 60 1 36.00",
        "C1 2024-06-30 81 2 99.49",
        "C2 2024-03-31 59 1 60.00",
        "C2 2024-06-30 150 1 60.00",
        "C3 2024-03-31 31 2 130.65",
        "C3 2024-06-30 122 2 130.65",
        "C4 2024-06-30 61 1 7.50",
    ]


def test_sales_by_segment(spark, tiny):
    assert texts(customers.sales_by_segment(spark, tiny)) == [
        "At Risk None 60.00 1 60.00 1",
        "At Risk Garden 60.00 1 60.00 1",
        "Champions None 230.14 4 57.54 2",
        "Champions Garden 102.14 3 34.05 2",
        "Champions Kitchen 128.00 3 42.67 2",
        "New / Low-Value None 7.50 1 7.50 1",
        "New / Low-Value Kitchen 7.50 1 7.50 1",
    ]


def test_champions_by_region(spark, tiny):
    expected = ["East 2 1 0.5", "North 1 0 0", "South 0 0 None", "West 1 1 1"]
    assert texts(customers.champions_by_region(spark, tiny)) == expected


def test_segment_migration(spark, tmp_path):
    # As the only customer, C1 scores (0, 0, 0). A year later it scores (1, 0, -1) and C2 (-1, 0, 1).
    lines = [
        make_sale_line("O1", "2024-12-31", 10),
        make_sale_line("O2", "2025-12-31", 100, "C2"),
        make_sale_line("O3", "2025-01-01", -5, "C3"),
        make_sale_line("O4", "2026-01-01", 999),
    ]
    assert texts(customers.segment_migration(spark, shop(tmp_path, lines))) == [
        "Loyal Mid-Value At Risk 1 0.00",
        "Unsegmented Champions 1 100.00",
        "Unsegmented Unsegmented 1 -5.00",
    ]


def test_revenue_to_date(spark, tmp_path):
    east_lines = [
        make_sale_line("O1", "2023-02-28", 10),
        make_sale_line("O2", "2024-01-31", 20),
        make_sale_line("O3", "2024-02-29", 5),
    ]
    dataset = shop(
        tmp_path, [*east_lines, make_sale_line("O4", "2024-03-01", 7, "C2", "West")]
    )
    rows = texts(reports.revenue_to_date(spark, dataset))
    assert len(rows) == 2 * 368 and rows[-1] == "West 2024-03-01 7.00 7.00 7.00 0.00"
    assert rows[364:368] == [
        "East 2024-02-27 0.00 0.00 20.00 None",
        "East 2024-02-28 0.00 0.00 20.00 10.00",
        "East 2024-02-29 5.00 5.00 25.00 10.00",
        "East 2024-03-01 0.00 0.00 25.00 10.00",
    ]


def test_calendar_orders(spark, tiny):
    rows = texts(reports.calendar_orders(spark, tiny))
    assert (len(rows), rows[0], rows[-1]) == (
        366,
        "2024-01-01 2024 1 0",
        "2024-12-31 2024 12 0",
    )
    days_with_orders = [row[5:10] for row in rows if row.endswith(" 1")]
    assert days_with_orders == ["01-05", "01-31", "02-01", "02-29", "04-10", "04-30"]


def test_first_value_conflicts(spark, tmp_path):
    later_line = make_feed_line(3, region="West", order_date=date(2024, 5, 3))
    incomplete_line = make_feed_line(0, region="Moon", quantity=None)
    lower_price_line = make_feed_line(2, region="West", unit_price=Decimal(9))
    feed = [
        later_line,
        later_line,
        lower_price_line,
        make_feed_line(1),
        incomplete_line,
    ]
    assert texts(
        audits.first_value_conflicts(spark, shop(tmp_path, [], order_feed=feed))
    ) == [
        "customer C1 region East 2 2",
        "order N1 order_date 2024-05-01 2 1",
        "product Kettle unit_price 40.00 2 1",
    ]


def test_reconcile_resent_orders(spark, tmp_path):
    def make_resent_line(line_id: int, stored_index: int) -> tuple:
        return *make_feed_line(line_id)[:2], *tiny_shop.typed(
            tiny_shop.LINES[stored_index]
        )

    feed = [
        make_resent_line(1, 2),
        make_resent_line(1, 2),
        make_resent_line(2, 3),
        make_resent_line(3, 3),
        make_feed_line(4, order_id="O6"),
    ]
    dataset = shop(tmp_path, tiny_shop.LINES, order_feed=[*feed, make_feed_line(5)])
    assert texts(audits.reconcile_resent_orders(spark, dataset)) == [
        "O2 False False 1 1 36.00 36.00",
        "O3 False True 1 2 60.00 120.00",
        "O6 True True 1 1 7.50 40.00",
    ]


def test_forecast_view(spark, steady):
    view = forecasting.forecast_view(spark, steady)
    assert texts(view.groupBy("filter_id").count()) == ["0 27", "1 26", "2 31", "3 31"]
    assert texts(view.filter("filter_id = 0"))[-3:] == [
        "0 2025-10-01 actual 200",
        "0 2025-11-01 forecast 133",
        "0 2025-12-01 forecast 136",
    ]


def test_forecast_total(spark, steady):
    assert texts(forecasting.forecast_total(spark, steady)) == [
        "East 2023 300.00 0 300",
        "East 2024 1200.00 0 1200",
        "East 2025 1100.00 269 1369",
        "East 2026 0.00 574 574",
    ]


def test_forecast_vs_feed(spark, steady):
    rows = texts(forecasting.forecast_vs_feed(spark, steady))
    assert len(rows) == 6 and rows[-1] == "Kitchen 2026-04-01 148 0.00 -148"
    assert rows[:2] == [
        "Kitchen 2025-11-01 133 0.00 -133",
        "Kitchen 2025-12-01 136 80.00 -56",
    ]


def test_filter_domains(spark, tiny):
    assert texts(dashboards.filter_domains(spark, tiny)) == [
        "category Garden 1",
        "category Kitchen 2",
        "first_date 2024-01-05 1",
        "last_date 2024-04-30 1",
        "region East 1",
        "region North 2",
        "region West 3",
    ]


def test_filtered_revenue_shares(spark, tiny):
    assert texts(dashboards.filtered_revenue_shares(spark, tiny)) == [
        "1 category Garden 75.00 0.609756 1",
        "1 category Kitchen 48.00 0.390244 2",
        "1 region East 96.00 0.780488 1",
        "1 region West 27.00 0.219512 2",
    ]


def test_warehouse_revenue_by_region_does_not_require_part_table(spark, tmp_path):
    amounts = [
        (1, 24.9, 0.05),
        (1, 24.9, 0.05),
        (2, 1.005, 0.0),
        (3, math.nan, 0.0),
        (9, 5.0, 0.0),
    ]
    tables = {
        "region": [(1, "NORTH"), (2, "SOUTH")],
        "nation": [(7, 1)],
        "customer": [(5, "Someone", 7)],
        "orders": [(order_key, 5, date(2024, 1, 1)) for order_key in (1, 2, 3)],
        "lineitem": [
            (order_key, 1, 1.0, gross, discount_rate)
            for order_key, gross, discount_rate in amounts
        ],
    }
    for name, rows in tables.items():
        write_rows(tmp_path / f"{name}.parquet", WAREHOUSE_SCHEMAS[name], rows)
    assert texts(reports.warehouse_revenue_by_region(spark, str(tmp_path))) == [
        "NORTH 48.31 2"
    ]


def test_revenue_bridge(spark, tmp_path):
    # Kettle volume drops by one unit at last year's mean price of 10.005, which rounds away from zero.
    lines = [
        make_sale_line("O1", "2023-06-01", "19.01", units=2, gross="20.01"),
        make_sale_line("O1", "2023-06-01", 7, product="Lost"),
        make_sale_line("O2", "2024-06-01", 9, gross=12),
        make_sale_line("O2", "2024-06-01", 30, product="Gained"),
        make_sale_line("O2", "2024-06-01", -4, product="Returned", units=-1),
    ]
    assert texts(reports.revenue_bridge(spark, shop(tmp_path, lines))) == [
        "Kitchen 2024 26.01 35.00 -10.01 2.00 -2.00 30.00 -7.00 -4.00"
    ]


@pytest.mark.parametrize("mask_bits", [1, 2, 63])
def test_products_bought_together(spark, tmp_path, monkeypatch, mask_bits):
    monkeypatch.setattr(merchandising, "_MASK_BITS", mask_bits)
    large_basket = ["a", "b", "c", *map(str, range(20_000))]
    baskets = [large_basket, "abc", "aab", "c", "a"]
    lines = [
        make_sale_line(f"O{n}", "2024-01-01", 1, product=p)
        for n, b in enumerate(baskets)
        for p in b
    ]
    lines.append(make_sale_line("O3", "2024-01-01", -1, product="a", units=-1))
    assert texts(reports.products_bought_together(spark, shop(tmp_path, lines))) == [
        "1 2 3 0.6 0.75 1.25 1",
        "1 3 2 0.4 0.5 0.833333 2",
        "2 1 3 0.6 1 1.25 1",
        "2 3 2 0.4 0.666667 1.11111 2",
        "3 1 2 0.4 0.666667 0.833333 1",
        "3 2 2 0.4 0.666667 1.11111 2",
    ]
