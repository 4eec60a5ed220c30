"""Report tests on a dataset small enough to compute the expected results by hand."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from tests.support.compare import texts
from tillwise import schemas
from tillwise.operators import (
    cube,
    dashboard,
    measures,
    quality,
    reports,
    rfm,
    sales,
    series,
)
from tillwise.operators.activity import CategoryActivity, MonthlyActivity
from tillwise.operators.filters import filter_sales
from tillwise.operators.frames import create_local_df
from tillwise.operators.timeline import monthly_top_products
from tillwise.store import Store


def append_row(store: Store, table: str, *row: object) -> Store:
    df = store.tables()[table]
    return replace(
        store, **{table: df.union(create_local_df(store.spark, [row], df.schema))}
    )


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (reports.headline_kpis, ["297.64 6 49.61 4"]),
        (reports.revenue_by_region, ["East 159.49 3", "West 130.65 2", "North 7.50 1"]),
        (reports.revenue_by_category, ["Garden 162.14 9", "Kitchen 135.50 6"]),
        (
            reports.discount_by_category,
            ["Garden 5.00 12.46 174.60 162.14", "Kitchen 7.50 7.00 142.50 135.50"],
        ),
        (
            reports.mom_growth,
            ["2024-01 139.65 None", "2024-02 87.00 -37.70", "2024-04 70.99 -18.40"],
        ),
        (
            rfm.rfm_report,
            ["C3 61 2 130.65", "C1 20 2 99.49", "C2 89 1 60.00", "C4 0 1 7.50"],
        ),
    ],
)
def test_standard_report(tiny_store, report, expected):
    assert texts(report(tiny_store), ordered=True) == expected


def test_top_products_is_limited_to_n_rows(tiny_store):
    actual = texts(reports.top_products(tiny_store, n=2), ordered=True)
    assert actual == ["Kettle Kitchen 116.00 3", "Lantern Garden 87.14 4"]


def test_matrix_subtotals_include_products_outside_top_n(tiny_store):
    assert texts(reports.category_product_matrix(tiny_store, n=1)) == [
        "category Garden None None 162.14 9",
        "category Kitchen None None 135.50 6",
        "product Garden Lantern 1 87.14 4",
        "product Kitchen Kettle 1 116.00 3",
        "total None None None 297.64 15",
    ]


def test_discount_rate_is_weighted_by_value(tiny_store):
    assert texts(measures.discount_rate(tiny_store.order_items)) == [
        "19.46 317.10 0.0613687"
    ]


def test_cube_counts_distinct_orders_and_customers_across_categories_and_months(
    tiny_store,
):
    west_df = cube.measure_cube(tiny_store).filter("region = 'West' AND month IS NULL")
    counts_df = west_df.select("category", "total_orders", "unique_customers")
    assert texts(counts_df) == ["None 2 1", "Garden 2 1", "Kitchen 2 1"]


def test_growth_is_minus_one_for_empty_month_and_null_for_next_month(tiny_store):
    growth_df = series.growth_over_previous_month(
        series.monthly_revenue(sales.sales_wide(tiny_store))
    )
    assert texts(growth_df) == [
        "2024-01-01 139.65 None",
        "2024-02-01 87.00 -0.377014",
        "2024-03-01 0.00 -1",
        "2024-04-01 70.99 None",
    ]


def test_top_product_reports_previous_rank_even_outside_top_n(tiny_store):
    lantern_id, amount = 2, Decimal(500)
    store = append_row(
        tiny_store, "order_items", 99, "O4", lantern_id, 1, 0, amount, 0, amount
    )
    february_df = monthly_top_products(store, n=1).filter(
        "region = 'West' AND month = '2024-02-01'"
    )
    assert texts(february_df) == ["West 2024-02-01 1 Lantern Garden 500.00 2"]


def test_order_without_lines_affects_recency_but_not_order_counts(tiny_store):
    store = append_row(tiny_store, "orders", "O7", "C1", date(2024, 5, 10))
    assert texts(reports.headline_kpis(store)) == ["297.64 6 49.61 4"]
    expected_rfm = ["C1 30 2 99.49", "C2 99 1 60.00", "C3 71 2 130.65", "C4 10 1 7.50"]
    assert texts(rfm.rfm_metrics(store)) == expected_rfm
    for activity in (MonthlyActivity.of(store), CategoryActivity.of(store)):
        assert (
            texts(activity.buyers().scored.select("customer_id", *rfm.RFM_METRICS))
            == expected_rfm
        )


def test_line_with_unknown_product_is_excluded_only_by_product_joins(tiny_store):
    store = append_row(
        tiny_store, "order_items", 99, "O1", 404, 1, 0, Decimal(2), 0, Decimal(2)
    )
    assert texts(reports.headline_kpis(store)) == ["299.64 6 49.94 4"]
    assert texts(reports.revenue_by_category(store)) == [
        "Garden 162.14 9",
        "Kitchen 135.50 6",
    ]
    assert texts(quality.orphan_rows(store).filter("orphans > 0")) == [
        "items_to_products 1 1 2.00"
    ]


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        ({}, "297.64 6 49.61 4"),
        ({"start": date(2024, 4, 30)}, "7.50 1 7.50 1"),
        (
            {
                "start": date(2024, 1, 31),
                "end": date(2024, 2, 29),
                "categories": ["Kitchen"],
            },
            "48.00 2 24.00 2",
        ),
        ({"regions": ["east"]}, "None 0 None 0"),
        ({"regions": []}, "None 0 None 0"),
    ],
)
def test_filter_uses_inclusive_date_range_and_exact_text_match(
    tiny_store, selection, expected
):
    filtered_df = filter_sales(sales.sales_wide(tiny_store), **selection)
    assert texts(measures.compute_sales_kpis(filtered_df)) == [expected]


def test_saved_filter_with_no_matches_returns_zero_kpis(spark, tiny_store):
    filters_df = create_local_df(
        spark, [(1, "None", None, None, [], None, 6)], schemas.REPORT_FILTERS
    )
    assert texts(dashboard.filtered_kpis(tiny_store, filters_df)) == [
        "1 0.00 0 0.00 0 $0 0 $0.00 0"
    ]
