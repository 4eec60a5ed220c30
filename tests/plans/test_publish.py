"""Tests for the BI extracts and report pages."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.support.compare import assert_same_rows, run_sql
from tests.support.datasets import make_feed_line
from tests.support.failures import read_csv_records, stopped_before_publishing
from tillwise import schemas
from tillwise.errors import MissingDataError
from tillwise.operators import rfm
from tillwise.operators.frames import create_local_df
from tillwise.plans import forecast, publish
from tillwise.plans.outputs import OutputPaths
from tillwise.queries import dashboards_sql, merging, merging_sql
from tillwise.queries.shared_sql import FILTER_PREDICATE, FILTERED_SALES
from tillwise.sources.dataset import read_store, read_table
from tillwise.sources.written_store import write_store

# Reference SQL for each sales visual: filter ID, series, label, then one column per measure.
SALES_VISUALS = {
    "kpi_cards": f"""
        SELECT filter_id, NULL, NULL, total_revenue, total_orders, avg_order_value, unique_customers
        FROM ({dashboards_sql.FILTERED_KPIS})
    """,
    "regions": """
        SELECT filter_id, NULL, region, sum(net_amount) AS total_revenue FROM matched GROUP BY ALL
    """,
    "trend": f"""
        WITH moved AS (
            SELECT * REPLACE (
                start_date - INTERVAL 1 MONTH AS start_date,
                if(end_date = last_day(end_date), date_trunc('month', end_date) - INTERVAL 1 DAY,
                   end_date - INTERVAL 1 MONTH) AS end_date
            ) FROM report_filters
        ),
        earlier AS (
            SELECT filter_id, month + INTERVAL 1 MONTH AS month, sum(net_amount) AS prior
            FROM wide JOIN moved ON {FILTER_PREDICATE} GROUP BY ALL
        )
        SELECT filter_id, NULL, strftime(month, '%Y-%m'), revenue AS total_revenue,
               (revenue - prior) / nullif(prior, 0) AS revenue_mom
        FROM ({dashboards_sql.MONTHLY_TREND}) LEFT JOIN earlier USING (filter_id, month)
    """,
    "matrix": """
        SELECT filter_id, category, product_name, sum(net_amount) AS total_revenue,
               sum(quantity) AS units_sold
        FROM matched GROUP BY filter_id, category, ROLLUP (product_name)
        QUALIFY row_number() OVER (
            PARTITION BY filter_id, category, product_name IS NULL
            ORDER BY total_revenue DESC, product_name
        ) <= 10
    """,
    "discounts": """
        SELECT filter_id, NULL, category, sum(gross_amount) AS gross_revenue,
               sum(discount_amount) AS total_discount_given,
               total_discount_given / nullif(gross_revenue, 0) AS discount_rate
        FROM matched GROUP BY filter_id, category
    """,
}

MODEL_VISUALS = {
    "line": """
        SELECT filter_id, type, strftime(month, '%Y-%m'), revenue AS forecast_revenue
        FROM report_filters JOIN forecast
            ON date_diff('month', (SELECT max(month) FROM forecast WHERE type = 'actual'), month)
               <= greatest(1, coalesce(forecast_months, 6))
    """,
    "champions_card": """
        SELECT filter_id, NULL, NULL, count(*) FILTER (segment = 'Champions') AS champions_customers
        FROM report_filters LEFT JOIN sliced USING (filter_id) GROUP BY filter_id
    """,
    "sizes": """
        SELECT filter_id, segment, NULL, count(*) AS customers,
               count(*) / sum(count(*)) OVER (PARTITION BY filter_id) AS share
        FROM sliced GROUP BY filter_id, segment
    """,
    "scatter": """
        SELECT filter_id, segment, frequency || ' orders, spend from '
                   || list_max([0] || [1 << n FOR n IN range(40) IF 1 << n <= monetary]),
               count(*) AS customers
        FROM sliced GROUP BY ALL
    """,
    "top_customers": """
        SELECT filter_id, segment, customer_id, monetary, row_number() OVER (
            PARTITION BY filter_id, segment ORDER BY monetary DESC, customer_id
        ) AS position FROM sliced QUALIFY position <= 10
    """,
}
VISUALS = {**SALES_VISUALS, **MODEL_VISUALS}


@pytest.fixture(scope="module", params=["sample", "awkward"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def report(spark, shop, tmp_path_factory):
    """Return the refreshed pages and a folder with the fitted forecast and segments as Parquet."""
    outputs = OutputPaths(spark, str(tmp_path_factory.mktemp("report")))
    filters = read_table(spark, shop, "report_filters")
    pages = publish.refresh_bi_report(read_store(spark, shop), filters, outputs)
    for name, extract in publish.get_bi_extracts(outputs).items():
        extract.read().write.parquet(outputs.path(name))
    return pages, outputs.folder


@pytest.mark.parametrize("visual", VISUALS)
def test_visual_matches_reference_sql(report, shop, visual):
    pages, folder = report
    reference_sql = f"""
        WITH {FILTERED_SALES},
        forecast AS (FROM '{folder}/forecast/*.parquet'),
        sliced AS (
            FROM '{folder}/segments/*.parquet' LEFT JOIN shop_customers USING (customer_id)
            JOIN report_filters ON regions IS NULL OR list_contains(regions, region)
        ),
        shown (filter_id, series, label) AS ({VISUALS[visual]}),
        typed AS (
            SELECT filter_id, series::TEXT AS series, label::TEXT AS label,
                   COLUMNS(* EXCLUDE (filter_id, series, label))::DOUBLE
            FROM shown
        )
        FROM typed
        UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (filter_id, series, label))))
    """
    visual_df = pages.filter(pages.visual == visual).drop("page", "visual")
    assert not visual_df.isEmpty()
    assert_same_rows(visual_df, run_sql(shop, reference_sql))


def test_report_has_expected_pages_and_visuals(report):
    page_visuals = report[0].select("page", "visual").distinct().collect()
    assert {row.page for row in page_visuals} == {
        "overview",
        "products",
        "forecast",
        "segments",
    }
    assert sorted(row.visual for row in page_visuals) == sorted(VISUALS)


def test_repeated_export_overwrites_extracts(spark, report):
    outputs = OutputPaths(spark, report[1])
    saved = {"forecast": outputs.forecast.read(), "segments": outputs.segments.read()}
    published = publish.export_bi_extracts(outputs)
    for name, extract in publish.get_bi_extracts(outputs).items():
        assert published[name] == publish.Published(
            outputs.path(f"bi/{name}"), saved[name].count()
        )
        assert len(read_csv_records(published[name].path)) == published[name].rows
        assert_same_rows(extract.read(), saved[name])


def test_report_publishes_store_tables_as_plain_parquet(spark, report, shop):
    for name, df in read_store(spark, shop).tables().items():
        assert_same_rows(pq.read_table(f"{report[1]}/bi/{name}"), df)


def test_interrupted_publish_preserves_previous_table(outputs, tiny_store):
    with pytest.raises(MissingDataError, match="store"):
        publish.publish_store_tables(outputs.store_folder, outputs)
    tables = write_store(tiny_store, outputs.store_folder)
    published_orders = publish.publish_store_tables(outputs.store_folder, outputs)[
        "orders"
    ]
    tables.orders.upsert(tiny_store.orders, remove_if=col("order_id") > "O2")
    with stopped_before_publishing("orders"):
        publish.publish_store_tables(outputs.store_folder, outputs)
    assert len(pq.read_table(published_orders.path)) == published_orders.rows == 6

    assert (
        publish.publish_store_tables(outputs.store_folder, outputs)["orders"].rows == 2
    )
    assert sorted(pq.read_table(published_orders.path)["order_id"].to_pylist()) == [
        "O1",
        "O2",
    ]


def test_refresh_publishes_model_outputs_from_merged_store(spark, sample):
    extracts_df = merging.refresh_outputs(spark, sample)
    rfm_df = extracts_df.filter("extract_name = 'segments'")[
        "row_key", *rfm.RFM_METRICS
    ]
    rfm_select = f"SELECT customer_id AS row_key, {', '.join(rfm.RFM_METRICS)}"
    rfm_from = f"FROM ({merging_sql.REFRESH_RFM}) WHERE monetary > -1"
    assert_same_rows(rfm_df, run_sql(sample, f"{rfm_select} {rfm_from}"))

    revenue_select = "SELECT month::TEXT AS row_key, revenue_after AS actual"
    expected_revenue = run_sql(
        sample, f"{revenue_select} FROM ({merging_sql.REFRESH_MONTHLY_REVENUE})"
    )
    assert_same_rows(
        extracts_df.filter("type = 'actual'")["row_key", "actual"], expected_revenue
    )
    assert (
        extracts_df.filter(
            "abs(forecast - predicted) <= 0.005 AND alpha IS NOT NULL"
        ).count()
        == 6
    )


def test_interrupted_or_repeated_refresh_leaves_extracts_unchanged(
    spark, outputs, tiny_store
):
    write_store(tiny_store, outputs.store_folder)
    feed_df = create_local_df(
        spark, [make_feed_line(1, customer_id="C9")], schemas.ORDER_FEED
    )
    report = publish.refresh_outputs(outputs.store_folder, feed_df, outputs)

    def read_segments() -> list[str]:
        return sorted(map(str, read_csv_records(report.extracts["segments"].path)))

    initial_segments = read_segments()
    assert len(initial_segments) == 5 and report.forecast.refusal
    assert read_csv_records(report.extracts["forecast"].path) == []
    with stopped_before_publishing("segments"):
        publish.refresh_outputs(outputs.store_folder, feed_df, outputs)
    assert read_segments() == initial_segments
    publish.refresh_outputs(outputs.store_folder, feed_df, outputs)
    assert read_segments() == initial_segments


def test_export_writes_no_extracts_when_model_output_is_missing(tiny_store, outputs):
    forecast.forecast_revenue(tiny_store, outputs)
    with pytest.raises(MissingDataError, match="customer_segments"):
        publish.export_bi_extracts(outputs)
    assert not publish.get_bi_extracts(outputs)["forecast"].is_finished()


def test_filters_without_matching_lines_are_logged(spark, awkward, tiny_store, caplog):
    filters = read_table(spark, awkward, "report_filters").filter("filter_id IN (1, 5)")
    publish.dashboard_panels(tiny_store, filters)
    assert "Filters that match no line (1): (5, 'No regions')" in caplog.text
