"""Check that physical plans scale to large tables: pruning, predicate pushdown and skew joins."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from tests.support.compare import assert_same_rows, run_sql, texts
from tests.support.datasets import settings
from tillwise import schemas, workspace
from tillwise.operators import dashboard
from tillwise.operators.frames import create_local_df
from tillwise.queries import reports
from tillwise.queries.catalog import named_queries, sql_of
from tillwise.sources.dataset import read_store, read_table
from tillwise.sources.written_store import write_store

QUERIES = named_queries()
REPORTS = [
    name for name, query in QUERIES.items() if query.__module__ == reports.__name__
]

# Simulate large tables by disabling automatic broadcasts and lowering the AQE skew thresholds.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def large(spark):
    with settings(spark, LARGE_TABLE_CONF):
        yield spark


@pytest.fixture(scope="module")
def split_awkward(spark, awkward, tmp_path_factory) -> str:
    """Write each edge-case table as multiple files, as AQE splits skewed partitions by map task."""
    output_dir = tmp_path_factory.mktemp("split")
    for name in ("shop_customers", "shop_products", "shop_orders", "order_items"):
        df = spark.read.parquet(f"{awkward}/{name}.parquet")
        df.repartition(4).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_sales_filters_are_pushed_down(spark, sample, plan_of):
    plan = plan_of(QUERIES["filter_sales"](spark, sample))
    pushed = " ".join(re.findall(r"PushedFilters: .*", plan))
    assert (
        "GreaterThanOrEqual(order_date" in pushed
        and "LessThanOrEqual(order_date" in pushed
    )
    assert "In(region" in pushed and "In(category" in pushed


@pytest.mark.parametrize(
    "panel",
    [
        dashboard.summarize_filters,
        dashboard.filtered_kpis,
        dashboard.filtered_top_products,
    ],
)
def test_selective_saved_filters_are_pushed_down(
    spark, awkward, plan_of, monkeypatch, panel
):
    filters = [
        (1, "", date(2024, 3, 1), date(2024, 3, 31), ["East", None], ["Garden"], None),
        (2, "", date(2024, 2, 1), date(2024, 2, 2), ["West"], ["Kitchen"], None),
    ]
    plans = []

    def stage_spy(df):
        plans.append(plan_of(df))
        return workspace.stage(df)

    monkeypatch.setattr(dashboard, "stage", stage_spy)
    panel(
        read_store(spark, awkward),
        create_local_df(spark, filters, schemas.REPORT_FILTERS),
    )
    (plan,) = plans
    pushed = " ".join(re.findall(r"PushedFilters: .*", plan))
    assert "GreaterThanOrEqual(order_date,2024-02-01)" in pushed
    assert "LessThanOrEqual(order_date,2024-03-31)" in pushed
    assert "In(region" in pushed and "In(category" in pushed and "Generate" not in plan


def test_panels_match_when_filters_span_multiple_bitmasks(spark, awkward, tiny_store):
    base = read_table(spark, awkward, "report_filters").where(
        "filter_id BETWEEN 0 AND 99"
    )
    offset = explode(sequence(lit(0), lit(1_900), lit(100))).alias("copy")
    expanded = base.select("*", offset).withColumn(
        "filter_id", col("filter_id") + col("copy")
    )
    panels = dashboard.panels(dashboard.summarize_filters(tiny_store, expanded))
    actual = (
        panels.withColumn("filter_id", panels.filter_id % 100)
        .groupBy(panels.columns)
        .count()
    )
    expected = dashboard.panels(dashboard.summarize_filters(tiny_store, base))
    assert expanded.count() > 128
    assert_same_rows(actual, expected.withColumn("count", lit(20)))


def test_date_range_prunes_order_year_partitions(tiny_store, outputs, plan_of):
    tables = write_store(tiny_store, outputs.store_folder)
    updates = [("O3", "C2", date(2023, 2, 1)), ("O6", "C4", date(2024, 2, 2))]
    tables.orders.upsert(create_local_df(outputs.spark, updates, schemas.ORDERS))
    orders = outputs.open_store(date(2024, 2, 1), date(2024, 2, 29)).orders
    assert texts(orders) == ["O4 C3 2024-02-29", "O6 C4 2024-02-02"]
    assert re.search(r"PartitionFilters: \[.*year#\d+ >= 2024", plan_of(orders))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("headline_kpis", "order_id net_amount customer_id"),
        ("revenue_by_category", "product_id quantity net_amount category"),
        ("mom_growth", "order_id net_amount order_date"),
    ],
)
def test_report_prunes_unused_columns(spark, sample, plan_of, name, columns):
    read_schemas = " ".join(
        re.findall(r"ReadSchema: (.*)", plan_of(QUERIES[name](spark, sample)))
    )
    assert set(re.findall(r"(\w+):", read_schemas)) == set(columns.split())


@pytest.mark.parametrize(
    "name", [*REPORTS, "filtered_kpis", "rfm_metrics", "forecast_view"]
)
def test_report_avoids_broadcasts_cross_joins_and_python_udfs(
    large, awkward, plan_of, name
):
    plan = plan_of(QUERIES[name](large, awkward))
    assert not re.findall(
        "BroadcastExchange|Cartesian|NestedLoop|EvalPython|InPandas", plan
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, sample, plan_of):
    plan = plan_of(QUERIES["sample_per_group"](spark, sample))
    assert "WindowGroupLimit" in plan and "row_number(), 4, Partial" in plan


def test_uses_skew_joins_for_hot_product_customer_and_order_keys(
    large, split_awkward, plan_of
):
    df = reports.sales_wide(large, split_awkward)
    assert_same_rows(df, run_sql(split_awkward, sql_of(reports.sales_wide)))
    assert (
        len(re.findall(r"^\(\d+\) \w+Join\(skew=true\)", plan_of(df), re.MULTILINE))
        == 3
    )


@pytest.mark.parametrize(
    "name", ["dashboard_panels", "monthly_top_products", "load_store", "upsert_orders"]
)
def test_shuffle_joins_match_reference_sql(large, awkward, name):
    assert_same_rows(
        QUERIES[name](large, awkward), run_sql(awkward, sql_of(QUERIES[name]))
    )
