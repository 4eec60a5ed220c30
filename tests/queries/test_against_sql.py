"""Test that every query with reference SQL returns the same rows as DuckDB."""

import pytest

from tests.support.compare import assert_same_rows, run_sql
from tillwise.queries.catalog import named_queries, sql_of

SQL_QUERIES = {name: query for name, query in named_queries().items() if sql_of(query)}

ORDERED_QUERIES = {
    "revenue_by_region",
    "warehouse_revenue_by_region",
    "revenue_by_category",
    "discount_by_category",
    "top_products",
    "mom_growth",
    "rfm_metrics",
    "segment_counts",
    "segment_summary",
}


@pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"], indirect=True)
@pytest.mark.parametrize(
    "name", [pytest.param(n, marks=pytest.mark.query(n)) for n in SQL_QUERIES]
)
def test_query_matches_reference_sql(result, dataset, name):
    assert_same_rows(
        result,
        run_sql(dataset, sql_of(SQL_QUERIES[name])),
        ordered=name in ORDERED_QUERIES,
    )
