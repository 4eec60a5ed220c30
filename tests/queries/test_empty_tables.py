"""Test that queries without reference SQL also handle empty tables."""

import pytest

from tests.support.compare import sorted_tuples
from tillwise.operators.segments import DEFAULT_CENTROIDS
from tillwise.queries.catalog import named_queries, sql_of

pytestmark = pytest.mark.parametrize("dataset", ["empty"], indirect=True)

QUERY_PARAMS = [
    pytest.param(name, marks=pytest.mark.query(name))
    for name, query in named_queries().items()
    if not sql_of(query) and name != "refine_centroids"
]


@pytest.mark.parametrize("name", QUERY_PARAMS)
def test_query_returns_no_rows(result, name):
    assert sorted_tuples(result) == [], name


@pytest.mark.query("refine_centroids")
def test_centroids_are_unchanged_without_customers(result):
    expected = [
        (n, *centroid, 0, 1) for n, centroid in enumerate(DEFAULT_CENTROIDS.values())
    ]
    assert sorted_tuples(result) == expected
