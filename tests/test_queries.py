"""Test queries against their reference SQL on typical, edge-case and empty tables."""

from __future__ import annotations

import pytest

from tests.helpers import assert_matches_sql
from tillroll.queries import all_queries, get_reference_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}

# Unrounded means and interpolations depend on evaluation order; other results must match exactly.
TOLERANCES = {"seller_scorecard": 1e-12, "shipping_lead_times": 1e-12}


@pytest.mark.parametrize("tables", ["typical_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    query = QUERIES_WITH_SQL[name]
    assert_matches_sql(
        query(spark, data_dir),
        get_reference_sql(query),
        data_dir,
        TOLERANCES.get(name, 0.0),
    )


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in all_queries().values())
