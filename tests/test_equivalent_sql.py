"""Check each named query against its equivalent SQL, where one is defined."""

import pytest

from eventlens.plans.registry import get_equivalent_sql, get_named_queries
from tests.comparison import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in get_named_queries().items()
    if get_equivalent_sql(query)
}


@pytest.mark.parametrize("query", QUERIES_WITH_SQL.values(), ids=QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(spark, any_tables, query):
    assert_matches_sql(query(spark, any_tables), get_equivalent_sql(query), any_tables)
