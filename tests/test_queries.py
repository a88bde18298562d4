"""Validate each query against its equivalent SQL, or a brute-force check if it cannot be expressed in SQL."""

import pytest

from cohortflow.catalog import discover_queries, get_equivalent_sql
from tests.support import books, brute_force
from tests.support.compare import (
    DuckDBTables,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
)

QUERIES = discover_queries()


def assert_query_matches_reference(name, spark, data_dir):
    query = QUERIES[name]
    result_df = query(spark, data_dir)
    if get_equivalent_sql(query):
        assert_matches_sql(result_df, query, data_dir)
    else:
        getattr(brute_force, name)(collect_rows(result_df), DuckDBTables(data_dir))


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return books.write_book(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize(
    "name",
    [
        "early_intent_scores",
        "approx_active_consumers",
        "approx_heavy_consumers",
        "bootstrap_intent_odds",
    ],
)
def test_estimates_are_accurate_on_larger_dataset(name, spark, test_data, concurrently):
    concurrently(
        lambda name: assert_query_matches_reference(
            name, spark, str(test_data / "sf0.1")
        )
    )


@pytest.mark.parametrize(
    "other",
    [[(1, 2.001), (1, None)], [(1, 2.0), (1, 0.0)], [(1, 2.0), (1, 2.0)], [(1, 2.0)]],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 2.0), (1, None)], other)
