"""Tests that every query with reference SQL matches the result of running that SQL in DuckDB."""

import pytest

from tests.compare import assert_tables_equal, run_sql, get_reference_sql
from tests.sweep import sweep
from tickloom.plans.catalog import QUERIES

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.fixture(scope="module")
def on_samples(request, spark, small_dir):
    with sweep(request, spark, small_dir) as results:
        yield results


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_sample_tables(on_samples, small_dir, name):
    assert_tables_equal(
        on_samples[name].result(), run_sql(get_reference_sql(name), small_dir)
    )
