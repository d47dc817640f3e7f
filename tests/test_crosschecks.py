"""Check that every job with a DuckDB reference query returns the same results as that query."""

from functools import partial

import pytest

from meterhouse.catalog import reports
from meterhouse.crosscheck import get_sql_path, load_sql
from meterhouse.session import parallel_map
from tests.odd_tables import make_edge_case_tables
from tests.support import INPUT_TABLES, query_duckdb, assert_same_rows, write_tables

JOBS = {name: job for name, job in reports().items() if get_sql_path(job).exists()}


@pytest.fixture(scope="module")
def odd_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{table.name: [] for table in INPUT_TABLES}
    )


def crosscheck(spark, folder, name):
    assert_same_rows(
        JOBS[name](spark, folder).toArrow(), query_duckdb(folder, load_sql(JOBS[name]))
    )


@pytest.mark.parametrize("name", JOBS)
def test_matches_duckdb_on_sample_and_edge_case_data(
    spark, sample_folder, odd_folder, name
):
    """Run both datasets concurrently, which also checks that runs of a job sharing a session are isolated."""
    parallel_map(
        spark, partial(crosscheck, spark, name=name), [sample_folder, odd_folder]
    )
