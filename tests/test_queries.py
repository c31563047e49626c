"""Tests that compare each catalog query with its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_same_rows, run_duckdb
from tickbook.queries import (
    calendar_sql,
    loading_sql,
    options_sql,
    prices_sql,
    quality_sql,
    reads_sql,
    rollups_sql,
    storage_sql,
    streams_sql,
)
from tickbook.queries.catalog import QUERIES

SQL_MODULES = (
    calendar_sql,
    loading_sql,
    options_sql,
    prices_sql,
    quality_sql,
    reads_sql,
    rollups_sql,
    storage_sql,
    streams_sql,
)

REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in SQL_MODULES
    if hasattr(module, name.upper())
} | {
    "bound_sql_read": reads_sql.CLOSING_EXPIRY_VALUES,
    "resume_interrupted_load": loading_sql.VALID_FEED_ROWS,
    "stream_ingest": loading_sql.VALID_FEED_ROWS,
    "database_transfer": loading_sql.ALL_TICKS,
    "create_tick_table": storage_sql.ROWS_PER_FUND_DAY,
    "adopt_tick_history": storage_sql.ADOPTED_DAYS,
    "file_inventory": storage_sql.ROWS_PER_TABLE_DAY,
}
LAYOUT_COLUMNS = {
    "create_tick_table": ["fund_slot"],
    "adopt_tick_history": ["compacted_bytes"],
    "file_inventory": ["files", "total_bytes"],
}

# Approximations and model fits, covered separately by test_estimates, test_models and test_valuation.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_options",
    "approx_quote_quantiles",
    "bad_quote_detection",
    "implied_volatility",
    "market_width_model",
    "smile_fit",
    "surface_calibration",
    "term_structure_factors",
    "volatility_regimes",
}


def test_every_query_has_reference_sql_or_is_exempt():
    assert set(QUERIES) - set(REFERENCE_SQL) == QUERIES_WITHOUT_SQL


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected tests' queries in a thread pool, each in its own Spark session."""

    def run_query(name, data_dir):
        df = QUERIES[name](spark.newSession(), data_dir)
        return df.drop(*LAYOUT_COLUMNS.get(name, [])).toArrow()

    selected_tests = (
        test for test in request.session.items if "results" in test.fixturenames
    )
    cases = [
        (test.callspec.params["name"], test.callspec.params["folder"])
        for test in selected_tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, folder): pool.submit(run_query, name, request.getfixturevalue(folder))
        for name, folder in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(request, results, folder, name):
    expected = run_duckdb(request.getfixturevalue(folder), REFERENCE_SQL[name])
    assert expected.num_rows > 0 or folder == "empty_dir"
    assert_same_rows(results[name, folder].result(), expected)


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
@pytest.mark.parametrize("folder", ["empty_dir"])
def test_estimation_queries_return_no_rows_for_empty_tables(results, folder, name):
    assert results[name, folder].result().num_rows == 0
