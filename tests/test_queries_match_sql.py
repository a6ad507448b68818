"""Check that each query matches its DuckDB reference SQL, where one is defined."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import assert_same_table, run_sql
from tradeloom.queries.catalog import QUERIES
from tradeloom.queries.harmonisation import CONSOLIDATED_TRADE_SQL


def _get_reference_sql(name):
    if name in ("consolidate_sources", "stream_consolidated_trade"):
        return CONSOLIDATED_TRADE_SQL
    constant_name = f"{name.removeprefix('stream_').upper()}_SQL"
    return getattr(inspect.getmodule(QUERIES[name]), constant_name, None)


QUERIES_WITH_SQL = [name for name in QUERIES if _get_reference_sql(name)]


@pytest.fixture(scope="module")
def pending(request, spark, untidy_folder):
    """Yield futures for the selected queries, run concurrently as one leaves most cores idle."""

    def run_query(name):
        return QUERIES[name](spark, untidy_folder).toArrow().to_pandas()

    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    selected_tests = [test for test in module_tests if "pending" in test.fixturenames]
    query_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_dirty_data(pending, untidy_folder, name):
    expected = run_sql(untidy_folder, _get_reference_sql(name))
    assert len(expected) > 0
    assert_same_table(pending[name].result(), expected)


@pytest.mark.parametrize(
    "name", ["consolidated_trade", "summary_tables", "ingest_landing", "code_families"]
)
def test_query_matches_sql_on_generated_data(spark, data_root, name):
    folder = str(data_root / "sf0.001")
    assert_same_table(
        QUERIES[name](spark, folder), run_sql(folder, _get_reference_sql(name))
    )
