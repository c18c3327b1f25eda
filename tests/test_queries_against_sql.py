"""Check each built-in query that has a SQL equivalent against its reference statement."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rackgauge.plans import sql
from rackgauge.plans.directory import discover_queries
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    """Run the selected queries concurrently, since each uses only one core on small tables."""

    def run_query(name):
        return discover_queries()[name](spark.newSession(), data_dir).toArrow()

    tests = (test for test in request.session.items if "results" in test.fixturenames)
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sql.statement_names())
def test_query_matches_reference_sql(results, data_dir, name):
    assert_same_rows(results[name].result(), run_sql(sql.statement(name), data_dir))


@pytest.fixture(scope="module")
def empty_dir(awkward_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for table_path in Path(awkward_dir).iterdir():
        pq.write_table(
            pq.read_schema(table_path).empty_table(), output_dir / table_path.name
        )
    return str(output_dir)
