"""Test each query against its SQL spec on realistic, corrupted and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from chartcue.catalog import QUERIES, QUERY_GROUPS
from chartcue.operators.hot_keys import HOT_KEY_SETTING
from chartcue.specs import has_sql_spec
from tests.support.compare import final_plan

QUERIES_WITH_SPECS = [name for name in QUERIES if has_sql_spec(name)]
UNSCALABLE_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)
EMPTY_SOURCE_ROW_COUNTS = {
    "broken_references": 12,
    "key_disagreements": 7,
    "report_stage_counts": 5,
    "source_key_check": 7,
    "source_schema_check": 66,
}


def run_queries_concurrently(request, spark, source):
    """Yield (rows, plan) futures by query name for the selected tests using the calling fixture.

    Single-threaded planning dominates the runtime of such small queries, so several can run at once.
    """

    def run_query(name):
        result = QUERIES[name](spark, source)
        return result.toArrow(), final_plan(result)

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_realistic(request, spark, small):
    yield from run_queries_concurrently(request, spark, small)


@pytest.fixture(scope="module")
def on_corrupted(request, spark, tangled):
    session = spark.newSession()
    # Lower the threshold so the skewed note, user and visit keys are treated as hot and split.
    session.conf.set(HOT_KEY_SETTING, 100)
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "4k")
    yield from run_queries_concurrently(request, session, tangled)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty):
    yield from run_queries_concurrently(request, spark, empty)


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - set(QUERY_GROUPS["steps"].__all__))
)
def test_empty_tables(on_empty, name):
    rows = on_empty[name].result()[0].to_pylist()
    assert len(rows) == EMPTY_SOURCE_ROW_COUNTS.get(name, 0)
    assert all(
        value == 0
        for row in rows
        for value in row.values()
        if not isinstance(value, str)
    )
