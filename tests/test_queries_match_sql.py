"""Test that each query with reference SQL returns the same rows as that SQL does in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from importlib import import_module
from importlib.util import find_spec

import pytest

from hireloom.queries import catalog
from tests.support import Deployment, assert_matches_sql
from tests.tangled import generate_edge_case_tables


def _find_reference_sql(name, query):
    module = f"{query.__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


QUERIES = catalog()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := _find_reference_sql(name, query))
}


@pytest.fixture(scope="module")
def runs(request, spark, example_data, tmp_path_factory):
    """Map each selected (query, dataset) pair to a future of its (data directory, result).

    Queries on small tables leave most cores idle, so they run concurrently.
    """
    generated_dirs = {
        name: Deployment(spark, tmp_path_factory.mktemp(name)).deliver(**tables).source
        for name, tables in {
            "empty": {},
            "tangled": generate_edge_case_tables(seed=1),
        }.items()
    }

    def run(name, data):
        data_dir = generated_dirs.get(data) or example_data(data)
        return data_dir, QUERIES[name](spark.newSession(), data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(copy_context().run, run, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sf0.01", "odd", "tangled", "empty"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(runs, name, data):
    data_dir, result = runs[name, data].result()
    assert_matches_sql(result, data_dir, REFERENCE_SQL[name])


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in REFERENCE_SQL]
)
def test_query_without_reference_sql_handles_empty_tables(runs, name, data):
    _, result = runs[name, data].result()
    if name == "daily_recruiting_run":
        assert result["row_count"].to_pylist() == [0] * 5
    else:
        assert len(result) == 0
