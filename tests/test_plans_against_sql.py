"""Check that each built-in query with a reference SQL statement returns the same rows as that statement."""

import importlib
import os
import pkgutil
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.compare import assert_same_table, run_sql
from txrisk import plans
from txrisk.settings import MIN_SLICE_ROWS


def find_queries_with_sql() -> dict[str, tuple[Callable, str]]:
    """Pair each query with the same-named statement in its sibling ``_sql`` module, skipping those without one."""
    queries = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module.name.endswith("_sql"):
            continue
        statements = vars(importlib.import_module(f"{module.name}_sql"))
        for name, query in vars(importlib.import_module(module.name)).items():
            if (
                getattr(query, "__module__", None) == module.name
                and name.upper() in statements
            ):
                queries[name] = query, statements[name.upper()]
    return queries


QUERIES = find_queries_with_sql()


@pytest.fixture(scope="module")
def folders(awkward_dir, empty_dir, request) -> dict[str, str]:
    sample = (
        {"sample": request.getfixturevalue("sample_dir")}
        if "TEST_DATA_DIR" in os.environ
        else {}
    )
    return {"awkward": awkward_dir, "empty": empty_dir, **sample}


@pytest.fixture(scope="module")
def results(spark, folders, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future per selected test case. Spark scheduling overhead dominates small queries, so they run concurrently."""

    def run_query(name: str, rows: str):
        session = spark.newSession()
        if rows == "awkward":
            # Lower the threshold so a key with a few dozen rows counts as hot, exercising the skew-handling paths.
            session.conf.set(MIN_SLICE_ROWS.key, 4)
        query, _ = QUERIES[name]
        return query(session, folders[rows]).toArrow()

    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["rows"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("rows", ["awkward", "empty", "sample"])
def test_query_matches_reference_sql(results, request, name, rows):
    (_, statement), data_dir = QUERIES[name], request.getfixturevalue(f"{rows}_dir")
    assert_same_table(results[name, rows].result(), run_sql(statement, data_dir))
