"""Compare queries with their reference SQL on the sample tables and on dirty fleet data with reduced size limits."""

import importlib
import importlib.util
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.builders import shrink_size_limits
from tests.comparison import assert_same_rows, run_sql
from wakeline.cli import discover_queries

QUERIES = discover_queries()


def _get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if _get_reference_sql(name)]


@pytest.fixture(scope="module", params=["sample", "untidy"])
def runs(
    request, spark, data_root, fleet_dir
) -> Iterator[tuple[str, dict[str, Future]]]:
    """Yield the data directory and a future per selected query. Queries run concurrently since each leaves most cores idle."""
    data_dir = fleet_dir if request.param == "untidy" else str(data_root / "sf0.001")
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    query_names = [
        params["name"] for params in selected_params if params["runs"] == request.param
    ]

    def run_query(name: str):
        return QUERIES[name](spark, data_dir).toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        if request.param == "untidy":
            shrink_size_limits(patch)
        yield data_dir, {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(runs, name, fleet_dir):
    data_dir, futures = runs
    expected = run_sql(_get_reference_sql(name), data_dir)
    assert_same_rows(futures[name].result(), expected)
    assert (
        expected.num_rows > 0 or data_dir != fleet_dir
    ), "the fleet should give every query something to find"
