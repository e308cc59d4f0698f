"""Check that every query with a reference SQL definition matches the result of running that SQL in DuckDB."""

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from halfstar.queries import all_queries
from tests.datasets import DATASETS, write_tables
from tests.support import LARGE_TABLE_SETTINGS, assert_matches_sql, session_settings

QUERIES = {
    name: (query, sql)
    for name, query in all_queries().items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module", params=["sample", *DATASETS])
def comparisons(
    request, spark, sample_dir, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons for one dataset concurrently, since serial execution leaves most cores idle."""
    dataset, data_dir = request.param, sample_dir
    if dataset in DATASETS:
        data_dir = write_tables(tmp_path_factory.mktemp(dataset), **DATASETS[dataset]())
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def compare(name: str) -> None:
        query, sql = QUERIES[name]
        assert_matches_sql(query(spark, data_dir), sql, data_dir)

    with session_settings(
        spark, LARGE_TABLE_SETTINGS if dataset == "awkward" else {}
    ), ThreadPoolExecutor(6) as pool:
        yield {
            case["name"]: pool.submit(compare, case["name"])
            for case in cases
            if case["comparisons"] == dataset
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
