"""Parity tests comparing Spark queries with their SQL definitions, run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from deskhours.plans import catalogue
from tests.support import assert_same_rows, connect_duckdb

SQL_DEFINITIONS = catalogue.get_sql_definitions()
RANKED_BY = {
    "highest_idle_hours": "idle_hours",
    "idle_hours_report": "idle_hours",
    "highest_average_hours": "average_hours",
    "highest_average_hours_report": "average_hours",
    "lowest_average_hours": "average_hours",
    "lowest_average_hours_report": "average_hours",
    "most_late_arrivals": "late_count",
    "total_late_hours": "late_count",
    "publish_report": "late_count",
}


def get_data_dir(request, tables):
    """Resolve the data directory lazily, since only the typical tables need external data."""
    if tables == "awkward":
        return request.getfixturevalue("awkward_dir")
    return str(request.getfixturevalue("data_root") / "sf0.001")


@pytest.fixture(scope="module", params=["typical", "awkward"])
def tables(request):
    return request.param


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    data_dir = get_data_dir(request, tables)

    def run_query(name):
        result = catalogue.get_queries()[name](spark.newSession(), data_dir)
        return result.columns, result.collect()

    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = (item.callspec.params for item in module_items)
    query_names = [case["name"] for case in cases if case["tables"] == tables]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_sql_definition(request, results, name, tables):
    columns, actual = results[name].result()
    reference = connect_duckdb(get_data_dir(request, tables)).sql(SQL_DEFINITIONS[name])
    expected = reference.fetchall()

    assert columns == reference.columns
    assert expected or tables == "typical"
    assert_same_rows(actual, expected)
    if name in RANKED_BY:
        sort_index = columns.index(RANKED_BY[name])
        assert [row[sort_index] for row in actual] == [
            row[sort_index] for row in expected
        ]
