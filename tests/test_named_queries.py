"""Check each named query against its reference SQL, if any, and against hand-computed results."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from changewake.plans import get_named_queries, load_reference_sql
from tests.compare import assert_matches_sql, assert_same_rows
from tests.worked_example import EXPECTED_RESULTS

QUERIES = get_named_queries()
# Fixture names for each case's Spark session and data directory.
CASES = {
    "ordinary": ("spark", "small_dir"),
    "odd": ("strained", "odd_dir"),
    "empty": ("spark", "empty_dir"),
    "worked": ("spark", "worked_dir"),
}
WORKED_EXAMPLE_RESULTS = {
    key.split()[0]: (key.split()[1:], rows) for key, rows in EXPECTED_RESULTS.items()
}


@pytest.fixture(scope="module")
def results(request):
    """Yield result futures for the selected tests. Small jobs mostly wait, so they run concurrently."""

    def run_query(name, session, data_dir):
        return QUERIES[name](session, data_dir).toArrow()

    module_tests = [
        item for item in request.session.items if item.parent is request.node
    ]
    selected_params = [item.callspec.params for item in module_tests]
    pool = ThreadPoolExecutor(6)
    yield {
        (params["name"], params["case"]): pool.submit(
            run_query,
            params["name"],
            *map(request.getfixturevalue, CASES[params["case"]]),
        )
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", ["ordinary", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_named_query(request, results, name, case):
    result = results[name, case].result()
    if reference_sql := load_reference_sql(name):
        assert_matches_sql(
            result, request.getfixturevalue(CASES[case][1]), reference_sql
        )
    elif case != "empty":
        assert result.num_rows > 0


@pytest.mark.parametrize("case", ["worked"])
@pytest.mark.parametrize("name", WORKED_EXAMPLE_RESULTS)
def test_worked_example(results, name, case):
    result, (columns, expected) = (
        results[name, case].result(),
        WORKED_EXAMPLE_RESULTS[name],
    )
    assert_same_rows(result.select(columns or result.column_names), expected)
