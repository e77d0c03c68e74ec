"""Tests that every query with a reference SQL statement matches DuckDB's result for that statement."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from peerlift.queries import catalog
from tests.support import NO_BROADCASTS, assert_matches_sql

SQL_STATEMENTS = {
    name: statement
    for name, query in catalog().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

# Single-step queries are excluded because they only expose intermediate results of these.
END_TO_END_QUERIES = [
    name for name in SQL_STATEMENTS if not catalog()[name].__module__.endswith("_steps")
]

# The large dataset has a customer with enough rides to trigger salting in these queries.
RIDE_JOIN_QUERIES = [
    "target_daily_activity",
    "aligned_target_features",
    "enrollment_phase_counts",
]

CASES = [
    *[(name, "sample", "broadcast") for name in SQL_STATEMENTS],
    *[(name, "odd", "shuffled") for name in END_TO_END_QUERIES],
    *[(name, "large", "shuffled") for name in RIDE_JOIN_QUERIES],
]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample, odd, data_root):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""
    folders = {
        "sample": sample.folder,
        "odd": odd.folder,
        "large": f"{data_root}/sf0.1",
    }
    sessions = {"broadcast": spark, "shuffled": spark.newSession()}
    for key, value in NO_BROADCASTS.items():
        sessions["shuffled"].conf.set(key, value)

    def check_query(name, dataset, join_strategy):
        assert_matches_sql(
            catalog()[name](sessions[join_strategy], folders[dataset]),
            SQL_STATEMENTS[name],
            folders[dataset],
        )

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(check_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()
