import random
from itertools import accumulate
from statistics import median

import pytest
from pyspark.sql.functions import desc

from peerlift.operators.ordering import (
    exact_median,
    with_row_number,
    preview,
    with_running_totals,
)
from peerlift.session import changed_settings
from tests.support import assert_same_rows, make_df


@pytest.fixture(autouse=True)
def many_blocks(spark):
    """Disable AQE partition coalescing so that these small DataFrames keep multiple partitions."""
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_row_numbers_are_consecutive_across_partitions(spark):
    values = [*random.Random(0).sample(range(10_000), 400), *[5_000] * 200]
    numbered_df = with_row_number(
        make_df(spark, [(value,) for value in values], "x bigint"), [desc("x")], "place"
    )
    assert_same_rows(numbered_df, enumerate(sorted(values, reverse=True), start=1))


def test_running_totals_accumulate_across_partitions_and_skip_nulls(spark):
    amounts = random.Random(0).choices([None, 0, 1, -7, 2**40], k=300)
    totals_df = with_running_totals(
        make_df(spark, list(enumerate(amounts))[::-1], "x bigint, n bigint"),
        ["x"],
        ["n"],
    )
    assert_same_rows(
        totals_df, enumerate(accumulate(amount or 0 for amount in amounts))
    )


def test_medians_are_exact_within_and_across_bins(spark):
    rng = random.Random(0)
    choices = [0.0, 1e-11, 1.0, 1.001, 1.002, 1.003, 7.5, 1e9]
    rows = [
        (key, rng.choice(choices), rng.randint(1, 3))
        for key in range(200)
        for _ in range(rng.randint(1, 6))
    ]
    expected = [
        (key, median(x for row_key, x, n in rows if row_key == key for _ in range(n)))
        for key in range(200)
    ]
    assert_same_rows(
        exact_median(
            make_df(spark, rows, "key bigint, x double, n bigint"), "key", "x", "n"
        ),
        expected,
    )


def test_empty_input_returns_empty_output(spark):
    empty_df = make_df(spark, [], "x bigint")
    assert with_row_number(empty_df, ["x"], "place").isEmpty()
    assert preview(empty_df, ["x"]).isEmpty()


def test_preview_sorts_nulls_last_and_assigns_unique_row_numbers_to_duplicates(spark):
    df = make_df(
        spark,
        [(None, "a"), (1, None), (1, "b"), (1, "b"), (1, "B")],
        "x bigint, y string",
    )
    assert_same_rows(
        preview(df, ["x", "y"], rows=4),
        [(1, 1, "B"), (2, 1, "b"), (3, 1, "b"), (4, 1, None)],
    )
