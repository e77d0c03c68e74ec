import pytest
from pyspark.sql.functions import array, col

from peerlift.functions.dates import fractional_days, whole_days_between
from peerlift.functions.lift import incremental, per_customer, round_baseline
from peerlift.functions.orders import is_delivered, is_request, request_count
from peerlift.session import changed_settings
from tests.support import at, make_df


@pytest.fixture(autouse=True, params=["true", "false"])
def ansi_on_and_off(request, spark):
    with changed_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def assert_expression_results(spark, expression, schema, cases):
    """Check `expression` against each case, given as a tuple of input values followed by the expected result."""
    results = (
        make_df(spark, [case[:-1] for case in cases], schema)
        .select("*", expression)
        .collect()
    )
    assert [tuple(row) for row in results] == cases


def test_status_flags_require_exact_match(spark):
    cases = [
        ("DELIVERED", [1, 1]),
        ("CANCELLED", [0, 1]),
        ("delivered", [0, 0]),
        ("DELIVERED ", [0, 0]),
        ("CANCELED", [0, 0]),
        (None, [0, 0]),
    ]
    assert_expression_results(
        spark, array(is_delivered(), is_request()), "status string", cases
    )


def test_request_count_is_derived_from_ride_count(spark):
    cases = [
        (2, "DELIVERED", 2),
        (0, "CANCELLED", 1),
        (1, "CANCELLED", 2),
        (None, "CANCELLED", 0),
        (3, None, 3),
    ]
    assert_expression_results(
        spark, request_count(), "ride bigint, status string", cases
    )


def test_whole_days_between_counts_full_24_hour_wall_clock_periods(spark):
    cases = [
        (at("2024-03-01 23:00"), at("2024-03-02 01:00"), 0),
        (at("2024-03-01 08:00:00.000001"), at("2024-03-02 08:00"), 0),
        (at("2024-03-10 02:30"), at("2024-03-11 02:30"), 1),
        (at("2024-11-02 12:00"), at("2024-11-03 11:30"), 0),
        (None, at("2024-03-11"), None),
    ]
    assert_expression_results(
        spark, whole_days_between("a", "b"), "a timestamp_ntz, b timestamp_ntz", cases
    )


def test_fractional_days_preserves_microsecond_precision(spark):
    cases = [
        (at("2024-03-09 12:00"), at("2024-03-11 00:00"), 1.5),
        (at("2024-03-09"), at("2024-03-09 00:00:00.000001"), 1e-6 / 86_400),
    ]
    assert_expression_results(
        spark,
        fractional_days(col("b") - col("a")),
        "a timestamp_ntz, b timestamp_ntz",
        cases,
    )


def test_baselines_round_half_to_even(spark):
    cases = [(0.5, 0), (1.5, 2), (2.5, 2), (2.5000001, 3), (-1.5, -2), (None, None)]
    assert_expression_results(spark, round_baseline("average"), "average double", cases)


def test_per_customer_returns_zero_for_zero_customers(spark):
    assert_expression_results(
        spark,
        per_customer("a", "n"),
        "a bigint, n bigint",
        [(5, 2, 2.5), (5, 0, 0.0), (0, 0, 0.0)],
    )


def test_incremental_is_floored_at_zero_and_null_without_baseline(spark):
    cases = [
        (3, 2, False, 1),
        (1, 2, False, 0),
        (3, None, False, None),
        (3, 2, True, 0),
        (3, None, True, 0),
    ]
    expression = incremental("actual", "baseline", col("early"))
    assert_expression_results(
        spark, expression, "actual bigint, baseline bigint, early boolean", cases
    )


# The malformed strings in the following tests are synthetic.
