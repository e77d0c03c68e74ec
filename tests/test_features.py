from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from peerlift import DateRange
from peerlift.operators.activity import as_totals
from peerlift.operators.features import (
    build_customer_features,
    build_features_by_run_date,
    select_model_inputs,
    target_features,
)
from peerlift.operators.lookbacks import aligned_target_features
from peerlift.operators.outliers import (
    drop_outliers,
    score_outliers,
    trim_outliers_iteratively,
)
from peerlift.operators.scaling import standardize
from peerlift.queries.features import trim_outliers_until_stable
from peerlift.schemas import CUSTOMER_COL
from tests import brute_force
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    make_ride,
    make_rides_df,
    make_roster_df,
)

MARCH = DateRange(date(2024, 3, 1), date(2024, 3, 31))


def make_double_column_df(spark, values):
    return make_df(spark, [(value,) for value in values], "x double")


def test_customer_features_match_hand_computed_values(spark):
    rides = [
        make_ride(1, "2024-03-01 23:00"),
        make_ride(1, "2024-03-02 01:00"),
        make_ride(2, "2024-03-01 08:00"),
        make_ride(2, "2024-03-01 18:00"),
        make_ride(2, "2024-03-03 09:00", "CANCELLED"),
        make_ride(2, "2024-03-05 08:00"),
        make_ride(3, "2024-03-04 12:00", "PENDING"),
        make_ride(4, "2024-03-02 12:00", None),
        make_ride(5, None),
        make_ride(None, "2024-03-06 08:00"),
    ]
    features_df = build_customer_features(make_rides_df(spark, rides))
    count_cols = [
        "delivered_orders",
        "total_requests",
        "request_days",
        "recency",
        "period_days",
    ]
    rate_cols = [
        "avg_delivered_daily",
        "avg_requests_daily",
        "variance_delivered_daily",
        "avg_time_between_delivered",
    ]
    assert_same_rows(
        features_df.select(CUSTOMER_COL, *count_cols, *rate_cols),
        [
            (1, 2, 2, 2, 4, 1, 2.0, 2.0, 0.0, 1.0),
            (2, 3, 4, 3, 1, 5, 0.6, 0.8, 1.0, 2.5),
            (3, 0, 0, 1, 1, 1, 0.0, 0.0, 0.0, 1.0),
            (4, 0, 0, 1, 3, 1, 0.0, 0.0, 0.0, 1.0),
            (5, 1, 1, 0, None, None, None, None, None, None),
        ],
    )
    assert_same_rows(
        select_model_inputs(features_df.filter(col(CUSTOMER_COL) == 5)),
        [(0.0, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0)],
    )


def test_features_are_identical_regardless_of_partitioning(odd):
    assert sorted(
        build_customer_features(odd.population.repartition(7)).collect()
    ) == sorted(odd.features.collect())


def test_ride_counts_once_per_enrollment_it_strictly_precedes(spark):
    rows = [
        make_ride(1, "2024-03-02"),
        make_ride(1, "2024-03-05"),
        make_ride(1, "2024-03-09"),
        make_ride(2, "2024-03-20"),
    ]
    rides_df = make_rides_df(spark, rows)
    roster_df = make_roster_df(
        spark,
        (1, "2024-03-05"),
        (1, "2024-03-05"),
        (1, "2024-03-09"),
        (2, "2024-06-01"),
        (2, None),
    )
    features_df = target_features(rides_df, roster_df, MARCH).select(
        CUSTOMER_COL, "delivered_orders", "request_days", "recency"
    )
    assert_same_rows(features_df, [(1, 3, 2, 15), (2, 1, 1, 0)])


def test_lookback_includes_window_start_and_excludes_enrollment_time(spark):
    timestamps = [
        "2024-03-03 11:59:59.999999",
        "2024-03-03 12:00",
        "2024-03-10 11:00",
        "2024-03-10 12:00",
    ]
    roster_df = make_roster_df(
        spark,
        (1, "2024-03-10 12:00"),
        (1, "2024-03-17 12:00"),
        (1, "2024-03-11"),
        (1, "2024-09-01"),
    )
    features_df = aligned_target_features(
        make_rides_df(spark, [make_ride(1, ts) for ts in timestamps]),
        roster_df,
        lookback_days=7,
    )
    assert_same_rows(
        features_df.select("joining_date", "delivered_orders", "recency"),
        [
            (at("2024-03-10 12:00"), 2, 0),
            (at("2024-03-11"), 2, 0),
            (at("2024-03-17 12:00"), 1, 7),
        ],
    )


@pytest.mark.parametrize(
    ("values", "kept"),
    [
        ([0] * 9 + [10], 10),
        ([0.1] * 27 + [0.7] * 3, 30),
        ([0] * 9 + [2, 11], 10),
        ([0.1] * 7, 7),
        ([], 0),
    ],
)
def test_only_z_scores_strictly_above_three_are_outliers(spark, values, kept):
    assert (
        drop_outliers(make_double_column_df(spark, values), columns=["x"]).count()
        == kept
    )


def test_z_scores_use_population_stddev_and_are_null_for_constant_column(spark):
    [max_z_score] = (
        score_outliers(make_double_column_df(spark, [0] * 9 + [2, 11]), columns=["x"])
        .agg(F.max("z_x"))
        .first()
    )
    assert max_z_score == pytest.approx(3.1099, abs=1e-4)
    assert_same_rows(
        score_outliers(make_double_column_df(spark, [0.1] * 3), columns=["x"]),
        [(0.1, None, False)] * 3,
    )


def test_standardize_uses_population_stddev_and_returns_zero_for_constant_column(spark):
    assert_same_rows(
        standardize(make_double_column_df(spark, [1, 3]), ["x"]), [(-1.0,), (1.0,)]
    )
    assert (
        standardize(make_double_column_df(spark, [0.1] * 3), ["x"]).collect()
        == [(0.0,)] * 3
    )


def test_iterative_trimming_detects_outlier_masked_by_extreme_value(spark):
    trimmed_df = trim_outliers_iteratively(
        make_double_column_df(spark, [0] * 9 + [10, 100, 1e6]), columns=["x"]
    )
    assert_same_rows(
        trimmed_df, [(0.0, None)] * 9 + [(10.0, None), (100.0, 2), (1e6, 1)]
    )


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_iterative_trimming_matches_numpy_reference(request, spark, tables):
    dataset = request.getfixturevalue(tables)
    customer_ids, points = brute_force.feature_matrix(dataset.features)
    expected, remaining_indices, iteration = (
        dict.fromkeys(customer_ids),
        np.arange(len(points)),
        0,
    )
    while (
        outlier_mask := (
            np.abs(brute_force.standardized(points[remaining_indices])) > 3
        ).any(axis=1)
    ).any():
        iteration += 1
        expected.update(
            {
                customer_ids[index]: iteration
                for index in remaining_indices[outlier_mask]
            }
        )
        remaining_indices = remaining_indices[~outlier_mask]
    assert_same_rows(
        trim_outliers_until_stable(spark, dataset.folder), expected.items()
    )


def test_features_count_each_day_once_using_rows_loaded_as_of_run_date(spark):
    rides = [
        make_ride(1, "2024-03-01 08:00"),
        make_ride(1, "2024-03-01 09:00", loaded_at=at("2024-03-03")),
        make_ride(1, "2024-03-01 09:00", loaded_at=at("2024-03-03")),
        make_ride(1, "2024-03-01 06:00", "CANCELLED", loaded_at=at("2024-03-04")),
        make_ride(1, "2024-03-01 10:00", loaded_at=at("2024-03-09")),
        make_ride(1, "2024-03-02 07:00"),
        make_ride(None, "2024-03-04 12:00"),
    ]
    totals_df = as_totals(make_rides_df(spark, rides)).withColumn(
        "known_on", col("loaded_at").cast("date")
    )
    assert_same_rows(
        build_features_by_run_date(
            totals_df, [date(2024, 3, day) for day in (2, 3, 4, 5)], 3, "known_on"
        ),
        [
            (date(2024, 3, 2), 1, 0, 1, 2, 2.0, 0.0, 1.0, 2.0),
            (date(2024, 3, 3), 1, 0, 1, 4, 4.0, 2.0, 1 / 3, 4.0),
            (date(2024, 3, 4), 1, 2, 2, 4, 2.0, 2.0, 2 / 3, 2.5),
            (date(2024, 3, 5), 1, 2, 1, 1, 1.0, 0.0, 1.0, 1.0),
        ],
    )
