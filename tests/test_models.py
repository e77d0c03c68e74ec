from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from peerlift import DateRange
from peerlift.functions.box_tree import BoxTree
from peerlift.models import neighbors
from peerlift.models.bootstrap import bootstrap_lift
from peerlift.models.classification import (
    classify_customers,
    enrollment_propensity,
    propensity_weighted_lift,
)
from peerlift.models.personal_baseline import personal_baseline_lift
from peerlift.models.uplift import rank_enrollment_candidates, validate_uplift
from peerlift.operators.enrollment import exclude_roster_customers
from peerlift.queries import models as queries
from peerlift.queries import sql
from peerlift.queries.dataset import DEFAULT_CONFIG
from peerlift.schemas import CUSTOMER_COL, FEATURE_COLUMNS
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_df,
    make_ride,
    make_rides_df,
    make_roster_df,
    run_sql,
)


@pytest.fixture(params=["sample", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


def test_bootstrap_matches_analytic_standard_error_and_is_deterministic(spark, sample):
    attribution_df = sample.campaign.attribution()
    daily_pdf = attribution_df.toPandas().dropna(subset="incremental_rides")
    customer_lifts = daily_pdf.groupby(
        ["assigned_cluster", CUSTOMER_COL]
    ).incremental_rides.sum()
    report_rows = queries.lift_bootstrap_error(spark, sample.folder).collect()
    assert len(report_rows) == daily_pdf.assigned_cluster.nunique()
    for row in report_rows:
        cluster_lifts = customer_lifts[row.assigned_cluster].to_numpy()
        standard_error = cluster_lifts.std() / len(cluster_lifts) ** 0.5
        assert (row.customers, row.mean_lift) == (
            len(cluster_lifts),
            pytest.approx(cluster_lifts.mean()),
        )
        assert row.standard_error == pytest.approx(standard_error, rel=0.1)
        assert (
            0.5 * standard_error <= row.mean_lift - row.lift_low <= 4 * standard_error
        )
        assert (
            0.5 * standard_error <= row.lift_high - row.mean_lift <= 4 * standard_error
        )
    assert_same_rows(bootstrap_lift(attribution_df.repartition(3)), report_rows)


def test_bootstrap_has_zero_variance_for_single_customer_and_skips_missing_baselines(
    spark,
):
    schema = f"assigned_cluster bigint, {CUSTOMER_COL} bigint, rides bigint, incremental_rides bigint"
    attribution_df = make_df(
        spark, [(-1, 1, 5, 3), (-1, 1, 5, 4), (-1, 2, 5, None), (3, 9, 1, None)], schema
    )
    assert_same_rows(bootstrap_lift(attribution_df), [(-1, 1, 7.0, 0.0, 7.0, 7.0)])


def assert_exact_nearest_neighbors(neighbors_df, targets_df, controls_df, scaler):
    target_ids, target_points = brute_force.feature_matrix(targets_df)
    control_ids, control_points = brute_force.feature_matrix(controls_df)
    exact_distances = brute_force.distances(
        target_points / scaler.units, control_points / scaler.units
    )
    rows = neighbors_df.collect()
    expected = [
        (target_id, rank, float(distance))
        for target_id, control_distances in zip(target_ids, exact_distances)
        for rank, distance in enumerate(sorted(control_distances)[:5], start=1)
    ]
    assert_same_rows(
        [(row[CUSTOMER_COL], row.nearness, row.distance) for row in rows], expected
    )
    assert len({(row[CUSTOMER_COL], row.control_id) for row in rows}) == len(rows)
    distances_pdf = pd.DataFrame(exact_distances, target_ids, control_ids)
    assert all(
        row.distance
        == pytest.approx(distances_pdf.at[row[CUSTOMER_COL], row.control_id])
        for row in rows
    )


def test_nearest_controls_are_exact(spark, data):
    neighbors_df = queries.nearest_control_customers(spark, data.folder)
    assert_exact_nearest_neighbors(
        neighbors_df,
        data.target_features,
        exclude_roster_customers(data.features, data.roster),
        data.centers.scaler,
    )


def test_nearest_controls_are_exact_with_duplicate_points_and_skewed_cells(
    sample, monkeypatch
):
    monkeypatch.setattr(neighbors, "TARGETS_PER_GROUP", 20)
    feature_overrides = {
        name: when(col("recency") > 20, 1).otherwise(col(name))
        for name in FEATURE_COLUMNS
    }
    customers_df = sample.features.withColumns(feature_overrides)
    scaler = sample.centers.scaler
    assert_exact_nearest_neighbors(
        neighbors.find_nearest_controls(customers_df, customers_df, scaler),
        customers_df,
        customers_df,
        scaler,
    )


def test_box_tree_search_respects_tolerance_and_scales_sublinearly():
    rng = np.random.default_rng(0)
    comparison_counts = []
    query_points = rng.random((200, 4))
    for points in (rng.random((2_000, 4)), rng.random((20_000, 4))):
        tree = BoxTree(points, points)
        _, squared_distances = tree.nearest(query_points, 5, tolerance=1.1)
        assert (
            np.sqrt(squared_distances)
            <= 1.1 * np.sort(brute_force.distances(query_points, points))[:, :5]
        ).all()
        comparison_counts.append(tree.compared)
    assert comparison_counts[1] < 1.5 * comparison_counts[0]


def test_nearest_controls_returns_all_controls_when_fewer_than_five(odd):
    scaler = odd.centers.scaler
    controls_df = odd.features.orderBy(CUSTOMER_COL).limit(4)
    assert_exact_nearest_neighbors(
        neighbors.find_nearest_controls(odd.features, controls_df, scaler),
        odd.features,
        controls_df,
        scaler,
    )
    assert neighbors.find_nearest_controls(
        odd.features, controls_df.limit(0), scaler
    ).isEmpty()


def test_classifier_accuracy_matches_unregularized_logistic_regression(sample):
    result = classify_customers(sample.features, sample.segments)
    predictions_pdf = result.predictions.toPandas().sort_values(CUSTOMER_COL)
    customer_ids, points = brute_force.feature_matrix(sample.features)
    has_label = predictions_pdf.stored_cluster.notna().to_numpy()
    y_true = predictions_pdf.stored_cluster[has_label].to_numpy(int)
    reference_probs = brute_force.softmax_regression(
        brute_force.standardized(points[has_label]), y_true, penalty=0
    )

    assert list(predictions_pdf[CUSTOMER_COL]) == customer_ids
    assert predictions_pdf.confidence.between(0.2, 1).all()
    assert (
        np.mean(predictions_pdf.predicted_cluster[has_label] == y_true)
        >= np.mean(reference_probs.argmax(axis=1) == y_true) - 0.02
    )
    assert result.held_out_accuracy > np.bincount(y_true).max() / len(y_true)


def test_classifier_predicts_only_training_labels(odd):
    def get_predicted_labels(segments_df):
        rows = classify_customers(odd.features, segments_df).predictions.collect()
        return {row.predicted_cluster for row in rows}

    assert get_predicted_labels(odd.segments.limit(0)) == {None}
    assert get_predicted_labels(odd.segments.withColumn("cluster", lit(9))) == {9}
    recency_segments_df = odd.features.select(
        CUSTOMER_COL, when(col("recency") > 2, -5).otherwise(2**40).alias("cluster")
    )
    assert get_predicted_labels(recency_segments_df) == {-5, 2**40}


def test_propensities_match_regularized_logistic_regression(spark, data):
    scored_df = queries.enrollment_propensity(spark, data.folder)
    eligible_sql = f"""
    SELECT DISTINCT {CUSTOMER_COL}, coalesce(joining_date < TIMESTAMP '2025-02-06', false)
    FROM ({sql.PREVIOUS_WINDOW_RIDES}) LEFT JOIN ({sql.FIRST_ENROLLMENTS}) ON {CUSTOMER_COL} = customer_id
    WHERE {CUSTOMER_COL} IS NOT NULL AND coalesce(joining_date >= TIMESTAMP '2024-12-11', true)"""
    assert_same_rows(scored_df.drop("propensity"), run_sql(eligible_sql, data.folder))

    scored_pdf = scored_df.toPandas().sort_values(CUSTOMER_COL)
    _, points = brute_force.feature_matrix(
        data.earlier_features.join(scored_df, CUSTOMER_COL)
    )
    # Two-class softmax splits the binary model's weights evenly between classes, which halves their L2 penalty.
    reference_probs = brute_force.softmax_regression(
        brute_force.standardized(points), scored_pdf.enrolled.to_numpy(int), 0.01
    )
    assert scored_pdf.propensity.to_numpy() == pytest.approx(
        reference_probs[:, 1], abs=1e-3
    )


def test_propensity_is_zero_without_enrollments(spark, odd):
    scored_df = enrollment_propensity(
        odd.earlier_features, make_roster_df(spark), DEFAULT_CONFIG.window
    )
    assert {(row.enrolled, row.propensity) for row in scored_df.collect()} == {
        (False, 0.0)
    }


def test_propensity_weighting_recovers_known_lift_only_after_staggered_enrollments(
    spark,
):
    # Half of the heavy users and a quarter of the inactive users are enrolled. Enrollment adds one ride per day.
    customer_types = [
        (True, 0.5, 8),
        (False, 0.5, 8),
        (True, 0.25, 0),
        *[(False, 0.25, 0)] * 3,
    ]
    customers = [
        (customer_id, *customer_type, 13 if customer_id < len(customer_types) else 17)
        for customer_id, customer_type in enumerate(customer_types * 2)
    ]
    propensities_df = make_df(
        spark, customers, f"{CUSTOMER_COL} bigint, enrolled boolean, propensity double"
    )
    roster_df = make_roster_df(
        spark,
        *[
            (customer_id, f"2025-01-{enrollment_day} 12:00")
            for customer_id, enrolled, _, _, enrollment_day in customers
            if enrolled
        ],
    )
    rides = [
        make_ride(
            customer_id,
            f"2025-01-{day}",
            ride=baseline_rides + (enrolled and day > enrollment_day),
        )
        for customer_id, enrolled, _, baseline_rides, enrollment_day in customers
        for day in range(10, 25)
    ]
    unmatched_rides = [make_ride(99, "2025-01-15"), make_ride(None, "2025-01-15")]
    period = DateRange(date(2025, 1, 10), date(2025, 1, 21))
    assert_same_rows(
        propensity_weighted_lift(
            propensities_df,
            make_rides_df(spark, rides + unmatched_rides),
            roster_df,
            period,
        ),
        [
            (date(2025, 1, 6), 3, 0, None, None, None, None, None, 12, 0.0),
            (date(2025, 1, 13), 7, 16, 5.0, 2.0, 4.0, 1.0, 2.0, 8, 0.0),
            (date(2025, 1, 20), 2, 8, 5.0, 2.0, 4.0, 1.0, 2.0, 0, None),
        ],
    )


def test_personal_baseline_fits_as_well_as_least_squares(spark, data):
    scored_df = queries.learned_baseline_lift(spark, data.folder)
    active_days_sql = f"""
    SELECT created_date::DATE, {CUSTOMER_COL}, {sql.ON_ROSTER}, {sql.total("ride")}
    FROM ({sql.WINDOW_RIDES}) WHERE {CUSTOMER_COL} IS NOT NULL GROUP BY 1, 2"""
    assert_same_rows(
        scored_df.drop("expected_rides", "excess_rides"),
        run_sql(active_days_sql, data.folder),
    )

    scored_pdf = scored_df.join(data.earlier_features, CUSTOMER_COL, "left").toPandas()
    assert (scored_pdf.expected_rides >= 0).all()
    assert np.allclose(
        scored_pdf.excess_rides, scored_pdf.rides - scored_pdf.expected_rides
    )
    train_pdf = scored_pdf[~scored_pdf.on_roster]
    weekday_one_hot = np.eye(7)[[day.weekday() for day in train_pdf.created_date]]
    design_matrix = np.column_stack(
        [
            train_pdf[list(FEATURE_COLUMNS)].fillna(0),
            train_pdf.recency.isna(),
            weekday_one_hot,
        ]
    )
    residuals = (
        train_pdf.rides
        - design_matrix @ np.linalg.lstsq(design_matrix, train_pdf.rides)[0]
    )
    assert np.square(train_pdf.excess_rides).sum() <= 1.01 * np.square(residuals).sum()
    assert train_pdf.expected_rides.mean() == pytest.approx(
        train_pdf.rides.mean(), rel=0.02
    )


def test_personal_baseline_is_zero_when_all_customers_are_on_roster(spark, odd):
    rides_df = make_rides_df(spark, [make_ride(1, "2025-01-07")])
    roster_df = make_roster_df(spark, (1, None))
    scored_df = personal_baseline_lift(rides_df, odd.earlier_features, roster_df)
    assert_same_rows(scored_df, [(date(2025, 1, 7), 1, True, 1, 0.0, 1.0)])


@pytest.fixture(scope="module")
def planted(spark):
    """Simulate a campaign with enrollment biased toward heavy users. Uplift is 0.2 rides/day for them, 0 for others."""
    rng = np.random.default_rng(3)
    days = [datetime(2024, 8, 1, 12) + timedelta(days=offset) for offset in range(189)]
    rides = [make_ride(None, "2025-01-01"), make_ride(0, None)]
    enrollments = [(None, None)]
    for customer_id in range(1_200):
        is_heavy_user = customer_id < 600
        daily_rates = np.full(len(days), 0.4 if is_heavy_user else 0.08)
        if rng.random() < (0.6 if is_heavy_user else 0.3):
            enrollment_index = rng.integers(60, 150)
            enrollments.append((customer_id, str(days[enrollment_index].date())))
            daily_rates[enrollment_index:] += 0.2 * is_heavy_user
        rides += [
            make_ride(customer_id, str(day))
            for day, count in zip(days, rng.poisson(daily_rates))
            for _ in range(count)
        ]
    return make_rides_df(spark, rides), make_roster_df(spark, *enrollments)


def test_ranking_recovers_simulated_uplift(planted):
    rides_df, roster_df = planted
    ranking_pdf = (
        rank_enrollment_candidates(rides_df, roster_df, DEFAULT_CONFIG)
        .toPandas()
        .sort_values("place")
    )
    is_heavy_user = ranking_pdf[CUSTOMER_COL] < 600
    assert list(ranking_pdf.place) == list(range(1, len(ranking_pdf) + 1))
    assert ranking_pdf.uplift.is_monotonic_decreasing
    assert not set(ranking_pdf[CUSTOMER_COL]) & {
        row.customer_id for row in roster_df.collect()
    }
    assert is_heavy_user.head(is_heavy_user.sum()).mean() > 0.95
    assert ranking_pdf.uplift[is_heavy_user].mean() == pytest.approx(0.2 * 28, abs=1.2)
    assert ranking_pdf.uplift[~is_heavy_user].mean() == pytest.approx(0, abs=0.6)


def test_ranking_includes_lapsed_customers_and_recovers_simulated_reactivation(spark):
    # The first 100 customers lapsed in spring. Enrollment reactivates them for three rides and has no effect on others.
    rides = [make_ride(customer_id, "2024-04-02") for customer_id in range(200)]
    rides += [
        make_ride(customer_id, str(day))
        for customer_id in range(100, 200)
        for day in DEFAULT_CONFIG.history.days()[::7]
    ]
    rides += [
        make_ride(customer_id, "2024-10-10", ride=3) for customer_id in range(0, 100, 2)
    ]
    roster_df = make_roster_df(
        spark, *[(customer_id, "2024-10-01") for customer_id in range(0, 200, 2)]
    )
    ranking_pdf = (
        rank_enrollment_candidates(
            make_rides_df(spark, rides), roster_df, DEFAULT_CONFIG
        )
        .toPandas()
        .sort_values("place")
    )
    assert list(ranking_pdf[CUSTOMER_COL]) == list(range(1, 200, 2))
    assert list(ranking_pdf.uplift) == pytest.approx([3] * 50 + [0] * 50, abs=0.2)


def test_holdout_validation_confirms_simulated_uplift(planted):
    top_band, bottom_band = sorted(
        validate_uplift(*planted, DEFAULT_CONFIG, bands=2).collect()
    )
    assert top_band.observed_uplift > bottom_band.observed_uplift + 3
    assert top_band.predicted_uplift == pytest.approx(top_band.observed_uplift, abs=2)


def test_ranking_has_zero_uplift_without_past_enrollments(spark, odd):
    ranking_rows = rank_enrollment_candidates(
        odd.rides, make_roster_df(spark), DEFAULT_CONFIG
    ).collect()
    assert ranking_rows and {row.uplift for row in ranking_rows} == {0.0}
