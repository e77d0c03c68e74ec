"""Test the reports on small campaigns, with expected values calculated by hand independently of any SQL."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col

from peerlift.queries import catalog
from peerlift.schemas import CUSTOMER_COL, FEATURE_COLUMNS
from tests.odd_tables import SCHEMAS, write_tables
from tests.support import assert_same_rows, at, make_ride

# Two profiles that differ by 2 in deliveries, daily deliveries and daily requests. All other features are equal.
PROFILES = [
    (0, 0.0, 1.0, 1.0, 1.0, 0.0, 1.0, 1.0),
    (1, 0.0, 1.0, 3.0, 3.0, 0.0, 1.0, 3.0),
]


def january_date(day):
    return date(2025, 1, day)


def make_enrollment_rows(*enrollments):
    return [(customer, at(joining_date)) for customer, joining_date in enrollments]


def make_noon_rides(day, rides_by_customer):
    return [
        make_ride(customer, f"{day} 12:00", ride=count)
        for customer, count in rides_by_customer.items()
    ]


@pytest.fixture(scope="module")
def reports_on(spark, tmp_path_factory):
    """Provide a factory that writes the input tables (empty if omitted) and returns a function to run queries by name."""

    def make_query_runner(**tables):
        input_dir = write_tables(
            tmp_path_factory.mktemp("worked"), dict.fromkeys(SCHEMAS, ()) | tables
        )
        return lambda query_name: catalog()[query_name](spark, input_dir)

    return make_query_runner


@pytest.fixture(scope="module")
def lift(reports_on):
    """Build a campaign with the attribution below. Customer 1's last two days count twice, once per enrollment.

    day    customer  segment  rides  baseline    incremental
    01-07  1         1        5      8 / 3 -> 3  2
    01-07  2         2        1      null        null
    01-07  3         0        4      8 / 3 -> 3  1
    01-13  1         1        4      5 / 2 -> 2  2
    01-14  1         1        2      8 / 2 -> 4  0
    """
    targets = [
        (1, "2025-01-01"),
        (1, "2025-01-13"),
        (2, "2024-12-25"),
        (3, "2025-01-07 10:00"),
    ]
    return reports_on(
        rides=[
            *make_noon_rides("2024-05-01", {6: 1, 7: 1}),
            *make_noon_rides("2024-12-30", {1: 1, 11: 2}),
            make_ride(3, "2025-01-07 09:00", ride=2),
            *make_noon_rides("2025-01-07", {1: 5, 11: 1, 12: 2, 2: 1, 3: 4, 20: 1}),
            *make_noon_rides("2025-01-13", {1: 2, 11: 3}),
            *make_noon_rides("2025-01-14", {1: 1, 12: 7}),
        ],
        roster=make_enrollment_rows(
            *targets, (4, None), (5, "2025-02-01"), (6, "2025-02-01"), (7, "2024-03-05")
        ),
        stored_segments=[(1, 1), (11, 1), (12, 1), (13, 1)],
        stored_target_segments=[(1, 1), (2, 2)],
    )


@pytest.fixture(scope="module")
def segments(reports_on):
    """Build a campaign with one order timestamp per customer: in the window for 1 to 4, before it for 5 to 7."""
    current_counts = {1: 1, 2: 2, 3: 3, 4: 3}
    earlier_counts = {5: 1, 6: 2, 7: 1}
    daily_orders = [("2025-01-07", current_counts), ("2024-11-01", earlier_counts)]
    return reports_on(
        rides=[
            make_ride(customer, day)
            for day, orders in daily_orders
            for customer, count in orders.items()
            for _ in range(count)
        ],
        roster=make_enrollment_rows(
            *[(customer, "2024-12-01") for customer in earlier_counts]
        ),
        stored_segments=[(1, 0), (2, 0), (3, 7), (9, 0)],
        stored_profiles=PROFILES,
    )


def test_rollup_excludes_days_without_baseline_from_lift_share(lift):
    assert_same_rows(
        lift("lift_rollup").drop(
            "organic_rides", "incremental_requests", "organic_requests"
        ),
        [
            ("week_segment", january_date(6), 0, 1, 1, 0, 4, 1, 1 / 4),
            ("week_segment", january_date(6), 1, 1, 1, 0, 5, 2, 2 / 5),
            ("week_segment", january_date(6), 2, 1, 1, 1, 1, 0, None),
            ("week_segment", january_date(13), 1, 2, 1, 0, 6, 2, 2 / 6),
            ("week", january_date(6), None, 3, 3, 1, 10, 3, 3 / 9),
            ("week", january_date(13), None, 2, 1, 0, 6, 2, 2 / 6),
            ("segment", None, 0, 1, 1, 0, 4, 1, 1 / 4),
            ("segment", None, 1, 3, 1, 0, 11, 4, 4 / 11),
            ("segment", None, 2, 1, 1, 1, 1, 0, None),
            ("total", None, None, 5, 3, 1, 16, 5, 5 / 15),
        ],
    )


def test_top_ten_breaks_ties_by_id_and_reports_share_of_total_segment_lift(reports_on):
    # The baseline is 38 / 42, which rounds to 1.
    rides = make_noon_rides(
        "2025-01-07",
        dict.fromkeys(range(1, 12), 3) | {12: 5} | dict.fromkeys(range(20, 50), 0),
    )
    top_df = reports_on(
        rides=rides,
        roster=make_enrollment_rows(*[(n, "2025-01-01") for n in range(1, 13)]),
    )("top_lift_customers")
    assert_same_rows(
        top_df,
        [
            (0, 1, 12, 5, 4, 4 / 26),
            *[(0, n + 1, n, 3, 2, 2 / 26) for n in range(1, 10)],
        ],
    )


def test_day_seven_starts_new_week_and_reenrollment_starts_new_cohort(reports_on):
    rides = [make_ride(1, f"2025-01-{day} 12:00") for day in ("06", "07", "20")]
    run_query = reports_on(
        rides=rides,
        roster=make_enrollment_rows((1, "2024-12-31 23:00"), (1, "2025-01-20")),
    )
    december = date(2024, 12, 1)
    expected = [
        (december, 0, 1, 1, 1, 0, 0, 0.0),
        (december, 1, 1, 1, 1, 0, 0, 0.0),
        (january_date(1), 0, 1, 1, 2, 1, 1, 1.0),
    ]
    assert_same_rows(run_query("lift_by_weeks_enrolled"), expected)


def test_trailing_sum_covers_seven_days_not_seven_rows(lift):
    customer_1_rows = [
        (january_date(7), 1, 2, 5, 2, 2),
        (january_date(13), 1, 2, 9, 4, 4),
        (january_date(14), 1, 0, 11, 4, 2),
    ]
    assert_same_rows(
        lift("cumulative_lift"),
        [
            *customer_1_rows,
            (january_date(7), 2, None, 1, 0, 0),
            (january_date(7), 3, 1, 4, 1, 1),
        ],
    )


def test_attribute_all_days_counts_each_ride_once_and_includes_full_joining_day(lift):
    assert_same_rows(
        lift("attribute_all_days").select(
            "created_date", CUSTOMER_COL, "rides", "incremental_rides", "organic_rides"
        ),
        [
            (date(2024, 12, 30), 1, 1, 0, 1),
            (january_date(7), 1, 5, 2, 3),
            (january_date(7), 2, 1, None, None),
            (january_date(7), 3, 6, 3, 3),
            (january_date(13), 1, 2, 0, 2),
            (january_date(14), 1, 1, 0, 1),
        ],
    )


def test_controls_include_only_labelled_unenrolled_customers(lift):
    columns = [
        CUSTOMER_COL,
        "rides",
        "active_controls",
        "avg_rides_per_customer",
        "incremental_rides",
    ]
    expected = [
        (1, 5, 2, 2, 3),
        (2, 1, 0, None, None),
        (3, 4, 0, None, None),
        (1, 4, 1, 3, 1),
        (1, 2, 1, 7, 0),
    ]
    assert_same_rows(lift("lift_against_unenrolled").select(columns), expected)


def test_placebo_reports_spurious_lift_from_noise(lift):
    assert_same_rows(
        lift("placebo_lift"), [(0, 1, 0, 1, 1, 1.0), (1, 5, 4, 3, 4, 4 / 3 - 4 / 5)]
    )


def test_each_sensitivity_variant_changes_one_rule(lift):
    # Per variant: the unlabelled target's segment and lift, then customer 1's rides and lift.
    variants = {
        "standard": (0, 1.0, 11, 4.0),
        "unrounded": (0, 4 / 3, 11, 7 / 3 + 1.5),
        "no_floor": (0, 1.0, 11, 2.0),
        "first_enrollment": (0, 1.0, 8, 2.0),
        "separate_default": (-1, 1.0, 11, 4.0),
    }
    expected = [
        (name, *row)
        for name, (
            default_segment,
            unlabelled_lift,
            rides,
            customer_1_lift,
        ) in variants.items()
        for row in [
            (default_segment, 1, 0, 4, unlabelled_lift),
            (1, 3, 0, rides, customer_1_lift),
            (2, 1, 1, 1, 0.0),
        ]
    ]
    assert_same_rows(lift("lift_rule_sensitivity"), expected)


def test_difference_in_differences_excludes_joining_day_and_includes_inactive_controls(
    lift,
):
    assert_same_rows(
        lift("difference_in_differences"),
        [
            (january_date(1), 1, 1, 3, 1, 8, 2, 13, 7 - 11 / 3),
            (date(2024, 12, 25), 2, 1, 0, 0, 1, 0, 0, None),
            (january_date(7), 0, 1, 0, 0, 0, 0, 0, None),
        ],
    )


def test_event_study_effect_is_relative_to_mean_pre_enrollment_gap(lift):
    gaps = dict.fromkeys([-4, -3, -2, 3, 4], 0.0) | {
        -1: 1 - 2 / 3,
        1: 5 - 3 / 3,
        2: 3 - 10 / 3,
    }
    expected = [(1, week, gap, gap - 1 / 12) for week, gap in gaps.items()]
    assert_same_rows(
        lift("enrollment_event_study").select("cluster", "week", "gap", "effect"),
        expected,
    )


def test_member_baseline_includes_inactive_members_and_looks_back_before_window(
    reports_on,
):
    rides = [
        *make_noon_rides("2024-12-05", {1: 14}),
        *make_noon_rides("2024-12-12", {1: 7, 9: 5}),
    ]
    daily_rows = reports_on(rides=rides, stored_segments=[(1, 3), (2, 3)])(
        "rolling_member_baseline"
    ).collect()
    expected = [
        (date(2024, 12, 11), 3, 2, 0, 0, 0.0, 1.0),
        (date(2024, 12, 12), 3, 2, 1, 7, 3.5, 0.5),
    ]
    assert len(daily_rows) == 57
    assert_same_rows(sorted(daily_rows)[:2], expected)


def test_rerun_drops_expired_day_adds_new_day_and_restates_day_with_late_arrivals(
    reports_on,
):
    rides = [
        make_ride(1, day, ride=3)
        for day in ("2024-12-10", "2025-01-06", "2025-01-07", "2025-02-05")
    ]
    late_rides = [
        make_ride(2, "2025-01-07", loaded_at=at("2025-02-05")),
        make_ride(2, "2025-01-06", loaded_at=at("2025-02-06")),
    ]
    assert_same_rows(
        reports_on(
            rides=rides + late_rides, roster=make_enrollment_rows((1, "2024-12-01"))
        )("daily_rerun_changes"),
        [
            (date(2024, 12, 10), 1, "removed", 3, None, 0, None, 0, None),
            (january_date(7), 1, "changed", 3, 3, 0, 1, 0, 1),
            (date(2025, 2, 5), 1, "added", None, 3, None, 0, None, 0),
        ],
    )


def test_coverage_reports_first_matching_reason(lift):
    assert_same_rows(
        lift("attribution_coverage"),
        [
            (1, 2, False, 3, 3, 3, "attributed"),
            (2, 1, False, 1, 1, 0, "no_baseline"),
            (3, 1, True, 1, 1, 1, "attributed"),
            (4, 0, True, 0, 0, 0, "no_joining_date"),
            (5, 1, True, 0, 0, 0, "no_rides"),
            (6, 1, True, 0, 0, 0, "no_rides_after"),
            (7, 1, True, 1, 0, 0, "outside_window"),
        ],
    )


def test_drift_is_scaled_using_stored_profiles(segments):
    expected = [(0, 2, 1.5, math.sqrt(3 * (0.5 / 2) ** 2)), (7, 1, 3.0, None)]
    assert_same_rows(
        segments("segment_profiles").select(
            "cluster", "customers", "delivered_orders", "drift"
        ),
        expected,
    )


def test_migration_counts_new_and_lapsed_customers_and_breaks_ties_by_lowest_segment(
    segments,
):
    expected = [
        (0, 0, 2, 2 / 3),
        (0, None, 1, 1 / 3),
        (7, 1, 1, 1.0),
        (None, 1, 1, 1.0),
    ]
    assert_same_rows(segments("segment_migration"), expected)


def test_feature_drift_distance_groups_tied_values(segments):
    drift_df = segments("feature_drift").filter(
        col("feature").isin("delivered_orders", "recency")
    )
    assert_same_rows(
        drift_df,
        [
            ("delivered_orders", 3, 4, 4 / 3, 9 / 4, 0.5),
            ("recency", 3, 4, 0.0, 0.0, 0.0),
        ],
    )


def test_balance_uses_pooled_sample_variance_and_is_null_for_zero_variance(segments):
    balance_df = segments("match_balance").filter(
        col("feature").isin("delivered_orders", "recency")
    )
    assert_same_rows(
        balance_df,
        [
            (
                0,
                "delivered_orders",
                3,
                2,
                4 / 3,
                1.5,
                (4 / 3 - 1.5) / math.sqrt((1 / 3 + 1 / 2) / 2),
            ),
            (0, "recency", 3, 2, 0.0, 0.0, None),
            (1, "delivered_orders", 0, 0, None, None, None),
            (1, "recency", 0, 0, None, None, None),
        ],
    )


def test_outlier_in_three_features_counts_once_overall(reports_on):
    # One of the eleven customers differs from the rest, giving a z-score of sqrt(10).
    counts_df = reports_on(
        rides=[make_ride(customer % 11, "2025-01-07") for customer in range(12)]
    )("outlier_counts")
    flagged = {"delivered_orders", "avg_delivered_daily", "avg_requests_daily", "any"}
    assert_same_rows(
        counts_df,
        [
            (name, 1, 10, 2) if name in flagged else (name, 0, 11, 0)
            for name in (*FEATURE_COLUMNS, "any")
        ],
    )


@pytest.fixture(scope="module")
def messy(reports_on):
    return reports_on(
        rides=[
            *[make_ride(1, "2024-03-01", order_id=1)] * 2,
            make_ride(1, "2024-02-29 23:59:59", "CANCELLED", order_id=2, ride=None),
            make_ride(2, "2025-02-05 23:59:59", "delivered", order_id=3, ride=1),
            make_ride(None, None, None, order_id=4),
            make_ride(9, "2025-02-06", "CANCELLED", order_id=5, ride=2),
        ],
        roster=make_enrollment_rows(
            *[(1, "2024-06-01")] * 2,
            (1, "2024-07-01"),
            (2, None),
            (3, "2024-07-01"),
            *[(None, None)] * 2,
        ),
    )


def test_input_validation_counts_failing_rows_per_check(messy):
    ride_failures = {
        "null_customer": 1,
        "null_date": 1,
        "null_ride": 1,
        "uncounted_status": 2,
        "repeated_order": 1,
    }
    roster_failures = {
        "null_customer": 2,
        "null_date": 3,
        "repeated_row": 2,
        "several_enrollments": 3,
        "no_rides": 1,
    }
    expected = [
        *[("rides", *check, 6) for check in ride_failures.items()],
        *[("roster", *check, 7) for check in roster_failures.items()],
    ]
    assert_same_rows(messy("validate_inputs"), expected)


def test_request_definitions_differ_on_null_and_unusual_ride_counts(messy):
    counted_status_rows = [("DELIVERED", 2, 0, 2, 2, 0), ("CANCELLED", 2, 1, 2, 3, 2)]
    assert_same_rows(
        messy("request_definition_audit"),
        [*counted_status_rows, ("delivered", 1, 0, 0, 1, 1), (None, 1, 0, 0, 0, 0)],
    )


def test_cohort_filter_does_not_duplicate_rides_but_roster_join_fans_out_per_enrollment(
    messy,
):
    assert_same_rows(messy("cohort_rides").select("order_id"), [(1,), (1,), (3,)])
    expected = make_enrollment_rows(
        *[(1, "2024-06-01"), (1, "2024-07-01")] * 2, (3, None)
    )
    assert_same_rows(messy("join_roster").select("order_id", "joining_date"), expected)


def test_enrollments_are_ranked_newest_first_with_nulls_last(messy):
    sorted_rows = make_enrollment_rows(
        (1, "2024-07-01"), (3, "2024-07-01"), (1, "2024-06-01"), (2, None), (None, None)
    )
    assert_same_rows(
        messy("ordered_roster"),
        [(rank, *row) for rank, row in enumerate(sorted_rows, start=1)],
    )


def test_arrival_lag_uses_calendar_days_and_treats_negative_lag_as_on_time(reports_on):
    load_times = ["2025-01-05", "2025-01-07 23:59:59", "2025-01-08", "2025-03-01"]
    run_query = reports_on(
        rides=[
            make_ride(1, "2025-01-07 23:00", loaded_at=at(load_time))
            for load_time in load_times
        ]
    )
    expected = [
        (january_date(7), 0, 2, 2, 0.5),
        (january_date(7), 1, 1, 1, 0.75),
        (january_date(7), 53, 1, 1, 1.0),
    ]
    assert_same_rows(run_query("late_arrival_profile"), expected)


def test_heavy_hitter_threshold_is_five_percent_of_non_null_customer_rows(reports_on):
    row_counts = {1: 92, 2: 5, 3: 3, None: 50}
    run_query = reports_on(
        rides=[
            make_ride(customer, "2025-01-07")
            for customer, count in row_counts.items()
            for _ in range(count)
        ]
    )
    assert_same_rows(
        run_query("heavy_customers"),
        [(january_date(7), 0, 1, 100, 92), (january_date(7), 0, 2, 100, 5)],
    )


def test_ride_at_enrollment_timestamp_is_neither_before_nor_after(reports_on):
    before = "2025-01-07 09:59:59.999999"
    enrolled_at = "2025-01-07 10:00"
    after = "2025-01-07 10:00:00.000001"
    rides = [
        make_ride(1, timestamp)
        for timestamp in (before, enrolled_at, enrolled_at, after)
    ]
    phases_df = reports_on(
        rides=rides, roster=make_enrollment_rows((1, enrolled_at), (2, enrolled_at))
    )("enrollment_phase_counts")
    assert_same_rows(
        phases_df,
        [
            (1, at(enrolled_at), 1, 2, 1, at(before), at(after)),
            (2, at(enrolled_at), 0, 0, 0, None, None),
        ],
    )


def test_retention_week_excludes_start_includes_end_and_must_be_complete(reports_on):
    rides = [
        make_ride(1, "2025-01-16"),
        make_ride(1, "2025-01-30"),
        make_ride(2, "2025-01-23"),
        make_ride(2, "2025-01-24", "CANCELLED"),
    ]
    retention_df = reports_on(
        rides=rides, roster=make_enrollment_rows((1, "2025-01-16"), (2, "2025-01-16"))
    )("target_retention")
    assert_same_rows(
        retention_df, [(january_date(1), 0, 2, 1, 0.5), (january_date(1), 1, 2, 1, 0.5)]
    )


def test_median_is_interpolated_for_even_number_of_delivery_gaps(reports_on):
    timestamps = [
        "2025-01-01",
        "2025-01-01",
        "2025-01-01 12:00",
        "2025-01-03 12:00",
        "2025-01-11",
    ]
    gaps_df = reports_on(
        rides=[
            *[make_ride(1, timestamp) for timestamp in timestamps],
            make_ride(2, "2025-01-01"),
        ]
    )("delivery_gaps")
    assert_same_rows(gaps_df, [(1, 4, 2.5, 1.25, 7.5, 11 / 4)])
