from datetime import date

import pytest

from peerlift import RunConfig
from peerlift.analysis.lift_reports import lift_rollup
from peerlift.operators.attribution import (
    Campaign,
    attribute_lift,
    target_daily_activity,
)
from peerlift.operators.baseline import build_segment_daily_baseline
from peerlift.operators.enrollment import get_first_enrollments
from peerlift.operators.frames import create_empty_df
from peerlift.schemas import (
    ATTRIBUTION,
    CUSTOMER_COL,
    SEGMENT_LABELS,
    TARGET_DAILY,
    TARGET_LABELS,
)
from tests.support import (
    assert_same_rows,
    make_df,
    make_ride,
    make_rides_df,
    make_roster_df,
)


def march_date(day):
    return date(2024, 3, day)


CONFIG = RunConfig(march_date(12), lookback_days=2)


def test_campaign_attribution_matches_hand_computed_values(spark, either_join):
    rides = [
        make_ride(2, "2024-03-07"),
        *[make_ride(1, "2024-03-10")] * 2,
        *[make_ride(2, "2024-03-10")] * 3,
        make_ride(2, "2024-03-10", "CANCELLED"),
        make_ride(3, "2024-03-10"),
        make_ride(4, "2024-03-10", "PENDING"),
        *[make_ride(1, "2024-03-11")] * 2,
        make_ride(2, "2024-03-11"),
        *[make_ride(5, "2024-03-12")] * 2,
    ]
    campaign = Campaign(
        make_rides_df(spark, rides),
        make_roster_df(
            spark,
            (1, "2024-03-10"),
            (2, "2024-03-05"),
            (3, "2024-03-09"),
            (5, "2024-03-05"),
        ),
        make_df(spark, [(1, 1), (2, 1), (5, 1), (4, 0)], SEGMENT_LABELS),
        make_df(spark, [(1, 1), (2, 1), (5, 2)], TARGET_LABELS),
        CONFIG,
    )
    assert_same_rows(
        campaign.attribution(),
        [
            (march_date(10), 2, 1, 3, 4, march_date(5), 2, 3, 1, 2, 1, 3),
            (march_date(10), 3, 0, 1, 1, march_date(9), 0, 0, 1, 0, 1, 0),
            (march_date(11), 1, 1, 2, 2, march_date(10), 2, 2, 0, 2, 0, 2),
            (march_date(11), 2, 1, 1, 1, march_date(5), 2, 2, 0, 1, 0, 1),
            (
                march_date(12),
                5,
                2,
                2,
                2,
                march_date(5),
                None,
                None,
                None,
                None,
                None,
                None,
            ),
        ],
    )


def test_multiple_enrollments_double_count_rides_unless_deduplicated(
    spark, either_join
):
    rides_df = make_rides_df(
        spark,
        [
            make_ride(1, "2024-03-10 08:00"),
            make_ride(1, "2024-03-10 12:00"),
            make_ride(1, "2024-03-10 18:00"),
        ],
    )
    roster_df = make_roster_df(
        spark, (1, "2024-03-01"), (1, "2024-03-01"), (1, "2024-03-10 12:00")
    )
    labels_df = create_empty_df(spark, TARGET_LABELS)
    assert_same_rows(
        target_daily_activity(rides_df, roster_df, labels_df, CONFIG.history),
        [(march_date(10), 1, 0, 4, 4, march_date(10))],
    )
    deduplicated_df = target_daily_activity(
        rides_df,
        get_first_enrollments(roster_df),
        labels_df,
        CONFIG.history,
        default_segment=-1,
    )
    assert_same_rows(deduplicated_df, [(march_date(10), 1, -1, 3, 3, march_date(1))])


def test_null_customer_rides_count_toward_totals_but_not_unique_customers(spark):
    rides_df = make_rides_df(
        spark,
        [
            make_ride(None, "2024-03-10"),
            make_ride(None, "2024-03-11"),
            make_ride(7, "2024-03-11"),
        ],
    )
    assert_same_rows(
        build_segment_daily_baseline(rides_df, create_empty_df(spark, SEGMENT_LABELS)),
        [
            (march_date(10), 0, 1, 1, 0, 0.0, 0.0),
            (march_date(11), 0, 2, 2, 1, 2.0, 2.0),
        ],
    )


def test_pre_enrollment_days_are_organic_without_baseline_and_string_keys_are_cast(
    spark,
):
    target_daily_df = make_df(
        spark,
        [
            (march_date(10), 1, 3, 4, 5, march_date(11)),
            (march_date(10), 2, 0, 4, 5, march_date(9)),
        ],
        TARGET_DAILY,
    )
    string_key_schema = "created_date string, cluster string, avg_rides_per_customer double, avg_requests_per_customer double"
    assert_same_rows(
        attribute_lift(
            target_daily_df,
            make_df(spark, [("2024-03-10", "0", 1.0, 1.0)], string_key_schema),
        ),
        [
            (march_date(10), 1, 3, 4, 5, march_date(11), None, None, 0, 4, 0, 5),
            (march_date(10), 2, 0, 4, 5, march_date(9), 1, 1, 3, 1, 4, 1),
        ],
    )


def test_missing_column_error_includes_column_name(spark):
    rides_df = make_rides_df(spark, [])
    roster_df = make_roster_df(spark)
    labels_df = create_empty_df(spark, TARGET_LABELS)
    with pytest.raises(ValueError, match=CUSTOMER_COL):
        target_daily_activity(
            rides_df.drop(CUSTOMER_COL), roster_df, labels_df, CONFIG.history
        )
    with pytest.raises(ValueError, match="assigned_cluster"):
        target_daily_activity(
            rides_df, roster_df, labels_df.drop("assigned_cluster"), CONFIG.history
        )


def test_rollup_of_empty_input_returns_total_row(spark):
    assert_same_rows(
        lift_rollup(create_empty_df(spark, ATTRIBUTION)),
        [("total", None, None, *[0] * 8, None)],
    )
