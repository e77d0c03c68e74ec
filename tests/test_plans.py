"""Tests for the physical plan properties that large-scale runs depend on."""

import re
from datetime import timedelta
from unittest import mock

import pytest
from pyspark.sql.functions import col, equal_null, lit, spark_partition_id, xxhash64

from peerlift.functions.dates import EPOCH, add_days, timestamp_ntz_literal
from peerlift.operators.activity import as_totals, customer_days
from peerlift.operators.cohort import Cohort
from peerlift.operators.enrollment import rides_after_enrollment
from peerlift.operators.features import build_features_by_run_date
from peerlift.operators.frames import create_empty_df
from peerlift.operators.joins import lookup_join, bloom_might_contain
from peerlift.operators.ordering import top_n_per_group
from peerlift.operators.spans import BINNING_THRESHOLD, _binned_range_join, with_span
from peerlift.plans.month_extract import extract_months, get_monthly_rides_table
from peerlift.schemas import CUSTOMER_COL, SEGMENT_LABELS
from peerlift.session import MAX_BROADCAST_ROWS_KEY, changed_settings, materialize
from peerlift.sources.inputs import read_rides
from tests.support import (
    NO_BROADCASTS,
    make_df,
    make_ride,
    make_rides_df,
    make_roster_df,
)

LONG_METADATA_CONF = {"spark.sql.maxMetadataStringLength": "1000"}


@pytest.fixture
def final_plan(capsys):
    """Return a function that executes a DataFrame and returns its final AQE physical plan."""

    def explain(df):
        with changed_settings(df.sparkSession, LONG_METADATA_CONF):
            df.collect()
            df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def test_attribution_pushes_down_date_filter_prunes_columns_and_avoids_python_udfs(
    sample, final_plan, either_join
):
    materialize_patch = mock.patch(
        "peerlift.operators.cohort.materialize", side_effect=materialize
    )
    with changed_settings(
        sample.spark, LONG_METADATA_CONF
    ), materialize_patch as materialize_spy:
        plan = final_plan(sample.campaign.baseline()) + final_plan(
            sample.campaign.attribution()
        )
        materialized_plans = "".join(
            call.args[0]._jdf.queryExecution().sparkPlan().toString()
            for call in materialize_spy.mock_calls
        )
    scans = [
        line
        for line in (plan + materialized_plans).splitlines()
        if "rides.parquet" in line
    ]
    assert len(scans) == 2
    for scan in scans:
        assert "GreaterThanOrEqual(created_date,2024-12-11T00:00)" in scan
        assert scan.endswith(
            "<customer_request_id:bigint,created_date:timestamp_ntz,status:string,ride:bigint>"
        )
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)
    assert not re.search("Cartesian|NestedLoop|Python", materialized_plans)


def test_small_tables_are_broadcast(sample, final_plan):
    assert "SortMergeJoin" not in final_plan(sample.campaign.attribution())


def test_attribution_runs_with_broadcast_disabled(spark, sample, final_plan):
    with changed_settings(spark, NO_BROADCASTS):
        assert "Broadcast" not in final_plan(sample.campaign.attribution())


def test_lookup_table_is_broadcast_only_within_row_limit(spark, final_plan):
    with changed_settings(spark, {MAX_BROADCAST_ROWS_KEY: "10"}):
        assert "Broadcast" in final_plan(
            lookup_join(spark.range(100), spark.range(10), ["id"])
        )
        assert "Broadcast" not in final_plan(
            lookup_join(spark.range(100), spark.range(11), ["id"])
        )


def count_rows_per_partition(df):
    with changed_settings(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        return [
            row_count
            for _, row_count in df.groupBy(spark_partition_id()).count().collect()
        ]


def test_customer_with_many_enrollments_causes_no_partition_skew_or_join_fanout(
    spark, sample
):
    rides_df = sample.history.withColumn(CUSTOMER_COL, xxhash64("order_id") * 0)
    roster_df = make_roster_df(
        spark,
        (0, "2024-01-01"),
        *[(0, str(day)) for day in sample.config.history.days()],
    )
    with changed_settings(spark, NO_BROADCASTS):
        partition_sizes = count_rows_per_partition(
            rides_after_enrollment(rides_df, roster_df, sample.config.history)
        )
    assert sum(partition_sizes) == rides_df.count()
    assert max(partition_sizes) < sum(partition_sizes) / 3


@pytest.mark.parametrize(
    ("how", "listed", "rows"),
    [("inner", [0, 0], 2), ("left_semi", [0], 1), ("left_anti", [1], 1)],
)
def test_lookup_join_spreads_duplicate_rows_across_partitions(spark, how, listed, rows):
    duplicates_df = spark.range(200_000, numPartitions=64).select(
        (col("id") * 0).alias("key")
    )
    with changed_settings(spark, NO_BROADCASTS):
        partition_sizes = count_rows_per_partition(
            lookup_join(
                duplicates_df, make_df(spark, zip(listed), "key int"), ["key"], how
            )
        )
    assert sum(partition_sizes) == 200_000 * rows
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_join_with_empty_table_is_optimized_away(spark, sample, final_plan):
    empty_df = create_empty_df(spark, SEGMENT_LABELS).toDF("stored", "stored_cluster")
    assert "Join" not in final_plan(
        sample.segments.join(empty_df, equal_null(CUSTOMER_COL, "stored"), "left")
    )


def test_matching_requires_no_join_or_shuffle(sample, final_plan):
    assert not re.search(
        "Join|Exchange", final_plan(sample.centers.label(sample.features))
    )


def test_top_n_applies_partial_limit_before_shuffle(sample, final_plan):
    plan = final_plan(
        top_n_per_group(sample.segments, ["cluster"], [CUSTOMER_COL], 10, "place")
    )
    assert re.search("Exchange.*WindowGroupLimit.*Partial", plan, re.DOTALL)


def test_read_rides_prunes_month_partitions(spark, odd, tmp_path, final_plan):
    extract_months(odd.rides, odd.config.history, str(tmp_path))
    window_rides_df = read_rides(
        spark, get_monthly_rides_table(spark, str(tmp_path)).path, odd.config.window
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*2024-12-01", final_plan(window_rides_df)
    )


def test_cohort_pre_and_post_periods_share_one_scan_and_materialize_daily_totals(
    spark, sample, either_join
):
    rows_read = spark.sparkContext.accumulator(0)

    def track_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    orders = [
        make_ride(customer_id, f"2025-01-0{day} {hour:02d}:00")
        for customer_id in range(9)
        for day in (6, 7, 8)
        for hour in range(24)
    ]
    rides_df = make_rides_df(spark, orders)
    roster_df = make_roster_df(spark, (1, "2025-01-07 10:00"))
    cohort = Cohort(
        rides_df.mapInArrow(track_rows_read, rides_df.schema),
        roster_df,
        sample.config.history,
        shared=True,
    )
    assert {(row.day.day, row.rides) for row in cohort.days_before().collect()} == {
        (6, 24),
        (7, 10),
    }
    assert {(row.day.day, row.rides) for row in cohort.days_after().collect()} == {
        (7, 13),
        (8, 24),
    }
    assert rows_read.value == len(orders) and cohort._pieces.count() == 1 + 24 + 1


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    matched_rows = (
        spark.range(20_000)
        .filter(bloom_might_contain(xxhash64("id"), spark.range(1_000), 1_000))
        .collect()
    )
    assert (
        set(range(1_000)) <= {row.id for row in matched_rows}
        and len(matched_rows) < 1_300
    )


def test_range_join_bins_every_customer_above_threshold(spark):
    num_customers = 1_100
    num_days = 2 * BINNING_THRESHOLD
    midnight = add_days(
        timestamp_ntz_literal(EPOCH), (col("id") / num_customers).cast("int")
    )
    events_df = spark.range(num_customers * num_days).select(
        (col("id") % num_customers).alias(CUSTOMER_COL), midnight.alias("time")
    )
    spans_df = with_span(events_df, col("time"), add_days("time", 1)).drop("time")
    pair_counts = (
        _binned_range_join(events_df, spans_df, "time", num_customers * num_days)
        .groupBy(CUSTOMER_COL)
        .count()
        .collect()
    )
    assert len(pair_counts) == num_customers and all(
        num_days <= num_pairs <= 3 * num_days for _, num_pairs in pair_counts
    )


def test_features_by_run_date_partition_size_stays_bounded_as_customer_count_grows(
    spark,
):
    num_days = num_runs = 50
    run_dates = [
        EPOCH + timedelta(days=num_days + run_index) for run_index in range(num_runs)
    ]

    def get_max_partition_size(num_customers):
        rides_df = spark.range(num_customers * num_days).select(
            (col("id") % num_customers).alias(CUSTOMER_COL),
            add_days(
                timestamp_ntz_literal(EPOCH), (col("id") / num_customers).cast("int")
            ).alias("created_date"),
            lit("DELIVERED").alias("status"),
            lit(1).alias("ride"),
        )
        partition_sizes = count_rows_per_partition(
            build_features_by_run_date(
                as_totals(rides_df), run_dates, num_days + num_runs
            )
        )
        assert sum(partition_sizes) == num_customers * num_runs
        return max(partition_sizes)

    single_core_patch = mock.patch.object(
        type(spark.sparkContext), "defaultParallelism", 1
    )
    with single_core_patch, changed_settings(
        spark, {"spark.sql.shuffle.partitions": "1"}
    ):
        assert get_max_partition_size(3_200) < 1.2 * get_max_partition_size(800)


def test_features_by_run_date_does_not_group_by_activity_day(spark, final_plan):
    daily_df = materialize(
        customer_days(make_rides_df(spark, [make_ride(1, "1970-01-01 08:00")]))
    )
    grouping_keys = re.findall(
        r"Aggregate\(keys?=\[(.*?)\]",
        final_plan(build_features_by_run_date(daily_df, [EPOCH], 56)),
    )
    assert {re.sub(r"#\w+", "", keys) for keys in grouping_keys} == {
        "run_date",
        f"run_date, {CUSTOMER_COL}",
    }
