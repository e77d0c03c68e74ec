"""Tests that each streaming job matches its batch result despite out-of-order rows and a job failure.

The failure is injected at the worst point: after a micro-batch is written, but before Spark commits it.
"""

import random
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from peerlift.operators.attribution import Campaign
from peerlift.operators.matching import match_enrollments
from peerlift.schemas import (
    CUSTOMER_COL,
    ORDERS,
    RIDES,
    ROSTER,
    SEGMENT_LABELS,
    TARGET_LABELS,
)
from peerlift.sources.updates import ChangeLog
from peerlift.streaming.attribution import (
    AttributionStream,
    BaselineStream,
    SlidingAttribution,
)
from peerlift.streaming.features import FeatureStream
from peerlift.streaming.ingest import RideIngest
from peerlift.streaming.jobs import read_stream
from peerlift.streaming.matching import EnrollmentMatching
from peerlift.streaming.target_daily import TargetDailyStream
from tests.support import (
    SimulatedFailure,
    make_arrow_table,
    assert_same_rows,
    at,
    list_parquet_files,
    make_df,
    make_ride,
    make_roster_df,
    stopping,
)


class LandingZone:
    """A landing directory for Parquet files, with a stream that reads one file per micro-batch."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder, self.schema = folder, schema
        self.stream = read_stream(spark, str(folder), schema, files_per_batch=1)

    def deliver(self, rows):
        """Write rows to a hidden file and rename it atomically, so a running stream never reads a partial file."""
        file_index = len(list(self.folder.iterdir()))
        staging_path = self.folder / f".{file_index}.parquet"
        pq.write_table(make_arrow_table(rows, self.schema), staging_path)
        staging_path.rename(self.folder / f"{file_index}.parquet")


@pytest.fixture
def rides(spark, tmp_path):
    return LandingZone(spark, tmp_path / "rides", RIDES)


@pytest.fixture
def roster(spark, tmp_path):
    return LandingZone(spark, tmp_path / "roster", ROSTER)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def run_with_a_stop(odd, rides, roster):
    def deliver_half(half_index):
        for landing_zone, df in ((rides, odd.rides), (roster, odd.roster)):
            rows = df.collect()
            landing_zone.deliver(
                random.Random(0).sample(rows, len(rows))[half_index::2]
            )

    def run(job_factory):
        deliver_half(0)
        job_factory().catch_up()
        deliver_half(1)

        failing_job = job_factory()
        original_apply = failing_job.apply

        def apply_and_fail(batch, batch_id):
            original_apply(batch, batch_id)
            raise SimulatedFailure("stopped on purpose")

        failing_job.apply = apply_and_fail
        with pytest.raises(Exception, match="stopped on purpose"):
            failing_job.catch_up()
        rides.deliver([])
        return job_factory().catch_up()

    return run


def test_ingest_deduplicates_rows(odd, rides, output, run_with_a_stop):
    result_df = run_with_a_stop(lambda: RideIngest(rides.stream, output))
    assert_same_rows(result_df, odd.rides.select(ORDERS.names).distinct())


def test_ingest_skips_caching_and_retains_dedup_state_across_batches_without_new_rows(
    rides, output
):
    existing_rows = [
        make_ride(None, None, None, ride=None),
        make_ride(1, "2025-01-07", ""),
    ]
    new_row = make_ride(1, "2025-01-07", None)
    was_cached = []

    class CacheTrackingIngest(RideIngest):
        def apply(self, batch, batch_id):
            was_cached.append(batch.is_cached)
            super().apply(batch, batch_id)

    for batch_rows in (
        [],
        existing_rows * 2,
        existing_rows,
        [],
        [*existing_rows, new_row],
    ):
        rides.deliver(batch_rows)
        result_df = CacheTrackingIngest(rides.stream, output).catch_up(partitions=2)
    assert_same_rows(result_df, [row[:5] for row in (*existing_rows, new_row)])
    assert was_cached and not any(was_cached)


def test_ingest_does_one_state_store_lookup_per_distinct_row(rides, output):
    rides.deliver([make_ride(1, "2025-01-07"), make_ride(None, None, None)] * 2)
    query = RideIngest(rides.stream, output).start(partitions=2)
    query.awaitTermination()
    assert (
        query.lastProgress["stateOperators"][0]["customMetrics"]["rocksdbGetCount"] == 2
    )


def test_feature_stream_matches_batch(odd, rides, output, run_with_a_stop):
    assert_same_rows(
        run_with_a_stop(lambda: FeatureStream(rides.stream, output, odd.config.window)),
        odd.features,
    )


def test_baseline_stream_matches_batch(odd, rides, output, run_with_a_stop):
    result_df = run_with_a_stop(
        lambda: BaselineStream(rides.stream, odd.segments, output, odd.config)
    )
    assert_same_rows(result_df, odd.campaign.baseline())


def test_target_daily_stream_matches_batch(odd, rides, roster, output, run_with_a_stop):
    streams = rides.stream, roster.stream
    result_df = run_with_a_stop(
        lambda: TargetDailyStream(*streams, odd.target_segments, output, odd.config)
    )
    assert_same_rows(result_df, odd.campaign.target_daily(odd.config.history))


def test_attribution_stream_matches_batch(odd, rides, output, run_with_a_stop):
    streaming_campaign = Campaign(
        rides.stream, odd.roster, odd.segments, odd.target_segments, odd.config
    )
    assert_same_rows(
        run_with_a_stop(lambda: AttributionStream(streaming_campaign, output)),
        odd.campaign.attribution(),
    )


def test_each_enrollment_is_matched_exactly_once(odd, roster, output, run_with_a_stop):
    result_df = run_with_a_stop(
        lambda: EnrollmentMatching(
            roster.stream, odd.rides, odd.profiles, output, odd.config
        )
    )
    assert_same_rows(
        result_df,
        match_enrollments(odd.rides, odd.roster, odd.centers, odd.config.lookback_days),
    )


def test_late_ride_from_another_customer_restates_target_row(spark, odd, rides, output):
    empty_label_dfs = make_df(spark, [], SEGMENT_LABELS), make_df(
        spark, [], TARGET_LABELS
    )
    campaign = Campaign(
        rides.stream,
        make_roster_df(spark, (1, "2025-01-01")),
        *empty_label_dfs,
        odd.config,
    )
    job = AttributionStream(campaign, output)
    result_columns = [CUSTOMER_COL, "avg_rides_per_customer", "incremental_rides"]

    rides.deliver([make_ride(1, "2025-01-07", ride=5), make_ride(2, "2025-02-04")])
    assert_same_rows(job.catch_up().select(result_columns), [(1, 5, 0)])
    rides.deliver([make_ride(2, "2025-01-07")])
    assert_same_rows(job.catch_up().select(result_columns), [(1, 3, 2)])


def test_restart_with_changed_labels_keeps_original_labels_without_duplicate_keys(
    spark, odd, rides, roster, output
):
    roster.deliver([(1, at("2025-01-01"))])
    for label in (3, 4):
        rides.deliver([make_ride(1, "2025-01-07")])
        labels_df = make_df(spark, [(1, label)], TARGET_LABELS)
        result_df = TargetDailyStream(
            rides.stream, roster.stream, labels_df, output, odd.config
        ).catch_up()
    assert_same_rows(result_df, [(date(2025, 1, 7), 1, 3, 2, 2, date(2025, 1, 1))])


def test_small_batch_has_low_write_amplification(spark, odd, rides, roster, output):
    enrollments = [(customer_id, "2025-01-01") for customer_id in range(500)]
    empty_label_dfs = odd.segments.limit(0), odd.target_segments.limit(0)
    campaign = Campaign(
        rides.stream, make_roster_df(spark, *enrollments), *empty_label_dfs, odd.config
    )
    jobs = [
        FeatureStream(rides.stream, output, odd.config.window),
        BaselineStream(rides.stream, odd.segments, output, odd.config),
        TargetDailyStream(
            rides.stream, roster.stream, odd.target_segments, output, odd.config
        ),
        AttributionStream(campaign, output),
    ]
    roster.deliver(campaign.roster.collect())
    for num_customers in (500, 1):
        rides.deliver(
            [
                make_ride(customer_id, f"2025-01-0{day}")
                for customer_id in range(num_customers)
                for day in (7, 8)
            ]
        )
        files_before = list_parquet_files(output)
        for job in jobs:
            job.start().awaitTermination()
    assert (
        0
        < sum(
            pq.read_metadata(path).num_rows
            for path in list_parquet_files(output) - files_before
        )
        <= 12
    )


def test_sliding_window_expires_old_days_and_defers_future_dated_rides(
    spark, odd, rides, output
):
    empty_label_dfs = make_df(spark, [], SEGMENT_LABELS), make_df(
        spark, [], TARGET_LABELS
    )
    config = replace(odd.config, lookback_days=2)
    campaign = Campaign(
        rides.stream, make_roster_df(spark, (1, "2024-12-01")), *empty_label_dfs, config
    )

    def deliver_rides(load_day, *orders):
        rides.deliver(
            [
                make_ride(
                    customer_id,
                    f"2025-01-0{event_day}",
                    ride=ride_count,
                    loaded_at=at(f"2025-01-0{load_day}"),
                )
                for customer_id, event_day, ride_count in orders
            ]
        )

    def collect_metrics(df):
        return {
            (row.run_date.day, row.created_date.day, row.rides, row.incremental_rides)
            for row in df.collect()
        }

    job = SlidingAttribution(campaign, output)
    deliver_rides(3, (1, 1, 1), (1, 3, 5), (1, 5, 2))
    assert collect_metrics(job.catch_up()) == {(3, 1, 1, 0), (3, 3, 5, 0)}

    deliver_rides(5, (2, 3, 1), (1, 2, 9))
    with stopping(
        ChangeLog, "append", lambda table, *_: table.path.endswith("_customers")
    ):
        job.catch_up()
    restarted_job = SlidingAttribution(campaign, output)
    assert collect_metrics(restarted_job.catch_up()) == {(5, 3, 5, 2), (5, 5, 2, 0)}
    for table in (
        restarted_job.table,
        restarted_job.baseline.totals,
        restarted_job.baseline.active,
    ):
        assert {row.created_date.day for row in table.changes().collect()} == {3, 5}


@pytest.mark.usefixtures("either_join")
def test_sliding_window_matches_batch_for_its_run_date(odd, rides, output):
    campaign = Campaign(
        rides.stream, odd.roster, odd.segments, odd.target_segments, odd.config
    )
    rows = odd.rides.orderBy("loaded_at").collect()
    # The second batch advances the run date. The third arrives late and restates days from both earlier batches.
    for batch_rows in (rows[::2][:-100], [*rows[::2][-100:], rows[-1]], rows[1::2]):
        rides.deliver(batch_rows)
        result_df = SlidingAttribution(campaign, output).catch_up()

    config = replace(odd.config, run_date=rows[-1].loaded_at.date())
    batch_campaign = replace(
        campaign, rides=make_df(odd.spark, [*rows, rows[-1]], RIDES), config=config
    )
    assert_same_rows(result_df.drop("run_date"), batch_campaign.attribution())


def test_later_batches_reuse_persisted_roster_spans(spark, odd, rides, output):
    enrollments = [
        (1, "2025-01-01"),
        (1, "2025-01-01"),
        (1, "2025-01-08"),
        (1, None),
        (None, "2025-01-01"),
    ]
    campaign = Campaign(
        rides.stream,
        make_roster_df(spark, *enrollments),
        odd.segments,
        odd.target_segments,
        odd.config,
    )
    job = SlidingAttribution(campaign, output)
    rides.deliver([make_ride(1, None)])
    assert job.catch_up().isEmpty()
    for path in list_parquet_files(Path(output, "_streams", job.name, "pinned_roster")):
        # Corrupt the file so that any batch that rereads the roster fails.
        path.write_text("not Parquet")
    rides.deliver(
        [
            make_ride(1, "2025-01-07"),
            make_ride(1, "2025-01-09"),
            make_ride(None, "2025-01-09"),
        ]
    )
    expected = [(date(2025, 1, 7), 1), (date(2025, 1, 9), 2)]
    assert_same_rows(job.catch_up().select("created_date", "rides"), expected)


def test_restart_with_different_window_raises(odd, rides, output):
    FeatureStream(rides.stream, output, odd.config.window).catch_up()
    with pytest.raises(ValueError, match="new output folder"):
        FeatureStream(rides.stream, output, odd.config.earlier_window).start()


def test_running_stream_picks_up_new_files_and_preserves_session_config(
    spark, rides, output
):
    session_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    job = RideIngest(rides.stream, output)
    query = job.start(every="100 milliseconds", partitions=2)
    try:
        for status in ("PENDING", "PENDING", "DELIVERED"):
            rides.deliver([make_ride(1, None, status)] * 2)
            # Wait twice: the first call may return based on a directory listing that began before the file landed.
            query.processAllAvailable()
            query.processAllAvailable()
        assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 2
        assert (
            "rocksdbSstFileSize"
            in query.lastProgress["stateOperators"][0]["customMetrics"]
        )
    finally:
        query.stop()
    assert_same_rows(job.result().select("status"), [("PENDING",), ("DELIVERED",)])
    assert spark.conf.get("spark.sql.shuffle.partitions") == session_partitions
