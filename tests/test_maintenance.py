"""Tests that table maintenance jobs are idempotent and produce the same tables after an interruption."""

from dataclasses import replace
from datetime import date
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from peerlift import DateRange
from peerlift.operators.frames import filter_by_period
from peerlift.plans.backfill import backfill_attribution, backfill_features
from peerlift.plans.corrections import RideLog
from peerlift.plans.month_extract import extract_months, get_monthly_rides_table
from peerlift.plans.reruns import filter_loaded_as_of
from peerlift.plans.rolling_population import RollingPopulation
from peerlift.queries.attribution import BACKFILL_ATTRIBUTION_SQL
from peerlift.queries.extracts import (
    MERGE_RIDE_CORRECTIONS_SQL,
    ROLL_POPULATION_SNAPSHOT_SQL,
)
from peerlift.schemas import ORDERS, RIDE_EXTRACT, RIDES
from peerlift.session import changed_settings
from peerlift.sources.inputs import read_rides
from peerlift.sources.tables import ParquetTable
from peerlift.sources.updates import RewritableTable
from tests.support import (
    assert_same_rows,
    at,
    list_parquet_files,
    make_df,
    make_ride,
    make_rides_df,
    run_sql,
    stopping,
)

JANUARY = date(2025, 1, 1)


def february_date(day):
    return date(2025, 2, day)


def test_month_extract_resumes_incomplete_and_extended_months(spark, odd, tmp_path):
    window = odd.config.window
    with stopping(
        ParquetTable, "replace_partitions", lambda _, df, months: JANUARY in months
    ):
        extract_months(odd.rides, window, str(tmp_path), months_per_pass=1)
    december_files = list_parquet_files(tmp_path)
    extract_months(odd.rides, replace(window, last=february_date(2)), str(tmp_path))
    extract_months(odd.rides, window, str(tmp_path))

    assert december_files and december_files <= list_parquet_files(tmp_path)
    assert_same_rows(
        read_rides(spark, get_monthly_rides_table(spark, str(tmp_path)).path).select(
            RIDES.names
        ),
        odd.population,
    )


def test_reprocessed_month_includes_late_arriving_rides(spark, tmp_path):
    def extract_and_count(num_rides, redo):
        rides_df = make_rides_df(spark, [make_ride(1, "2025-01-05")] * num_rides)
        return (
            extract_months(
                rides_df,
                DateRange(JANUARY, date(2025, 1, 31)),
                str(tmp_path),
                redo=redo,
            )
            .first()
            .row_count
        )

    assert [
        extract_and_count(1, redo=False),
        extract_and_count(2, redo=False),
        extract_and_count(2, redo=True),
    ] == [1, 1, 2]


def test_empty_month_is_in_manifest_but_has_no_partition_directory(spark, tmp_path):
    rides_df = make_rides_df(spark, [make_ride(None, "2025-02-02", ride=None)])
    assert_same_rows(
        extract_months(
            rides_df, DateRange(date(2025, 1, 20), february_date(3)), str(tmp_path)
        ),
        [
            (date(2025, 1, 20), date(2025, 1, 31), 0, 0, 0, None, None),
            (
                february_date(1),
                february_date(3),
                1,
                0,
                0,
                at("2025-02-02"),
                at("2025-02-02"),
            ),
        ],
    )
    assert [path.name for path in tmp_path.glob("*/*=*")] == [
        "created_month=2025-02-01"
    ]


def test_repeated_and_interrupted_advances_do_not_duplicate_rows(spark, odd, tmp_path):
    population = RollingPopulation(spark, str(tmp_path))
    population.advance(odd.rides, february_date(2))
    initial_files = list_parquet_files(tmp_path)
    with stopping(ParquetTable, "save_record"):
        population.advance(odd.rides, february_date(3))
    for day in (4, 4, 5, 3):
        population.advance(odd.rides, february_date(day))

    expected = run_sql(ROLL_POPULATION_SNAPSHOT_SQL, odd.folder)
    assert_same_rows(
        spark.read.parquet(population.table.path).select(*ORDERS.names, "added_on"),
        expected,
    )
    assert len(initial_files - list_parquet_files(tmp_path)) <= 3


def test_advance_handles_gap_longer_than_lookback_window(spark, odd, tmp_path):
    population = RollingPopulation(spark, str(tmp_path), lookback_days=2)
    for run_date in (JANUARY, february_date(5)):
        population.advance(odd.rides, run_date)
    expected_df = filter_loaded_as_of(
        filter_by_period(odd.rides, DateRange(february_date(3), february_date(5))),
        february_date(5),
    )
    assert_same_rows(population.read().drop("added_on"), expected_df)
    with pytest.raises(ValueError, match="lookback of 2 days"):
        RollingPopulation(spark, str(tmp_path)).advance(odd.rides, february_date(6))


def test_rows_loaded_later_on_run_date_are_added_exactly_once(spark, tmp_path):
    population = RollingPopulation(spark, str(tmp_path))
    rides = [make_ride(0, "2025-01-20")]
    for customer_id, (day, hour) in enumerate(
        [(2, 9), (2, 18), (3, 9), (3, 18), (4, 9)], start=1
    ):
        rides.append(
            make_ride(
                customer_id, "2025-02-01", loaded_at=at(f"2025-02-0{day} {hour:02d}:00")
            )
        )
        if (day, hour) != (3, 18):
            population.advance(make_rides_df(spark, rides), february_date(day))
    expected = [
        (customer_id, february_date(day))
        for customer_id, day in enumerate([2, 2, 2, 3, 3, 4])
    ]
    assert_same_rows(
        population.read().select("customer_request_id", "added_on"), expected
    )


def test_null_load_time_falls_back_to_creation_time(spark, tmp_path):
    rides_df = make_rides_df(
        spark, [make_ride(1, f"2025-02-0{day}", loaded_at=None) for day in (1, 2, 3)]
    )
    population = RollingPopulation(spark, str(tmp_path))
    for day in (1, 2):
        population.advance(rides_df, february_date(day))
    assert_same_rows(
        population.read().select("added_on"), [(february_date(1),), (february_date(2),)]
    )


def test_corrections_handle_out_of_order_batches_and_retry_after_failure(
    spark, odd, tmp_path
):
    ride_log = RideLog(spark, str(tmp_path))
    ride_log.load(odd.rides)
    is_newer = col("line_id") >= 200
    with stopping(RewritableTable, "_commit"):
        ride_log.apply(odd.extract.filter(is_newer), february_date(5))
    for batch_filter in (is_newer, ~is_newer):
        ride_log.apply(odd.extract.filter(batch_filter), february_date(5))
    assert_same_rows(
        ride_log.read().select(*ORDERS.names, "line_id"),
        run_sql(MERGE_RIDE_CORRECTIONS_SQL, odd.folder),
    )


def test_moving_order_clears_old_partitions_and_leaves_others_unchanged(
    spark, tmp_path
):
    ride_log = RideLog(spark, str(tmp_path))
    ride_log.load(
        make_rides_df(
            spark,
            [
                make_ride(1, "2024-11-05"),
                make_ride(1, None),
                make_ride(2, "2024-12-05", order_id=2),
            ],
        )
    )
    initial_files = list_parquet_files(tmp_path)
    ride_log.apply(
        make_df(spark, [(1, 1, "3", "2025-01-05", "CANCELLED", "0")], RIDE_EXTRACT),
        february_date(5),
    )

    moved_order = (1, 3, at("2025-01-05"), "CANCELLED", 0)
    assert_same_rows(
        ride_log.read().select(ORDERS.names),
        [moved_order, (2, 2, at("2024-12-05"), "DELIVERED", 1)],
    )
    assert_same_rows(
        read_rides(
            spark, ride_log.table.path, DateRange(JANUARY, february_date(5))
        ).select(ORDERS.names),
        [moved_order],
    )
    assert initial_files <= list_parquet_files(tmp_path)
    assert [
        path.parent.name for path in list_parquet_files(tmp_path) - initial_files
    ] == ["created_month=2025-01-01"]


@pytest.mark.usefixtures("either_join")
def test_corrections_preserve_nulls_and_duplicates_and_ignore_stale_or_invalid_lines(
    spark, tmp_path
):
    unchanged_rows = [make_ride(None, None, None, order_id=2)] * 2 + [
        make_ride(4, "2025-01-06", order_id=None)
    ]
    ride_log = RideLog(spark, str(tmp_path))
    ride_log.load(
        make_rides_df(
            spark,
            [*unchanged_rows, make_ride(1, None), *[make_ride(1, "2025-01-02")] * 2],
        )
    )
    latest_line = (5, 1, "3", "2025-01-05", None, "0")
    stale_line = (4, 1, "3", "2024-10-05", "DELIVERED", "1")
    # Synthetic invalid lines: an unparseable timestamp and a null order ID.
    invalid_lines = [
        (6, 1, "3", "soon", None, "1"),
        (7, None, "3", "2025-01-05", None, "1"),
    ]
    for batch in ([], [latest_line, latest_line], [stale_line], invalid_lines):
        ride_log.apply(make_df(spark, batch, RIDE_EXTRACT), february_date(5))
    expected = [
        (1, 3, at("2025-01-05"), None, 0, 5),
        *[(*row[:5], None) for row in unchanged_rows],
    ]
    assert_same_rows(ride_log.read().select(*ORDERS.names, "line_id"), expected)


def test_correction_target_partition_is_read_only_during_rewrite(
    spark, tmp_path, capsys
):
    ride_log = RideLog(spark, str(tmp_path))
    ride_log.load(
        make_rides_df(
            spark,
            [
                make_ride(1, "2025-01-02"),
                make_ride(1, None),
                make_ride(2, "2024-12-05", order_id=2),
            ],
        )
    )
    for path in tmp_path.rglob("created_month=2025-01-01/*.parquet"):
        # Deliberately corrupt the file so any job that scans this partition fails.
        path.write_text("not Parquet")
    with mock.patch.object(ride_log.table, "rewrite") as mock_rewrite:
        ride_log.apply(
            make_df(spark, [(1, 1, "3", "2025-01-05", "CANCELLED", "0")], RIDE_EXTRACT),
            february_date(5),
        )

    rewrite_df, months = mock_rewrite.call_args.args
    rewrite_df.explain("formatted")
    assert set(months) == {JANUARY, None}
    assert "PushedFilters: [IsNotNull(line_id)]" in capsys.readouterr().out


def test_corrected_rows_in_large_partition_are_written_to_separate_files(
    spark, tmp_path
):
    ride_log = RideLog(spark, str(tmp_path))
    ride_log.load(
        make_rides_df(
            spark,
            [
                make_ride(1, "2025-01-02", order_id=order_id)
                for order_id in range(1_000)
            ],
        )
    )
    with changed_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    ):
        ride_log.apply(
            make_df(spark, [(9, 1, "3", "2025-01-05", "CANCELLED", "0")], RIDE_EXTRACT),
            february_date(5),
        )
    line_ids_per_file = [
        set(pq.ParquetFile(path).read()["line_id"].to_pylist())
        for path in list_parquet_files(tmp_path)
    ]
    assert [ids for ids in line_ids_per_file if 9 in ids] == [{9}]


def test_reprocessing_run_date_overwrites_only_its_features(odd, tmp_path):
    run_dates = [JANUARY, february_date(5)]
    initial_rows = backfill_features(odd.rides, run_dates, str(tmp_path)).collect()
    backfill_features(odd.rides.limit(0), [JANUARY], str(tmp_path), redo=True)
    assert_same_rows(
        backfill_features(odd.rides, run_dates, str(tmp_path)),
        [row for row in initial_rows if row.run_date != JANUARY],
    )


def test_attribution_backfill_fills_missing_months_and_skips_completed_month(
    odd, tmp_path
):
    def run_backfill(start_date, end_date):
        config = replace(odd.config, history_start=start_date, run_date=end_date)
        return backfill_attribution(
            odd.rides,
            odd.roster,
            odd.profiles,
            odd.target_segments,
            str(tmp_path),
            config,
        )

    run_backfill(JANUARY, date(2025, 1, 31))
    january_files = list_parquet_files(tmp_path)
    since_december_sql = f"SELECT * FROM ({BACKFILL_ATTRIBUTION_SQL}) WHERE created_date >= DATE '2024-12-01'"
    assert_same_rows(
        run_backfill(date(2024, 12, 1), february_date(5)),
        run_sql(since_december_sql, odd.folder),
    )
    assert january_files and january_files <= list_parquet_files(tmp_path)
