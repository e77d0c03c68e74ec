"""Tests that jobs prune unneeded partitions of a month-partitioned rides table.

The April to September 2024 files are deliberately corrupted, so any job that reads them fails.
"""

import shutil
from dataclasses import replace
from datetime import date

import pytest

from peerlift.functions.dates import month_start
from peerlift.plans.backfill import backfill_features
from peerlift.queries import catalog, extracts, lift, table_steps
from peerlift.schemas import MONTH_COL, ROSTER
from peerlift.streaming.jobs import read_stream
from peerlift.streaming.matching import EnrollmentMatching
from tests.support import assert_matches_sql, make_roster_df


@pytest.fixture(scope="module")
def monthly(odd, tmp_path_factory):
    folder = tmp_path_factory.mktemp("monthly") / "tables"
    shutil.copytree(odd.folder, folder, ignore=shutil.ignore_patterns("rides.parquet"))
    odd.rides.withColumn(MONTH_COL, month_start("created_date")).write.parquet(
        f"{folder}/rides.parquet", partitionBy=MONTH_COL
    )
    for path in folder.glob(f"rides.parquet/{MONTH_COL}=2024-0[4-9]-01/*.parquet"):
        path.write_bytes(b"garbage" * 10)
    return replace(odd, folder=str(folder))


def test_full_history_scan_fails_on_corrupt_partitions(monthly):
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        monthly.history.collect()


@pytest.mark.parametrize(
    ("module", "name"),
    [
        (lift, "lift_rollup"),
        (lift, "rolling_member_baseline"),
        (extracts, "roll_population_snapshot"),
        (table_steps, "scan_trailing_window"),
    ],
)
def test_query_reads_only_partitions_in_its_window(spark, odd, monthly, module, name):
    assert_matches_sql(
        catalog()[name](spark, monthly.folder),
        getattr(module, f"{name.upper()}_SQL"),
        odd.folder,
    )


def test_backfill_reads_only_partitions_in_its_windows(monthly, tmp_path):
    assert not backfill_features(
        monthly.rides, [date(2025, 1, 1)], str(tmp_path)
    ).isEmpty()


def test_enrollment_batch_reads_only_partitions_in_its_lookback_windows(
    spark, odd, monthly, tmp_path
):
    make_roster_df(spark, (1, "2025-01-06")).write.parquet(f"{tmp_path}/roster")
    roster_stream = read_stream(spark, f"{tmp_path}/roster", ROSTER)
    assert (
        EnrollmentMatching(
            roster_stream, monthly.rides, odd.profiles, str(tmp_path), odd.config
        )
        .catch_up()
        .count()
        == 1
    )
