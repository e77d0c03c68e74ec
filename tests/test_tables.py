from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from peerlift.schemas import DATE, FEATURE_PROFILES, LONG, ROSTER, build_schema
from peerlift.session import get_checkpoint_dir
from peerlift.sources.inputs import read_parquet, read_rides
from peerlift.sources.tables import ParquetTable, backfill_partitions
from tests.support import assert_same_rows, list_parquet_files, make_df, stopping

SCHEMA = build_schema(key=LONG, amount=LONG, day=DATE)
MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)
ROWS = [(1, 10, MONDAY), (None, 20, MONDAY), (3, 30, TUESDAY), (4, 40, None)]


@pytest.fixture
def table(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), "amounts", SCHEMA, partition_by=["day"])
    table.replace(make_df(spark, ROWS, SCHEMA))
    return table


def test_replace_is_idempotent_limits_rows_per_file_and_preserves_sibling_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").touch()
    table = ParquetTable(spark, str(tmp_path), "amounts", SCHEMA, rows_per_file=3)
    for _ in range(2):
        assert_same_rows(table.replace(make_df(spark, ROWS, SCHEMA).coalesce(1)), ROWS)
    assert sorted(
        pq.read_metadata(path).num_rows for path in list_parquet_files(tmp_path)
    ) == [1, 3]
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize("name", ["", ".", "..", "a/../.."])
def test_rejects_path_traversal_in_table_name(spark, tmp_path, name):
    with pytest.raises(ValueError, match="plain name"):
        ParquetTable(spark, str(tmp_path), name, SCHEMA)


def test_replace_with_empty_df_truncates_table_unless_skip_empty(spark, table):
    assert table.replace(make_df(spark, [], SCHEMA), skip_empty=True).isEmpty()
    assert_same_rows(table.read(), ROWS)
    table.replace(make_df(spark, [], SCHEMA))
    assert table.read().isEmpty()


def test_replace_partitions_overwrites_listed_partitions_even_without_new_rows(
    spark, table
):
    table.replace_partitions(make_df(spark, [(5, 50, MONDAY)], SCHEMA), [MONDAY, None])
    assert_same_rows(table.read(), [(5, 50, MONDAY), (3, 30, TUESDAY)])


def test_truncated_progress_record_is_treated_as_missing(table):
    table.save_record("note", {"finished": True})
    Path(table.path, "_progress", "note").write_text('{"finis')
    assert table.record("note") is None


def test_interrupted_forced_backfill_is_not_marked_complete(spark, table):
    def run_backfill(amount, force):
        requested = {MONDAY: "amounts", TUESDAY: "amounts"}
        backfill_partitions(
            table,
            requested,
            lambda days: make_df(spark, [(0, amount, day) for day in days], SCHEMA),
            1,
            force,
        )

    run_backfill(1, force=False)
    with stopping(
        ParquetTable, "replace_partitions", lambda _, df, days: TUESDAY in days
    ):
        run_backfill(2, force=True)
    run_backfill(3, force=False)
    assert_same_rows(table.read([MONDAY, TUESDAY]), [(0, 2, MONDAY), (0, 3, TUESDAY)])


def test_read_strips_whitespace_from_column_names(spark, odd, tmp_path):
    reordered_df = odd.profiles.select(odd.profiles.columns[::-1])
    reordered_df.toDF(*[f" {name}\t" for name in reordered_df.columns]).write.parquet(
        str(tmp_path / "padded")
    )
    assert_same_rows(
        read_parquet(spark, str(tmp_path / "padded"), FEATURE_PROFILES), odd.profiles
    )


def test_read_raises_error_listing_missing_columns(spark, odd):
    with pytest.raises(ValueError, match="customer_id, joining_date"):
        read_parquet(spark, odd.path("rides"), ROSTER)
    with pytest.raises(ValueError, match="created_date, status, ride"):
        read_rides(spark, odd.path("stored_segments"))


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
    cluster_session.conf.get.return_value = "hdfs:///shared"
    assert get_checkpoint_dir(cluster_session) == "hdfs:///shared"
