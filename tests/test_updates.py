from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from peerlift.schemas import DATE, LONG, build_schema
from peerlift.sources.updates import ChangeLog, RewritableTable
from tests.support import assert_same_rows, list_parquet_files, make_df, stopping

SCHEMA = build_schema(key=LONG, amount=LONG, day=DATE)
MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)
ROWS = [
    (1, 10, MONDAY),
    (None, 20, MONDAY),
    (3, 30, TUESDAY),
    (4, 40, None),
    (5, 50, TUESDAY),
]


def test_append_upserts_including_null_keys_without_rewriting_existing_files(
    spark, tmp_path
):
    table = ChangeLog(spark, str(tmp_path), SCHEMA, ["key", "day"])
    table.append(make_df(spark, ROWS, SCHEMA), 0)
    original_files = list_parquet_files(tmp_path)
    table.append(make_df(spark, [(None, None, MONDAY), (6, 60, None)], SCHEMA), 1)
    assert_same_rows(
        table.read(), [ROWS[0], (None, None, MONDAY), *ROWS[2:], (6, 60, None)]
    )
    assert original_files <= list_parquet_files(tmp_path)


@pytest.mark.parametrize(
    "stop", ["before the manifest", "within the manifest", "after the manifest"]
)
def test_retried_batch_is_applied_exactly_once_at_any_failure_point(
    spark, tmp_path, stop
):
    def append_batch(batch_id):
        table = ChangeLog(
            spark, str(tmp_path), SCHEMA, ["key", "day"], {"amount": F.sum}
        )
        table.append(make_df(spark, ROWS[:1], SCHEMA), batch_id)
        return table

    append_batch(0)
    if stop == "before the manifest":
        with stopping(ChangeLog, "_commit"):
            append_batch(1)
    else:
        append_batch(1)
    if stop == "within the manifest":
        # Truncate the manifest to simulate a writer crashing mid-write.
        (tmp_path / "_manifest" / "0").write_text('{"sequen')
    assert_same_rows(append_batch(1).read(), [(1, 20, MONDAY)])


def test_compaction_limits_generations_and_deletes_only_current_run_files(
    spark, tmp_path
):
    previous_run_table, table = (
        ChangeLog(spark, str(tmp_path), SCHEMA, ["key"]) for _ in range(2)
    )
    previous_run_table.append(make_df(spark, [(0, 0, None)], SCHEMA), 0)
    previous_run_files = list_parquet_files(tmp_path)
    for batch_id in range(1, 8):
        table.append(make_df(spark, [(batch_id, 0, None)], SCHEMA), batch_id)
    [unused_dir] = table.unused_folders()
    assert (
        list_parquet_files(unused_dir) == previous_run_files
        and len(list(Path(unused_dir).parent.iterdir())) <= 4
    )
    assert_same_rows(table.read().select("key"), zip(range(8)))


def test_row_expiry_reads_table_once_and_can_remove_all_rows(spark, tmp_path):
    table = ChangeLog(spark, str(tmp_path), SCHEMA, ["key", "day"], {"amount": F.sum})
    empty_df = make_df(spark, [], SCHEMA)
    retention_filter = col("day") >= TUESDAY
    table.append(empty_df, 0, retention_filter)
    assert not list_parquet_files(tmp_path)
    table.append(make_df(spark, ROWS, SCHEMA), 1)

    changes_df = make_df(
        spark, [ROWS[2], (None, 1, TUESDAY), (None, 1, TUESDAY)], SCHEMA
    )
    with mock.patch.object(table, "_read", wraps=table._read) as read_spy:
        table.append(changes_df, 2, retention_filter)
    assert read_spy.call_count == 1
    assert_same_rows(table.read(), [(3, 60, TUESDAY), ROWS[4], (None, 2, TUESDAY)])
    table.append(empty_df, 3, col("day") > TUESDAY)
    assert table.read().isEmpty()


def test_only_similarly_sized_batch_triggers_compaction_after_expiry(spark, tmp_path):
    table = ChangeLog(spark, str(tmp_path), SCHEMA, ["key", "day"])
    table.append(make_df(spark, ROWS, SCHEMA), 0, col("day") >= MONDAY)
    compacted_files = list_parquet_files(tmp_path)
    table.append(make_df(spark, ROWS[:1], SCHEMA), 1)
    assert compacted_files < list_parquet_files(tmp_path)
    table.append(make_df(spark, ROWS, SCHEMA), 2)
    assert not compacted_files & list_parquet_files(tmp_path)
    assert_same_rows(table.read(), ROWS)


def test_partition_rewrite_from_same_table_is_atomic(spark, tmp_path):
    table = RewritableTable(spark, str(tmp_path), SCHEMA, "day")
    table.rewrite(make_df(spark, ROWS, SCHEMA))
    doubled_df = table.read([MONDAY]).withColumn("amount", col("amount") * 2)
    with stopping(RewritableTable, "_commit"):
        table.rewrite(doubled_df, [MONDAY, None])
    assert_same_rows(table.read(), ROWS)
    table.rewrite(doubled_df, [MONDAY, None])
    assert_same_rows(
        table.read(), [(1, 20, MONDAY), (None, 40, MONDAY), ROWS[2], ROWS[4]]
    )
