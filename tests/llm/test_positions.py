import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, inline

from peerlift.llm.positions import file_position, drop_rows_by_position
from peerlift.session import changed_settings
from tests.llm.corpus import has_shuffle
from tests.support import assert_same_rows


@pytest.fixture
def numbers(spark, tmp_path):
    """Write and load two Parquet files with many row groups and a column that shadows Spark's `_metadata`."""
    for start in (0, 500):
        table = pa.table({"n": range(start, start + 500), "_metadata": ["own"] * 500})
        pq.write_table(table, tmp_path / f"{start}.parquet", row_group_size=30)
    return spark.read.parquet(str(tmp_path))


@pytest.mark.parametrize("below", [0, 3, 7], ids=["none", "some", "all"])
def test_drops_only_listed_positions_regardless_of_file_splits(spark, numbers, below):
    df = numbers.filter(col("n") >= 20)
    position = file_position(df, stretch_rows=16)
    filtered_df = drop_rows_by_position(
        df, position, df.filter(col("n") % 7 < below).select(inline(array(position)))
    )
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        assert_same_rows(
            filtered_df, [(n, "own") for n in range(20, 1_000) if n % 7 >= below]
        )
    assert filtered_df.dtypes == df.dtypes and not has_shuffle(filtered_df)


def test_file_position_is_none_unless_rows_are_scanned_once_from_parquet(
    spark, numbers, tmp_path
):
    duplicate_scan_df = spark.read.parquet(str(tmp_path), str(tmp_path / "0.parquet"))
    for df in (
        spark.range(3),
        numbers.distinct(),
        numbers.union(numbers),
        duplicate_scan_df,
        spark.read.text(str(tmp_path)),
    ):
        assert file_position(df) is None
