"""Parquet tables for job outputs."""

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from peerlift.operators.frames import conform_to_schema, create_empty_df
from peerlift.sources import records

# Spark's placeholder for null values in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def format_partition_value(value: Any) -> str:
    """Format a date, integer or null as it appears in a partition directory name."""
    return NULL_PARTITION if value is None else str(value)


@dataclass(frozen=True)
class ParquetTable:
    """A plain Parquet table stored at `folder`/`name`, readable by any tool.

    Writes never modify anything outside the table directory. Partition arguments are values of the
    first `partition_by` column. A `rows_per_file` of 0 means no limit.
    """

    spark: SparkSession
    folder: str
    name: str
    schema: StructType
    partition_by: Sequence[str] = ()
    rows_per_file: int = 0

    def __post_init__(self) -> None:
        if not self.folder or not self.name.isidentifier():
            raise ValueError(
                f"A table needs a folder and a plain name, not {self.folder!r} and {self.name!r}"
            )

    @property
    def path(self) -> str:
        return f"{self.folder.rstrip('/')}/{self.name}"

    def exists(self) -> bool:
        return records.exists(self.spark, self.path)

    def read(self, partitions: Collection[Any] | None = None) -> DataFrame:
        """Read the table, optionally filtered to `partitions`. Return an empty DataFrame if it does not exist."""
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        df = (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(self.schema.names)
        )
        if partitions is None:
            return df
        partition_expr = coalesce(
            col(self.partition_by[0]).cast("string"), lit(NULL_PARTITION)
        )
        return df.filter(
            partition_expr.isin([format_partition_value(value) for value in partitions])
        )

    def replace(self, df: DataFrame, skip_empty: bool = False) -> DataFrame:
        """Overwrite the table with `df` and read it back.

        With `skip_empty`, an empty `df` skips the write and leaves the existing table unchanged. The check
        triggers an extra Spark action, so materialize `df` first if it is expensive to compute.
        """
        if skip_empty and df.isEmpty():
            return create_empty_df(self.spark, self.schema)
        self._write(
            conform_to_schema(df, self.schema, self.name),
            self.path,
            self.partition_by,
            "static",
        )
        self.save_record("version", uuid.uuid4().hex)
        return self.read()

    def replace_partition(self, df: DataFrame, partition: Any) -> None:
        """Overwrite a single partition with `df`."""
        partition_col, *subpartition_cols = self.partition_by
        self._write(
            conform_to_schema(df, self.schema, self.name).drop(partition_col),
            self._folder_of(partition),
            subpartition_cols,
            "static",
        )

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[Any] = ()
    ) -> None:
        """Dynamically overwrite the leaf partitions present in `df`, leaving the others unchanged.

        For tables with one partition column, `partitions` are overwritten even if `df` has no rows for them.
        A marker file is written to each beforehand; if it survives the write, the partition is truncated.
        """
        marker_paths = {
            partition: f"{partition_dir}/_outdated"
            for partition in partitions
            if records.exists(self.spark, partition_dir := self._folder_of(partition))
        }
        for marker_path in marker_paths.values():
            records.write_json_record(self.spark, marker_path, True)
        self._write(
            conform_to_schema(df, self.schema, self.name),
            self.path,
            self.partition_by,
            "dynamic",
        )
        for partition, marker_path in marker_paths.items():
            if records.exists(self.spark, marker_path):
                self.replace_partition(
                    create_empty_df(self.spark, self.schema), partition
                )

    def version(self) -> str | None:
        """Return the version ID of the last `replace`, or None if that write has not completed."""
        return self.record("version")

    def record(self, key: str) -> Any:
        """Read a progress record. Records are stored in the table directory, so a full overwrite deletes them."""
        return records.read_json_record(self.spark, f"{self.path}/_progress/{key}")

    def save_record(self, key: str, value: Any) -> None:
        records.write_json_record(self.spark, f"{self.path}/_progress/{key}", value)

    def _folder_of(self, partition: Any) -> str:
        return f"{self.path}/{self.partition_by[0]}={format_partition_value(partition)}"

    def _write(
        self, df: DataFrame, path: str, partition_by: Sequence[str], overwrite_mode: str
    ) -> None:
        writer = df.write.options(
            maxRecordsPerFile=self.rows_per_file, partitionOverwriteMode=overwrite_mode
        )
        writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))


def backfill_partitions(
    table: ParquetTable,
    fingerprints: Mapping[Any, str],
    build_partitions: Callable[[Sequence[Any]], DataFrame],
    batch_size: int,
    force: bool = False,
) -> None:
    """Compute and write incomplete partitions, recording progress so a long backfill can resume.

    Args:
        fingerprints: Maps each requested partition to a string describing its content. A partition
            completed with a different fingerprint is treated as incomplete.
        build_partitions: Returns the DataFrame for a batch of partitions.
        batch_size: Number of partitions per input scan. An interruption loses at most one batch.
        force: Whether to recompute completed partitions.
    """

    def get_progress_key(partition: Any) -> str:
        return f"finished-{format_partition_value(partition)}"

    stored_fingerprints = {
        partition: table.record(get_progress_key(partition))
        for partition in fingerprints
    }
    pending = [
        partition
        for partition, fingerprint in fingerprints.items()
        if force or stored_fingerprints[partition] != fingerprint
    ]
    for partition in pending:
        if stored_fingerprints[partition] is not None:
            table.save_record(get_progress_key(partition), None)
    for partitions in batched(pending, batch_size):
        table.replace_partitions(build_partitions(partitions), partitions)
        for partition in partitions:
            table.save_record(get_progress_key(partition), fingerprints[partition])
