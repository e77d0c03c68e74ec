"""Updatable tables with atomic, crash-safe commits that write each row once per update.

Parquet has no MERGE, so each change is written to a new directory (a generation) and committed by adding it
to the table's manifest. Readers must go through the manifest, so generations are hidden from other tools.

A table instance deletes the generations it wrote once they are no longer referenced. Generations from earlier
runs are retained; `unused_folders` lists them for cleanup by a retention policy.
"""

import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from peerlift.operators.frames import conform_to_schema, create_empty_df
from peerlift.schemas import LONG, build_schema
from peerlift.session import cached
from peerlift.sources import records
from peerlift.sources.tables import format_partition_value

BATCH_COL = "_batch"

# Manifest writes alternate between two files so the previous version stays intact while the next is written.
MANIFEST_COPIES = 2

# Row count per change log generation. A merged generation's count is None until a later batch needs it.
GenerationSizes = dict[str, int | None]


class _VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._folder = f"{self.path}/_generations"
        self._own: set[str] = set()

    def exists(self) -> bool:
        return self._manifest()["sequence"] > 0

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted generation directories. They are safe to delete when no writer is active."""
        unreferenced = (
            set(records.list_folders(self.spark, self._folder))
            - self._manifest()["generations"].keys()
        )
        return [f"{self._folder}/{name}" for name in sorted(unreferenced)]

    def _manifest(self) -> dict[str, Any]:
        manifests = [
            records.read_json_record(self.spark, f"{self.path}/_manifest/{n}")
            for n in range(MANIFEST_COPIES)
        ]
        return max(
            filter(None, manifests),
            key=lambda manifest: manifest["sequence"],
            default={"sequence": 0, "generations": {}},
        )

    def _read(self, subfolders: Iterable[str], schema: StructType) -> DataFrame:
        paths = [f"{self._folder}/{subfolder}" for subfolder in subfolders]
        if not paths:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self._folder)
            .parquet(*paths)
            .select(schema.names)
        )

    def _write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        name = f"generation=g{uuid.uuid4().hex}"
        df.write.parquet(f"{self._folder}/{name}", partitionBy=list(partition_by))
        self._own.add(name)
        return name

    def _commit(self, generations: Mapping[str, Any], **metadata: Any) -> None:
        sequence = self._manifest()["sequence"] + 1
        manifest = {"sequence": sequence, "generations": generations, **metadata}
        records.write_json_record(
            self.spark, f"{self.path}/_manifest/{sequence % MANIFEST_COPIES}", manifest
        )
        for name in self._own - generations.keys():
            fs, hadoop_path = records.resolve_hadoop_path(
                self.spark, f"{self._folder}/{name}"
            )
            fs.delete(hadoop_path, True)
            self._own.remove(name)


class RewritableTable(_VersionedTable):
    """A copy-on-write table that rewrites whole partitions. Suited to large, infrequent updates."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_by: str
    ) -> None:
        super().__init__(spark, path, schema)
        self.partition_by = partition_by

    def read(self, partitions: Collection[Any] | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to `partitions`."""
        included_folders = None if partitions is None else self._subfolders(partitions)
        return self._read_folders(
            lambda folder: included_folders is None or folder in included_folders
        )

    def read_except(self, partitions: Collection[Any]) -> DataFrame:
        """Read the current snapshot, excluding `partitions`."""
        excluded_folders = self._subfolders(partitions)
        return self._read_folders(lambda folder: folder not in excluded_folders)

    def rewrite(self, df: DataFrame, partitions: Collection[Any] | None = None) -> None:
        """Overwrite `partitions`, or the whole table if None, with `df`, which may be derived from this table."""
        name = self._write(
            conform_to_schema(df, self.schema, self.path), [self.partition_by]
        )
        generations = {name: records.list_folders(self.spark, f"{self._folder}/{name}")}
        if partitions is not None:
            replaced_folders = self._subfolders(partitions).union(generations[name])
            for existing_name, folders in self._manifest()["generations"].items():
                generations[existing_name] = sorted(set(folders) - replaced_folders)
        self._commit(
            {name: folders for name, folders in generations.items() if folders}
        )

    def _read_folders(self, predicate: Callable[[str], bool]) -> DataFrame:
        active_folders = [
            (name, folder)
            for name, folders in self._manifest()["generations"].items()
            for folder in folders
        ]
        return self._read(
            [
                f"{name}/{folder}"
                for name, folder in active_folders
                if predicate(folder)
            ],
            self.schema,
        )

    def _subfolders(self, partitions: Collection[Any]) -> set[str]:
        return {
            f"{self.partition_by}={format_partition_value(value)}"
            for value in partitions
        }


class ChangeLog(_VersionedTable):
    """A keyed merge-on-read table where each micro-batch appends only its changes.

    Each batch is also compacted with the newest generations that are not much larger than it. Generations thus
    at least double in size from one to the next, which keeps write amplification logarithmic.

    Args:
        keys: Key columns that identify a row, compared with null-safe equality.
        aggregations: Aggregate function for each non-key column. If omitted, the latest row per key is used.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        aggregations: Mapping[str, Callable[[str], Column]] | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys, self.amounts = list(keys), aggregations
        self._stored_schema = build_schema(schema, **{BATCH_COL: LONG})

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.combine(self.changes())

    def changes(self, predicate: Column | None = None) -> DataFrame:
        """Read stored changes, optionally filtered by `predicate`. Filtering before `combine` reduces the shuffle."""
        changes_df = self._read(self._manifest()["generations"], self._stored_schema)
        return changes_df if predicate is None else changes_df.filter(predicate)

    def combine(self, changes_df: DataFrame) -> DataFrame:
        return self._fold(changes_df).drop(BATCH_COL)

    def has_batch(self, batch_id: int) -> bool:
        return batch_id <= self._manifest().get("batch", -1)

    def note(self) -> Any:
        """Return the metadata committed with the last batch."""
        return self._manifest().get("note")

    def append(
        self,
        changes_df: DataFrame,
        batch_id: int,
        retention_filter: Column | None = None,
        metadata: Any = None,
    ) -> None:
        """Append a batch's changes idempotently, skipping batches that are already committed.

        Args:
            retention_filter: A predicate on the keys. If given, the whole table is compacted to the matching rows.
            metadata: A JSON-serializable value committed atomically with the changes.
        """
        if self.has_batch(batch_id):
            return
        batch_df = conform_to_schema(
            changes_df.withColumn(BATCH_COL, lit(batch_id)),
            self._stored_schema,
            self.path,
        )
        generations = (
            self._add(batch_df)
            if retention_filter is None
            else self._compact(batch_df, retention_filter)
        )
        self._commit(generations, batch=batch_id, note=metadata)

    def _add(self, batch_df: DataFrame) -> GenerationSizes:
        generations = self._sizes()
        generations_to_merge = []
        with cached(batch_df):
            row_count = batch_df.count()
            while generations and next(reversed(generations.values())) <= 2 * row_count:
                name, generation_row_count = generations.popitem()
                generations_to_merge.append(name)
                row_count += generation_row_count
            if row_count:
                name = self._write(self._merged(generations_to_merge, batch_df))
                generations[name] = None if generations_to_merge else row_count
        return generations

    def _compact(
        self, batch_df: DataFrame, retention_filter: Column
    ) -> GenerationSizes:
        """Compact the batch with all generations regardless of size, so no counting or caching is needed."""
        generations_to_merge = self._manifest()["generations"]
        name = self._write(
            self._merged(generations_to_merge, batch_df).filter(retention_filter)
        )
        still_empty = (
            not generations_to_merge
            and self._read([name], self._stored_schema).isEmpty()
        )
        return {} if still_empty else {name: None}

    def _sizes(self) -> GenerationSizes:
        return {
            name: (
                self._read([name], self._stored_schema).count()
                if row_count is None
                else row_count
            )
            for name, row_count in self._manifest()["generations"].items()
        }

    def _merged(self, generations: Collection[str], batch_df: DataFrame) -> DataFrame:
        return (
            self._fold(self._read(generations, self._stored_schema).union(batch_df))
            if generations
            else batch_df
        )

    def _fold(self, changes_df: DataFrame) -> DataFrame:
        value_cols = [name for name in self.schema.names if name not in self.keys]
        agg_exprs = [
            (
                self.amounts[name](name) if self.amounts else max_by(name, BATCH_COL)
            ).alias(name)
            for name in value_cols
        ]
        return (
            changes_df.groupBy(self.keys)
            .agg(*agg_exprs, F.max(BATCH_COL).alias(BATCH_COL))
            .select(self._stored_schema.names)
        )
