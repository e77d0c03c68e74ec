"""Shared streaming infrastructure: file sources, checkpointing and query startup."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from peerlift.session import cached, changed_settings
from peerlift.sources.records import read_json_record, write_json_record
from peerlift.sources.tables import ParquetTable

# Default to off-heap RocksDB state with changelog checkpointing. Session settings take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs an extra lookup per row written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Read Parquet files arriving in `input_dir` as a streaming DataFrame."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def deduplicate_stream(stream_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of `columns` once, in the batch where it first appears. Requires update mode.

    `dropDuplicates` would shuffle every duplicate of a row to one task, whereas an aggregation combines them
    map-side. A row is new if and only if its earliest and latest batch timestamps are equal.
    """
    timestamped = stream_df.withColumn("batch_time", current_timestamp())
    flagged = timestamped.groupBy(*columns).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return flagged.filter("is_new").select(*columns)


class StreamJob(ABC):
    """Base class for jobs that apply micro-batches of changes to tables in the `output` directory.

    The checkpoint is stored alongside the tables, so a new job on the same directory resumes where the last one
    stopped. Spark then replays the unfinished batch with the same ID, so `apply` must be idempotent.

    Args:
        settings: Configuration that affects the job's results. Restarting with different settings is rejected,
            because rows filtered out under one window are not replayed under another.
    """

    name: str

    # Whether `apply` consumes the whole batch in exactly one pass and accepts empty batches. If so, caching is skipped.
    single_pass = False

    def __init__(
        self, changes: DataFrame, output: str, settings: object = None
    ) -> None:
        self.spark = changes.sparkSession
        self.changes = changes
        self.path = f"{output.rstrip('/')}/{self.name}"
        self._progress = f"{output.rstrip('/')}/_streams/{self.name}"
        self._settings = repr(settings)

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Unless the job is `single_pass`, the batch is cached and may be read repeatedly."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed batch."""

    def pinned(self, name: str, df: DataFrame) -> DataFrame:
        """Snapshot a static input on first setup and reuse it afterwards, so a restart never mixes two models."""
        snapshot = ParquetTable(self.spark, self._progress, f"pinned_{name}", df.schema)
        return snapshot.read() if snapshot.version() else snapshot.replace(df)

    def start(
        self, every: str | None = None, partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as "5 minutes", or with `availableNow` if none is given.

        Args:
            partitions: Number of state store partitions. Defaults to the session's shuffle partitions.
                Spark fixes this on the first start and commits every partition in every batch,
                so about one per core is best.
        """
        self._check_settings()
        process_batch = self.apply if self.single_pass else self._apply_cached
        writer = self.changes.writeStream.outputMode("update").foreachBatch(
            process_batch
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        spark_conf = {
            key: self.spark.conf.get(key, None) or value
            for key, value in STATE_STORE_SETTINGS.items()
        }
        if partitions:
            spark_conf["spark.sql.shuffle.partitions"] = str(partitions)
        with changed_settings(self.spark, spark_conf):
            return writer.start(checkpointLocation=self._progress)

    def catch_up(self, partitions: int | None = None) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(partitions=partitions).awaitTermination()
        return self.result()

    def _check_settings(self) -> None:
        path = f"{self._progress}/settings"
        saved_settings = read_json_record(self.spark, path)
        if saved_settings is None:
            write_json_record(self.spark, path, self._settings)
        elif saved_settings != self._settings:
            raise ValueError(
                f"{self.name} was started with {saved_settings}; other settings need a new output folder"
            )

    def _apply_cached(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # count() evaluates every partition, which Spark requires to commit the batch's state.
            if batch_df.count():
                self.apply(batch_df, batch_id)
