"""Streaming ingestion of the ride log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from peerlift.schemas import LONG, ORDERS, build_schema
from peerlift.sources.tables import ParquetTable
from peerlift.streaming.jobs import StreamJob, deduplicate_stream


class RideIngest(StreamJob):
    """Appends incoming rides to `ingested_rides`, dropping duplicates regardless of how late they arrive.

    Rows are deduplicated on order, customer, time, status and ride count. An order that is
    redelivered with a different status is treated as a new record.
    """

    name = "ingested_rides"
    single_pass = True

    def __init__(self, rides: DataFrame, output: str) -> None:
        super().__init__(deduplicate_stream(rides, ORDERS.names), output)
        self.table = ParquetTable(
            self.spark,
            output,
            self.name,
            build_schema(ORDERS, batch=LONG),
            partition_by=["batch"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.replace_partition(
            batch_df.withColumn("batch", lit(batch_id)), batch_id
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("batch")
