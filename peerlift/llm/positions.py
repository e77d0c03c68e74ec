"""Drop rows from a Parquet table by file position, without shuffling the table.

Each file is divided into chunks of rows. Per-chunk delete lists are written to the shared directory, and each task
reads the lists for the chunks it scans. Positions do not depend on how Spark splits the files, so task retries are
deterministic. Delete lists are never collected to the driver, and each is bounded by the chunk size.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_set, pmod, struct, xxhash64

from peerlift.llm.storage import iter_parquet_tables, materialize_parquet
from peerlift.session import new_checkpoint_path

ROWS_PER_CHUNK = 1 << 16
CHUNKS_PER_BUCKET = 16


def file_position(df: DataFrame, stretch_rows: int = ROWS_PER_CHUNK) -> Column | None:
    """Return each row's chunk id (`stretch`) and offset in it (`row`), or None if positions cannot identify the rows.

    `df` must be read directly from Parquet files, with no file read twice. Filters and projections are allowed.
    """
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return None
    metadata = df.metadataColumn("_metadata")
    offset = metadata["row_index"] % stretch_rows
    chunk_id = xxhash64(metadata["file_path"], metadata["row_index"] - offset)
    position = struct(chunk_id.alias("stretch"), offset.cast("int").alias("row"))
    duplicates = (
        df.select(position.alias("position"))
        .groupBy("position")
        .count()
        .filter(col("count") > 1)
    )
    return position if duplicates.isEmpty() else None


def drop_rows_by_position(
    df: DataFrame, position: Column, deletes: DataFrame
) -> DataFrame:
    """Drop the rows whose `file_position` matches a `stretch` and `row` in `deletes`, preserving all columns."""
    spark = df.sparkSession
    delete_lists = materialize_parquet(
        deletes.groupBy("stretch").agg(collect_set("row").alias("rows")),
        "unwanted-rows",
    )
    num_buckets = delete_lists.count() // CHUNKS_PER_BUCKET + 1
    path = new_checkpoint_path(spark, "unwanted-rows-by-bucket")
    # Write a file for every bucket, so a task that cannot access the directory fails instead of keeping all its rows.
    placeholders = spark.range(num_buckets).toDF("bucket")
    bucketed = delete_lists.withColumn(
        "bucket", pmod("stretch", num_buckets)
    ).unionByName(placeholders, allowMissingColumns=True)
    bucketed.repartition("bucket").write.partitionBy("bucket").parquet(
        path, compression="zstd"
    )

    @arrow_udf("boolean")
    def should_keep(chunk_ids: pa.Array, offsets: pa.Array) -> pa.Array:
        keep_mask = np.ones(len(offsets), bool)
        for chunk_id in chunk_ids.unique().to_pylist():
            for table in iter_parquet_tables(f"{path}/bucket={chunk_id % num_buckets}"):
                deleted_offsets = pc.list_flatten(
                    table["rows"].filter(pc.equal(table["stretch"], chunk_id))
                )
                keep_mask &= (chunk_ids.to_numpy() != chunk_id) | ~np.isin(
                    offsets.to_numpy(), deleted_offsets.to_numpy()
                )
        return pa.array(keep_mask)

    return df.filter(should_keep(position["stretch"], position["row"]))
