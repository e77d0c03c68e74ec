"""Split oversized hash buckets into parts of bounded size while preserving every pair of rows in a bucket."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from peerlift.llm.storage import materialize_parquet
from peerlift.operators.joins import lookup_join

TILE = ("bucket", "low_part", "high_part")


def split_buckets(df: DataFrame, id_col: str, part_size: int) -> DataFrame:
    """Add `parts`, the number of parts in the row's `bucket`, and `part`, assigned by hashing `id_col`."""
    part_counts = df.groupBy("bucket").agg(ceil(count("*") / part_size).alias("parts"))
    oversized_buckets = materialize_parquet(
        part_counts.filter(col("parts") > 1), "crowded-buckets"
    )
    with_part_counts = lookup_join(df, oversized_buckets, ["bucket"], "left").fillna(
        {"parts": 1}
    )
    return with_part_counts.withColumn("part", pmod(xxhash64(id_col), col("parts")))


def partition_by_tile(df: DataFrame, id_col: str, part_size: int) -> DataFrame:
    """Replicate rows into tiles of one or two bucket parts, then repartition and sort by `TILE`.

    Each pair of rows in a bucket belongs to exactly one tile. In a two-part tile, only cross-part pairs should
    be compared, since each part also has its own tile.
    """
    part_index = explode(sequence(lit(0), col("parts") - 1))
    paired = split_buckets(df, id_col, part_size).withColumn("other", part_index)
    tiles = paired.withColumns(
        {"low_part": least("part", "other"), "high_part": greatest("part", "other")}
    )
    return (
        tiles.drop("parts", "other")
        .repartition(*TILE)
        .sortWithinPartitions(*TILE, "part")
    )
