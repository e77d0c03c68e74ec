"""Row numbers, running totals, medians and top-N rows, without shuffling a whole table to one partition."""

import math
import sys
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    floor,
    isnull,
    log,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from peerlift.functions.columns import ColumnOrName, nested_literal, total
from peerlift.session import materialize

PARTITION_ID_COL = "_block"
ROW_ID_COL = "_serial"

# The values within one `exact_median` bucket differ by less than this factor.
BUCKET_RATIO = 1.05


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Prepend `output_col` with consecutive global row numbers, starting at 1 in the given order."""
    sorted_df = _sort_into_partitions(df, order_by)
    partition_stats = sorted(
        sorted_df.groupBy(PARTITION_ID_COL)
        .agg(count("*").alias("rows"), F.min(ROW_ID_COL).alias("first"))
        .collect()
    )
    first_row_numbers = accumulate(
        (stats["rows"] for stats in partition_stats), initial=1
    )
    offsets = [
        row_number - stats["first"]
        for stats, row_number in zip(partition_stats, first_row_numbers)
    ]
    return sorted_df.select(
        (col(ROW_ID_COL) + _lookup_by_partition(partition_stats, offsets)).alias(
            output_col
        ),
        *df.columns
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[ColumnOrName], count_cols: Sequence[str]
) -> DataFrame:
    """Replace each integer column in `count_cols` with its cumulative sum, including the current row."""
    sorted_df = _sort_into_partitions(df, order_by)
    partition_stats = sorted(
        sorted_df.groupBy(PARTITION_ID_COL)
        .agg(*[total(name).alias(name) for name in count_cols])
        .collect()
    )
    running_window = (
        Window.partitionBy(PARTITION_ID_COL)
        .orderBy(ROW_ID_COL)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def running_total(name: str) -> Column:
        offsets = list(
            accumulate((stats[name] for stats in partition_stats), initial=0)
        )
        return _lookup_by_partition(partition_stats, offsets) + zeroifnull(
            F.sum(name).over(running_window)
        )

    return sorted_df.withColumns(
        {name: running_total(name) for name in count_cols}
    ).drop(PARTITION_ID_COL, ROW_ID_COL)


def _sort_into_partitions(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort into range partitions and materialize them, since re-sorting would sample different boundaries."""
    id_cols = {
        PARTITION_ID_COL: spark_partition_id(),
        ROW_ID_COL: monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order_by).withColumns(id_cols))


def _lookup_by_partition(
    partition_stats: Sequence[Row], values: Sequence[int]
) -> Column:
    """Look up the value for the row's partition. Empty partitions have no entry in `partition_stats`."""
    value_by_partition = {
        stats[PARTITION_ID_COL]: value for stats, value in zip(partition_stats, values)
    }
    dense_values = [
        value_by_partition.get(partition_id, 0)
        for partition_id in range(max(value_by_partition, default=0) + 1)
    ]
    return nested_literal(dense_values, "array<bigint>")[col(PARTITION_ID_COL)]


def exact_median(df: DataFrame, key: str, value: str, weight: str) -> DataFrame:
    """Compute the exact `median` per `key` from a frequency table.

    The input holds each distinct non-negative `value` with its count in `weight`. Values are first counted
    in narrow log-scale buckets. Only the bucket containing the median is then sorted, so a hot key never
    sends all its values to one task.
    """
    bucketed = df.withColumn(
        "band", floor(log(col(value) + sys.float_info.min) / math.log(BUCKET_RATIO))
    )
    bucket_counts = bucketed.groupBy(key, "band").agg(F.sum(weight).alias("in_band"))
    key_window = Window.partitionBy(key)
    cumulative_count = F.sum("in_band").over(key_window.orderBy("band"))
    bucket_stats = bucket_counts.withColumns(
        {
            "below": cumulative_count - col("in_band"),
            "all": F.sum("in_band").over(key_window),
        }
    )
    count_below = col("below")
    total_count = col("all")
    median_buckets = bucket_stats.filter(
        (count_below * 2 <= total_count)
        & ((count_below + col("in_band")) * 2 >= total_count)
    )

    rank = count_below + F.sum(weight).over(
        Window.partitionBy(key, "band").orderBy(value)
    )
    ranked = bucketed.join(median_buckets, [key, "band"]).withColumn("rank", rank)
    lower = F.min(when(col("rank") * 2 >= total_count, col(value)))
    upper = F.min(when(col("rank") * 2 > total_count, col(value)))
    return ranked.groupBy(key).agg(((lower + upper) / 2).alias("median"))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies the limit before the shuffle, so a skewed group sends only `limit` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= limit)


def preview(df: DataFrame, order_by: Sequence[str], rows: int = 5) -> DataFrame:
    """Return the first `rows` rows by `order_by` (ascending, nulls last), with their `row_position`."""
    top_rows = df.orderBy([asc_nulls_last(name) for name in order_by]).limit(rows)
    sort_key = [part for name in order_by for part in (isnull(name), col(name))]
    sorted_rows = sort_array(
        collect_list(struct(*sort_key, struct(*df.columns).alias("_row")))
    )
    numbered = top_rows.agg(sorted_rows.alias("listed")).select(
        posexplode("listed._row")
    )
    return numbered.select((col("pos") + 1).alias("row_position"), "col.*")
