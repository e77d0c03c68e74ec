"""Extract a long date range of the ride log into monthly partitions."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, greatest, last_day, least, lit

from peerlift.config import DateRange
from peerlift.functions.columns import ColumnOrName
from peerlift.functions.dates import month_start, to_day, within
from peerlift.operators.frames import build_calendar, filter_by_period
from peerlift.schemas import CUSTOMER_COL, MONTH_COL, RIDES_BY_MONTH
from peerlift.sources.tables import ParquetTable, backfill_partitions


def get_monthly_rides_table(spark: SparkSession, output: str) -> ParquetTable:
    return ParquetTable(
        spark, output, "ride_months", RIDES_BY_MONTH, partition_by=[MONTH_COL]
    )


def month_slice_bounds(time_col: ColumnOrName, period: DateRange) -> list[Column]:
    """Return `slice_start` and `slice_finish`: the first and last day of the month of `time_col`, clamped to `period`."""
    return [
        greatest(month_start(time_col), lit(period.first)).alias("slice_start"),
        least(last_day(to_day(time_col)), lit(period.last)).alias("slice_finish"),
    ]


def extract_months(
    rides: DataFrame,
    period: DateRange,
    output: str,
    months_per_pass: int = 6,
    redo: bool = False,
) -> DataFrame:
    """Copy the rides in `period` into monthly partitions and return a manifest of the stored data.

    The copy requires no shuffle. A rerun processes only months that are incomplete or whose bounds within
    `period` have changed. Set `redo` to rewrite every month and pick up late-arriving rides.
    """
    table = get_monthly_rides_table(rides.sparkSession, output)
    month_ranges = {month.first.replace(day=1): month for month in period.months()}

    def build_batch(months: Sequence[date]) -> DataFrame:
        month_filter = reduce(
            or_, [within("created_date", month_ranges[month]) for month in months]
        )
        batch_period = DateRange(
            month_ranges[months[0]].first, month_ranges[months[-1]].last
        )
        return (
            filter_by_period(rides, batch_period)
            .filter(month_filter)
            .withColumn(MONTH_COL, month_start("created_date"))
        )

    backfill_partitions(
        table,
        {month: repr(date_range) for month, date_range in month_ranges.items()},
        build_batch,
        months_per_pass,
        redo,
    )
    return _manifest(table.read(month_ranges), period)


def _manifest(stored_rides: DataFrame, period: DateRange) -> DataFrame:
    """Return one summary row per month overlapping `period`, including months with no rides."""
    monthly_stats = stored_rides.groupBy(MONTH_COL).agg(
        count("*").alias("row_count"),
        count_distinct(CUSTOMER_COL).alias("customers"),
        F.sum("ride").alias("total_rides"),
        F.min("created_date").alias("first_created"),
        F.max("created_date").alias("last_created"),
    )
    months = (
        build_calendar(stored_rides.sparkSession, period, "day")
        .select(month_start("day").alias(MONTH_COL))
        .distinct()
    )
    return (
        months.select(MONTH_COL, *month_slice_bounds(MONTH_COL, period))
        .join(monthly_stats, MONTH_COL, "left")
        .drop(MONTH_COL)
        .fillna(0)
    )
