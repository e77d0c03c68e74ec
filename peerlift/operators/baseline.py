"""Segment baseline: average activity per active customer, by segment and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from peerlift.functions.lift import per_customer
from peerlift.operators.activity import customer_days, with_segment
from peerlift.schemas import CUSTOMER_COL


def aggregate_segment_daily_totals(labelled_days: DataFrame) -> DataFrame:
    """Sum rides and requests and count distinct non-null customers per day and `cluster`.

    The input has one row per customer and day, so a plain count equals the distinct count.
    """
    return labelled_days.groupBy(col("day").alias("created_date"), "cluster").agg(
        F.sum("rides").alias("total_rides"),
        F.sum("requests").alias("total_requests"),
        count(CUSTOMER_COL).alias("unique_customers"),
    )


def with_averages(totals: DataFrame) -> DataFrame:
    """Add unrounded average rides and requests per active customer to segment-day totals."""
    return totals.withColumns(
        {
            "avg_rides_per_customer": per_customer("total_rides", "unique_customers"),
            "avg_requests_per_customer": per_customer(
                "total_requests", "unique_customers"
            ),
        }
    )


def build_baseline_from_daily_totals(labelled_days: DataFrame) -> DataFrame:
    return with_averages(aggregate_segment_daily_totals(labelled_days))


def build_segment_daily_baseline(
    population: DataFrame, segments: DataFrame, default_segment: int = 0
) -> DataFrame:
    """Compute each segment's daily totals and averages from the `population` rides.

    The population includes enrolled customers. Unlabelled customers, including outliers, are assigned to the
    default segment. Rides with a null customer ID count toward its totals but not its customer count.
    """
    return build_baseline_from_daily_totals(
        with_segment(customer_days(population), segments, "cluster", default_segment)
    )
