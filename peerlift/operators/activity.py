"""Daily totals per customer, the grain from which features, baselines and attribution are built.

Spark partially aggregates rides before the shuffle. The result has at most one row per customer and
day regardless of order volume, which prevents skew in downstream joins and windows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from peerlift.functions.dates import to_day
from peerlift.functions.lift import segment_or_default
from peerlift.functions.orders import (
    is_delivered,
    is_request,
    request_count,
    ride_count,
)
from peerlift.operators.frames import require_columns
from peerlift.schemas import CUSTOMER_COL

AMOUNTS = ("row_count", "delivered_orders", "total_requests", "rides", "requests")


def customer_days(
    rides: DataFrame,
    keys: Sequence[str] = (CUSTOMER_COL,),
    weight: str | None = None,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate rides of any status to one row per `keys` and `day`. Null customer IDs form their own group.

    `delivered_orders` and `total_requests` are based on status and used for features; `rides` and `requests`
    are based on the ride count and used for attribution. Spark prunes aggregates that the caller does not use.

    Args:
        weight: Name of a column holding the number of times to count each row.
        also: Additional aggregate expressions.
    """
    return merge_totals(as_totals(rides), keys, weight, also)


def as_totals(rides: DataFrame) -> DataFrame:
    """Add the `customer_days` columns to each ride, treating it as a single-row partial aggregate."""
    return rides.withColumns(
        {
            "day": to_day("created_date"),
            "first_order_date": col("created_date"),
            "last_order_date": col("created_date"),
            "row_count": lit(1),
            "delivered_orders": is_delivered(),
            "total_requests": is_request(),
            "rides": ride_count(),
            "requests": request_count(),
        }
    )


def merge_totals(
    totals: DataFrame,
    keys: Sequence[str] = (CUSTOMER_COL,),
    weight: str | None = None,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Merge partial aggregates into one row per `keys` and `day`. See `customer_days` for the arguments."""
    return totals.groupBy(*keys, "day").agg(
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
        *[
            F.sum(name if weight is None else col(name) * col(weight)).alias(name)
            for name in AMOUNTS
        ],
        *also,
    )


def with_segment(
    df: DataFrame, labels: DataFrame, segment_col: str, default: int | None = 0
) -> DataFrame:
    """Left join each customer's `segment_col` from `labels`, using `default` where it is missing.

    `labels` grows with the number of customers, so the broadcast decision is left to Spark.
    """
    require_columns(df.columns, [CUSTOMER_COL], "the rows to label")
    require_columns(labels.columns, [CUSTOMER_COL, segment_col], "the segment labels")
    joined_df = df.join(labels.select(CUSTOMER_COL, segment_col), CUSTOMER_COL, "left")
    return joined_df.withColumn(segment_col, segment_or_default(segment_col, default))
