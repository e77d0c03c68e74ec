"""Summary reports on the attribution table for campaign managers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    floor,
    grouping_id,
    isnull,
    lit,
    try_divide,
    unix_date,
    zeroifnull,
)

from peerlift.functions.columns import total
from peerlift.functions.dates import month_start, week_start
from peerlift.operators.frames import union_by_name
from peerlift.operators.ordering import top_n_per_group
from peerlift.schemas import CUSTOMER_COL
from peerlift.session import materialize

# Rollup levels, indexed by Spark's grouping id.
GRAINS = ["week_segment", "week", "segment", "total"]


def lift_rollup(attribution: DataFrame) -> DataFrame:
    """Aggregate by week and segment, by week, by segment and overall; `grain` identifies the level.

    The grand total row is present even when the input is empty.
    """
    sum_cols = [
        "rides",
        "incremental_rides",
        "organic_rides",
        "incremental_requests",
        "organic_requests",
    ]
    group_keys = ["week_start", "assigned_cluster"]
    with_week = attribution.withColumn("week_start", week_start("created_date"))
    customer_weeks = with_week.groupBy(*group_keys, CUSTOMER_COL).agg(
        count("*").alias("customer_days"),
        count_if(isnull("incremental_rides")).alias("days_without_baseline"),
        *[F.sum(name).alias(name) for name in sum_cols],
    )
    cube_totals = customer_weeks.cube(*group_keys).agg(
        lit(GRAINS)[grouping_id().cast("int")].alias("grain"),
        count_distinct(CUSTOMER_COL).alias("customers"),
        *[
            F.sum(name).alias(name)
            for name in ["customer_days", "days_without_baseline", *sum_cols]
        ],
    )
    total_placeholder = attribution.sparkSession.range(1, numPartitions=1).select(
        lit("total").alias("grain")
    )
    metric_aggs = [
        total(name).alias(name)
        for name in ["customer_days", "customers", "days_without_baseline", *sum_cols]
    ]
    report = (
        union_by_name([cube_totals, total_placeholder])
        .groupBy("grain", *group_keys)
        .agg(*metric_aggs)
    )
    attributed_rides = col("incremental_rides") + col("organic_rides")
    return report.withColumn(
        "incremental_share", try_divide("incremental_rides", attributed_rides)
    )


def customer_lift(attribution: DataFrame) -> DataFrame:
    """Sum `rides` and `incremental_rides` per customer; the latter is null if no day had a baseline."""
    return attribution.groupBy("assigned_cluster", CUSTOMER_COL).agg(
        F.sum("rides").alias("rides"),
        F.sum("incremental_rides").alias("incremental_rides"),
    )


def top_lift_customers(attribution: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each segment's `top_n` customers by incremental rides, with their share of its total lift."""
    customers_with_lift = materialize(
        customer_lift(attribution).filter(col("incremental_rides") > 0)
    )
    top_customers = top_n_per_group(
        customers_with_lift,
        ["assigned_cluster"],
        [desc("incremental_rides"), CUSTOMER_COL],
        top_n,
        "place",
    )
    segment_lift = customers_with_lift.groupBy("assigned_cluster").agg(
        F.sum("incremental_rides").alias("segment_lift")
    )
    share = (col("incremental_rides") / col("segment_lift")).alias("segment_share")
    return top_customers.join(segment_lift, "assigned_cluster").select(
        "assigned_cluster", "place", CUSTOMER_COL, "rides", "incremental_rides", share
    )


def lift_by_weeks_enrolled(attribution: DataFrame) -> DataFrame:
    """Aggregate lift by enrollment month and full weeks since enrollment. Re-enrolling reassigns the cohort."""
    cohort_month = month_start("joining_date").alias("cohort_month")
    weeks_enrolled = (
        floor(datediff("created_date", "joining_date") / 7)
        .cast("int")
        .alias("weeks_enrolled")
    )
    totals = (
        attribution.dropna(subset="incremental_rides")
        .groupBy(cohort_month, weeks_enrolled)
        .agg(
            count_distinct(CUSTOMER_COL).alias("customers"),
            count("*").alias("customer_days"),
            *[
                F.sum(name).alias(name)
                for name in ("rides", "incremental_rides", "incremental_requests")
            ],
        )
    )
    return totals.withColumn(
        "lift_per_customer", col("incremental_rides") / col("customers")
    )


def cumulative_lift(attribution: DataFrame) -> DataFrame:
    """Compute running totals per customer-day, plus incremental rides over a rolling seven calendar days."""
    customer_window = Window.partitionBy(CUSTOMER_COL).orderBy(
        unix_date("created_date")
    )
    lift = zeroifnull("incremental_rides")
    return attribution.select(
        "created_date",
        CUSTOMER_COL,
        "incremental_rides",
        F.sum("rides").over(customer_window).alias("cumulative_rides"),
        F.sum(lift).over(customer_window).alias("cumulative_incremental"),
        F.sum(lift)
        .over(customer_window.rangeBetween(-6, 0))
        .alias("incremental_7_days"),
    )
