"""Ride timing analysis: activity around enrollments, retention and gaps between deliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    when,
    zeroifnull,
)

from peerlift.config import DateRange
from peerlift.functions.behavior import active_period, average_delivery_gap
from peerlift.functions.dates import (
    epoch_seconds,
    fractional_days,
    add_microsecond,
    month_start,
    add_days,
    timestamp_ntz_literal,
    whole_days_between,
)
from peerlift.functions.orders import DELIVERED, is_delivered
from peerlift.operators.enrollment import (
    enrollments,
    get_first_enrollment_times,
    get_roster_customers,
)
from peerlift.operators.frames import filter_by_period, union_by_name
from peerlift.operators.ordering import exact_median
from peerlift.operators.spans import SPAN_START_COL, join_spans, with_span
from peerlift.schemas import CUSTOMER_COL, ROSTER_CUSTOMER_COL
from peerlift.session import materialize


def enrollment_phases(
    rides: DataFrame, roster: DataFrame, period: DateRange
) -> DataFrame:
    """Count the customer's rows before, at and after each enrollment, and find the nearest order time on each side.

    Each ride is counted once, in the span between consecutive enrollments. Per-enrollment metrics
    are then computed as running totals over the customer's spans.
    """
    joined_at = col("joining_date")
    created_at = col("created_date")
    asc_window = Window.partitionBy(CUSTOMER_COL).orderBy(joined_at.asc_nulls_first())
    desc_window = Window.partitionBy(CUSTOMER_COL).orderBy(joined_at.desc_nulls_last())

    # A null `joining_date` marks the span before a customer's first enrollment.
    span_starts = union_by_name([enrollments(roster), get_roster_customers(roster)])
    spans = with_span(span_starts, joined_at, lead(joined_at).over(asc_window), period)
    span_rides = join_spans(filter_by_period(rides, period), spans).select(
        CUSTOMER_COL, joined_at, created_at
    )
    span_stats = (
        union_by_name([span_rides, enrollments(roster)])
        .groupBy(CUSTOMER_COL, joined_at)
        .agg(
            count(created_at).alias("rows"),
            count_if(created_at == joined_at).alias("rows_at"),
            F.min(created_at).alias("first"),
            F.min(when(created_at > joined_at, created_at)).alias("first_after"),
            F.max(created_at).alias("last"),
        )
    )

    preceding_window, following_window = (
        window.rowsBetween(Window.unboundedPreceding, -1)
        for window in (asc_window, desc_window)
    )
    return span_stats.select(
        col(CUSTOMER_COL).alias(ROSTER_CUSTOMER_COL),
        joined_at,
        zeroifnull(F.sum("rows").over(preceding_window)).alias("rows_before"),
        "rows_at",
        (
            col("rows")
            - col("rows_at")
            + zeroifnull(F.sum("rows").over(following_window))
        ).alias("rows_after"),
        F.max("last").over(preceding_window).alias("last_before"),
        coalesce("first_after", F.min("first").over(following_window)).alias(
            "first_after"
        ),
    ).dropna(subset="joining_date")


def target_retention(
    rides: DataFrame, roster: DataFrame, period: DateRange
) -> DataFrame:
    """Compute the share of customers with a delivery, by first enrollment month and complete week since enrollment."""
    first_enrollments = get_first_enrollment_times(roster).filter(
        col("joining_date") >= timestamp_ntz_literal(period.first)
    )
    span_start = add_microsecond("joining_date")
    cohort_members = first_enrollments.select(
        CUSTOMER_COL,
        "joining_date",
        month_start("joining_date").alias("cohort_month"),
        floor(whole_days_between(span_start, timestamp_ntz_literal(period.end)) / 7)
        .cast("int")
        .alias("complete_weeks"),
    )
    spans = with_span(
        cohort_members, span_start, add_days(span_start, col("complete_weeks") * 7)
    )

    group_keys = ["cohort_month", "weeks_enrolled"]
    observed_counts = (
        spans.groupBy("cohort_month", "complete_weeks")
        .count()
        .withColumn(
            "weeks_enrolled", explode(sequence(lit(0), col("complete_weeks") - 1))
        )
        .groupBy(group_keys)
        .agg(F.sum("count").alias("customers"))
    )
    active_counts = (
        join_spans(
            filter_by_period(rides, period).filter(col("status") == DELIVERED), spans
        )
        .withColumn(
            "weeks_enrolled",
            floor(whole_days_between(SPAN_START_COL, "created_date") / 7).cast("int"),
        )
        .groupBy(group_keys)
        .agg(count_distinct(CUSTOMER_COL).alias("active_customers"))
    )
    weekly_counts = observed_counts.join(active_counts, group_keys, "left").fillna(
        0, "active_customers"
    )
    return weekly_counts.withColumn(
        "retention", col("active_customers") / col("customers")
    )


def delivery_gaps(rides: DataFrame) -> DataFrame:
    """Compare actual delivery gaps with the feature's formula, per customer with two or more deliveries."""
    valid_rides = rides.dropna(subset=[CUSTOMER_COL, "created_date"])
    gap_counts = _compute_delivery_gap_counts(
        valid_rides.filter(col("status") == DELIVERED)
    )
    gap_stats = gap_counts.groupBy(CUSTOMER_COL).agg(
        F.sum("times").alias("gaps"),
        (F.sum(col("days") * col("times")) / F.sum("times")).alias("mean_gap_days"),
        F.max("days").alias("max_gap_days"),
    )
    medians = exact_median(gap_counts, CUSTOMER_COL, "days", "times").withColumnRenamed(
        "median", "median_gap_days"
    )
    period_days = active_period(F.min("created_date"), F.max("created_date"))
    gap_feature = average_delivery_gap(period_days, F.sum(is_delivered())).alias(
        "avg_time_between_delivered"
    )
    return (
        gap_stats.join(medians, CUSTOMER_COL)
        .join(valid_rides.groupBy(CUSTOMER_COL).agg(gap_feature), CUSTOMER_COL)
        .select(
            CUSTOMER_COL,
            "gaps",
            "mean_gap_days",
            "median_gap_days",
            "max_gap_days",
            "avg_time_between_delivered",
        )
    )


def _compute_delivery_gap_counts(deliveries: DataFrame) -> DataFrame:
    """Return the gaps between each customer's consecutive deliveries, as length (`days`) and frequency (`times`).

    The window is partitioned by customer and hour to reduce skew from hot keys. Gaps across hours use each
    hour's first and last delivery. Deliveries with the same timestamp are counted rather than sorted.
    """
    created_at = col("created_date")
    hour_window = Window.partitionBy(
        CUSTOMER_COL, floor(epoch_seconds(created_at) / 3_600)
    ).orderBy(created_at)
    full_hour_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "previous": lag(created_at).over(hour_window),
        "last_of_hour": F.max(created_at).over(full_hour_window),
    }
    timestamp_counts = materialize(
        deliveries.groupBy(CUSTOMER_COL, created_at).count().withColumns(window_cols)
    )

    last_of_previous_hour = lag("last_of_hour").over(
        Window.partitionBy(CUSTOMER_COL).orderBy(created_at)
    )
    first_per_hour = timestamp_counts.filter(isnull("previous")).withColumn(
        "previous", last_of_previous_hour
    )
    consecutive_pairs = timestamp_counts.union(first_per_hour).dropna(subset="previous")
    nonzero_gaps = consecutive_pairs.select(
        CUSTOMER_COL, fractional_days(created_at - col("previous")), lit(1)
    )
    zero_gaps = timestamp_counts.filter(col("count") > 1).select(
        CUSTOMER_COL, lit(0.0), col("count") - 1
    )
    gaps = nonzero_gaps.union(zero_gaps).toDF(CUSTOMER_COL, "days", "times")
    return materialize(
        gaps.groupBy(CUSTOMER_COL, "days").agg(F.sum("times").alias("times"))
    )
