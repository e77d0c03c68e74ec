"""Features computed over the lookback window before each enrollment.

A customer's lookback windows may overlap, so joining rides to them directly would duplicate rides.
Instead, rides are aggregated once over disjoint spans, split at window boundaries and at midnight. Each
window then uses one row per day: the daily total, or a running total on its first and last day.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, date_add, desc, lead, lit, stack

from peerlift.functions.dates import subtract_microsecond, add_days, to_day
from peerlift.operators.activity import customer_days
from peerlift.operators.enrollment import enrollments
from peerlift.operators.features import (
    derive_features,
    order_agg_exprs,
    aggregate_daily_totals,
)
from peerlift.operators.frames import union_by_name
from peerlift.operators.spans import SPAN_END_COL, SPAN_START_COL, join_spans, with_span
from peerlift.schemas import (
    CUSTOMER_COL,
    DAY_TOTALS,
    FEATURE_COLUMNS,
    ROSTER_CUSTOMER_COL,
    TIMESTAMP,
)
from peerlift.session import materialize

ENROLLMENT_KEY = (CUSTOMER_COL, "joining_date")


def aligned_target_features(
    rides: DataFrame, roster: DataFrame, lookback_days: int
) -> DataFrame:
    """Return one feature row per enrollment with rides in the preceding `lookback_days` * 24 hours.

    Recency is relative to the enrollment time, so each row is independent of other customers and enrollments.
    """
    lookbacks = with_span(
        enrollments(roster),
        add_days("joining_date", -lookback_days),
        col("joining_date"),
    )
    totals = customer_days(
        join_spans(rides, _split_into_disjoint_spans(lookbacks)),
        keys=(CUSTOMER_COL, SPAN_START_COL),
    )
    span_totals = materialize(totals.select(CUSTOMER_COL, *DAY_TOTALS.names))
    daily_totals = union_by_name(
        [
            _aggregate_partial_day(
                span_totals,
                lookbacks,
                to_day(SPAN_START_COL),
                col(SPAN_START_COL),
                desc,
            ),
            _aggregate_interior_days(span_totals, lookbacks),
            _aggregate_partial_day(
                span_totals,
                lookbacks,
                to_day(SPAN_END_COL),
                subtract_microsecond(SPAN_END_COL),
                asc,
            ),
        ]
    )
    features = derive_features(
        aggregate_daily_totals(daily_totals, ENROLLMENT_KEY), now="joining_date"
    )
    return features.select(
        col(CUSTOMER_COL).alias(ROSTER_CUSTOMER_COL), "joining_date", *FEATURE_COLUMNS
    )


def _split_into_disjoint_spans(spans: DataFrame) -> DataFrame:
    """Split each customer's spans at every boundary into non-overlapping spans that cover the same time."""
    bounds = spans.select(
        CUSTOMER_COL,
        stack(lit(2), SPAN_START_COL, lit(1), SPAN_END_COL, lit(-1)).alias(
            "time", "change"
        ),
    )
    customer_window = Window.partitionBy(CUSTOMER_COL).orderBy("time")
    open_counts = bounds.withColumn("open", F.sum("change").over(customer_window))
    disjoint_spans = with_span(
        open_counts, col("time"), lead("time").over(customer_window)
    )
    return disjoint_spans.filter(col("open") > 0).select(
        CUSTOMER_COL, SPAN_START_COL, SPAN_END_COL
    )


def _aggregate_interior_days(span_totals: DataFrame, lookbacks: DataFrame) -> DataFrame:
    """Return the daily totals for each lookback window, excluding its first and last day."""
    interior_spans = with_span(
        lookbacks,
        date_add(to_day(SPAN_START_COL), 1).cast(TIMESTAMP),
        to_day(SPAN_END_COL).cast(TIMESTAMP),
    )
    daily_totals = span_totals.groupBy(CUSTOMER_COL, "day").agg(*order_agg_exprs())
    return join_spans(daily_totals, interior_spans, time="first_order_date").drop(
        SPAN_START_COL, SPAN_END_COL
    )


def _aggregate_partial_day(
    span_totals: DataFrame,
    lookbacks: DataFrame,
    day: Column,
    boundary: Column,
    sort_order: Callable[[str], Column],
) -> DataFrame:
    """Return each lookback's totals for `day`, accumulated in `sort_order` up to and including `boundary`."""
    boundaries = lookbacks.select(
        *ENROLLMENT_KEY, day.alias("day"), boundary.alias("time")
    )
    timeline = union_by_name(
        [boundaries, span_totals.withColumn("time", col("first_order_date"))]
    )
    running_window = Window.partitionBy(CUSTOMER_COL, "day").orderBy(sort_order("time"))
    return timeline.select(
        *ENROLLMENT_KEY, "day", *order_agg_exprs(running_window)
    ).dropna()
