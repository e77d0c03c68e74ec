"""Transformations for the enrollment roster and for pre- and post-enrollment rides.

An enrollment is a distinct pair of non-null customer ID and joining time. A customer may have several,
in which case a ride counts once for each enrollment it precedes or follows. To avoid duplicating rides,
each customer's enrollments split their timeline into disjoint spans, and a ride takes its weight from
the span that contains it. Pass `get_first_enrollments(roster)` to count every ride once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    lead,
    row_number,
)

from peerlift.config import DateRange
from peerlift.functions.dates import add_microsecond, to_day, timestamp_ntz_literal
from peerlift.operators.frames import filter_by_period
from peerlift.operators.ordering import with_row_number
from peerlift.operators.spans import SPAN_END_COL, SPAN_START_COL, join_spans, with_span
from peerlift.schemas import CUSTOMER_COL, ROSTER, ROSTER_CUSTOMER_COL


def deduplicate_roster(roster: DataFrame) -> DataFrame:
    """Return the distinct pairs of customer ID and joining time, including pairs with nulls."""
    return roster.select(ROSTER.names).distinct()


def ordered_roster(roster: DataFrame) -> DataFrame:
    """Deduplicate the roster and add a `list_position` row number, latest enrollment first and nulls last."""
    sort_order = [desc_nulls_last("joining_date"), asc_nulls_last(ROSTER_CUSTOMER_COL)]
    return with_row_number(deduplicate_roster(roster), sort_order, "list_position")


def get_first_enrollments(roster: DataFrame) -> DataFrame:
    """Return a roster with only the earliest enrollment for each customer."""
    valid_roster = roster.dropna(subset=ROSTER.names)
    return valid_roster.groupBy(ROSTER_CUSTOMER_COL).agg(
        F.min("joining_date").alias("joining_date")
    )


def enrollments(roster: DataFrame) -> DataFrame:
    """Return distinct non-null enrollments, with the customer column renamed to match the ride log."""
    return (
        deduplicate_roster(roster)
        .dropna()
        .withColumnRenamed(ROSTER_CUSTOMER_COL, CUSTOMER_COL)
    )


def get_first_enrollment_times(roster: DataFrame) -> DataFrame:
    """Return each customer's earliest `joining_date`, with the customer column renamed to match the ride log."""
    return get_first_enrollments(roster).withColumnRenamed(
        ROSTER_CUSTOMER_COL, CUSTOMER_COL
    )


def get_first_enrollment_dates(roster: DataFrame, date_col: str) -> DataFrame:
    """Return the calendar date of each customer's earliest enrollment in `date_col`."""
    return get_first_enrollment_times(roster).select(
        CUSTOMER_COL, to_day("joining_date").alias(date_col)
    )


def get_roster_customers(roster: DataFrame) -> DataFrame:
    """Return the distinct non-null customer IDs on the roster, with or without a joining time."""
    return (
        roster.select(col(ROSTER_CUSTOMER_COL).alias(CUSTOMER_COL)).dropna().distinct()
    )


def exclude_roster_customers(df: DataFrame, roster: DataFrame) -> DataFrame:
    """Drop rows whose customer ID is null or appears on the roster."""
    return df.dropna(subset=CUSTOMER_COL).join(
        get_roster_customers(roster), CUSTOMER_COL, "left_anti"
    )


def cohort_rides(rides: DataFrame, roster: DataFrame, period: DateRange) -> DataFrame:
    """Return roster customers' rides in `period`. Repeated roster entries do not duplicate rides."""
    spans = with_span(
        get_roster_customers(roster),
        timestamp_ntz_literal(period.first),
        timestamp_ntz_literal(period.end),
    )
    return join_spans(filter_by_period(rides, period), spans).select(rides.columns)


def rides_before_enrollment(
    rides: DataFrame, roster: DataFrame, period: DateRange
) -> DataFrame:
    """Return the rides in `period` that are strictly before one of the customer's enrollments.

    `enrollments` is the number of later enrollments and `joining_date` is the earliest of them.
    """
    return join_spans(
        filter_by_period(rides, period), spans_before_enrollment(roster, period)
    ).drop(SPAN_START_COL, SPAN_END_COL)


def rides_after_enrollment(
    rides: DataFrame, roster: DataFrame, period: DateRange
) -> DataFrame:
    """Return the rides in `period` that are strictly after one of the customer's enrollments.

    `enrollments` is the number of earlier enrollments and `joining_date` is the latest of them.
    """
    return join_spans(
        filter_by_period(rides, period), spans_after_enrollment(roster, period)
    ).drop(SPAN_START_COL, SPAN_END_COL)


def spans_before_enrollment(roster: DataFrame, period: DateRange) -> DataFrame:
    """Build the span preceding each enrollment, with the count of remaining `enrollments`."""
    window_spec = Window.partitionBy(CUSTOMER_COL).orderBy(desc("joining_date"))
    ranked_df = enrollments(roster).withColumn(
        "enrollments", row_number().over(window_spec)
    )
    prev_joining_date = lead("joining_date").over(window_spec)
    return with_span(ranked_df, prev_joining_date, col("joining_date"), period)


def spans_after_enrollment(roster: DataFrame, period: DateRange) -> DataFrame:
    """Build the span following each enrollment, with the running count of `enrollments`."""
    window_spec = Window.partitionBy(CUSTOMER_COL).orderBy("joining_date")
    ranked_df = enrollments(roster).withColumn(
        "enrollments", row_number().over(window_spec)
    )
    next_joining_date = lead("joining_date").over(window_spec)
    return with_span(
        ranked_df,
        add_microsecond("joining_date"),
        add_microsecond(next_joining_date),
        period,
    )
