"""Range joins between rides and per-customer time spans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    sequence,
    zeroifnull,
)

from peerlift.config import DateRange
from peerlift.functions.columns import total
from peerlift.functions.dates import epoch_seconds, timestamp_ntz_literal
from peerlift.operators.joins import lookup_join
from peerlift.schemas import CUSTOMER_COL
from peerlift.session import materialize

SPAN_START_COL = "span_start"
SPAN_END_COL = "span_end"
BIN_COL = "_bin"
BIN_SECONDS_COL = "_bin_seconds"

# Comparing a ride with every span of its customer is cheap up to this many spans.
BINNING_THRESHOLD = 32


def with_span(
    df: DataFrame, start: Column, end: Column, period: DateRange | None = None
) -> DataFrame:
    """Add the half-open span [`start`, `end`) to each row, and drop rows whose span is empty.

    If `period` is given, spans are clipped to it and null bounds default to the period's bounds.
    """
    if period is not None:
        start = greatest(start, timestamp_ntz_literal(period.first))
        end = least(end, timestamp_ntz_literal(period.end))
    return df.withColumns({SPAN_START_COL: start, SPAN_END_COL: end}).filter(
        col(SPAN_START_COL) < col(SPAN_END_COL)
    )


def count_spans(spans: DataFrame) -> tuple[int, int]:
    """Return the total number of spans and the maximum number per customer."""
    return tuple(
        spans.groupBy(CUSTOMER_COL)
        .count()
        .agg(total("count"), zeroifnull(F.max("count")))
        .first()
    )


def join_spans(
    rides: DataFrame,
    spans: DataFrame,
    time: str = "created_date",
    counts: tuple[int, int] | None = None,
) -> DataFrame:
    """Join each row of `rides` to the same customer's spans that contain its `time`.

    Args:
        counts: Upper bounds on the result of `count_spans`, if the caller can obtain them more cheaply.
    """
    span_count, max_per_customer = counts or count_spans(spans)
    if max_per_customer <= BINNING_THRESHOLD:
        joined = lookup_join(rides, spans, [CUSTOMER_COL], lookup_size=span_count)
    else:
        joined = _binned_range_join(rides, materialize(spans), time, span_count)
    return joined.filter(
        (col(time) >= col(SPAN_START_COL)) & (col(time) < col(SPAN_END_COL))
    )


def _binned_range_join(
    rides: DataFrame, spans: DataFrame, time: str, span_count: int
) -> DataFrame:
    """Join on customer and time bin, so that each ride is compared only with nearby spans.

    For customers with many spans, the bin width is their average span length, so exploding spans into the
    bins they overlap at most triples the row count. All other customers have a single bin.
    """
    bin_width = (
        floor(avg(epoch_seconds(SPAN_END_COL) - epoch_seconds(SPAN_START_COL))) + 1
    )
    customer_stats = spans.groupBy(CUSTOMER_COL).agg(
        count("*").alias("spans"), bin_width.alias(BIN_SECONDS_COL)
    )
    bin_widths = materialize(
        customer_stats.filter(col("spans") > BINNING_THRESHOLD).drop("spans")
    )

    def with_bin_width(df: DataFrame) -> DataFrame:
        return lookup_join(
            df,
            bin_widths,
            [CUSTOMER_COL],
            "left",
            lookup_size=span_count // BINNING_THRESHOLD,
        )

    def to_bin(column: str) -> Column:
        return zeroifnull(floor(epoch_seconds(column) / col(BIN_SECONDS_COL)))

    binned_spans = with_bin_width(spans).withColumn(
        BIN_COL, explode(sequence(to_bin(SPAN_START_COL), to_bin(SPAN_END_COL)))
    )
    binned_rides = (
        with_bin_width(rides).withColumn(BIN_COL, to_bin(time)).drop(BIN_SECONDS_COL)
    )
    return lookup_join(
        binned_rides, binned_spans, [CUSTOMER_COL, BIN_COL], lookup_size=3 * span_count
    ).drop(BIN_COL, BIN_SECONDS_COL)
