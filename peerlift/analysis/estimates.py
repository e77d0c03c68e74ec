"""Approximate aggregations using fixed-size sketches, for periods that are too long to count exactly."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
)
from pyspark.sql.types import BinaryType

from peerlift.config import DateRange
from peerlift.functions.dates import to_day
from peerlift.functions.orders import request_count, ride_count
from peerlift.operators.activity import customer_days, with_segment
from peerlift.operators.baseline import with_averages
from peerlift.operators.features import select_model_inputs
from peerlift.operators.frames import unpivot_features, build_calendar, filter_by_period
from peerlift.schemas import (
    CUSTOMER_COL,
    DATE,
    FEATURE_COLUMNS,
    LONG,
    SEGMENT_LABELS,
    build_schema,
)
from peerlift.session import get_broadcast_limit
from peerlift.sources.tables import ParquetTable

# A HyperLogLog sketch with 2**14 buckets takes at most 16 KB and has a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

DAILY_SKETCHES = build_schema(day=DATE, row_count=LONG, customers=BinaryType())


def _customer_sketch() -> Column:
    return hll_sketch_agg(CUSTOMER_COL, SKETCH_BITS)


def estimate_baseline(
    rides: DataFrame, segments: DataFrame, default_segment: int = 0
) -> DataFrame:
    """Compute the segment baseline with exact totals and an approximate `unique_customers` count.

    If the labels are small enough to broadcast, only one sketch per task, day and segment is
    shuffled. Otherwise rides are pre-aggregated by customer and day to avoid a skewed join.
    """
    labels = segments.select(SEGMENT_LABELS.names)
    if labels.count() <= get_broadcast_limit(rides.sparkSession):
        derived_cols = {
            "day": to_day("created_date"),
            "rides": ride_count(),
            "requests": request_count(),
        }
        labelled = with_segment(
            rides.withColumns(derived_cols),
            broadcast(labels),
            "cluster",
            default_segment,
        )
    else:
        labelled = with_segment(
            customer_days(rides), labels, "cluster", default_segment
        )
    totals = labelled.groupBy(col("day").alias("created_date"), "cluster").agg(
        F.sum("rides").alias("total_rides"),
        F.sum("requests").alias("total_requests"),
        hll_sketch_estimate(_customer_sketch()).alias("unique_customers"),
    )
    return with_averages(totals)


def store_daily_sketches(rides: DataFrame, output_dir: str) -> DataFrame:
    """Write each day's row count and HyperLogLog customer sketch. Sketches can be merged across any days."""
    sketches = rides.groupBy(to_day("created_date").alias("day")).agg(
        count("*").alias("row_count"), _customer_sketch().alias("customers")
    )
    return ParquetTable(
        rides.sparkSession, output_dir, "daily_sketches", DAILY_SKETCHES
    ).replace(sketches)


def estimate_windows(
    sketches: DataFrame, run_dates: DateRange, lookback_days: int
) -> DataFrame:
    """Merge daily sketches into an exact row count and approximate customer count for each run date's window."""
    run_date = explode(sequence("day", date_add("day", lookback_days)))
    window_totals = (
        sketches.withColumn("run_date", run_date)
        .groupBy("run_date")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customers"),
        )
    )
    return (
        build_calendar(sketches.sparkSession, run_dates, "run_date")
        .join(window_totals, "run_date", "left")
        .fillna(0)
    )


def estimate_window_population(
    rides: DataFrame, run_dates: DateRange, lookback_days: int, output_dir: str
) -> DataFrame:
    """Build daily sketches for all lookback windows of `run_dates` in one pass, then estimate each window."""
    scan_period = DateRange(
        run_dates.first - timedelta(days=lookback_days), run_dates.last
    )
    return estimate_windows(
        store_daily_sketches(filter_by_period(rides, scan_period), output_dir),
        run_dates,
        lookback_days,
    )


def feature_percentiles(
    labelled_features: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate `percentiles` per feature and `cluster`. Results are observed values, not interpolated."""
    quantiles = [percentile / 100 for percentile in percentiles]
    percentile_aggs = [
        percentile_approx(name, quantiles, PERCENTILE_ACCURACY).alias(name)
        for name in FEATURE_COLUMNS
    ]
    cluster_stats = (
        select_model_inputs(labelled_features, "cluster")
        .groupBy("cluster")
        .agg(count("*").alias("customers"), *percentile_aggs)
    )
    percentile_entries = explode(
        map_from_arrays(lit(list(percentiles)), "value")
    ).alias("percentile", "feature_value")
    unpivoted = unpivot_features(cluster_stats, "cluster", "customers").select(
        "*", percentile_entries
    )
    return unpivoted.select(
        "cluster", "feature", "percentile", "customers", "feature_value"
    )
