"""Split enrolled customers' daily activity into incremental and organic components.

This is a heuristic attribution, not a causal estimate. Negative differences are clipped to 0, so noise
alone appears as lift; `peerlift.analysis.lift_checks` measures this bias.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    map_from_entries,
    struct,
    try_element_at,
)

from peerlift.config import DateRange, RunConfig
from peerlift.functions.dates import to_day
from peerlift.functions.lift import incremental, organic, round_baseline
from peerlift.operators.activity import customer_days, with_segment
from peerlift.operators.baseline import build_segment_daily_baseline
from peerlift.operators.cohort import Cohort, MaterializedSpans
from peerlift.operators.frames import conform_to_schema, filter_by_period
from peerlift.operators.joins import lookup_join
from peerlift.schemas import ATTRIBUTION, SEGMENT_BASELINE, TARGET_DAILY
from peerlift.session import materialize

AVERAGE_COLUMNS = {
    "rides": "avg_rides_per_customer",
    "requests": "avg_requests_per_customer",
}


def aggregate_post_enrollment_days(post_enrollment_rides: DataFrame) -> DataFrame:
    """Aggregate the output of `rides_after_enrollment` to daily totals, with the latest preceding enrollment date."""
    latest_joining_date = to_day(F.max("joining_date")).alias("joining_date")
    return customer_days(
        post_enrollment_rides, weight="enrollments", also=[latest_joining_date]
    )


def label_target_days(
    daily_totals: DataFrame, target_segments: DataFrame, default_segment: int = 0
) -> DataFrame:
    """Add segments to daily totals that include `joining_date`, and select the target daily columns."""
    labelled_days = with_segment(
        daily_totals, target_segments, "assigned_cluster", default_segment
    )
    return labelled_days.withColumnRenamed("day", "created_date").select(
        TARGET_DAILY.names
    )


def target_daily_activity(
    rides: DataFrame,
    roster: DataFrame,
    target_segments: DataFrame,
    period: DateRange,
    default_segment: int = 0,
    spans: MaterializedSpans | None = None,
) -> DataFrame:
    """Compute each enrolled customer's daily post-enrollment rides and requests in `period`, with their segment."""
    return label_target_days(
        Cohort(rides, roster, period, spans=spans).days_after(),
        target_segments,
        default_segment,
    )


def join_baseline(
    target_daily: DataFrame, baseline: DataFrame, keep_all_days: bool = False
) -> DataFrame:
    """Join the baseline averages and `unique_customers` by day and segment, with nulls for unmatched segments.

    Days without a baseline for any segment are dropped unless `keep_all_days` is set. The baseline is
    aggregated into one map per day, so a single small join both filters the days and supplies the values.
    Dates and numbers that a database returned as strings are cast to their schema types.
    """
    required_cols = ["created_date", "cluster", *AVERAGE_COLUMNS.values()]
    baseline_df = materialize(
        conform_to_schema(
            baseline, SEGMENT_BASELINE, "the baseline", required=required_cols
        )
    )
    map_entry = struct("cluster", struct(*AVERAGE_COLUMNS.values(), "unique_customers"))
    lookup_df = baseline_df.groupBy("created_date").agg(
        map_from_entries(collect_list(map_entry)).alias("by_segment")
    )

    target_df = conform_to_schema(target_daily, TARGET_DAILY, "the target daily table")
    joined_df = lookup_join(
        target_df,
        lookup_df,
        ["created_date"],
        "left" if keep_all_days else "inner",
        baseline_df.count(),
    )
    segment_baseline = try_element_at("by_segment", "assigned_cluster")
    return joined_df.withColumn("own", segment_baseline).select(
        *TARGET_DAILY.names, "own.*"
    )


def split_incremental_and_organic(target_with_baseline: DataFrame) -> DataFrame:
    """Round the baseline averages and split rides and requests into incremental (above baseline) and organic."""
    is_pre_enrollment = col("created_date") < col("joining_date")
    columns = {}
    for measure, avg_col in AVERAGE_COLUMNS.items():
        columns[avg_col] = round_baseline(avg_col)
        columns[f"incremental_{measure}"] = incremental(
            measure, columns[avg_col], is_pre_enrollment
        )
        columns[f"organic_{measure}"] = organic(
            measure, columns[f"incremental_{measure}"]
        )
    return target_with_baseline.withColumns(columns)


def attribute_lift(
    target_daily: DataFrame, baseline: DataFrame, keep_all_days: bool = False
) -> DataFrame:
    """Build the attribution table by comparing daily target activity with the matching segment baseline."""
    return split_incremental_and_organic(
        join_baseline(target_daily, baseline, keep_all_days)
    ).select(ATTRIBUTION.names)


@dataclass(frozen=True)
class Campaign:
    """Attribution inputs: a ride log, a roster and precomputed segment labels for their customers."""

    rides: DataFrame
    roster: DataFrame
    segments: DataFrame
    target_segments: DataFrame
    config: RunConfig

    def population(self) -> DataFrame:
        return filter_by_period(self.rides, self.config.window)

    def labelled_days(self) -> DataFrame:
        """Return the population's daily totals with each customer's `cluster`."""
        return with_segment(
            customer_days(self.population()),
            self.segments,
            "cluster",
            self.config.default_segment,
        )

    def baseline(self) -> DataFrame:
        return build_segment_daily_baseline(
            self.population(), self.segments, self.config.default_segment
        )

    def target_daily(self, period: DateRange | None = None) -> DataFrame:
        """Return daily target activity in `period`, which defaults to the days that can have a baseline."""
        period = period or self.config.attributed_days
        return target_daily_activity(
            self.rides,
            self.roster,
            self.target_segments,
            period,
            self.config.default_segment,
        )

    def attribution(self) -> DataFrame:
        return attribute_lift(self.target_daily(), self.baseline())
