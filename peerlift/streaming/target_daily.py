"""Post-enrollment daily totals computed from ride and enrollment streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from peerlift.config import DateRange, RunConfig
from peerlift.functions.dates import month_start, to_day
from peerlift.operators.attribution import (
    aggregate_post_enrollment_days,
    label_target_days,
)
from peerlift.operators.enrollment import deduplicate_roster, rides_after_enrollment
from peerlift.operators.frames import filter_by_period
from peerlift.schemas import (
    CUSTOMER_COL,
    DATE,
    LONG,
    REQUIRED_RIDE_COLUMNS,
    RIDES,
    ROSTER,
    TARGET_DAILY,
    build_schema,
)
from peerlift.sources.tables import ParquetTable
from peerlift.sources.updates import ChangeLog
from peerlift.streaming.jobs import StreamJob

SEEN_RIDES = build_schema(
    **{name: RIDES[name].dataType for name in REQUIRED_RIDE_COLUMNS},
    batch=LONG,
    month=DATE
)
SEEN_ENROLLMENTS = build_schema(ROSTER, batch=LONG)

TARGET_KEY = ["created_date", CUSTOMER_COL]
TARGET_AGGREGATIONS = {
    "assigned_cluster": F.max,
    "rides": F.sum,
    "requests": F.sum,
    "joining_date": F.max,
}


class TargetDailyStream(StreamJob):
    """Maintains `live_target_daily`, the target daily table for all rides and enrollments processed so far.

    A backdated enrollment can arrive for any customer, so the full ride history must be retained. That is
    too much state for a stream-stream join, so rides are stored in a table instead. Each batch joins its
    rides to all enrollments, and its new enrollments to rides from previous batches. Only the second join
    reads previous rides, and it scans only the month partitions it needs.
    """

    name = "live_target_daily"

    def __init__(
        self,
        rides: DataFrame,
        roster: DataFrame,
        target_segments: DataFrame,
        output: str,
        config: RunConfig,
    ) -> None:
        valid_rides = (
            filter_by_period(rides, config.history)
            .select(*REQUIRED_RIDE_COLUMNS)
            .dropna(subset=CUSTOMER_COL)
        )
        events = valid_rides.unionByName(
            roster.select(ROSTER.names).dropna(), allowMissingColumns=True
        )
        super().__init__(events, output, config)
        self.target_segments = self.pinned("target_segments", target_segments)
        self.config = config
        self.rides = ParquetTable(
            self.spark, output, "seen_rides", SEEN_RIDES, ["batch", "month"]
        )
        self.enrollments = ParquetTable(
            self.spark, output, "seen_enrollments", SEEN_ENROLLMENTS, ["batch"]
        )
        self.table = ChangeLog(
            self.spark, self.path, TARGET_DAILY, TARGET_KEY, TARGET_AGGREGATIONS
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._remember(batch_df.withColumn("batch", lit(batch_id)), batch_id)
        daily_totals = aggregate_post_enrollment_days(self._newly_counted(batch_id))
        self.table.append(
            label_target_days(
                daily_totals, self.target_segments, self.config.default_segment
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def _remember(self, batch_df: DataFrame, batch_id: int) -> None:
        rides = batch_df.dropna(subset=CUSTOMER_COL).withColumn(
            "month", month_start("created_date")
        )
        self.rides.replace_partition(rides, batch_id)
        previous_enrollments = self.enrollments.read().filter(col("batch") < batch_id)
        new_enrollments = (
            deduplicate_roster(batch_df)
            .dropna()
            .join(previous_enrollments, ROSTER.names, "left_anti")
        )
        self.enrollments.replace_partition(
            new_enrollments.withColumn("batch", lit(batch_id)), batch_id
        )

    def _newly_counted(self, batch_id: int) -> DataFrame:
        """Return rides with the number of enrollments they match for the first time in this batch."""
        history = self.config.history
        matched_rides = rides_after_enrollment(
            self.rides.read([batch_id]), self.enrollments.read(), history
        )
        new_enrollments = self.enrollments.read([batch_id])
        [min_date] = new_enrollments.agg(F.min(to_day("joining_date"))).first()
        if min_date is None or min_date > history.last:
            return matched_rides
        previous_rides = self.rides.read().filter(
            (col("batch") < batch_id) & (col("month") >= min_date.replace(day=1))
        )
        backfill_period = DateRange(max(min_date, history.first), history.last)
        return matched_rides.unionByName(
            rides_after_enrollment(previous_rides, new_enrollments, backfill_period)
        )
