"""Streaming job that matches incoming enrollments to segments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, lit

from peerlift.config import DateRange, RunConfig
from peerlift.functions.dates import to_day
from peerlift.operators.frames import filter_by_period, normalize_columns
from peerlift.operators.matching import SegmentCenters, match_enrollments
from peerlift.schemas import DOUBLE, LONG, ROSTER, build_schema
from peerlift.sources.tables import ParquetTable
from peerlift.streaming.jobs import StreamJob, deduplicate_stream

ENROLLMENT_MATCHES = build_schema(
    ROSTER, assigned_cluster=LONG, distance=DOUBLE, batch=LONG
)


class EnrollmentMatching(StreamJob):
    """Matches each distinct `roster` enrollment to its nearest profile and appends it to `enrollment_matches`.

    A match depends only on the customer's own rides in the lookback window before that enrollment, so it
    never needs updating when other enrollments arrive.
    """

    name = "enrollment_matches"

    def __init__(
        self,
        roster: DataFrame,
        rides: DataFrame,
        profiles: DataFrame,
        output: str,
        config: RunConfig,
    ) -> None:
        settings = {
            "lookback_days": config.lookback_days,
            "default_segment": config.default_segment,
        }
        super().__init__(
            deduplicate_stream(roster.dropna(subset=ROSTER.names), ROSTER.names),
            output,
            settings,
        )
        self.rides = rides
        self.centers = SegmentCenters.from_profiles(
            self.pinned("profiles", normalize_columns(profiles))
        )
        self.config = config
        self.table = ParquetTable(
            self.spark, output, self.name, ENROLLMENT_MATCHES, partition_by=["batch"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        lookback_days = self.config.lookback_days
        joining_date = to_day("joining_date")
        period = DateRange(
            *batch_df.agg(
                date_sub(F.min(joining_date), lookback_days), F.max(joining_date)
            ).first()
        )
        rides = filter_by_period(self.rides, period)
        matches = match_enrollments(
            rides, batch_df, self.centers, lookback_days, self.config.default_segment
        )
        self.table.replace_partition(
            matches.withColumn("batch", lit(batch_id)), batch_id
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("batch")
