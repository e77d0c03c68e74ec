"""The six stages of the daily run. Each overwrites its tables and returns the stored result.

Stages 1, 4 and 5 skip the write when their result is empty, as does stage 3 when the roster's customers have
no rides at all. This keeps the previous run's table available to readers. These stages still return the empty
result, so downstream stages never pick up stale rows.
"""

from pyspark.sql import DataFrame, SparkSession

from peerlift import schemas
from peerlift.config import BATCH_ROWS, RunConfig
from peerlift.operators.attribution import attribute_lift, label_target_days
from peerlift.operators.baseline import build_segment_daily_baseline
from peerlift.operators.cohort import Cohort
from peerlift.operators.enrollment import cohort_rides
from peerlift.operators.features import build_cohort_features, build_customer_features
from peerlift.operators.frames import (
    conform_to_schema,
    conform_rides,
    filter_by_period,
    create_empty_df,
)
from peerlift.operators.matching import SegmentCenters
from peerlift.operators.segments import profile_segments, segment_customers
from peerlift.session import materialize
from peerlift.sources.tables import ParquetTable

TABLE_SCHEMAS = {
    "population_rides": schemas.RIDES,
    "customer_segments": schemas.CUSTOMER_SEGMENTS,
    "segment_profiles": schemas.SEGMENT_PROFILES,
    "target_segments": schemas.TARGET_SEGMENTS,
    "target_daily": schemas.TARGET_DAILY,
    "segment_baseline": schemas.SEGMENT_BASELINE,
    "attribution": schemas.ATTRIBUTION,
}
TABLE_NAMES = tuple(TABLE_SCHEMAS)


class PipelineStages:
    """The seven tables under the `output` folder and the stages that populate them.

    `rows_per_file` caps the rows per file for the two tables batch-loaded downstream: population and target days.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        config: RunConfig,
        rows_per_file: int = BATCH_ROWS,
    ) -> None:
        def get_table(name: str, rows_per_file: int = 0) -> ParquetTable:
            return ParquetTable(
                spark, output, name, TABLE_SCHEMAS[name], rows_per_file=rows_per_file
            )

        self.spark = spark
        self.config = config
        self.population = get_table("population_rides", rows_per_file)
        self.segments = get_table("customer_segments")
        self.profiles = get_table("segment_profiles")
        self.target_segments = get_table("target_segments")
        self.target_daily = get_table("target_daily", rows_per_file)
        self.baseline = get_table("segment_baseline")
        self.attribution = get_table("attribution")

    def store_population(self, rides: DataFrame) -> DataFrame:
        """Stage 1: snapshot the lookback window of the ride log so all downstream stages read the same rows."""
        return self.population.replace(
            filter_by_period(conform_rides(rides), self.config.window), skip_empty=True
        )

    def store_segments(self, population: DataFrame) -> DataFrame:
        """Stage 2: fit the segments and store the labels and profiles. An empty population raises an error."""
        return self.store_labels(
            segment_customers(build_customer_features(population), self.config)
        )

    def store_labels(self, labelled_features: DataFrame) -> DataFrame:
        """Store labelled features, then profiles computed from the stored rows to keep both tables consistent."""
        segments = self.segments.replace(labelled_features)
        self.profiles.replace(profile_segments(segments))
        return segments

    def store_given_segments(
        self, segments: DataFrame, profiles: DataFrame
    ) -> DataFrame:
        """Stage 2 without fitting: store an existing model, which may come from the tables being overwritten."""
        segments = materialize(
            conform_to_schema(
                segments,
                self.segments.schema,
                "the labels",
                schemas.SEGMENT_LABELS.names,
            )
        )
        profiles = materialize(
            conform_to_schema(
                profiles,
                self.profiles.schema,
                "the profiles",
                schemas.FEATURE_PROFILES.names,
            )
        )
        self.profiles.replace(profiles)
        return self.segments.replace(segments)

    def store_target_segments(self, cohort: Cohort, profiles: DataFrame) -> DataFrame:
        """Stage 3: match enrolled customers to segment profiles by their pre-enrollment behavior."""
        matched = SegmentCenters.from_profiles(profiles).label(
            build_cohort_features(cohort), "assigned_cluster"
        )
        if (
            matched.isEmpty()
            and cohort_rides(cohort.rides, cohort.roster, cohort.period).isEmpty()
        ):
            return create_empty_df(self.spark, self.target_segments.schema)
        return self.target_segments.replace(matched)

    def store_target_daily(
        self, cohort: Cohort, target_segments: DataFrame
    ) -> DataFrame:
        """Stage 4: aggregate each enrolled customer's post-enrollment activity by day."""
        target_daily = label_target_days(
            cohort.days_after(), target_segments, self.config.default_segment
        )
        if not cohort.has_days_after():
            return create_empty_df(self.spark, self.target_daily.schema)
        return self.target_daily.replace(target_daily)

    def store_baseline(self, population: DataFrame, segments: DataFrame) -> DataFrame:
        """Stage 5: average each segment's activity per day."""
        baseline = build_segment_daily_baseline(
            population, segments, self.config.default_segment
        )
        return self.baseline.replace(materialize(baseline), skip_empty=True)

    def store_attribution(
        self, target_daily: DataFrame, baseline: DataFrame
    ) -> DataFrame:
        """Stage 6: split target customers' activity into incremental and organic."""
        return self.attribution.replace(attribute_lift(target_daily, baseline))
