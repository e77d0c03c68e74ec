"""Input tables and intermediate results shared by the queries."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from peerlift import schemas
from peerlift.config import DateRange, RunConfig
from peerlift.operators.activity import customer_days, with_segment
from peerlift.operators.attribution import Campaign
from peerlift.operators.cohort import Cohort
from peerlift.operators.features import build_cohort_features, build_customer_features
from peerlift.operators.frames import filter_by_period
from peerlift.operators.matching import SegmentCenters
from peerlift.operators.outliers import drop_outliers
from peerlift.plans.stages import PipelineStages
from peerlift.session import new_checkpoint_path
from peerlift.sources.inputs import read_parquet, read_rides

DEFAULT_CONFIG = RunConfig(run_date=date(2025, 2, 5))


@dataclass(frozen=True)
class Dataset:
    """The `<name>.parquet` tables in `folder`, each loaded lazily on first access."""

    spark: SparkSession
    folder: str
    config: RunConfig = DEFAULT_CONFIG

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str, schema: StructType) -> DataFrame:
        return read_parquet(self.spark, self.path(name), schema)

    def rides_in(self, period: DateRange) -> DataFrame:
        return filter_by_period(self._log, period)

    @cached_property
    def _log(self) -> DataFrame:
        return read_rides(self.spark, self.path("rides"))

    @cached_property
    def rides(self) -> DataFrame:
        """The full ride log. All columns are required, including the metadata columns."""
        return read_rides(self.spark, self.path("rides"), required=schemas.RIDES.names)

    @cached_property
    def population(self) -> DataFrame:
        """The rides in the lookback window."""
        return self.rides_in(self.config.window)

    @cached_property
    def history(self) -> DataFrame:
        """The rides from the start of the history through the run date."""
        return self.rides_in(self.config.history)

    @cached_property
    def roster(self) -> DataFrame:
        return self.table("roster", schemas.ROSTER)

    @cached_property
    def extract(self) -> DataFrame:
        return self.table("ride_extract", schemas.RIDE_EXTRACT)

    @cached_property
    def segments(self) -> DataFrame:
        return self.table("stored_segments", schemas.SEGMENT_LABELS)

    @cached_property
    def target_segments(self) -> DataFrame:
        return self.table("stored_target_segments", schemas.TARGET_LABELS)

    @cached_property
    def profiles(self) -> DataFrame:
        return self.table("stored_profiles", schemas.FEATURE_PROFILES)

    @cached_property
    def centers(self) -> SegmentCenters:
        return SegmentCenters.from_profiles(self.profiles)

    @cached_property
    def labelled_days(self) -> DataFrame:
        """Daily totals per customer in the lookback window, with the stored `cluster` label."""
        return with_segment(
            customer_days(self.population),
            self.segments,
            "cluster",
            self.config.default_segment,
        )

    @cached_property
    def features(self) -> DataFrame:
        return build_customer_features(self.population)

    @cached_property
    def earlier_features(self) -> DataFrame:
        return build_customer_features(self.rides_in(self.config.earlier_window))

    @cached_property
    def kept_features(self) -> DataFrame:
        """Customer features with outliers removed."""
        return drop_outliers(self.features, self.config.outlier_threshold)

    @cached_property
    def cohort(self) -> Cohort:
        return Cohort(self.history, self.roster, self.config.history)

    @cached_property
    def target_features(self) -> DataFrame:
        return build_cohort_features(self.cohort)

    @cached_property
    def campaign(self) -> Campaign:
        """The campaign built from the rides, the roster and the stored segment labels."""
        rides = self.rides_in(self.config.needed_days)
        return Campaign(
            rides, self.roster, self.segments, self.target_segments, self.config
        )

    @cached_property
    def output(self) -> str:
        """A new folder in shared storage for a query's intermediate tables."""
        return new_checkpoint_path(self.spark, "query")

    @cached_property
    def stages(self) -> PipelineStages:
        return PipelineStages(self.spark, self.output, self.config)
