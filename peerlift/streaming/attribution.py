"""Streaming jobs that incrementally update the baseline and attribution tables.

Each micro-batch writes only changed rows. Commits are ordered so that each table is computed from the batch
and from tables that do not include it yet, which makes it safe to retry a partially committed batch.
"""

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, isnotnull, isnull, lit

from peerlift.config import ONE_DAY, DateRange, RunConfig
from peerlift.functions.columns import total
from peerlift.functions.dates import to_day
from peerlift.functions.lift import round_baseline
from peerlift.operators.activity import customer_days, with_segment
from peerlift.operators.attribution import (
    AVERAGE_COLUMNS,
    Campaign,
    attribute_lift,
    target_daily_activity,
)
from peerlift.operators.baseline import with_averages
from peerlift.operators.cohort import MaterializedSpans, count_enrollments
from peerlift.operators.enrollment import spans_after_enrollment
from peerlift.operators.frames import filter_by_period
from peerlift.operators.joins import lookup_join
from peerlift.schemas import (
    ATTRIBUTION,
    CUSTOMER_COL,
    DATE,
    LONG,
    REQUIRED_RIDE_COLUMNS,
    TARGET_DAILY,
    build_schema,
)
from peerlift.session import get_broadcast_limit, materialize
from peerlift.sources.updates import ChangeLog
from peerlift.streaming.jobs import StreamJob
from peerlift.streaming.target_daily import TARGET_AGGREGATIONS, TARGET_KEY

SEGMENT_DAY_KEY = ["created_date", "cluster"]
ASSIGNED_SEGMENT_DAY_KEY = ["created_date", "assigned_cluster"]
SEGMENT_AGGREGATIONS = dict.fromkeys(
    ["total_rides", "total_requests", "unique_customers"], F.sum
)
SEGMENT_TOTALS = build_schema(
    created_date=DATE, cluster=LONG, **dict.fromkeys(SEGMENT_AGGREGATIONS, LONG)
)
ACTIVE_DAYS = build_schema(created_date=DATE, customer_request_id=LONG)


class _RunningBaseline:
    """Incremental baseline state: daily `totals` per segment and the `active` customer-days already counted."""

    def __init__(self, segments: DataFrame, path: str, default_segment: int) -> None:
        self.segments = segments
        self.default_segment = default_segment
        self.totals = ChangeLog(
            segments.sparkSession,
            path,
            SEGMENT_TOTALS,
            SEGMENT_DAY_KEY,
            SEGMENT_AGGREGATIONS,
        )
        self.active = ChangeLog(
            segments.sparkSession, f"{path}_customers", ACTIVE_DAYS, ACTIVE_DAYS.names
        )

    def new_days(
        self, rides: DataFrame, max_rows: int, keep: Column | None = None
    ) -> DataFrame:
        """Aggregate a batch by customer and day, adding `cluster` and an `is_new` flag for unseen customer-days.

        Args:
            max_rows: An upper bound on the number of rides.
            keep: A date predicate that all of the rides satisfy.
        """
        daily_totals = customer_days(rides).withColumnRenamed("day", "created_date")
        keys = ACTIVE_DAYS.names
        existing = self.active.changes(keep)
        # The semi-join pre-filter only helps if broadcast. Otherwise it causes the shuffle it is meant to avoid.
        if max_rows <= get_broadcast_limit(rides.sparkSession):
            existing = lookup_join(
                existing, daily_totals.select(keys), keys, "left_semi", max_rows
            )
        flagged = daily_totals.join(
            existing.select(*keys, lit(True).alias("is_known")), keys, "left"
        )
        labelled = with_segment(flagged, self.segments, "cluster", self.default_segment)
        is_new = isnotnull(CUSTOMER_COL) & isnull("is_known")
        return materialize(
            labelled.select(
                *keys, "cluster", "rides", "requests", is_new.alias("is_new")
            )
        )

    def additions(self, daily_totals: DataFrame) -> DataFrame:
        """Aggregate `daily_totals` into deltas per segment and day, with the input row count as `customer_days`."""
        agg_exprs = F.sum("rides"), F.sum("requests"), count_if("is_new"), count("*")
        return (
            daily_totals.groupBy(SEGMENT_DAY_KEY)
            .agg(*agg_exprs)
            .toDF(*SEGMENT_TOTALS.names, "customer_days")
        )

    def commit(
        self,
        daily_totals: DataFrame,
        deltas: DataFrame,
        batch_id: int,
        keep: Column | None = None,
        note: str | None = None,
    ) -> None:
        self.totals.append(deltas, batch_id, keep)
        self.active.append(daily_totals.filter("is_new"), batch_id, keep, note)


class BaselineStream(StreamJob):
    """Maintains `live_baseline`, the segment baseline of all rides processed so far, using exact counts."""

    name = "live_baseline"

    def __init__(
        self, rides: DataFrame, segments: DataFrame, output: str, config: RunConfig
    ) -> None:
        super().__init__(
            filter_by_period(rides, config.window).select(*REQUIRED_RIDE_COLUMNS),
            output,
            config,
        )
        self.baseline = _RunningBaseline(
            self.pinned("segments", segments), self.path, config.default_segment
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_totals = self.baseline.new_days(batch_df, batch_df.count())
        self.baseline.commit(
            daily_totals, self.baseline.additions(daily_totals), batch_id
        )

    def result(self) -> DataFrame:
        return with_averages(self.baseline.totals.read())


class AttributionStream(StreamJob):
    """Maintains `live_attribution`, the attribution table for a `campaign` with streaming rides.

    Each batch recomputes the rows of targets with rides in that batch. Any customer's ride can also change a
    rounded baseline; only then are all target rows for that day and segment recomputed.
    """

    name = "live_attribution"

    def __init__(self, campaign: Campaign, output: str) -> None:
        super().__init__(
            self._relevant_rides(campaign),
            output,
            self._relevant_settings(campaign.config),
        )
        self.config = campaign.config
        self.roster = self.pinned("roster", campaign.roster)
        self.target_segments = self.pinned("target_segments", campaign.target_segments)
        segments = self.pinned("segments", campaign.segments)
        self.baseline = _RunningBaseline(
            segments, f"{self.path}_baseline", self.config.default_segment
        )
        self.table = ChangeLog(self.spark, self.path, ATTRIBUTION, TARGET_KEY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._absorb(batch_df, batch_df.count(), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()

    def _relevant_rides(self, campaign: Campaign) -> DataFrame:
        return campaign.population().select(*REQUIRED_RIDE_COLUMNS)

    def _relevant_settings(self, config: RunConfig) -> object:
        return config

    def _history(self) -> DateRange:
        return self.config.attributed_days

    @cached_property
    def _spans(self) -> MaterializedSpans:
        """Post-enrollment spans, snapshotted on the first batch, once the settings they depend on are fixed."""
        spans = self.pinned(
            "spans", spans_after_enrollment(self.roster, self._history())
        )
        return MaterializedSpans(spans, count_enrollments(self.roster))

    def _absorb(
        self,
        rides: DataFrame,
        max_rows: int,
        batch_id: int,
        keep: Column | None = None,
        note: str | None = None,
    ) -> None:
        daily_totals = self.baseline.new_days(rides, max_rows, keep)
        deltas = materialize(self.baseline.additions(daily_totals))
        if not self.table.has_batch(batch_id):
            self.table.append(self._restated(rides, deltas), batch_id, keep, note)
        self.baseline.commit(daily_totals, deltas, batch_id, keep, note)

    def _restated(self, rides: DataFrame, deltas: DataFrame) -> DataFrame:
        """Compute the attribution rows to upsert for a batch."""
        totals = self.baseline.totals
        all_deltas = totals.changes().unionByName(deltas, allowMissingColumns=True)
        baseline = materialize(with_averages(totals.combine(all_deltas)))
        changed_baselines = _round_baseline(baseline).subtract(
            _round_baseline(with_averages(totals.read()))
        )

        labels = self.target_segments
        default = self.config.default_segment
        added = materialize(
            target_daily_activity(
                rides, self.roster, labels, self._history(), default, self._spans
            )
        )
        max_added_rows, max_changed_rows = deltas.agg(
            total("customer_days"), count("*")
        ).first()
        existing = _with_match_flag(
            self.table.changes(), "rode", added, TARGET_KEY, max_added_rows
        )
        existing = _with_match_flag(
            existing,
            "moved",
            changed_baselines,
            ASSIGNED_SEGMENT_DAY_KEY,
            max_changed_rows,
        )
        affected = self.table.combine(
            existing.filter(col("rode") | col("moved"))
        ).select(TARGET_DAILY.names)
        agg_exprs = [
            agg_func(name).alias(name) for name, agg_func in TARGET_AGGREGATIONS.items()
        ]
        return attribute_lift(
            affected.unionByName(added).groupBy(TARGET_KEY).agg(*agg_exprs), baseline
        )


class SlidingAttribution(AttributionStream):
    """Maintains `sliding_attribution`, using the latest `loaded_at` in the stream as the run date.

    The campaign's configured run date is ignored. Future-dated rides are aggregated immediately but appear only
    once the run date reaches them. Whenever the run date advances, compaction drops expired days from all tables.
    """

    name = "sliding_attribution"

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # This table is committed last, so every other table has already reached its run date.
        committed_date = self.baseline.active.note()
        latest_date = greatest(
            F.max(to_day("loaded_at")), lit(committed_date).cast(DATE)
        )
        run_date, row_count = batch_df.agg(latest_date, count("*")).first()
        if run_date is None:
            raise ValueError(
                "The run date follows loaded_at, which none of the first rides has"
            )
        window_start = DateRange.trailing(run_date, self.config.lookback_days).first
        is_unexpired = to_day("created_date") >= window_start
        keep = None if run_date.isoformat() == committed_date else is_unexpired
        self._absorb(
            batch_df.filter(is_unexpired),
            row_count,
            batch_id,
            keep,
            note=run_date.isoformat(),
        )

    def result(self) -> DataFrame:
        run_date = lit(self.table.note()).cast(DATE)
        return (
            self.table.read()
            .filter(col("created_date") <= run_date)
            .withColumn("run_date", run_date)
        )

    def _relevant_rides(self, campaign: Campaign) -> DataFrame:
        return campaign.rides.select(*REQUIRED_RIDE_COLUMNS, "loaded_at")

    def _relevant_settings(self, config: RunConfig) -> object:
        return {
            name: getattr(config, name)
            for name in ("lookback_days", "history_start", "default_segment")
        }

    def _history(self) -> DateRange:
        return DateRange(self.config.history_start, date.max - ONE_DAY)


def _with_match_flag(
    df: DataFrame, flag_col: str, lookup: DataFrame, keys: list[str], lookup_size: int
) -> DataFrame:
    """Add `flag_col`, which is true for rows that match `lookup` on `keys` and null otherwise."""
    return lookup_join(
        df, lookup.select(*keys, lit(True).alias(flag_col)), keys, "left", lookup_size
    )


def _round_baseline(baseline: DataFrame) -> DataFrame:
    averages = [
        round_baseline(name).alias(f"rounded_{name}")
        for name in AVERAGE_COLUMNS.values()
    ]
    return baseline.select(
        "created_date", col("cluster").alias("assigned_cluster"), *averages
    )
