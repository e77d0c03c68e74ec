"""Backfill features and attribution for past run dates.

Consecutive runs read mostly the same rides, so several runs are batched into each scan of the ride log.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, last_day, least, lit, trunc

from peerlift.config import DateRange, RunConfig
from peerlift.functions.dates import to_day
from peerlift.functions.lift import segment_or_default
from peerlift.operators.activity import customer_days
from peerlift.operators.attribution import attribute_lift, target_daily_activity
from peerlift.operators.baseline import build_baseline_from_daily_totals
from peerlift.operators.features import build_features_by_run_date
from peerlift.operators.frames import filter_by_period
from peerlift.operators.matching import SegmentCenters
from peerlift.schemas import (
    ATTRIBUTION,
    CUSTOMER_COL,
    CUSTOMER_FEATURES,
    DATE,
    DAY_TOTALS,
    FEATURE_COLUMNS,
    LONG,
    build_schema,
)
from peerlift.session import materialize
from peerlift.sources.tables import ParquetTable, backfill_partitions

FEATURE_HISTORY = build_schema(
    run_date=DATE,
    customer_request_id=LONG,
    **{name: CUSTOMER_FEATURES[name].dataType for name in FEATURE_COLUMNS},
)
ATTRIBUTION_HISTORY = build_schema(ATTRIBUTION, run_date=DATE)


def weekly_run_dates(config: RunConfig) -> list[date]:
    """Return weekly dates ending on the run date whose lookback windows lie entirely within the history."""
    earliest = config.history_start + timedelta(days=config.lookback_days)
    return [
        day
        for day in config.history.days()
        if day >= earliest and (config.run_date - day).days % 7 == 0
    ]


def backfill_features(
    rides: DataFrame,
    run_dates: Sequence[date],
    output: str,
    lookback_days: int = 56,
    runs_per_pass: int = 26,
    redo: bool = False,
) -> DataFrame:
    """Write point-in-time features partitioned by run date, and return the rows for `run_dates`.

    No row depends on a ride that was created or loaded after its run date, so the table is safe for
    backtests. Completed run dates are skipped unless `redo` is set.
    """
    table = ParquetTable(
        rides.sparkSession,
        output,
        "feature_history",
        FEATURE_HISTORY,
        partition_by=["run_date"],
    )

    def compute_features(dates: Sequence[date]) -> DataFrame:
        available_date = greatest(to_day("created_date"), to_day("loaded_at"))
        rides_in_range = filter_by_period(
            rides, _get_backfill_range(dates, lookback_days)
        ).withColumn("known_on", available_date)
        daily_totals = customer_days(
            rides_in_range, keys=(CUSTOMER_COL, "known_on")
        ).select(CUSTOMER_COL, "known_on", *DAY_TOTALS.names)
        return build_features_by_run_date(
            materialize(daily_totals), dates, lookback_days, known_on="known_on"
        )

    backfill_partitions(
        table,
        dict.fromkeys(run_dates, f"{lookback_days} days back"),
        compute_features,
        runs_per_pass,
        redo,
    )
    return table.read(run_dates)


def backfill_attribution(
    rides: DataFrame,
    roster: DataFrame,
    profiles: DataFrame,
    target_segments: DataFrame,
    output: str,
    config: RunConfig,
    months_per_pass: int = 6,
    redo: bool = False,
) -> DataFrame:
    """Write attribution for the full history, partitioned by month, and return it with each row's `run_date`.

    Current labels may not reflect past behavior, so they are recomputed per month: a run on the month's
    last day assigns each customer the nearest profile based on that run's lookback window. Completed months
    are skipped unless `redo` is set; to reprocess only some months, narrow the history in `config` to them.
    """
    schema = build_schema(ATTRIBUTION_HISTORY, month=DATE)
    table = ParquetTable(
        rides.sparkSession,
        output,
        "attribution_history",
        schema,
        partition_by=["month"],
    )
    centers = SegmentCenters.from_profiles(profiles)
    month_ranges = {
        month.first.replace(day=1): month for month in config.history.months()
    }

    def compute_attribution(months: Sequence[date]) -> DataFrame:
        run_dates = [month_ranges[month].last for month in months]

        def with_run_date(df: DataFrame, date_col: str) -> DataFrame:
            run_date = least(last_day(date_col), lit(config.run_date))
            return df.withColumn("run_date", run_date).filter(
                col("run_date").isin(run_dates)
            )

        period = DateRange(month_ranges[min(months)].first, max(run_dates))
        scan_range = DateRange(
            min(
                period.first, _get_backfill_range(run_dates, config.lookback_days).first
            ),
            period.last,
        )
        daily_totals = materialize(customer_days(filter_by_period(rides, scan_range)))
        labels = centers.label(
            build_features_by_run_date(daily_totals, run_dates, config.lookback_days)
        )
        labeled_totals = (
            with_run_date(daily_totals, "day")
            .join(
                labels.select("run_date", CUSTOMER_COL, "cluster"),
                ["run_date", CUSTOMER_COL],
                "left",
            )
            .withColumn(
                "cluster", segment_or_default("cluster", config.default_segment)
            )
        )
        target_daily = target_daily_activity(
            rides, roster, target_segments, period, config.default_segment
        )
        attributed = with_run_date(
            attribute_lift(
                target_daily, build_baseline_from_daily_totals(labeled_totals)
            ),
            "created_date",
        )
        return attributed.withColumn("month", trunc("created_date", "month"))

    settings = (
        f"{config.lookback_days} days back, default segment {config.default_segment}"
    )
    partition_settings = {
        month: f"{date_range}, {settings}" for month, date_range in month_ranges.items()
    }
    backfill_partitions(
        table, partition_settings, compute_attribution, months_per_pass, redo
    )
    return table.read(month_ranges).drop("month")


def _get_backfill_range(run_dates: Sequence[date], lookback_days: int) -> DateRange:
    return DateRange(min(run_dates) - timedelta(days=lookback_days), max(run_dates))
