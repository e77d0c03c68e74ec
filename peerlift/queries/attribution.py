"""Queries that produce the attribution table and its upstream tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from peerlift.config import ONE_DAY, RunConfig
from peerlift.plans import backfill
from peerlift.plans.daily_run import DailyRun, Retries
from peerlift.plans.reruns import filter_loaded_as_of, republish
from peerlift.queries import sql
from peerlift.queries.dataset import DEFAULT_CONFIG, Dataset
from peerlift.schemas import CUSTOMER_COL


def daily_lift_run(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Run all six stages, refitting the segments, and return the stored attribution table."""
    data = Dataset(spark, folder, config)
    daily_run = DailyRun(
        data.rides_in(config.needed_days),
        data.roster,
        data.output,
        config,
        Retries(delay_seconds=5),
    )
    return daily_run.run()["attribution"]


def target_daily_activity(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Stage 4: store each enrolled customer's rides and requests per day after enrollment."""
    data = Dataset(spark, folder, config)
    return data.stages.store_target_daily(data.cohort, data.target_segments)


TARGET_DAILY_ACTIVITY_SQL = sql.target_daily_query(sql.enrolled_rides(">"))


def segment_daily_baseline(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Stage 5: store each segment's daily rides and requests per active customer."""
    data = Dataset(spark, folder, config)
    return data.stages.store_baseline(
        data.stages.store_population(data.population), data.segments
    )


SEGMENT_DAILY_BASELINE_SQL = sql.baseline_query(sql.labelled_rides())


def attribute_lift(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Stage 6: split the stored daily target activity into incremental and organic using the stored baseline."""
    data = Dataset(spark, folder, config)
    target_daily = data.stages.store_target_daily(data.cohort, data.target_segments)
    return data.stages.store_attribution(
        target_daily, data.stages.store_baseline(data.population, data.segments)
    )


ATTRIBUTE_LIFT_SQL = sql.attribution_query(
    TARGET_DAILY_ACTIVITY_SQL, SEGMENT_DAILY_BASELINE_SQL
)


def daily_rerun_changes(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Publish the attribution as of the previous day, republish it as of the run date, and return the diff."""
    data = Dataset(spark, folder, config)

    def build_attribution_as_of(run_config: RunConfig) -> DataFrame:
        rides = filter_loaded_as_of(
            data.rides_in(run_config.needed_days), run_config.run_date
        )
        return replace(data.campaign, rides=rides, config=run_config).attribution()

    data.stages.attribution.replace(
        build_attribution_as_of(replace(config, run_date=config.run_date - ONE_DAY))
    )
    return republish(data.stages.attribution, build_attribution_as_of(config))


def _attribution_as_of_sql(window_start: str, run_date: str) -> str:
    rides_sql = f"{sql.rides_between(window_start, run_date)} AND loaded_at::DATE <= DATE '{run_date}'"
    return sql.attribution_query(
        sql.target_daily_query(sql.enrolled_rides(">", rides_sql)),
        sql.baseline_query(sql.labelled_rides(rides_sql)),
    )


DAILY_RERUN_CHANGES_SQL = f"""
SELECT created_date, {CUSTOMER_COL},
       CASE WHEN a.rides IS NULL THEN 'added' WHEN b.rides IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       a.rides AS old_rides, b.rides AS new_rides,
       a.incremental_rides AS old_incremental_rides, b.incremental_rides AS new_incremental_rides,
       a.incremental_requests AS old_incremental_requests, b.incremental_requests AS new_incremental_requests
FROM ({_attribution_as_of_sql("2024-12-10", "2025-02-04")}) a
FULL JOIN ({_attribution_as_of_sql("2024-12-11", "2025-02-05")}) b USING (created_date, {CUSTOMER_COL})
WHERE a IS DISTINCT FROM b"""


def backfill_attribution(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Backfill and return the attribution for the full history, recomputing segment membership for each month."""
    data = Dataset(spark, folder, config)
    return backfill.backfill_attribution(
        data.rides,
        data.roster,
        data.profiles,
        data.target_segments,
        data.output,
        config,
    )


_RUN_KEYS = f"run_date, {CUSTOMER_COL}"
_RUN_FEATURES = sql.features_query(
    "SELECT * FROM seen", _RUN_KEYS, "max(created_date) OVER (PARTITION BY run_date)"
)
_MONTHLY_LABELLED = f"""
WITH runs AS (
    SELECT max(day) AS run_date FROM ({sql.date_series("2024-03-01", "2025-02-05", "day")}) GROUP BY last_day(day)
),
seen AS (SELECT * FROM runs JOIN rides ON created_date::DATE BETWEEN run_date - 56 AND run_date),
labels AS (SELECT * FROM ({sql.profile_distances(_RUN_FEATURES, _RUN_KEYS)}) WHERE nearness = 1)
SELECT seen.*, coalesce(profile, 0) AS cluster FROM seen LEFT JOIN labels USING ({_RUN_KEYS})
WHERE last_day(created_date) = last_day(run_date)"""
BACKFILL_ATTRIBUTION_SQL = f"""
SELECT *, least(last_day(created_date), DATE '2025-02-05') AS run_date
FROM ({sql.attribution_query(TARGET_DAILY_ACTIVITY_SQL, sql.baseline_query(_MONTHLY_LABELLED))})"""
