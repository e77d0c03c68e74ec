"""Queries for each intermediate step from rides and roster to attribution, for tracing how a metric is derived."""

from pyspark.sql import DataFrame, SparkSession

from peerlift.config import RunConfig
from peerlift.functions import orders
from peerlift.operators import attribution, baseline, enrollment
from peerlift.operators.activity import customer_days, with_segment
from peerlift.operators.joins import lookup_join
from peerlift.queries import sql
from peerlift.queries.attribution import (
    ATTRIBUTE_LIFT_SQL,
    SEGMENT_DAILY_BASELINE_SQL,
    TARGET_DAILY_ACTIVITY_SQL,
)
from peerlift.queries.dataset import DEFAULT_CONFIG, Dataset
from peerlift.queries.extracts import ORDER_COLUMNS
from peerlift.schemas import CUSTOMER_COL, ORDERS, TARGET_DAILY

AVERAGES = tuple(attribution.AVERAGE_COLUMNS.values())


def _select_attribution(data: Dataset, *columns: str) -> DataFrame:
    return data.campaign.attribution().select("created_date", CUSTOMER_COL, *columns)


def _select_attribution_sql(*columns: str) -> str:
    return f"SELECT created_date, {CUSTOMER_COL}, {', '.join(columns)} FROM ({ATTRIBUTE_LIFT_SQL})"


def _rides_with_enrollment_count_sql(comparison: str, nearest: str) -> str:
    numbered_rides_sql = (
        f"SELECT *, row_number() OVER () AS row_id FROM ({sql.HISTORY_RIDES})"
    )
    return f"""
    SELECT {ORDER_COLUMNS}, {nearest}(joining_date) AS joining_date, count(*)::INTEGER AS enrollments
    FROM ({sql.enrolled_rides(comparison, numbered_rides_sql)}) GROUP BY row_id, {ORDER_COLUMNS}"""


def _daily_totals_sql(rides: str) -> str:
    return f"""
    SELECT {CUSTOMER_COL}, created_date::DATE AS day, {sql.total("ride")} AS rides, {sql.total(sql.REQUEST_COUNT)} AS requests
    FROM ({rides}) GROUP BY 1, 2"""


def distinct_roster(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the deduplicated roster."""
    return enrollment.deduplicate_roster(Dataset(spark, folder, config).roster)


DISTINCT_ROSTER_SQL = "SELECT DISTINCT customer_id, joining_date FROM roster"


def request_count(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the number of requests each ride log row contributes to the attribution."""
    rides = Dataset(spark, folder, config).rides
    return rides.select(
        "order_id", "status", "ride", orders.request_count().alias("requests")
    )


REQUEST_COUNT_SQL = f"SELECT order_id, status, ride, coalesce({sql.REQUEST_COUNT}, 0) AS requests FROM rides"


def join_roster(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Left join the ride history to the roster: one row per ride and enrollment, with a null `joining_date` if unmatched."""
    data = Dataset(spark, folder, config)
    joined = lookup_join(
        data.history, enrollment.enrollments(data.roster), [CUSTOMER_COL], "left"
    )
    return joined.select(*ORDERS.names, "joining_date")


JOIN_ROSTER_SQL = f"""
SELECT {ORDER_COLUMNS}, joining_date FROM ({sql.HISTORY_RIDES}) LEFT JOIN ({sql.ENROLLMENTS}) ON {CUSTOMER_COL} = customer_id"""


def filter_pre_enrollment(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return rides strictly before an enrollment, with the next `joining_date` and the count of later enrollments."""
    data = Dataset(spark, folder, config)
    pre_enrollment_rides = enrollment.rides_before_enrollment(
        data.history, data.roster, config.history
    )
    return pre_enrollment_rides.select(*ORDERS.names, "joining_date", "enrollments")


FILTER_PRE_ENROLLMENT_SQL = _rides_with_enrollment_count_sql("<", nearest="min")


def filter_post_enrollment(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return rides strictly after an enrollment, with the most recent `joining_date` and the count of prior enrollments."""
    data = Dataset(spark, folder, config)
    post_enrollment_rides = enrollment.rides_after_enrollment(
        data.history, data.roster, config.history
    )
    return post_enrollment_rides.select(*ORDERS.names, "joining_date", "enrollments")


FILTER_POST_ENROLLMENT_SQL = _rides_with_enrollment_count_sql(">", nearest="max")


def join_target_segment(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Join post-enrollment daily totals to the stored target labels. Unmatched customers get a null label."""
    data = Dataset(spark, folder, config)
    daily_activity = attribution.aggregate_post_enrollment_days(
        enrollment.rides_after_enrollment(data.history, data.roster, config.history)
    )
    totals = daily_activity.select(CUSTOMER_COL, "day", "rides", "requests")
    return with_segment(totals, data.target_segments, "assigned_cluster", default=None)


JOIN_TARGET_SEGMENT_SQL = f"""
SELECT * FROM ({_daily_totals_sql(sql.enrolled_rides(">"))}) LEFT JOIN stored_target_segments USING ({CUSTOMER_COL})"""


def join_population_segment(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Join the population's daily totals to the stored segment labels. Unmatched customers get a null label."""
    data = Dataset(spark, folder, config)
    totals = customer_days(data.population).select(
        CUSTOMER_COL, "day", "rides", "requests"
    )
    return with_segment(totals, data.segments, "cluster", default=None)


JOIN_POPULATION_SEGMENT_SQL = f"""
SELECT * FROM ({_daily_totals_sql(sql.WINDOW_RIDES)}) LEFT JOIN stored_segments USING ({CUSTOMER_COL})"""


def default_segment(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the stored segment for each customer in the lookback window, falling back to the default segment."""
    data = Dataset(spark, folder, config)
    customers = data.population.select(CUSTOMER_COL).distinct()
    return with_segment(customers, data.segments, "cluster", config.default_segment)


DEFAULT_SEGMENT_SQL = (
    f"SELECT DISTINCT {CUSTOMER_COL}, cluster FROM ({sql.labelled_rides()})"
)


def segment_daily_totals(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate rides, requests and distinct customers by segment and day."""
    return baseline.aggregate_segment_daily_totals(
        Dataset(spark, folder, config).labelled_days
    )


SEGMENT_DAILY_TOTALS_SQL = (
    f"SELECT * EXCLUDE ({', '.join(AVERAGES)}) FROM ({SEGMENT_DAILY_BASELINE_SQL})"
)


def per_customer_average(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the unrounded average rides and requests per active customer, by segment and day."""
    daily_baseline = baseline.build_baseline_from_daily_totals(
        Dataset(spark, folder, config).labelled_days
    )
    return daily_baseline.select("created_date", "cluster", *AVERAGES)


PER_CUSTOMER_AVERAGE_SQL = f"SELECT created_date, cluster, {', '.join(AVERAGES)} FROM ({SEGMENT_DAILY_BASELINE_SQL})"


def semi_join_baseline_dates(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Filter the target customer-days in the history to dates on which any segment has a baseline."""
    campaign = Dataset(spark, folder, config).campaign
    joined = attribution.join_baseline(
        campaign.target_daily(config.history), campaign.baseline()
    )
    return joined.select(TARGET_DAILY.names)


SEMI_JOIN_BASELINE_DATES_SQL = _select_attribution_sql(
    "assigned_cluster", "rides", "requests", "joining_date"
)


def join_baseline(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Left join all target customer-days in the history to their segment's unrounded baseline, null if unmatched."""
    campaign = Dataset(spark, folder, config).campaign
    return attribution.join_baseline(
        campaign.target_daily(config.history), campaign.baseline(), keep_all_days=True
    )


JOIN_BASELINE_SQL = f"""
SELECT t.*, {", ".join(AVERAGES)}, unique_customers
FROM ({TARGET_DAILY_ACTIVITY_SQL}) t
LEFT JOIN ({SEGMENT_DAILY_BASELINE_SQL}) b ON t.created_date = b.created_date AND assigned_cluster = cluster"""


def round_baseline(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the rounded baseline that each target customer-day is measured against."""
    return _select_attribution(Dataset(spark, folder, config), *AVERAGES)


ROUND_BASELINE_SQL = _select_attribution_sql(*AVERAGES)


def incremental_excess(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the incremental rides and requests (those above the baseline) for each target customer-day."""
    return _select_attribution(
        Dataset(spark, folder, config), "incremental_rides", "incremental_requests"
    )


INCREMENTAL_EXCESS_SQL = _select_attribution_sql(
    "incremental_rides", "incremental_requests"
)


def organic_remainder(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the organic rides and requests (those explained by the baseline) for each target customer-day."""
    return _select_attribution(
        Dataset(spark, folder, config), "organic_rides", "organic_requests"
    )


ORGANIC_REMAINDER_SQL = _select_attribution_sql("organic_rides", "organic_requests")
