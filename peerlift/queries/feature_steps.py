"""Intermediate steps from rides to segment assignment, exposed as queries for tracing feature and label lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from peerlift.config import RunConfig
from peerlift.functions.orders import is_delivered, is_request
from peerlift.operators.activity import customer_days
from peerlift.operators.features import (
    get_latest_order_time,
    select_model_inputs,
    aggregate_daily_totals,
)
from peerlift.queries import sql
from peerlift.queries.dataset import DEFAULT_CONFIG, Dataset
from peerlift.queries.features import CUSTOMER_FEATURES_SQL, TARGET_FEATURES_SQL
from peerlift.queries.segments import CENTROID_DISTANCES_SQL
from peerlift.schemas import CUSTOMER_COL, FEATURE_COLUMNS

ACTIVITY = ("first_order_date", "last_order_date", "delivered_orders", "total_requests")
RATES = (
    "avg_delivered_daily",
    "avg_requests_daily",
    "request_freq_daily",
    "delivered_freq_daily",
)


def _select_customer_summary(data: Dataset, *columns: str) -> DataFrame:
    return aggregate_daily_totals(
        customer_days(data.population.dropna(subset=CUSTOMER_COL))
    ).select(CUSTOMER_COL, *columns)


def _select_features_sql(*columns: str) -> str:
    return f"SELECT {CUSTOMER_COL}, {', '.join(columns)} FROM ({CUSTOMER_FEATURES_SQL})"


def flag_delivered(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Flag the ride log rows that count as deliveries."""
    return Dataset(spark, folder, config).rides.select(
        "order_id", "status", is_delivered().alias("is_delivered")
    )


FLAG_DELIVERED_SQL = (
    f"SELECT order_id, status, {sql.IS_DELIVERED} AS is_delivered FROM rides"
)


def flag_request(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Flag the ride log rows that count as requests when computing features."""
    return Dataset(spark, folder, config).rides.select(
        "order_id", "status", is_request().alias("is_request")
    )


FLAG_REQUEST_SQL = f"SELECT order_id, status, {sql.IS_REQUEST} AS is_request FROM rides"


def customer_daily_delivered(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count deliveries per customer and active day in the window."""
    daily_activity = customer_days(
        Dataset(spark, folder, config).population.dropna(subset=CUSTOMER_COL)
    )
    return daily_activity.select(
        CUSTOMER_COL, "day", col("delivered_orders").alias("daily_delivered")
    )


CUSTOMER_DAILY_DELIVERED_SQL = f"""
SELECT {CUSTOMER_COL}, created_date::DATE AS day, {sql.total(sql.IS_DELIVERED)} AS daily_delivered
FROM ({sql.WINDOW_RIDES}) WHERE {CUSTOMER_COL} IS NOT NULL GROUP BY 1, 2"""


def customer_activity(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each customer's first and last order dates, delivery count and request count."""
    return _select_customer_summary(Dataset(spark, folder, config), *ACTIVITY)


CUSTOMER_ACTIVITY_SQL = _select_features_sql(*ACTIVITY)


def customer_active_days(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count the days on which each customer placed an order of any status."""
    return _select_customer_summary(Dataset(spark, folder, config), "request_days")


CUSTOMER_ACTIVE_DAYS_SQL = _select_features_sql("request_days")


def daily_delivered_variance(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the sample variance of each customer's daily deliveries over their active days."""
    return _select_customer_summary(
        Dataset(spark, folder, config), "variance_delivered_daily"
    )


DAILY_DELIVERED_VARIANCE_SQL = _select_features_sql("variance_delivered_daily")


def activity_with_variance(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each customer's activity metrics and daily delivery variance in one aggregation, avoiding a join."""
    return _select_customer_summary(
        Dataset(spark, folder, config), *ACTIVITY, "variance_delivered_daily"
    )


ACTIVITY_WITH_VARIANCE_SQL = _select_features_sql(*ACTIVITY, "variance_delivered_daily")


def latest_order_time(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the latest order timestamp in the window, the reference time for every customer's recency."""
    return get_latest_order_time(
        Dataset(spark, folder, config).population.withColumnRenamed(
            "created_date", "last_order_date"
        )
    )


LATEST_ORDER_TIME_SQL = (
    f"SELECT max(created_date) AS latest_order FROM ({sql.WINDOW_RIDES})"
)


def recency_days(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the number of whole days since each customer's last order."""
    return Dataset(spark, folder, config).features.select(
        CUSTOMER_COL, "last_order_date", "recency"
    )


RECENCY_DAYS_SQL = _select_features_sql("last_order_date", "recency")


def active_period(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the time between each customer's first and last order, in days and in weeks."""
    return Dataset(spark, folder, config).features.select(
        CUSTOMER_COL, "period_days", "period_weeks"
    )


ACTIVE_PERIOD_SQL = _select_features_sql("period_days", "period_weeks")


def daily_rates(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each customer's deliveries, requests and active days, divided by their active period in days."""
    return Dataset(spark, folder, config).features.select(CUSTOMER_COL, *RATES)


DAILY_RATES_SQL = _select_features_sql(*RATES)


def avg_delivery_gap(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each customer's active period divided by the number of intervals between their deliveries."""
    return Dataset(spark, folder, config).features.select(
        CUSTOMER_COL, "avg_time_between_delivered"
    )


AVG_DELIVERY_GAP_SQL = _select_features_sql("avg_time_between_delivered")


def select_features(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Select the seven unscaled clustering features in the order the model expects."""
    return Dataset(spark, folder, config).features.select(
        CUSTOMER_COL, *FEATURE_COLUMNS
    )


SELECT_FEATURES_SQL = _select_features_sql(*FEATURE_COLUMNS)


def fill_missing_features(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return model inputs for all stored segment members, zero-filled for those with no recent orders."""
    data = Dataset(spark, folder, config)
    return select_model_inputs(
        data.segments.join(data.features, CUSTOMER_COL, "left"), CUSTOMER_COL
    )


FILL_MISSING_FEATURES_SQL = f"""
SELECT {CUSTOMER_COL}, {sql.format_per_feature("coalesce({0}, 0)::DOUBLE AS {0}")}
FROM stored_segments LEFT JOIN ({CUSTOMER_FEATURES_SQL}) USING ({CUSTOMER_COL})"""


def minmax_by_centroids(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Min-max scale enrolled customers' features for matching, using the range of the stored centroids."""
    data = Dataset(spark, folder, config)
    return data.centers.scaler.scale(data.target_features).select(
        CUSTOMER_COL, *FEATURE_COLUMNS
    )


MINMAX_BY_CENTROIDS_SQL = f"""
SELECT {CUSTOMER_COL}, {sql.format_per_feature("(f.{0} - (SELECT min({0}) FROM stored_profiles)) / r.{0} AS {0}")}
FROM ({TARGET_FEATURES_SQL}) f, ({sql.PROFILE_RANGES}) r"""


def nearest_segment(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each enrolled customer's nearest segment and the distance to its stored centroid."""
    data = Dataset(spark, folder, config)
    matched = data.target_features.withColumn("match", data.centers.nearest())
    return matched.select(
        CUSTOMER_COL, col("match.cluster").alias("assigned_cluster"), "match.distance"
    )


NEAREST_SEGMENT_SQL = f"""
SELECT {CUSTOMER_COL}, cluster AS assigned_cluster, distance FROM ({CENTROID_DISTANCES_SQL}) WHERE nearness = 1"""
