"""Queries for data quality checks and customer timelines."""

from pyspark.sql import DataFrame, SparkSession

from peerlift.analysis import data_quality, timelines
from peerlift.config import RunConfig
from peerlift.queries import sql
from peerlift.queries.attribution import ATTRIBUTE_LIFT_SQL, TARGET_DAILY_ACTIVITY_SQL
from peerlift.queries.dataset import DEFAULT_CONFIG, Dataset
from peerlift.queries.features import CUSTOMER_FEATURES_SQL
from peerlift.schemas import CUSTOMER_COL, ORDERS


def validate_inputs(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count the ride log and roster rows that the pipeline would drop, ignore or double-count."""
    data = Dataset(spark, folder, config)
    return data_quality.validate_inputs(data.table("rides", ORDERS), data.roster)


_REPEATERS = (
    "SELECT customer_id FROM roster GROUP BY 1 HAVING count(DISTINCT joining_date) > 1"
)
_RIDERS = f"SELECT {CUSTOMER_COL} FROM rides WHERE {CUSTOMER_COL} IS NOT NULL"
VALIDATE_INPUTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{check_name}' AS check_name, {failed_count_sql} AS failed_rows, count(*) AS total_rows "
    f"FROM {table}"
    for table, check_name, failed_count_sql in [
        ("rides", "null_customer", f"count(*) - count({CUSTOMER_COL})"),
        ("rides", "null_date", "count(*) - count(created_date)"),
        ("rides", "null_ride", "count(*) - count(ride)"),
        ("rides", "uncounted_status", f"count(*) FILTER ({sql.IS_REQUEST} = 0)"),
        ("rides", "repeated_order", "count(*) - count(DISTINCT order_id)"),
        ("roster", "null_customer", "count(*) - count(customer_id)"),
        ("roster", "null_date", "count(*) - count(joining_date)"),
        (
            "roster",
            "repeated_row",
            "count(*) - count(DISTINCT (customer_id, joining_date))",
        ),
        (
            "roster",
            "several_enrollments",
            f"count(*) FILTER (customer_id IN ({_REPEATERS}))",
        ),
        (
            "roster",
            "no_rides",
            f"count(customer_id) FILTER (customer_id NOT IN ({_RIDERS}))",
        ),
    ]
)


def request_definition_audit(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Reconcile the feature and attribution request definitions by status, which also exposes misspelled statuses."""
    return data_quality.audit_request_definitions(Dataset(spark, folder, config).rides)


REQUEST_DEFINITION_AUDIT_SQL = f"""
SELECT status, count(*) AS row_count, count(*) - count(ride) AS null_rides,
       {sql.total(sql.IS_REQUEST)} AS feature_requests, {sql.total(sql.REQUEST_COUNT)} AS attribution_requests,
       count(*) FILTER ({sql.IS_REQUEST} <> coalesce({sql.REQUEST_COUNT}, 0)) AS disagreeing_rows
FROM rides GROUP BY 1"""


def late_arrival_profile(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Profile each day's data completeness by ingestion lag, to determine when its lift is stable."""
    return data_quality.late_arrival_profile(Dataset(spark, folder, config).history)


LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT *, sum(row_count) OVER (PARTITION BY created_date ORDER BY lag_days)
          / sum(row_count) OVER (PARTITION BY created_date) AS share_arrived
FROM (
    SELECT r.created_date::DATE AS created_date,
           greatest(loaded_at::DATE - r.created_date::DATE, 0)::INTEGER AS lag_days,
           count(*) AS row_count, {sql.total("ride")} AS total_rides
    FROM ({sql.HISTORY_RIDES}) r GROUP BY 1, 2
)"""


def heavy_customers(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find heavy hitters: customers who account for at least 5% of a segment's orders on a given day."""
    return data_quality.heavy_customers(Dataset(spark, folder, config).labelled_days)


HEAVY_CUSTOMERS_SQL = f"""
SELECT day AS created_date, cluster, {CUSTOMER_COL},
       (sum(count(*)) OVER (PARTITION BY day, cluster))::BIGINT AS group_rows, count(*) AS customer_rows
FROM (SELECT created_date::DATE AS day, cluster, {CUSTOMER_COL} FROM ({sql.labelled_rides()}))
WHERE {CUSTOMER_COL} IS NOT NULL GROUP BY 1, 2, 3 QUALIFY customer_rows * 20 >= group_rows"""


def attribution_coverage(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report whether each roster customer is included in attribution and, if not, the exclusion reason."""
    return data_quality.attribution_coverage(Dataset(spark, folder, config).campaign)


ATTRIBUTION_COVERAGE_SQL = f"""
SELECT *, CASE WHEN enrollments = 0 THEN 'no_joining_date'
               WHEN NOT EXISTS (SELECT * FROM ({sql.HISTORY_RIDES}) WHERE {CUSTOMER_COL} = customer_id) THEN 'no_rides'
               WHEN active_days = 0 THEN 'no_rides_after'
               WHEN window_days = 0 THEN 'outside_window'
               WHEN attributed_days = 0 THEN 'no_baseline'
               ELSE 'attributed' END AS outcome
FROM (
    SELECT {CUSTOMER_COL} AS customer_id, enrollments, assigned_cluster IS NULL AS default_segment,
           coalesce(active, 0) AS active_days, coalesce(in_window, 0) AS window_days,
           coalesce(attributed, 0) AS attributed_days
    FROM (SELECT customer_id AS {CUSTOMER_COL}, count(DISTINCT joining_date) AS enrollments FROM roster GROUP BY 1)
    LEFT JOIN stored_target_segments USING ({CUSTOMER_COL})
    LEFT JOIN (SELECT {CUSTOMER_COL}, count(*) AS active FROM ({TARGET_DAILY_ACTIVITY_SQL}) GROUP BY 1) USING ({CUSTOMER_COL})
    LEFT JOIN (
        SELECT {CUSTOMER_COL}, count(*) AS in_window, count(incremental_rides) AS attributed
        FROM ({ATTRIBUTE_LIFT_SQL}) GROUP BY 1
    ) USING ({CUSTOMER_COL})
    WHERE {CUSTOMER_COL} IS NOT NULL
)"""


def enrollment_phase_counts(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count orders before, at and after each enrollment, with the previous and next order timestamps."""
    data = Dataset(spark, folder, config)
    return timelines.enrollment_phases(data.history, data.roster, config.history)


ENROLLMENT_PHASE_COUNTS_SQL = f"""
SELECT customer_id, joining_date,
       count(*) FILTER (created_date < joining_date) AS rows_before,
       count(*) FILTER (created_date = joining_date) AS rows_at,
       count(*) FILTER (created_date > joining_date) AS rows_after,
       max(created_date) FILTER (created_date < joining_date) AS last_before,
       min(created_date) FILTER (created_date > joining_date) AS first_after
FROM ({sql.ENROLLMENTS}) LEFT JOIN ({sql.HISTORY_RIDES}) ON {CUSTOMER_COL} = customer_id GROUP BY 1, 2"""


def target_retention(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute retention as the share of each monthly cohort with a delivery in each week after enrollment."""
    data = Dataset(spark, folder, config)
    return timelines.target_retention(data.history, data.roster, config.history)


TARGET_RETENTION_SQL = f"""
SELECT date_trunc('month', joining_date)::DATE AS cohort_month, week::INTEGER AS weeks_enrolled,
       count(DISTINCT customer_id) AS customers, count(DISTINCT {CUSTOMER_COL}) AS active_customers,
       active_customers / customers AS retention
FROM (
    SELECT *, joining_date + to_hours(168 * week) AS begins, joining_date + to_hours(168 * (week + 1)) AS ends
    FROM ({sql.FIRST_ENROLLMENTS}), range(53) AS weeks(week) WHERE joining_date >= TIMESTAMP '2024-03-01'
)
LEFT JOIN rides ON {CUSTOMER_COL} = customer_id AND status = 'DELIVERED' AND created_date > begins AND created_date <= ends
WHERE ends < TIMESTAMP '2025-02-06' GROUP BY 1, 2"""


def delivery_gaps(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare each customer's observed delivery intervals with the `avg_time_between_delivered` feature."""
    return timelines.delivery_gaps(Dataset(spark, folder, config).population)


DELIVERY_GAPS_SQL = f"""
SELECT {CUSTOMER_COL}, count(*) AS gaps, avg(gap) AS mean_gap_days, median(gap) AS median_gap_days,
       max(gap) AS max_gap_days, any_value(avg_time_between_delivered) AS avg_time_between_delivered
FROM (
    SELECT {CUSTOMER_COL}, (epoch_us(created_date) - epoch_us(lag(created_date) OVER in_order)) / 86400000000 AS gap
    FROM ({sql.WINDOW_RIDES}) WHERE status = 'DELIVERED' WINDOW in_order AS (PARTITION BY {CUSTOMER_COL} ORDER BY created_date)
)
JOIN ({CUSTOMER_FEATURES_SQL}) USING ({CUSTOMER_COL}) WHERE gap IS NOT NULL GROUP BY 1"""
