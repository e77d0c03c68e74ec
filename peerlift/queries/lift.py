"""Queries for lift reports and robustness checks."""

from pyspark.sql import DataFrame, SparkSession

from peerlift.analysis import lift_checks, lift_reports
from peerlift.config import RunConfig
from peerlift.queries import sql
from peerlift.queries.attribution import ATTRIBUTE_LIFT_SQL, SEGMENT_DAILY_BASELINE_SQL
from peerlift.queries.dataset import DEFAULT_CONFIG, Dataset
from peerlift.schemas import CUSTOMER_COL, TARGET_DAILY


def lift_rollup(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate incremental and organic activity by week and segment, with subtotals and a grand total."""
    return lift_reports.lift_rollup(
        Dataset(spark, folder, config).campaign.attribution()
    )


LIFT_ROLLUP_SQL = f"""
SELECT *, incremental_rides / nullif(incremental_rides + organic_rides, 0) AS incremental_share
FROM (
    SELECT ['week_segment', 'week', 'segment', 'total'][grouping(week_start, assigned_cluster) + 1] AS grain,
           week_start, assigned_cluster, count(*) AS customer_days, count(DISTINCT {CUSTOMER_COL}) AS customers,
           count(*) - count(incremental_rides) AS days_without_baseline, {sql.total("rides")} AS rides,
           {sql.total("incremental_rides")} AS incremental_rides, {sql.total("organic_rides")} AS organic_rides,
           {sql.total("incremental_requests")} AS incremental_requests,
           {sql.total("organic_requests")} AS organic_requests
    FROM (SELECT *, date_trunc('week', created_date)::DATE AS week_start FROM ({ATTRIBUTE_LIFT_SQL}))
    GROUP BY CUBE (week_start, assigned_cluster)
)"""


def top_lift_customers(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each segment's top ten customers by incremental rides, with their share of segment lift."""
    return lift_reports.top_lift_customers(
        Dataset(spark, folder, config).campaign.attribution()
    )


TOP_LIFT_CUSTOMERS_SQL = f"""
SELECT assigned_cluster,
       (row_number() OVER (PARTITION BY assigned_cluster ORDER BY lift DESC, {CUSTOMER_COL}))::INTEGER AS place,
       {CUSTOMER_COL}, rides, lift AS incremental_rides,
       lift / sum(lift) OVER (PARTITION BY assigned_cluster) AS segment_share
FROM (
    SELECT assigned_cluster, {CUSTOMER_COL}, {sql.total("rides")} AS rides, {sql.total("incremental_rides")} AS lift
    FROM ({ATTRIBUTE_LIFT_SQL}) GROUP BY 1, 2
)
WHERE lift > 0 QUALIFY place <= 10"""


def lift_by_weeks_enrolled(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate lift by monthly cohort and weeks since enrollment to measure lift decay."""
    return lift_reports.lift_by_weeks_enrolled(
        Dataset(spark, folder, config).campaign.attribution()
    )


LIFT_BY_WEEKS_ENROLLED_SQL = f"""
SELECT date_trunc('month', joining_date)::DATE AS cohort_month,
       ((created_date - joining_date) // 7)::INTEGER AS weeks_enrolled,
       count(DISTINCT {CUSTOMER_COL}) AS customers, count(*) AS customer_days, {sql.total("rides")} AS rides,
       {sql.total("incremental_rides")} AS incremental_rides,
       {sql.total("incremental_requests")} AS incremental_requests,
       sum(incremental_rides) / count(DISTINCT {CUSTOMER_COL}) AS lift_per_customer
FROM ({ATTRIBUTE_LIFT_SQL}) WHERE incremental_rides IS NOT NULL GROUP BY 1, 2"""


def cumulative_lift(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each enrolled customer's cumulative and trailing seven-day incremental rides."""
    return lift_reports.cumulative_lift(
        Dataset(spark, folder, config).campaign.attribution()
    )


CUMULATIVE_LIFT_SQL = f"""
WITH attribution AS ({ATTRIBUTE_LIFT_SQL})
SELECT a.created_date, a.{CUSTOMER_COL}, a.incremental_rides, {sql.total("b.rides")} AS cumulative_rides,
       {sql.total("b.incremental_rides")} AS cumulative_incremental,
       {sql.total("CASE WHEN a.created_date - b.created_date < 7 THEN b.incremental_rides END")} AS incremental_7_days
FROM attribution a JOIN attribution b ON a.{CUSTOMER_COL} = b.{CUSTOMER_COL} AND b.created_date <= a.created_date
GROUP BY 1, 2, 3"""


def attribute_all_days(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Attribute all of enrolled customers' activity in the window, treating pre-enrollment days as organic."""
    return lift_checks.attribute_all_days(Dataset(spark, folder, config).campaign)


_ALL_TARGET_RIDES = f"SELECT * FROM ({sql.WINDOW_RIDES}) JOIN ({sql.FIRST_ENROLLMENTS}) ON {CUSTOMER_COL} = customer_id"
ATTRIBUTE_ALL_DAYS_SQL = sql.attribution_query(
    sql.target_daily_query(_ALL_TARGET_RIDES), SEGMENT_DAILY_BASELINE_SQL
)


def lift_against_unenrolled(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute lift against a control-only baseline of labelled customers who are not on the roster."""
    return lift_checks.lift_against_unenrolled(Dataset(spark, folder, config).campaign)


_CONTROL_BASELINE = sql.baseline_query(
    f"SELECT * FROM ({sql.WINDOW_RIDES}) JOIN ({sql.CONTROLS}) USING ({CUSTOMER_COL})"
)
_ATTRIBUTED_DAYS = f"SELECT {', '.join(TARGET_DAILY.names)} FROM ({ATTRIBUTE_LIFT_SQL})"
LIFT_AGAINST_UNENROLLED_SQL = f"""
SELECT a.*, coalesce(unique_customers, 0) AS active_controls
FROM ({sql.attribution_query(_ATTRIBUTED_DAYS, _CONTROL_BASELINE, only_baseline_days=False)}) a
LEFT JOIN ({_CONTROL_BASELINE}) b ON a.created_date = b.created_date AND assigned_cluster = cluster"""


def placebo_lift(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Run a placebo test comparing the lift attributed to never-enrolled customers with target lift."""
    return lift_checks.placebo_lift(Dataset(spark, folder, config).campaign)


_PLACEBO_DAYS = sql.target_daily_query(
    f"SELECT *, NULL AS joining_date FROM ({sql.WINDOW_RIDES}) WHERE {CUSTOMER_COL} IS NOT NULL AND NOT {sql.ON_ROSTER}",
    labels=f"SELECT {CUSTOMER_COL}, cluster AS assigned_cluster FROM stored_segments",
)
_LIFT_PER_SEGMENT = """
SELECT assigned_cluster AS cluster, count(*) AS days, sum(incremental_rides)::BIGINT AS lift
FROM ({}) WHERE incremental_rides IS NOT NULL GROUP BY 1"""
PLACEBO_LIFT_SQL = f"""
SELECT cluster, coalesce(p.days, 0) AS placebo_days, coalesce(p.lift, 0) AS placebo_incremental,
       coalesce(t.days, 0) AS target_days, coalesce(t.lift, 0) AS target_incremental,
       t.lift / t.days - p.lift / p.days AS net_lift_per_day
FROM ({_LIFT_PER_SEGMENT.format(sql.attribution_query(_PLACEBO_DAYS, SEGMENT_DAILY_BASELINE_SQL))}) p
FULL JOIN ({_LIFT_PER_SEGMENT.format(ATTRIBUTE_LIFT_SQL)}) t USING (cluster)"""


def lift_rule_sensitivity(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Measure segment lift sensitivity to rounding, the zero floor, repeat enrollments and the default segment."""
    return lift_checks.lift_rule_sensitivity(Dataset(spark, folder, config).campaign)


def _variant(
    name: str,
    lift: str = "greatest(rides - round_even(avg_rides_per_customer, 0), 0)",
    enrollments: str = sql.ENROLLMENTS,
    default: int = 0,
) -> str:
    return f"""
    SELECT '{name}' AS rule_variant, assigned_cluster, count(*) AS customer_days,
           count(*) - count(cluster) AS days_without_baseline, {sql.total("rides")} AS rides,
           coalesce(sum({lift}) FILTER (cluster IS NOT NULL), 0)::DOUBLE AS incremental_rides
    FROM ({sql.target_daily_query(sql.enrolled_rides(">", sql.WINDOW_RIDES, enrollments), default=default)}) t
    LEFT JOIN ({sql.baseline_query(sql.labelled_rides(default=default))}) b
    ON t.created_date = b.created_date AND assigned_cluster = cluster GROUP BY 2"""


LIFT_RULE_SENSITIVITY_SQL = " UNION ALL ".join(
    [
        _variant("standard"),
        _variant("unrounded", lift="greatest(rides - avg_rides_per_customer, 0)"),
        _variant("no_floor", lift="rides - round_even(avg_rides_per_customer, 0)"),
        _variant("first_enrollment", enrollments=sql.FIRST_ENROLLMENTS),
        _variant("separate_default", default=-1),
    ]
)


def difference_in_differences(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute targets' change in rides around enrollment, minus that of unenrolled controls in the same segment."""
    return lift_checks.difference_in_differences(
        Dataset(spark, folder, config).campaign
    )


_COHORTS = f"""
WITH targets AS (
    SELECT customer_id, joining_date::DATE AS joining_day, coalesce(assigned_cluster, 0) AS cluster
    FROM ({sql.FIRST_ENROLLMENTS}) LEFT JOIN stored_target_segments ON {CUSTOMER_COL} = customer_id
    WHERE joining_date::DATE BETWEEN DATE '2024-03-29' AND DATE '2025-01-08'
),
members AS (
    SELECT *, true AS is_target FROM targets
    UNION ALL SELECT {CUSTOMER_COL}, joining_day, cluster, false
    FROM (SELECT DISTINCT joining_day, cluster FROM targets) JOIN ({sql.CONTROLS}) USING (cluster)
),
sizes AS (
    SELECT joining_day, cluster, count(*) FILTER (is_target) AS targets, count(*) FILTER (NOT is_target) AS controls
    FROM members GROUP BY 1, 2
),
activity AS (
    SELECT joining_day, cluster, is_target, created_date::DATE - joining_day AS lag, sum(ride) AS ride
    FROM members JOIN rides ON {CUSTOMER_COL} = customer_id GROUP BY 1, 2, 3, 4
)"""
DIFFERENCE_IN_DIFFERENCES_SQL = f"""{_COHORTS}
SELECT *, (target_after - target_before) / targets - (control_after - control_before) / nullif(controls, 0) AS effect
FROM (
    SELECT joining_day, cluster, targets, controls,
           {sql.total("CASE WHEN is_target AND lag BETWEEN -28 AND -1 THEN ride END")} AS target_before,
           {sql.total("CASE WHEN is_target AND lag BETWEEN 1 AND 28 THEN ride END")} AS target_after,
           {sql.total("CASE WHEN NOT is_target AND lag BETWEEN -28 AND -1 THEN ride END")} AS control_before,
           {sql.total("CASE WHEN NOT is_target AND lag BETWEEN 1 AND 28 THEN ride END")} AS control_after
    FROM sizes LEFT JOIN activity USING (joining_day, cluster) GROUP BY 1, 2, 3, 4
)"""


def enrollment_event_study(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare weekly target and control rides around enrollment to check for parallel pre-enrollment trends."""
    return lift_checks.event_study(Dataset(spark, folder, config).campaign)


ENROLLMENT_EVENT_STUDY_SQL = f"""{_COHORTS},
cohort_weeks AS (
    SELECT s.cluster, week, targets, {sql.total("CASE WHEN is_target THEN ride END")} AS by_targets,
           {sql.total("CASE WHEN NOT is_target THEN ride END")} / controls AS per_control
    FROM (SELECT *, unnest([-4, -3, -2, -1, 1, 2, 3, 4]) AS week FROM sizes WHERE controls > 0) s
    LEFT JOIN activity a
    ON a.joining_day = s.joining_day AND a.cluster = s.cluster AND sign(lag) * ceil(abs(lag) / 7) = week
    GROUP BY s.joining_day, s.cluster, week, targets, controls
)
SELECT *, gap - avg(gap) FILTER (week < 0) OVER (PARTITION BY cluster) AS effect
FROM (
    SELECT cluster, week, sum(targets)::BIGINT AS targets, sum(by_targets) / sum(targets) AS rides_per_target,
           sum(per_control * targets) / sum(targets) AS rides_per_control, rides_per_target - rides_per_control AS gap
    FROM cohort_weeks GROUP BY 1, 2
)"""


def rolling_member_baseline(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each segment's rides per member for every day in the window, with a trailing seven-day mean."""
    data = Dataset(spark, folder, config)
    return lift_checks.member_baseline(data.rides, data.segments, config.window)


ROLLING_MEMBER_BASELINE_SQL = f"""
SELECT day AS created_date, grid.cluster, members,
       count(DISTINCT {CUSTOMER_COL}) FILTER (ridden_on = day) AS active_members,
       {sql.total("CASE WHEN ridden_on = day THEN ride END")} AS total_rides,
       total_rides / members AS rides_per_member, {sql.total("ride")} / members / 7 AS rides_per_member_7_days
FROM (
    SELECT * FROM (SELECT cluster, count(*) AS members FROM stored_segments GROUP BY 1),
                  ({sql.date_series("2024-12-11", "2025-02-05", "day")})
) grid
LEFT JOIN (SELECT *, created_date::DATE AS ridden_on FROM rides JOIN stored_segments USING ({CUSTOMER_COL})) r
ON r.cluster = grid.cluster AND ridden_on BETWEEN day - 6 AND day
GROUP BY 1, 2, 3"""
