"""Queries that build, score and scale the behavioral features."""

from pyspark.sql import DataFrame, SparkSession

from peerlift.config import RunConfig
from peerlift.operators import lookbacks
from peerlift.operators.outliers import (
    count_outliers,
    score_outliers,
    trim_outliers_iteratively,
)
from peerlift.operators.scaling import standardize
from peerlift.plans.backfill import backfill_features, weekly_run_dates
from peerlift.queries import sql
from peerlift.queries.dataset import DEFAULT_CONFIG, Dataset
from peerlift.schemas import CUSTOMER_COL, FEATURE_COLUMNS


def customer_features(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each customer's behavioral features over the window."""
    return Dataset(spark, folder, config).features


CUSTOMER_FEATURES_SQL = sql.features_query(sql.WINDOW_RIDES)


def target_features(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each enrolled customer's behavioral features over their pre-enrollment history."""
    return Dataset(spark, folder, config).target_features


TARGET_FEATURES_SQL = f"""
SELECT * EXCLUDE (request_freq_daily, delivered_freq_daily) FROM ({sql.features_query(sql.enrolled_rides("<"))})"""


def aligned_target_features(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build features over the lookback window before each enrollment, so they are comparable to population features."""
    data = Dataset(spark, folder, config)
    return lookbacks.aligned_target_features(
        data.rides, data.roster, config.lookback_days
    )


_LOOKBACK_RIDES = f"{sql.enrolled_rides('<', 'SELECT * FROM rides')} AND created_date >= joining_date - INTERVAL 56 DAY"
ALIGNED_TARGET_FEATURES_SQL = f"""
SELECT customer_id, joining_date, {sql.FEATURE_LIST}
FROM ({sql.features_query(_LOOKBACK_RIDES, keys="customer_id, joining_date", now="joining_date")})"""


def feature_backfill(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Write and return point-in-time features for each past weekly run."""
    data = Dataset(spark, folder, config)
    return backfill_features(
        data.history, weekly_run_dates(config), data.output, config.lookback_days
    )


_RIDES_BY_RUN = f"""
SELECT * FROM ({sql.date_series("2024-05-01", "2025-02-05", "run_date", step=7)}) JOIN rides
ON created_date::DATE BETWEEN run_date - 56 AND run_date AND loaded_at::DATE <= run_date"""
FEATURE_BACKFILL_SQL = f"""
SELECT run_date, {CUSTOMER_COL}, {sql.FEATURE_LIST}
FROM ({sql.features_query(_RIDES_BY_RUN, f"run_date, {CUSTOMER_COL}", "max(created_date) OVER (PARTITION BY run_date)")})"""


def feature_zscores(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each customer's absolute z-score per feature and an outlier flag."""
    scored = score_outliers(
        Dataset(spark, folder, config).features, config.outlier_threshold
    )
    return scored.select(
        CUSTOMER_COL, *[f"z_{name}" for name in FEATURE_COLUMNS], "is_outlier"
    )


_SIGNED_SCORE = "CASE WHEN min({0}) OVER () < max({0}) OVER () THEN ({0} - avg({0}) OVER ()) / stddev_pop({0}) OVER () END"
FEATURE_ZSCORES_SQL = f"""
SELECT *, greatest(0, {sql.format_per_feature("z_{0}")}) > 3 AS is_outlier
FROM (SELECT {CUSTOMER_COL}, {sql.format_per_feature("abs(" + _SIGNED_SCORE + ") AS z_{0}")} FROM ({CUSTOMER_FEATURES_SQL}))"""


def drop_outliers(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the features of the non-outlier customers used for clustering."""
    return Dataset(spark, folder, config).kept_features


DROP_OUTLIERS_SQL = f"""
SELECT f.* FROM ({CUSTOMER_FEATURES_SQL}) f JOIN ({FEATURE_ZSCORES_SQL}) USING ({CUSTOMER_COL}) WHERE NOT is_outlier"""


def outlier_counts(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count outlier customers, their rides and non-outlier customers, per feature and overall."""
    data = Dataset(spark, folder, config)
    return count_outliers(data.features, data.population, config.outlier_threshold)


OUTLIER_COUNTS_SQL = f"""
WITH names AS (SELECT [{sql.format_per_feature("'{0}'")}, 'any'] AS names),
flags AS (
    SELECT unnest(names) AS feature, unnest([{sql.format_per_feature("coalesce(z_{0}, 0) > 3")}, is_outlier]) AS flagged, held
    FROM ({FEATURE_ZSCORES_SQL})
    JOIN (SELECT {CUSTOMER_COL}, sum(ride) AS held FROM ({sql.WINDOW_RIDES}) GROUP BY 1) USING ({CUSTOMER_COL}), names
)
SELECT feature, count(*) FILTER (flagged) AS n_outliers, count(*) FILTER (NOT flagged) AS n_kept,
       {sql.total("CASE WHEN flagged THEN held END")} AS outlier_rides
FROM (SELECT unnest(names) AS feature FROM names) LEFT JOIN flags USING (feature) GROUP BY 1"""


def trim_outliers_until_stable(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Trim outliers iteratively and return the iteration in which each customer was dropped, if any."""
    trimmed = trim_outliers_iteratively(
        Dataset(spark, folder, config).features, config.outlier_threshold
    )
    return trimmed.select(CUSTOMER_COL, "dropped_in_round")


def standardize_features(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Standardize the seven clustering features after removing outliers."""
    return standardize(Dataset(spark, folder, config).kept_features).select(
        CUSTOMER_COL, *FEATURE_COLUMNS
    )


STANDARDIZE_FEATURES_SQL = f"""
SELECT {CUSTOMER_COL}, {sql.format_per_feature("coalesce(" + _SIGNED_SCORE + ", 0) AS {0}")} FROM ({DROP_OUTLIERS_SQL})"""
