"""Queries that fit segments, assign customers to them and evaluate cluster quality."""

from pyspark.sql import DataFrame, SparkSession

from peerlift.analysis import segment_quality
from peerlift.analysis.segment_choice import (
    compare_segment_counts,
    compare_initializations,
)
from peerlift.config import RunConfig
from peerlift.operators import matching, segments
from peerlift.operators.enrollment import exclude_roster_customers
from peerlift.queries import sql
from peerlift.queries.dataset import DEFAULT_CONFIG, Dataset
from peerlift.queries.features import (
    CUSTOMER_FEATURES_SQL,
    STANDARDIZE_FEATURES_SQL,
    TARGET_FEATURES_SQL,
)
from peerlift.schemas import CUSTOMER_COL, FEATURE_COLUMNS, NUMERIC_FEATURE_COLUMNS

_FEATURE_NAMES = f"SELECT unnest({list(FEATURE_COLUMNS)}) AS feature"


def segment_customers(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Stage 2: cluster the stored population, write labels and centroids, and return the labelled features."""
    data = Dataset(spark, folder, config)
    return data.stages.store_segments(data.stages.store_population(data.population))


def kmeans_segments(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Fit k-means from scratch and return each non-outlier customer's segment without writing any output."""
    return segments.segment_customers(
        Dataset(spark, folder, config).features, config
    ).select(CUSTOMER_COL, "cluster")


def refine_stored_segments(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Refit the segments with a warm start from the stored centroids, preserving their IDs and meaning."""
    data = Dataset(spark, folder, config)
    return segments.refine_segments(data.kept_features, data.profiles)


def refit_keeping_numbers(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Fit new segments, align their labels with the stored ones, write them, and flag reassigned customers."""
    data = Dataset(spark, folder, config)
    aligned = segments.align_segment_labels(
        segments.segment_customers(data.features, config),
        data.segments,
        config.segments,
    )
    data.stages.store_labels(aligned)
    return aligned.select(CUSTOMER_COL, "previous_cluster", "cluster", "moved")


def choose_segment_count(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the centroids, cluster sizes and cost of the best fit for each k from 2 to 8."""
    return compare_segment_counts(Dataset(spark, folder, config).kept_features, config)


def segment_stability(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each k-means initialization's labels, cost and agreement with the best run."""
    return compare_initializations(Dataset(spark, folder, config).kept_features, config)


def assign_targets(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Stage 3: assign each enrolled customer to the nearest stored centroid and write the result."""
    data = Dataset(spark, folder, config)
    return data.stages.store_target_segments(data.cohort, data.profiles)


ASSIGN_TARGETS_SQL = f"""
SELECT * EXCLUDE (profile, distance, nearness), profile AS assigned_cluster
FROM ({sql.profile_distances(TARGET_FEATURES_SQL)}) WHERE nearness = 1"""


def centroid_distances(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each enrolled customer's distance to every stored centroid, to identify ambiguous assignments."""
    data = Dataset(spark, folder, config)
    return matching.compute_centroid_distances(data.target_features, data.centers)


CENTROID_DISTANCES_SQL = f"""
SELECT {CUSTOMER_COL}, profile AS cluster, distance, nearness FROM ({sql.profile_distances(TARGET_FEATURES_SQL)})"""


def segment_profiles(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each stored segment's current feature means and their drift from its stored centroid."""
    data = Dataset(spark, folder, config)
    return segment_quality.profile_drift(data.features, data.segments, data.centers)


SEGMENT_PROFILES_SQL = f"""
WITH means AS (
    SELECT cluster, count(*) AS customers, {", ".join(f"avg({name}) AS {name}" for name in NUMERIC_FEATURE_COLUMNS)}
    FROM ({CUSTOMER_FEATURES_SQL}) JOIN stored_segments USING ({CUSTOMER_COL}) GROUP BY 1
)
SELECT means.*, distance AS drift
FROM means LEFT JOIN ({sql.profile_distances("SELECT * FROM means", keys="cluster")}) d
ON d.cluster = means.cluster AND d.profile = means.cluster"""


def segment_migration(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count customer transitions from their stored segment to the centroid nearest their current features."""
    data = Dataset(spark, folder, config)
    return segment_quality.segment_migration(data.features, data.segments, data.centers)


SEGMENT_MIGRATION_SQL = f"""
SELECT cluster AS from_cluster, profile AS to_cluster, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY cluster) AS share
FROM stored_segments
FULL JOIN (SELECT * FROM ({sql.profile_distances(CUSTOMER_FEATURES_SQL)}) WHERE nearness = 1) USING ({CUSTOMER_COL})
GROUP BY cluster, profile"""


def feature_drift(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Measure each feature's distribution drift since the previous window."""
    data = Dataset(spark, folder, config)
    return segment_quality.feature_drift(data.earlier_features, data.features)


FEATURE_DRIFT_SQL = f"""
WITH amounts AS (
    SELECT feature, amount, 1 AS earlier FROM ({sql.unpivot_features(sql.features_query(sql.PREVIOUS_WINDOW_RIDES))})
    UNION ALL SELECT feature, amount, 0 FROM ({sql.unpivot_features(CUSTOMER_FEATURES_SQL)})
),
shares AS (
    SELECT *, sum(earlier) OVER up_to / nullif(sum(earlier) OVER whole, 0)
              - sum(1 - earlier) OVER up_to / nullif(sum(1 - earlier) OVER whole, 0) AS difference
    FROM amounts WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY round(amount, 9))
)
SELECT feature, count(*) FILTER (earlier = 1) AS customers_earlier, count(*) FILTER (earlier = 0) AS customers_current,
       avg(amount) FILTER (earlier = 1) AS mean_earlier, avg(amount) FILTER (earlier = 0) AS mean_current,
       max(abs(difference)) AS ks_distance
FROM ({_FEATURE_NAMES}) LEFT JOIN shares USING (feature) GROUP BY 1"""


def match_balance(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Measure covariate balance between matched targets and unenrolled controls, per segment and feature."""
    data = Dataset(spark, folder, config)
    controls = data.features.join(
        exclude_roster_customers(data.segments, data.roster), CUSTOMER_COL
    )
    return segment_quality.match_balance(
        data.centers.label(data.target_features), controls, data.profiles
    )


_DESCRIBE = "feature, count(*) AS n, avg(amount) AS mean, var_samp(amount) AS variance"
MATCH_BALANCE_SQL = f"""
SELECT cluster, feature, coalesce(t.n, 0) AS targets, coalesce(c.n, 0) AS controls,
       t.mean AS target_mean, c.mean AS control_mean,
       (t.mean - c.mean) / nullif(sqrt((t.variance + c.variance) / 2), 0) AS standardized_difference
FROM (SELECT cluster, feature FROM stored_profiles, ({_FEATURE_NAMES}))
LEFT JOIN (
    SELECT assigned_cluster AS cluster, {_DESCRIBE} FROM ({sql.unpivot_features(ASSIGN_TARGETS_SQL)}) GROUP BY 1, 2
) t USING (cluster, feature)
LEFT JOIN (
    SELECT cluster, {_DESCRIBE}
    FROM ({sql.unpivot_features(CUSTOMER_FEATURES_SQL)}) JOIN ({sql.CONTROLS}) USING ({CUSTOMER_COL}) GROUP BY 1, 2
) c USING (cluster, feature)"""


def segment_silhouette(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each non-outlier customer's silhouette score, comparing their stored segment with the next best one."""
    data = Dataset(spark, folder, config)
    return segment_quality.silhouettes(data.kept_features, data.segments)


SEGMENT_SILHOUETTE_SQL = f"""
WITH members AS (SELECT * FROM ({STANDARDIZE_FEATURES_SQL}) JOIN stored_segments USING ({CUSTOMER_COL})),
means AS (
    SELECT a.{CUSTOMER_COL}, a.cluster, b.cluster AS other,
           avg({sql.format_per_feature("pow(a.{0} - b.{0}, 2)", " + ")}) AS distance
    FROM members a LEFT JOIN members b ON a.{CUSTOMER_COL} <> b.{CUSTOMER_COL} GROUP BY 1, 2, 3
)
SELECT {CUSTOMER_COL}, cluster, next_cluster,
       CASE WHEN outside IS NOT NULL THEN coalesce((outside - inside) / nullif(greatest(inside, outside), 0), 0) END
           AS silhouette
FROM (
    SELECT {CUSTOMER_COL}, cluster, min(distance) FILTER (other = cluster) AS inside,
           min(distance) FILTER (other <> cluster) AS outside,
           first(other ORDER BY distance, other) FILTER (other <> cluster) AS next_cluster
    FROM means GROUP BY 1, 2
)"""
