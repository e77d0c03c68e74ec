"""Cluster the customer population into behavioral segments."""

import logging

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, lit

from peerlift.config import RunConfig
from peerlift.functions.assignment import solve_linear_assignment
from peerlift.functions.columns import nested_literal
from peerlift.operators.frames import require_non_empty
from peerlift.operators.kmeans import (
    KMeansFit,
    select_best_fit,
    fit_kmeans,
    refine_kmeans_centers,
    weighted_points,
)
from peerlift.operators.matching import SegmentCenters
from peerlift.operators.outliers import score_outliers
from peerlift.operators.scaling import Scaler
from peerlift.schemas import CUSTOMER_COL, FEATURE_COLUMNS, NUMERIC_FEATURE_COLUMNS
from peerlift.session import materialize

logger = logging.getLogger(__name__)


def segment_customers(features: DataFrame, config: RunConfig) -> DataFrame:
    """Return non-outlier customers with their unscaled features and their segment as `cluster`.

    Segments come from the lowest-cost of several k-means fits on the standardized features.
    """
    require_non_empty(features, "the population")
    scored = score_outliers(features, config.outlier_threshold)
    outlier_count, inlier_count = scored.agg(
        count_if("is_outlier"), count_if(~col("is_outlier"))
    ).first()
    logger.info(
        "The outlier rule dropped %d customers and kept %d", outlier_count, inlier_count
    )
    if inlier_count < config.segments:
        raise ValueError(
            f"Cannot form {config.segments} segments from {inlier_count} customers"
        )

    inliers = scored.filter(~col("is_outlier")).select(features.columns)
    scaler = Scaler.standard(inliers)
    with weighted_points(inliers, scaler, config.seed) as points:
        fits = fit_kmeans(points, [config.segments], config.starts, config.seed)[
            config.segments
        ]
    return _build_segment_centers(select_best_fit(fits), scaler).label(inliers)


def order_centers_by_deliveries(fit: KMeansFit) -> list[int]:
    """Return center indices sorted by ascending `delivered_orders`, then by the other features."""
    deliveries_index = FEATURE_COLUMNS.index("delivered_orders")
    return sorted(
        range(len(fit.centers)),
        key=lambda i: (fit.centers[i][deliveries_index], *fit.centers[i]),
    )


def _build_segment_centers(fit: KMeansFit, scaler: Scaler) -> SegmentCenters:
    """Unscale a fit's centers and assign segment IDs in ascending order of deliveries.

    Unlabeled customers default to segment 0, so arbitrary IDs would change results.
    """
    return SegmentCenters(
        dict(
            enumerate(
                map(scaler.unscale_point, fit.centers[order_centers_by_deliveries(fit)])
            )
        ),
        scaler,
    )


def profile_segments(labeled: DataFrame) -> DataFrame:
    """Return the number of `customers` and the unscaled mean of each numeric feature per `cluster`."""
    means = [avg(name).alias(name) for name in NUMERIC_FEATURE_COLUMNS]
    return labeled.groupBy("cluster").agg(count("*").alias("customers"), *means)


def refine_segments(inliers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Refit the segments on `inliers`, warm-starting from `profiles`.

    Returns each customer's `cluster`, the standardized `distance` to its center, and the fit's iteration
    count as `rounds`. Segment IDs are preserved from the profiles.
    """
    profile_centers = SegmentCenters.from_profiles(profiles).centers
    if not profile_centers:
        raise ValueError("There are no rows in the segment profiles")
    scaler = Scaler.standard(inliers)
    with weighted_points(inliers, scaler) as points:
        [fit] = refine_kmeans_centers(
            points,
            [
                np.array(
                    [scaler.scale_point(center) for center in profile_centers.values()]
                )
            ],
        )
    refined_centers = SegmentCenters(
        dict(zip(profile_centers, map(scaler.unscale_point, fit.centers))), scaler
    )
    matched = inliers.select(CUSTOMER_COL, refined_centers.nearest().alias("match"))
    return matched.select(
        CUSTOMER_COL,
        "match.cluster",
        "match.distance",
        lit(fit.iterations).alias("rounds"),
    )


def align_segment_labels(
    labeled: DataFrame, previous: DataFrame, num_segments: int
) -> DataFrame:
    """Relabel new segments so that as many customers as possible keep their segment ID from `previous`.

    Adds `previous_cluster` and `moved`, both null for customers with no previous label.
    """
    previous_labels = previous.select(
        CUSTOMER_COL, col("cluster").alias("previous_cluster")
    )
    joined = materialize(labeled.join(previous_labels, CUSTOMER_COL, "left"))
    comparable = joined.filter(col("previous_cluster").between(0, num_segments - 1))
    contingency_matrix = np.zeros((num_segments, num_segments))
    for new_id, previous_id, customer_count in (
        comparable.groupBy("cluster", "previous_cluster").count().collect()
    ):
        contingency_matrix[new_id, previous_id] = customer_count
    label_mapping = nested_literal(
        solve_linear_assignment(-contingency_matrix), "array<bigint>"
    )
    relabeled = joined.withColumn("cluster", label_mapping[col("cluster").cast("int")])
    return relabeled.withColumn("moved", col("cluster") != col("previous_cluster"))
