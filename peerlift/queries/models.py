"""Queries that return approximate or model-based results."""

import logging

from pyspark.sql import DataFrame, SparkSession

from peerlift.analysis.estimates import (
    estimate_baseline,
    estimate_window_population,
    feature_percentiles,
)
from peerlift.config import RunConfig
from peerlift.models import classification
from peerlift.models.bootstrap import bootstrap_lift
from peerlift.models.neighbors import find_nearest_controls
from peerlift.models.personal_baseline import personal_baseline_lift
from peerlift.models.uplift import rank_enrollment_candidates, validate_uplift
from peerlift.operators.activity import with_segment
from peerlift.operators.enrollment import exclude_roster_customers
from peerlift.queries.dataset import DEFAULT_CONFIG, Dataset

logger = logging.getLogger(__name__)


def approx_segment_baseline(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the daily segment baseline over the full history, using approximate distinct customer counts."""
    data = Dataset(spark, folder, config)
    return estimate_baseline(data.history, data.segments, config.default_segment)


def approx_window_population(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the row count and approximate distinct customer count for each past run date's window."""
    data = Dataset(spark, folder, config)
    return estimate_window_population(
        data.rides, config.history, config.lookback_days, data.output
    )


def approx_feature_quantiles(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute approximate percentiles of each feature within each stored segment."""
    data = Dataset(spark, folder, config)
    return feature_percentiles(
        with_segment(data.features, data.segments, "cluster", config.default_segment)
    )


def lift_bootstrap_error(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Bootstrap a standard error and 95% confidence interval for each segment's mean incremental rides per customer."""
    return bootstrap_lift(
        Dataset(spark, folder, config).campaign.attribution(), seed=config.seed
    )


def nearest_control_customers(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find each enrolled customer's five nearest neighbors among customers who are not on the roster."""
    data = Dataset(spark, folder, config)
    return find_nearest_controls(
        data.target_features,
        exclude_roster_customers(data.features, data.roster),
        data.centers.scaler,
    )


def classify_unlabelled_customers(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Predict every customer's segment with a classifier trained on the stored labels."""
    data = Dataset(spark, folder, config)
    result = classification.classify_customers(
        data.features, data.segments, config.seed
    )
    logger.info(
        "Accuracy on labelled customers held out of a trial fit: %s",
        result.held_out_accuracy,
    )
    return result.predictions


def enrollment_propensity(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate each customer's probability of enrollment during the window from their pre-window features."""
    data = Dataset(spark, folder, config)
    return classification.enrollment_propensity(
        data.earlier_features, data.roster, config.window
    )


def propensity_weighted_lift(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate weekly post-enrollment lift for in-window enrollees against propensity-weighted controls."""
    data = Dataset(spark, folder, config)
    propensities = enrollment_propensity(spark, folder, config)
    return classification.propensity_weighted_lift(
        propensities, data.rides, data.roster, config.window
    )


def learned_baseline_lift(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute lift for each active customer-day against a per-customer baseline trained on unenrolled customers."""
    data = Dataset(spark, folder, config)
    return personal_baseline_lift(data.population, data.earlier_features, data.roster)


def next_roster_uplift(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rank unenrolled customers by their predicted uplift in rides if enrolled."""
    data = Dataset(spark, folder, config)
    return rank_enrollment_candidates(data.history, data.roster, config)


def uplift_validation(
    spark: SparkSession, folder: str, config: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare predicted and observed uplift on held-out customers to validate the ranking before use."""
    data = Dataset(spark, folder, config)
    return validate_uplift(data.history, data.roster, config)
