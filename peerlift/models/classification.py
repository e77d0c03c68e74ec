"""Logistic regression on behavioral features for segment classification and enrollment propensity."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    exp,
    get,
    lit,
    log1p,
    try_divide,
    when,
)

from peerlift.config import DateRange
from peerlift.functions.columns import nested_literal, total
from peerlift.functions.dates import timestamp_ntz_literal, week_start, within
from peerlift.models.training import is_held_out, linear_score, with_vector
from peerlift.operators.activity import customer_days
from peerlift.operators.enrollment import (
    get_first_enrollment_dates,
    get_first_enrollment_times,
)
from peerlift.operators.features import select_model_inputs
from peerlift.operators.frames import collect_segments, filter_by_period
from peerlift.operators.scaling import standardize
from peerlift.schemas import CUSTOMER_COL, FEATURE_COLUMNS
from peerlift.session import materialize

# Minimal L2 regularization to keep the coefficients finite when the segments are perfectly separable.
SEGMENT_PENALTY = 1e-4

# MLlib halves the L2 penalty, so this adds 0.005 times the sum of squared coefficients to the mean log loss.
PROPENSITY_PENALTY = 0.01


@dataclass(frozen=True)
class Classification:
    """Predictions for all customers, and the holdout accuracy of a separate model fitted on the training split."""

    predictions: DataFrame
    held_out_accuracy: float | None


def classify_customers(
    features: DataFrame, segments: DataFrame, seed: int = 42
) -> Classification:
    """Train a classifier on the labels in `segments`, and predict a segment and `confidence` for every customer.

    This gives unlabelled customers a better assignment than the default segment.
    """
    labels = segments.select(CUSTOMER_COL, col("cluster").alias("stored_cluster"))
    customers = materialize(
        select_model_inputs(features, CUSTOMER_COL).join(labels, CUSTOMER_COL, "left")
    )
    labelled = customers.dropna(subset="stored_cluster")

    holdout = _fit_and_predict(
        labelled.filter(~is_held_out(seed)), labelled.filter(is_held_out(seed))
    )
    [accuracy] = holdout.agg(
        avg((col("predicted_cluster") == col("stored_cluster")).cast("int"))
    ).first()
    return Classification(_fit_and_predict(labelled, customers), accuracy)


def _fit_and_predict(labelled: DataFrame, customers: DataFrame) -> DataFrame:
    """Predict each customer's most likely segment and its probability. Both are null if `labelled` is empty."""
    clusters = sorted(
        cluster
        for (cluster,) in collect_segments(labelled.select("stored_cluster").distinct())
    )
    cluster_ids = nested_literal(clusters, "array<bigint>")
    if len(clusters) < 2:
        scores = nested_literal([0.0] * len(clusters), "array<double>")
    else:
        scores = _fit_scores(
            labelled.withColumn(
                "label", array_position(cluster_ids, col("stored_cluster")) - 1
            )
        )

    max_score = array_max("scores")
    prediction = get(cluster_ids, array_position("scores", max_score).cast("int") - 1)
    confidence = try_divide(
        lit(1), aggregate("scores", lit(0.0), lambda acc, x: acc + exp(x - max_score))
    )
    return customers.withColumn("scores", scores).select(
        CUSTOMER_COL,
        "stored_cluster",
        prediction.alias("predicted_cluster"),
        confidence.alias("confidence"),
    )


def _fit_scores(labelled: DataFrame) -> Column:
    """Fit a multinomial logistic regression and return an array column of per-class logits."""
    # Log-transformed features keep typical customers separable when an outlier account dominates the feature scale.
    inputs = [*FEATURE_COLUMNS, *map(log1p, FEATURE_COLUMNS)]
    estimator = LogisticRegression(
        family="multinomial", weightCol="count", regParam=SEGMENT_PENALTY, tol=1e-4
    )
    model = estimator.fit(with_vector(_weighted_examples(labelled), inputs))
    class_params = zip(
        model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    )
    return array(
        *[
            linear_score(inputs, weights, intercept)
            for weights, intercept in class_params
        ]
    )


def enrollment_propensity(
    pre_period_features: DataFrame, roster: DataFrame, period: DateRange
) -> DataFrame:
    """Return an enrollment flag and propensity score for `period`, for customers not enrolled before it began.

    A wider spread of scores indicates that the roster was selected more strongly on behavior, which makes the
    targets less comparable to the overall population.
    """
    joined_at = col("joining_date")
    customers = materialize(
        select_model_inputs(pre_period_features, CUSTOMER_COL)
        .join(get_first_enrollment_times(roster), CUSTOMER_COL, "left")
        .filter(joined_at.isNull() | (joined_at >= timestamp_ntz_literal(period.first)))
        .withColumn("enrolled", joined_at.isNotNull() & within(joined_at, period))
        .withColumn("label", col("enrolled").cast("double"))
    )
    if customers.select("enrolled").distinct().count() < 2:
        return customers.select(
            CUSTOMER_COL, "enrolled", col("label").alias("propensity")
        )

    scaled = standardize(customers)
    estimator = LogisticRegression(
        weightCol="count", regParam=PROPENSITY_PENALTY, standardization=False, tol=1e-7
    )
    model = estimator.fit(with_vector(_weighted_examples(scaled), FEATURE_COLUMNS))
    log_odds = linear_score(
        FEATURE_COLUMNS, model.coefficients.toArray(), model.intercept
    )
    return scaled.select(
        CUSTOMER_COL, "enrolled", (1 / (1 + exp(-log_odds))).alias("propensity")
    )


def propensity_weighted_lift(
    propensities: DataFrame, rides: DataFrame, roster: DataFrame, period: DateRange
) -> DataFrame:
    """Compare the daily ride rates of newly enrolled customers and controls, by week.

    `days` counts the week's days within `period`. `exposed_days` and `waiting_days` count the targets' customer-days
    after and before their first enrollment date, respectively. Rates are per customer-day, including inactive days,
    and control rates use the same date distribution as the exposed days. `rides_per_weighted_control` weights each
    control by their odds of enrollment and is the baseline for `lift`. `selection_bias` is the extra lift that an
    unweighted comparison would report. `gap_before_enrollment` measures residual bias with the same weighted
    comparison on the waiting days.
    """
    enrolled = col("enrolled")
    weights = {
        "control": when(~enrolled, 1.0),
        "weighted_control": when(
            ~enrolled, try_divide("propensity", 1 - col("propensity"))
        ),
    }
    phases = {
        "exposed": col("day") > col("joined_on"),
        "waiting": col("day") < col("joined_on"),
    }
    customers = materialize(
        propensities.join(
            get_first_enrollment_dates(roster, "joined_on"), CUSTOMER_COL, "left"
        )
    )
    weight_totals = customers.agg(
        *[total(weight).alias(group) for group, weight in weights.items()]
    ).first()
    daily = (
        customer_days(filter_by_period(rides, period))
        .join(customers, CUSTOMER_COL)
        .groupBy("day")
    )
    rides_by_day = daily.agg(
        *[
            total(when(enrolled & cond, col("rides"))).alias(f"{phase}_rides")
            for phase, cond in phases.items()
        ],
        *[
            total(col("rides") * weight).alias(group)
            for group, weight in weights.items()
        ],
    )
    daily_totals = (
        _targets_by_day(customers.filter(enrolled), period)
        .join(rides_by_day, "day", "left")
        .fillna(0)
    )

    def ride_rate(ride_count: Column, phase: str) -> Column:
        return try_divide(F.sum(ride_count), F.sum(phase))

    def control_rate(group: str, phase: str) -> Column:
        return ride_rate(
            try_divide(group, lit(weight_totals[group])) * col(phase), phase
        )

    post_rate = ride_rate(col("exposed_rides"), "exposed")
    pre_rate = ride_rate(col("waiting_rides"), "waiting")
    unweighted_rate = control_rate("control", "exposed")
    weighted_rate = control_rate("weighted_control", "exposed")
    return daily_totals.groupBy(week_start("day").alias("week_start")).agg(
        count("*").alias("days"),
        F.sum("exposed").alias("exposed_days"),
        post_rate.alias("rides_per_target"),
        unweighted_rate.alias("rides_per_control"),
        weighted_rate.alias("rides_per_weighted_control"),
        (post_rate - weighted_rate).alias("lift"),
        (weighted_rate - unweighted_rate).alias("selection_bias"),
        F.sum("waiting").alias("waiting_days"),
        (pre_rate - control_rate("weighted_control", "waiting")).alias(
            "gap_before_enrollment"
        ),
    )


def _targets_by_day(targets: DataFrame, period: DateRange) -> DataFrame:
    """Count the targets who enrolled before (`exposed`) and after (`waiting`) each `day` in `period`."""
    enrollments = targets.groupBy("joined_on").count().collect()
    rows = [
        (
            day,
            sum(n for joined, n in enrollments if joined < day),
            sum(n for joined, n in enrollments if joined > day),
        )
        for day in period.days()
    ]
    return targets.sparkSession.createDataFrame(
        rows, "day date, exposed bigint, waiting bigint"
    )


def _weighted_examples(labelled: DataFrame) -> DataFrame:
    """Deduplicate by feature vector and `label`, adding a `count` weight to give the same loss with fewer rows."""
    return materialize(labelled.groupBy(*FEATURE_COLUMNS, "label").count())
