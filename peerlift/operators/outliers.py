"""Z-score outlier detection, used to keep extreme customers from skewing the segment centers."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    nullif,
    size,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from peerlift.functions.columns import nested_literal, total
from peerlift.operators.scaling import Moments, compute_column_moments
from peerlift.schemas import CUSTOMER_COL, FEATURE_COLUMNS
from peerlift.session import cached, materialize

# A score exactly at the threshold is not an outlier. This margin keeps rounding error from flagging it.
ROUNDING_MARGIN = 1e-10

ColumnBounds = Mapping[str, tuple[float, float]]


def score_outliers(
    features: DataFrame,
    threshold: float = 3.0,
    columns: Sequence[str] = FEATURE_COLUMNS,
) -> DataFrame:
    """Add each column's absolute z-score as `z_<column>`, and set `is_outlier` if any exceeds `threshold`.

    A constant column has null scores and flags no rows.
    """
    scores = {
        f"z_{name}": try_divide(
            F.abs(zeroifnull(name) - moments.mean), lit(moments.deviation)
        )
        for name, moments in compute_column_moments(features, columns).items()
    }
    is_outlier = greatest(lit(0.0), *scores) > threshold + ROUNDING_MARGIN
    return features.withColumns(scores).withColumn("is_outlier", is_outlier)


def drop_outliers(
    features: DataFrame,
    threshold: float = 3.0,
    columns: Sequence[str] = FEATURE_COLUMNS,
) -> DataFrame:
    """Drop the rows flagged by a single pass of the z-score filter."""
    return (
        score_outliers(features, threshold, columns)
        .filter(~col("is_outlier"))
        .select(features.columns)
    )


def count_outliers(
    features: DataFrame, rides: DataFrame, threshold: float = 3.0
) -> DataFrame:
    """Count outlier customers, retained customers and outliers' rides, per feature and for 'any' feature."""
    ride_totals = rides.groupBy(CUSTOMER_COL).agg(total("ride").alias("rides"))
    flags = {
        name: zeroifnull(f"z_{name}") > threshold + ROUNDING_MARGIN
        for name in FEATURE_COLUMNS
    }
    flags["any"] = col("is_outlier")
    counts = [
        struct(
            lit(name).alias("feature"),
            count_if(flag).alias("n_outliers"),
            count_if(~flag).alias("n_kept"),
            total(when(flag, col("rides"))).alias("outlier_rides"),
        )
        for name, flag in flags.items()
    ]
    scored = score_outliers(features, threshold).join(ride_totals, CUSTOMER_COL, "left")
    return scored.agg(array(*counts).alias("counts")).select(inline("counts"))


def trim_outliers_iteratively(
    features: DataFrame,
    threshold: float = 3.0,
    columns: Sequence[str] = FEATURE_COLUMNS,
) -> DataFrame:
    """Reapply the z-score filter until no outliers remain, and add `dropped_in_round` (null if retained).

    One very large account inflates the standard deviations and masks smaller outliers in a single pass.

    The inliers of a step are exactly the rows within per-column bounds, so each step is one filtered
    aggregation over the distinct feature vectors. No data is rewritten and the query plan does not grow.
    """
    step_bounds: list[ColumnBounds] = []
    with cached(materialize(features.groupBy(*columns).count())) as points:
        inliers = points
        while bounds := _tighten_bounds(
            compute_column_moments(inliers, columns, weight="count"), threshold
        ):
            step_bounds.append(bounds)
            inliers = points.filter(_count_steps_within_bounds([bounds], columns) == 1)
    steps_passed = _count_steps_within_bounds(step_bounds, columns)
    return features.withColumn(
        "dropped_in_round", nullif(steps_passed, lit(len(step_bounds))) + 1
    )


def _tighten_bounds(
    moments: Mapping[str, Moments], threshold: float
) -> ColumnBounds | None:
    """Return the per-column bounds for the next step, or None if they would exclude no rows."""
    bounds = {}
    for name, stats in moments.items():
        max_deviation = (threshold + ROUNDING_MARGIN) * stats.deviation or math.inf
        bounds[name] = (
            max(stats.low, stats.mean - max_deviation),
            min(stats.high, stats.mean + max_deviation),
        )
    unchanged = all(
        bounds[name] == (stats.low, stats.high) for name, stats in moments.items()
    )
    return None if unchanged else bounds


def _count_steps_within_bounds(
    step_bounds: Sequence[ColumnBounds], columns: Sequence[str]
) -> Column:
    """Count the steps whose bounds contain the row. Each step's bounds must be nested in the previous step's."""

    def count_steps_passed(name: str) -> Column:
        pairs = nested_literal(
            [bounds[name] for bounds in step_bounds], "array<array<double>>"
        )
        return size(
            F.filter(pairs, lambda pair: zeroifnull(name).between(pair[0], pair[1]))
        )

    return least(lit(len(step_bounds)), *map(count_steps_passed, columns))
