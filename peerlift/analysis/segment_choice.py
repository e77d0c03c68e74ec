"""Sensitivity of the segmentation to the number of clusters and to random initialization."""

from collections import Counter
from collections.abc import Mapping, Sequence
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, get, inline, posexplode
from pyspark.sql.types import ArrayType

from peerlift.config import RunConfig
from peerlift.functions.columns import nested_literal
from peerlift.operators.kmeans import (
    select_best_fit,
    fit_kmeans,
    nearest_centers,
    weighted_points,
)
from peerlift.operators.scaling import Scaler
from peerlift.operators.segments import order_centers_by_deliveries
from peerlift.schemas import (
    CUSTOMER_COL,
    DOUBLE,
    FEATURE_PROFILES,
    FEATURE_COLUMNS,
    INT,
    LONG,
    build_schema,
)
from peerlift.session import materialize

FIT_REPORT = build_schema(
    build_schema(k=INT),
    FEATURE_PROFILES,
    customers=LONG,
    total_customers=LONG,
    cost=DOUBLE,
)


def compare_segment_counts(
    features: DataFrame, config: RunConfig, k_values: Sequence[int] = range(2, 9)
) -> DataFrame:
    """Return the best fit's standardized centers, cluster sizes and cost for each `k` in `k_values`.

    Use the elbow method on the cost to choose k. Any k above the number of distinct feature
    vectors is skipped. All fits share the same passes over the data.
    """
    with weighted_points(features, Scaler.standard(features), config.seed) as points:
        fits_by_k = fit_kmeans(points, k_values, config.starts, config.seed)
    best_fits = {k: select_best_fit(fits) for k, fits in fits_by_k.items() if fits}
    rows = [
        (
            k,
            cluster,
            *fit.centers[center_index],
            int(fit.sizes[center_index]),
            int(fit.sizes.sum()),
            fit.cost,
        )
        for k, fit in best_fits.items()
        if len(fit.centers) == k
        for cluster, center_index in enumerate(order_centers_by_deliveries(fit))
    ]
    report = nested_literal(
        [dict(zip(FIT_REPORT.names, row)) for row in rows],
        ArrayType(FIT_REPORT).simpleString(),
    )
    return features.sparkSession.range(1, numPartitions=1).select(inline(report))


def compare_initializations(features: DataFrame, config: RunConfig) -> DataFrame:
    """Return each customer's `cluster` per initialization, with that fit's `cost` and `agreement` with the best fit.

    Agreement is the adjusted Rand index: 1 for identical clusterings, and about 0 for independent ones.
    """
    scaler = Scaler.standard(features)
    with weighted_points(features, scaler, config.seed) as points:
        fits = fit_kmeans(points, [config.segments], config.starts, config.seed)[
            config.segments
        ]
    clusters = nearest_centers(
        array(*FEATURE_COLUMNS),
        [fit.centers[order_centers_by_deliveries(fit)] for fit in fits],
    )
    best_index = min(
        range(len(fits)), key=lambda fit_index: fits[fit_index].scatter, default=0
    )
    labels = materialize(
        scaler.scale(features).select(CUSTOMER_COL, clusters.alias("clusters"))
    ).select(
        CUSTOMER_COL,
        get("clusters", best_index).alias("best_cluster"),
        posexplode("clusters").alias("start", "cluster"),
    )

    contingency_tables: list[dict[tuple[int, int], int]] = [{} for _ in fits]
    for fit_index, cluster, best_cluster, count in (
        labels.groupBy("start", "cluster", "best_cluster").count().collect()
    ):
        contingency_tables[fit_index][cluster, best_cluster] = count
    fit_metrics = [
        {
            "cost": fit.scatter,
            "is_best": fit_index == best_index,
            "agreement": adjusted_rand_index(contingency_tables[fit_index]),
        }
        for fit_index, fit in enumerate(fits)
    ]
    metrics_struct = nested_literal(
        fit_metrics, "array<struct<cost: double, is_best: boolean, agreement: double>>"
    )[col("start")]
    labels_with_metrics = labels.withColumns(
        {"start_number": col("start") + 1, "verdict": metrics_struct}
    )
    return labels_with_metrics.select(
        "start_number", CUSTOMER_COL, "cluster", "verdict.*"
    )


def adjusted_rand_index(contingency_table: Mapping[tuple[int, int], int]) -> float:
    """Compute the adjusted Rand index (Hubert and Arabie, 1985) from customer counts per label pair."""
    left_sizes, right_sizes = Counter(), Counter()
    for (left_label, right_label), count in contingency_table.items():
        left_sizes[left_label] += count
        right_sizes[right_label] += count
    shared_pairs, left_pairs, right_pairs = (
        sum(comb(n, 2) for n in sizes.values())
        for sizes in (contingency_table, left_sizes, right_sizes)
    )
    total_pairs = comb(left_sizes.total(), 2)
    denominator = (
        total_pairs * (left_pairs + right_pairs) - 2 * left_pairs * right_pairs
    )
    return (
        2 * (total_pairs * shared_pairs - left_pairs * right_pairs) / denominator
        if denominator
        else 1.0
    )
