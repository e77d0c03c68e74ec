"""Drift and fit diagnostics for an existing segment model and the targets matched to it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    explode,
    get,
    greatest,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
    zeroifnull,
)

from peerlift.operators.frames import unpivot_features, collect_segments, union_by_name
from peerlift.operators.matching import SegmentCenters
from peerlift.operators.ordering import with_running_totals
from peerlift.operators.scaling import Moments, Scaler
from peerlift.operators.segments import profile_segments
from peerlift.schemas import CUSTOMER_COL, FEATURE_COLUMNS, SEGMENT_LABELS
from peerlift.session import materialize


def profile_drift(
    features: DataFrame, segments: DataFrame, centers: SegmentCenters
) -> DataFrame:
    """Return each segment's current profile and `drift`, its distance from the stored profile (null if missing)."""
    current_profiles = profile_segments(
        features.join(segments.select(SEGMENT_LABELS.names), CUSTOMER_COL)
    )
    return current_profiles.withColumn(
        "drift", _get_own_cluster_entry(centers.distances())["distance"]
    )


def segment_migration(
    features: DataFrame, segments: DataFrame, centers: SegmentCenters
) -> DataFrame:
    """Count customer transitions from each stored segment to the segment with the nearest profile.

    New customers have a null `from_cluster`, and lapsed customers have a null `to_cluster`.
    """
    stored_labels = segments.select(CUSTOMER_COL, col("cluster").alias("from_cluster"))
    current_labels = centers.label(features, "to_cluster").select(
        CUSTOMER_COL, "to_cluster"
    )
    joined = stored_labels.join(current_labels, CUSTOMER_COL, "full")
    transitions = joined.groupBy("from_cluster", "to_cluster").agg(
        count("*").alias("customers")
    )
    return transitions.withColumn(
        "share",
        col("customers") / F.sum("customers").over(Window.partitionBy("from_cluster")),
    )


def feature_drift(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """Compare two feature tables, returning each feature's means and exact Kolmogorov-Smirnov distance.

    Cumulative counts span all features and use a single distributed sort. Each feature counts every
    customer once, so the counts of preceding features can be subtracted as a known offset.
    """
    tables = {"earlier": earlier, "current": current}
    row_counts = {side: table.count() for side, table in tables.items()}
    feature_values = posexplode(array(*FEATURE_COLUMNS)).alias("position", "value")
    unpivoted = union_by_name(
        table.select(feature_values, lit(1).alias(side))
        for side, table in tables.items()
    )
    value_counts = unpivoted.groupBy("position", F.round("value", 9).alias("step")).agg(
        *[count(side).alias(side) for side in tables],
        *[F.sum(col("value") * col(side)).alias(f"sum_{side}") for side in tables],
    )

    def compute_ecdf(side: str) -> Column:
        return try_divide(
            col(side) - col("position").cast("long") * row_counts[side],
            lit(row_counts[side]),
        )

    drift_metrics = (
        with_running_totals(value_counts, ["position", "step"], list(tables))
        .groupBy("position")
        .agg(
            *[
                try_divide(F.sum(f"sum_{side}"), lit(row_counts[side])).alias(
                    f"mean_{side}"
                )
                for side in tables
            ],
            F.max(F.abs(compute_ecdf("earlier") - compute_ecdf("current"))).alias(
                "ks_distance"
            ),
        )
    )
    feature_rows = current.sparkSession.range(1, numPartitions=1).select(
        posexplode(lit(list(FEATURE_COLUMNS))).alias("position", "feature"),
        *[
            lit(row_count).cast("long").alias(f"customers_{side}")
            for side, row_count in row_counts.items()
        ],
    )
    return feature_rows.join(drift_metrics, "position", "left").drop("position")


def match_balance(
    targets: DataFrame, controls: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute the standardized mean difference (pooled SD) between targets and controls, per segment and feature.

    Both groups are feature tables with a `cluster` column. Absolute differences above about 0.1 suggest a poor match.
    """

    def summarize_features(members: DataFrame, group: str) -> DataFrame:
        variance = when(F.min("value") == F.max("value"), 0.0).otherwise(
            var_samp("value")
        )
        return (
            unpivot_features(members, "cluster")
            .groupBy("cluster", "feature")
            .agg(
                count("*").alias(f"{group}s"),
                avg("value").alias(f"{group}_mean"),
                when(count("*") > 1, variance).alias(f"{group}_variance"),
            )
        )

    join_keys = ["cluster", "feature"]
    pooled_stddev = sqrt((col("target_variance") + col("control_variance")) / 2)
    standardized_difference = try_divide(
        col("target_mean") - col("control_mean"), pooled_stddev
    )
    return (
        profiles.select("cluster", explode(lit(list(FEATURE_COLUMNS))).alias("feature"))
        .join(summarize_features(targets, "target"), join_keys, "left")
        .join(summarize_features(controls, "control"), join_keys, "left")
        .fillna(0, ["targets", "controls"])
        .withColumn("standardized_difference", standardized_difference)
        .select(
            *join_keys,
            "targets",
            "controls",
            "target_mean",
            "control_mean",
            "standardized_difference",
        )
    )


def silhouettes(features: DataFrame, segments: DataFrame) -> DataFrame:
    """Return each labelled customer's silhouette score on standardized features, and the nearest other segment.

    The mean squared distance to a segment's members equals the squared distance to their centroid plus
    their variance, so the exact score needs no pairwise distances.
    """
    scaler = Scaler.standard(features)
    members = materialize(
        features.select(CUSTOMER_COL, *FEATURE_COLUMNS).join(
            segments.select(SEGMENT_LABELS.names), CUSTOMER_COL
        )
    )
    cluster_stats = members.groupBy("cluster").agg(
        count("*"), *map(Moments.aggregate, FEATURE_COLUMNS)
    )

    entries = []
    for cluster, size, *feature_stats in collect_segments(cluster_stats):
        moments = [Moments.from_row(stats) for stats in feature_stats]
        squared_distance = SegmentCenters(
            {cluster: [m.mean for m in moments]}, scaler
        ).squared_distance(cluster)
        variance = sum(
            (m.deviation / scale) ** 2 for m, scale in zip(moments, scaler.units)
        )
        entries.append(struct(squared_distance + variance, lit(cluster), lit(size)))
    segment_distances = array(*entries).cast(
        "array<struct<distance: double, cluster: bigint, size: bigint>>"
    )
    member_distances = members.withColumn("to_segments", segment_distances).select(
        CUSTOMER_COL,
        "cluster",
        _get_own_cluster_entry(col("to_segments")).alias("own"),
        array_min(
            F.filter("to_segments", lambda entry: entry["cluster"] != col("cluster"))
        ).alias("next"),
    )

    intra_distance = try_divide(
        col("own.distance") * col("own.size"), col("own.size") - 1
    )
    neighbor_distance = col("next.distance")
    score = when(
        neighbor_distance.isNotNull(),
        zeroifnull(
            try_divide(
                neighbor_distance - intra_distance,
                greatest(intra_distance, neighbor_distance),
            )
        ),
    )
    return member_distances.select(
        CUSTOMER_COL,
        "cluster",
        col("next.cluster").alias("next_cluster"),
        score.alias("silhouette"),
    )


def _get_own_cluster_entry(segment_entries: Column) -> Column:
    """Return the struct in `segment_entries` whose `cluster` matches the row's `cluster`."""
    return get(
        F.filter(segment_entries, lambda entry: entry["cluster"] == col("cluster")), 0
    )
