"""Assign customers to the segment with the nearest center.

A model has only a few centers. They are embedded in the query plan as literals, so matching is a
projection in generated code, without a join or a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    expr,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
)

from peerlift.config import DateRange
from peerlift.functions.lift import segment_or_default
from peerlift.operators.enrollment import deduplicate_roster
from peerlift.operators.features import target_features
from peerlift.operators.frames import (
    collect_segments,
    require_columns,
    normalize_columns,
)
from peerlift.operators.lookbacks import aligned_target_features
from peerlift.operators.scaling import Scaler
from peerlift.schemas import CUSTOMER_COL, FEATURE_COLUMNS, ROSTER


@dataclass(frozen=True)
class SegmentCenters:
    """Segment centers in unscaled feature units, with the scaler used to compute distances."""

    centers: Mapping[int, Sequence[float]]
    scaler: Scaler

    @classmethod
    def from_profiles(
        cls, profiles: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS
    ) -> SegmentCenters:
        """Build centers from a profile table, with a min-max scaler fitted on the profiles.

        This differs from the standard scaling used to fit segments, so matching needs only the profile table.
        """
        profiles = normalize_columns(profiles)
        require_columns(profiles.columns, ["cluster", *columns], "the segment profiles")
        rows = sorted(
            collect_segments(
                profiles.select("cluster", *columns).fillna(0.0, list(columns))
            )
        )
        return cls(
            {row["cluster"]: row[1:] for row in rows}, Scaler.min_max(rows, columns)
        )

    def squared_distance(self, cluster: int) -> Column:
        """Return the squared Euclidean distance to one center in scaled space. Expects unscaled features."""
        terms = [
            f"pow((coalesce(`{name}`, 0D) - {float(center)!r}D) * {1 / float(unit)!r}D, 2)"
            for name, center, unit in zip(
                self.scaler.columns, self.centers[cluster], self.scaler.units
            )
        ]
        return expr(" + ".join(terms))

    def distances(self) -> Column:
        """Return an array of (`distance`, `cluster`) structs, which sort by distance, then by cluster ID."""
        pairs = [
            struct(
                sqrt(self.squared_distance(cluster)).alias("distance"),
                lit(cluster).alias("cluster"),
            )
            for cluster in self.centers
        ]
        return array(*pairs).cast("array<struct<distance: double, cluster: bigint>>")

    def nearest(self) -> Column:
        """Return the `distance` and `cluster` of the nearest center."""
        return array_min(self.distances())

    def label(self, features: DataFrame, output_col: str = "cluster") -> DataFrame:
        return features.withColumn(output_col, self.nearest()["cluster"])


def compute_centroid_distances(
    features: DataFrame, centers: SegmentCenters
) -> DataFrame:
    """Return each customer's `distance` to each segment center, ranked in `nearness` (1 is nearest)."""
    ranked = features.select(CUSTOMER_COL, posexplode(sort_array(centers.distances())))
    return ranked.select(
        CUSTOMER_COL, "col.cluster", "col.distance", (col("pos") + 1).alias("nearness")
    )


def assign_targets(
    rides: DataFrame, roster: DataFrame, profiles: DataFrame, history: DateRange
) -> DataFrame:
    """Return enrolled customers' pre-enrollment features, with the nearest profile as `assigned_cluster`."""
    centers = SegmentCenters.from_profiles(profiles)
    return centers.label(target_features(rides, roster, history), "assigned_cluster")


def match_enrollments(
    rides: DataFrame,
    roster: DataFrame,
    centers: SegmentCenters,
    lookback_days: int,
    default_segment: int = 0,
) -> DataFrame:
    """Assign a segment to each enrollment independently, using the rides in its lookback window.

    An enrollment with no rides in the window gets the default segment and a null `distance`.
    """
    features = aligned_target_features(rides, roster, lookback_days)
    matches = features.select(*ROSTER.names, centers.nearest().alias("match"))
    return (
        deduplicate_roster(roster)
        .dropna()
        .join(matches, ROSTER.names, "left")
        .withColumn(
            "assigned_cluster", segment_or_default("match.cluster", default_segment)
        )
        .select(*ROSTER.names, "assigned_cluster", "match.distance")
    )
