"""K-means that trains multiple fits in each pass over the data.

MLlib's estimator runs one initialization at a time, does not accept initial centers, and samples its
seeds per partition. Segmentation needs the best of ten initializations, warm starts, and results that
are independent of input partitioning, so Lloyd's algorithm is implemented here as an aggregation: tasks
sum their points by nearest center for all fits at once, and only these partial sums leave the executors.

Initialization follows the parallel scheme of Bahmani et al. (2012): Spark samples and weights a fixed
number of candidates, and each run selects from them with k-means++ (Arthur and Vassilvitskii, 2007).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    col,
    count,
    lit,
    log,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

from peerlift.functions.geometry import (
    as_arrays,
    as_matrix,
    cluster_sums,
    nearest,
    squared_distances,
)
from peerlift.operators.scaling import Scaler
from peerlift.schemas import DOUBLE, LONG, build_schema
from peerlift.session import cached, materialize

# A fit stops once the sum of squared center shifts is at most TOLERANCE, or after MAX_ITERATIONS.
TOLERANCE = 1e-4
MAX_ITERATIONS = 300

# Over-relaxation factor for randomly initialized fits. Any factor below 2 still lowers the cost and has
# the same fixed points as standard Lloyd iterations, but slowly converging fits need fewer passes.
OVERSHOOT = 1.6

# Above this many partitions, partial sums are reduced in an extra stage before being collected.
FEW_PARTITIONS = 64

# Number of candidates sampled per cluster in each of the two initialization rounds.
CANDIDATES_PER_CLUSTER = 25

# How many candidates k-means++ tries for each center, keeping the one that lowers the cost most.
SEEDING_TRIALS = 3


@dataclass(frozen=True, eq=False)
class KMeansFit:
    """A set of centers, with the `cluster_sums` of the points nearest to each."""

    centers: np.ndarray
    sums: np.ndarray
    iterations: int = 0

    @property
    def sizes(self) -> np.ndarray:
        return self.sums[:, 0]

    @property
    def cost(self) -> float:
        """The sum of squared distances from each point to its nearest center."""
        return float(self.sums[:, 1].sum())

    @property
    def means(self) -> np.ndarray:
        """The mean of each cluster. An empty cluster falls back to its current center."""
        sizes = self.sizes[:, None]
        return np.divide(
            self.sums[:, 2:], sizes, out=self.centers.copy(), where=sizes > 0
        )

    @property
    def moves(self) -> np.ndarray:
        """The squared distance from each center to its cluster mean."""
        return np.square(self.means - self.centers).sum(axis=1)

    @property
    def is_calm(self) -> bool:
        return self.moves.sum() <= TOLERANCE

    @property
    def scatter(self) -> float:
        """The within-cluster sum of squared distances to the cluster means.

        Rounded to 12 significant digits so that runs that find the same clusters tie exactly.
        """
        return float(f"{max(self.cost - self.sizes @ self.moves, 0.0):.12g}")

    def step(self, step_size: float) -> np.ndarray:
        """Return the centers shifted by `step_size` times the offset to their cluster means."""
        return self.means + (step_size - 1) * (self.means - self.centers)


def weighted_points(
    features: DataFrame, scaler: Scaler, seed: int = 0
) -> AbstractContextManager[DataFrame]:
    """Return a context manager that caches each distinct feature vector as a scaled `point` with a `weight`.

    Features are counts and ratios of counts, so most customers share a vector with others, and passes
    get cheaper per customer as the population grows. `draw` is an exponential random number that depends
    only on the seed and the unscaled vector, which makes initialization independent of partitioning.
    """
    columns = list(scaler.columns)
    distinct = (
        features.fillna(0, columns)
        .groupBy(columns)
        .agg(count("*").cast("double").alias("weight"))
    )
    uniform = (shiftrightunsigned(xxhash64(lit(seed), *columns), 12) + 0.5) / 2.0**52
    points = scaler.repeatable().scale(distinct.withColumn("draw", -log(uniform)))
    return cached(
        materialize(points.select(array(*columns).alias("point"), "weight", "draw"))
    )


def fit_kmeans(
    points: DataFrame, cluster_counts: Sequence[int], starts: int, seed: int
) -> dict[int, list[KMeansFit]]:
    """Fit k-means on `weighted_points` with `starts` independent initializations per k in `cluster_counts`.

    With fewer distinct points than clusters, a fit has one center per point. Empty input yields no fits.
    """
    candidates = _sample_candidates(
        points, CANDIDATES_PER_CLUSTER * max(cluster_counts)
    )
    if candidates is None:
        return {k: [] for k in cluster_counts}
    initial_centers = [
        _init_centers(candidates, k, np.random.default_rng([seed, k, start]))
        for k in cluster_counts
        for start in range(starts)
    ]
    fits = _iterate_until_converged(
        partial(_aggregate_cluster_sums, points), initial_centers, OVERSHOOT
    )
    return {
        k: fits[i * starts : (i + 1) * starts] for i, k in enumerate(cluster_counts)
    }


def refine_kmeans_centers(
    points: DataFrame, initial_centers: Sequence[np.ndarray]
) -> list[KMeansFit]:
    """Run standard Lloyd iterations over all `weighted_points` from each set in `initial_centers`."""
    return _iterate_until_converged(
        partial(_aggregate_cluster_sums, points), initial_centers
    )


def select_best_fit(fits: Sequence[KMeansFit]) -> KMeansFit:
    """Return the fit with the fewest empty clusters, breaking ties by lowest `scatter`, then input order."""
    return min(fits, key=lambda fit: (-np.count_nonzero(fit.sizes), fit.scatter))


def nearest_centers(point: Column, center_sets: Sequence[np.ndarray]) -> Column:
    """Return an array column with the index of the center nearest to `point` in each of `center_sets`."""

    @arrow_udf("array<bigint>")
    def find_nearest_indices(batch: pa.Array) -> pa.Array:
        matrix = as_matrix(batch, center_sets[0].shape[1])
        return as_arrays(
            np.column_stack([nearest(matrix, centers)[0] for centers in center_sets])
        )

    return find_nearest_indices(point)


def _iterate_until_converged(
    measure: Callable[[Sequence[np.ndarray]], list[np.ndarray]],
    initial_centers: Sequence[np.ndarray],
    step_size: float = 1.0,
) -> list[KMeansFit]:
    """Update centers until each fit converges. `measure` computes cluster sums for all active fits at once.

    A fit converges after a standard Lloyd step within the tolerance. With over-relaxation, the fit must
    also remain within the tolerance after that step.
    """
    fits = [
        KMeansFit(centers, sums)
        for centers, sums in zip(initial_centers, measure(initial_centers))
    ]
    active = list(range(len(fits)))
    while active:
        within_tolerance = {i for i in active if fits[i].is_calm}
        updated_centers = [
            fits[i].step(1.0 if i in within_tolerance else step_size) for i in active
        ]
        for i, centers, sums in zip(active, updated_centers, measure(updated_centers)):
            fits[i] = KMeansFit(centers, sums, fits[i].iterations + 1)
        converged = {i for i in within_tolerance if step_size == 1.0 or fits[i].is_calm}
        active = [
            i
            for i in active
            if i not in converged and fits[i].iterations < MAX_ITERATIONS
        ]
    return fits


def _aggregate_cluster_sums(
    points: DataFrame, center_sets: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Compute `cluster_sums` over all points for each set of centers. Each task emits one row per center."""
    num_features = center_sets[0].shape[1]
    end_offsets = np.cumsum([len(centers) for centers in center_sets])
    sum_cols = [f"sum_{i}" for i in range(num_features + 2)]
    shape = (end_offsets[-1], len(sum_cols))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            matrix, weights = (
                as_matrix(batch["point"], num_features),
                batch["weight"].to_numpy(),
            )
            sums += np.vstack(
                [cluster_sums(matrix, weights, centers) for centers in center_sets]
            )
        yield pa.record_batch(
            [np.arange(len(sums)), *sums.T], names=["center", *sum_cols]
        )

    partial_sums = points.mapInArrow(
        sum_partition, build_schema(center=LONG, **dict.fromkeys(sum_cols, DOUBLE))
    )
    if points.rdd.getNumPartitions() > FEW_PARTITIONS:
        partial_sums = partial_sums.groupBy("center").sum(*sum_cols)
    totals = np.zeros(shape)
    for center, *center_sums in partial_sums.collect():
        totals[center] += center_sums
    return np.split(totals, end_offsets[:-1])


def _sample_candidates(points: DataFrame, sample_size: int) -> KMeansFit | None:
    """Summarize the points as up to 2 * `sample_size` candidate clusters, or return None for empty input.

    The first round samples by weight. The second samples by weight times squared distance to the nearest
    first-round candidate, so it finds small, distant clusters.
    """

    def sample_points(sampling_weight: Column) -> list[list[float]]:
        keyed_points = points.select(
            "point", try_divide("draw", sampling_weight).alias("arrival")
        )
        sampled_rows = keyed_points.orderBy(asc_nulls_last("arrival")).take(sample_size)
        return [row["point"] for row in sampled_rows if row["arrival"] is not None]

    first_sample = np.array(sample_points(col("weight")))
    if not len(first_sample):
        return None

    @arrow_udf("double")
    def squared_distance_to_sample(batch: pa.Array) -> pa.Array:
        return pa.array(
            nearest(as_matrix(batch, first_sample.shape[1]), first_sample)[1]
        )

    centers = np.vstack(
        [
            first_sample,
            *sample_points(col("weight") * squared_distance_to_sample("point")),
        ]
    )
    return KMeansFit(centers, _aggregate_cluster_sums(points, [centers])[0])


def _init_centers(
    candidates: KMeansFit, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select one run's initial centers with k-means++, then iterate to convergence on the candidates."""
    points = candidates.means
    weights = candidates.sizes
    sq_distances = squared_distances(points, points)
    chosen = [rng.choice(len(points), p=weights / weights.sum())]
    min_sq_distances = sq_distances[chosen[0]]
    while len(chosen) < k and (cost := weights @ min_sq_distances) > 0:
        trials = rng.choice(
            len(points), SEEDING_TRIALS, p=weights * min_sq_distances / cost
        )
        chosen.append(
            trials[
                np.argmin(np.minimum(min_sq_distances, sq_distances[trials]) @ weights)
            ]
        )
        min_sq_distances = np.minimum(min_sq_distances, sq_distances[chosen[-1]])
    [fit] = _iterate_until_converged(
        lambda center_sets: [
            cluster_sums(points, weights, centers) for centers in center_sets
        ],
        [points[chosen]],
    )
    return fit.centers
