"""Distance computations on Arrow batches inside Spark tasks."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of distances computed per block, small enough to fit in the CPU cache.
BLOCK_CELLS = 65_536


def as_matrix(points: pa.Array | pa.ChunkedArray, num_dims: int) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per point."""
    if isinstance(points, pa.ChunkedArray):
        points = points.combine_chunks()
    return points.flatten().to_numpy().reshape(-1, num_dims)


def as_arrays(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array."""
    offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def split_row_blocks(points: np.ndarray, num_references: int) -> list[np.ndarray]:
    """Split `points` into blocks that can each be compared with `num_references` points in bounded memory."""
    rows_per_block = max(1, BLOCK_CELLS // max(1, num_references))
    return np.split(points, range(rows_per_block, len(points), rows_per_block))


def squared_distances(points: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances directly from coordinate differences, so equal points tie exactly."""
    distances = np.zeros((len(points), len(references)))
    for point_coords, reference_coords in zip(
        points.T, np.ascontiguousarray(references.T)
    ):
        difference = point_coords[:, None] - reference_coords
        distances += np.square(difference, out=difference)
    return distances


def nearest(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest center index and squared distance. Ties go to the lowest index."""
    labels, distances = [], []
    for block in split_row_blocks(points, len(centers)):
        block_distances = squared_distances(block, centers)
        labels.append(block_distances.argmin(axis=1))
        distances.append(block_distances[np.arange(len(block)), labels[-1]])
    return np.concatenate(labels), np.concatenate(distances)


def cluster_sums(
    points: np.ndarray, weights: np.ndarray, centers: np.ndarray
) -> np.ndarray:
    """Return one row per cluster: total weight, then weighted sums of squared distance and each coordinate."""
    labels, distances = nearest(points, centers)
    values = (1.0, distances, *points.T)
    return np.column_stack(
        [np.bincount(labels, weights * value, len(centers)) for value in values]
    )
