"""A k-nearest-neighbor join from targets to control customers that avoids a cross join.

Controls are partitioned into cells of bounded size around randomly sampled pivots. Each distinct target vector first
probes its own cell. The farthest neighbor found there sets the search radius, and only cells whose bounding box
intersects that radius are probed next. Pivots, bounding boxes and the controls in each cell are all indexed with
k-d trees, so the cost per target grows very slowly with the number of controls.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    arrow_udf,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from peerlift.functions.box_tree import BoxTree
from peerlift.functions.columns import nested_literal
from peerlift.functions.geometry import as_arrays, as_matrix
from peerlift.operators.frames import create_empty_df
from peerlift.operators.joins import lookup_join
from peerlift.operators.ordering import top_n_per_group
from peerlift.operators.scaling import Scaler
from peerlift.schemas import CUSTOMER_COL, DOUBLE, INT, LONG, build_schema
from peerlift.session import materialize

NEIGHBORS = build_schema(
    customer_request_id=LONG, nearness=INT, control_id=LONG, distance=DOUBLE
)

# Approximate cell size, unless it gives too few cells for the available cores or more than MAX_CELLS. The cell
# count is capped because tasks hold every cell's bounding box in memory.
CONTROLS_PER_CELL = 20_000
MAX_CELLS = 100_000

# Targets tend to be skewed toward a few cells, so each cell's queries are salted into groups of about this size.
TARGETS_PER_GROUP = 10_000


@dataclass(frozen=True, eq=False)
class _CellIndex:
    """Controls with their assigned `cell`, and each cell's pivot, size and bounding box."""

    controls: DataFrame
    pivots: np.ndarray
    sizes: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


def find_nearest_controls(
    targets: DataFrame,
    controls: DataFrame,
    scaler: Scaler,
    num_neighbors: int = 5,
    tolerance: float = 1.0,
) -> DataFrame:
    """Find the nearest `controls` for each row of the feature table `targets`, after scaling both with `scaler`.

    Args:
        tolerance: Approximation factor. The n-th result is at most this many times as far as the true n-th neighbor.
    """

    def to_points(features: DataFrame, id_col: str) -> DataFrame:
        return scaler.scale(features).select(
            col(CUSTOMER_COL).alias(id_col), array(*scaler.columns).alias("point")
        )

    # Keep at most `num_neighbors` controls per distinct feature vector, since no target can match more.
    candidates = top_n_per_group(
        controls, scaler.columns, [CUSTOMER_COL], num_neighbors, "copy"
    )
    index = _build_cell_index(materialize(to_points(candidates, "control_id")))
    if index is None:
        return create_empty_df(targets.sparkSession, NEIGHBORS)

    eligible_cells = np.flatnonzero(
        index.sizes >= min(num_neighbors, index.sizes.max())
    )
    initial_cols = {
        "cell": _nearest_cell(index.pivots, eligible_cells),
        "reach": lit(math.inf),
    }
    target_points = to_points(targets, CUSTOMER_COL)
    unique_points = target_points.groupBy("point").agg(
        F.min(CUSTOMER_COL).alias(CUSTOMER_COL)
    )
    first_pass = materialize(
        _search(
            unique_points.withColumns(initial_cols), index, num_neighbors, tolerance
        )
    )
    queries = first_pass.withColumn(
        "cell",
        explode(array_remove(_find_candidate_cells(index, tolerance), col("cell"))),
    )
    matches = first_pass.unionByName(_search(queries, index, num_neighbors, tolerance))

    pairs = matches.select("point", inline(arrays_zip("control_id", "squared"))).filter(
        col("squared") < math.inf
    )
    top_k = materialize(
        top_n_per_group(
            pairs, ["point"], ["squared", "control_id"], num_neighbors, "nearness"
        )
    )
    return (
        lookup_join(target_points, top_k, ["point"])
        .withColumn("distance", sqrt("squared"))
        .select(NEIGHBORS.names)
    )


def _build_cell_index(controls: DataFrame) -> _CellIndex | None:
    num_controls = controls.count()
    parallelism = controls.sparkSession.sparkContext.defaultParallelism
    num_cells = min(
        max(
            num_controls // CONTROLS_PER_CELL,
            min(parallelism, math.isqrt(num_controls)),
        ),
        MAX_CELLS,
    )
    if num_cells == 0:
        return None
    sample = controls.orderBy(xxhash64("control_id")).take(num_cells)
    pivots = np.unique([row["point"] for row in sample], axis=0)
    assigned = materialize(
        controls.withColumn("cell", _nearest_cell(pivots, np.arange(len(pivots))))
    )

    # Every pivot belongs to its own cell, so the aggregation returns exactly one row per pivot.
    coords = [col("point")[axis] for axis in range(pivots.shape[1])]
    cell_stats = assigned.groupBy("cell").agg(
        count("*"), array(*map(F.min, coords)), array(*map(F.max, coords))
    )
    _, sizes, lower_bounds, upper_bounds = map(
        np.array, zip(*sorted(cell_stats.collect()))
    )
    return _CellIndex(assigned, pivots, sizes, lower_bounds, upper_bounds)


def _nearest_cell(pivots: np.ndarray, eligible_cells: np.ndarray) -> Column:
    tree = BoxTree(pivots[eligible_cells], pivots[eligible_cells])
    num_dims = pivots.shape[1]

    @arrow_udf("int")
    def nearest_cell_udf(points: pa.Array) -> pa.Array:
        indices, _ = tree.nearest(as_matrix(points, num_dims), 1)
        return pa.array(eligible_cells[indices[:, 0]], pa.int32())

    return nearest_cell_udf("point")


def _find_candidate_cells(index: _CellIndex, tolerance: float) -> Column:
    """Return the cells whose bounding box has a squared distance to `point` below `reach / tolerance**2`."""
    tree = BoxTree(index.lows, index.highs)
    num_dims = index.pivots.shape[1]

    @arrow_udf("array<int>")
    def candidate_cells_udf(points: pa.Array, sq_radii: pa.Array) -> pa.Array:
        query_indices, cell_ids = tree.within(
            as_matrix(points, num_dims), sq_radii.to_numpy() / tolerance**2
        )
        offsets = np.searchsorted(query_indices, np.arange(len(points) + 1))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), cell_ids.astype(np.int32)
        )

    return candidate_cells_udf("point", "reach")


def _search(
    queries: DataFrame, index: _CellIndex, num_neighbors: int, tolerance: float
) -> DataFrame:
    """Find the nearest controls within the squared search radius `reach` for each (target, cell) query.

    Queries with no matches are dropped. If `num_neighbors` controls are found, `reach` shrinks to the squared
    distance of the farthest. Otherwise, the results are padded with entries at infinite distance.
    """
    queries = materialize(queries.select(CUSTOMER_COL, "point", "cell", "reach"))
    query_counts = dict(queries.groupBy("cell").count().collect())
    group_counts = [
        math.ceil(query_counts.get(cell, 0) / TARGETS_PER_GROUP)
        for cell in range(len(index.pivots))
    ]
    num_groups = nested_literal(group_counts, "array<int>")[col("cell")]
    salted_queries = queries.withColumn(
        "group", pmod(xxhash64(CUSTOMER_COL), num_groups).cast("int")
    )
    salts = explode(sequence(lit(0), num_groups - 1))
    replicated_controls = index.controls.filter(num_groups > 0).withColumn(
        "group", salts
    )
    num_dims = index.pivots.shape[1]

    def search_cell(targets: pa.Table, controls: pa.Table) -> pa.Table:
        controls = controls.sort_by("control_id")
        points = as_matrix(controls["point"], num_dims)
        query_points = as_matrix(targets["point"], num_dims)
        indices, sq_dists = BoxTree(points, points).nearest(
            query_points, num_neighbors, targets["reach"].to_numpy(), tolerance
        )
        matches = pa.table(
            {
                **{name: targets[name] for name in (CUSTOMER_COL, "point", "cell")},
                "reach": sq_dists.max(axis=1),
                "control_id": as_arrays(controls["control_id"].to_numpy()[indices]),
                "squared": as_arrays(np.where(indices >= 0, sq_dists, np.inf)),
            }
        )
        return matches.filter(indices[:, 0] >= 0)

    schema = (
        f"{CUSTOMER_COL} bigint, point array<double>, cell int, reach double, "
        "control_id array<bigint>, squared array<double>"
    )
    cogrouped = salted_queries.groupBy("cell", "group").cogroup(
        replicated_controls.groupBy("cell", "group")
    )
    return cogrouped.applyInArrow(search_cell, schema)
