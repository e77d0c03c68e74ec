"""Distributed connected components for graphs too large for a single machine.

Iterations alternate the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). Neither step increases the edge count. Each task also contracts its edges locally, which
eliminates most iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, posexplode

from peerlift.llm.batches import rebatch
from peerlift.llm.storage import materialize_parquet
from peerlift.operators.joins import salted_join

LINKS = "node long, parent long"
LINKS_AT_ONCE = 1_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """Return each `node` with its `root`, the smallest node in its connected component.

    `links` is an edge list with long columns `node` and `parent`. Edge direction, duplicate edges, self-loops and
    edges with a null endpoint are ignored. Roots have no output row of their own.
    """
    forest = _small_star(links.select("node", "parent").dropna())
    while not _is_star_forest(forest):
        forest = _small_star(_large_star(forest))
    return forest.withColumnRenamed("parent", "root")


def build_star_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to a star forest, with one edge from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = roots != np.arange(len(nodes))
    return nodes[is_child], nodes[roots[is_child]]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges in bounded batches. The last node's edge is carried over in case the node has more edges."""
    carryover = []
    for batch in rebatch(batches, LINKS_AT_ONCE):
        endpoints = [
            np.concatenate([links[col].to_numpy() for links in (*carryover, batch)])
            for col in ("node", "parent")
        ]
        stars = pa.record_batch(
            list(build_star_forest(*endpoints)), names=["node", "parent"]
        )
        carryover = [stars[-1:]]
        yield stars[:-1]
    yield from carryover


def _small_star(links: DataFrame) -> DataFrame:
    """Merge the parents of each node. Map-side contraction leaves a hot node with few edges per task to shuffle."""
    by_node = (
        links.mapInArrow(_contract, LINKS)
        .repartition("node")
        .sortWithinPartitions("node")
    )
    return materialize_parquet(by_node.mapInArrow(_contract, LINKS), "forest")


def _large_star(forest: DataFrame) -> DataFrame:
    """Repoint each edge to its parent's smallest parent, if there is one."""
    min_parents = (
        forest.groupBy("node")
        .agg(F.min("parent").alias("above"))
        .withColumnRenamed("node", "parent")
    )
    # With both sides materialized, Spark also splits skewed parent keys that fall below the salting threshold.
    joined = salted_join(
        forest, materialize_parquet(min_parents, "parents"), ["parent"], "left"
    )
    return joined.select("node", coalesce("above", "parent").alias("parent"))


def _is_star_forest(forest: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and a child."""
    roles = forest.select(
        posexplode(array("parent", "node")).alias("is_child", "member")
    )
    role_counts = roles.groupBy("member").agg(
        (F.sum("is_child") + F.max(1 - F.col("is_child"))).alias("ties")
    )
    return role_counts.filter(F.col("ties") > 1).isEmpty()
