"""Exact top-k search by integer inner product.

Candidates are hash-partitioned into shards of bounded size, and each shard is indexed with an M-tree. Every block
of queries searches every tree, and the per-tree hits are merged into a global top k.
"""

import math
import pickle
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from peerlift.llm.batches import padded_matrix
from peerlift.llm.columns import is_finite_vector
from peerlift.llm.m_tree import LONG, MTree
from peerlift.llm.storage import materialize_parquet
from peerlift.operators.ordering import top_n_per_group


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize each `embedding` component x to floor(scale * x), returning `vec_id` and the integer `vector`.

    Rows whose vector is null, or has a null or non-finite component, are dropped.
    """
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(is_finite_vector(col("embedding"))).select(
        "vec_id", vector.alias("vector")
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_size: int = 8192,
    block_size: int = 2048,
    page_size: int = 128,
) -> DataFrame:
    """Return up to `k` candidates with the highest inner product for each query, excluding the query's own id.

    Both inputs have a `vec_id` and an integer `vector`. Returns `query_id`, a 1-based `rank`, `vec_id` and `score`,
    with ties broken by the smaller id. Scores are exact, but saturate at the bounds of the long range.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Duplicate rows
    count once, and queries with the same id share one ranking. Other columns are ignored. If either input is
    empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_rows, num_blocks, query_width = _assign_groups(queries, block_size)
    candidate_rows, num_shards, candidate_width = _assign_groups(candidates, shard_size)
    width = max(query_width, candidate_width)

    def build_tree(shard: pa.Table) -> pa.Table:
        tree = MTree(
            shard["vec_id"].to_numpy(),
            padded_matrix(shard["vector"], width, np.int64),
            page_size,
        )
        return pa.table(
            {"shard": shard["group"][:1], "tree": [cloudpickle.dumps(tree)]}
        )

    shard_trees = candidate_rows.groupBy("group").applyInArrow(
        build_tree, "shard long, tree binary"
    )
    trees = materialize_parquet(shard_trees, "m-trees").withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    query_list = collect_list(struct("vec_id", "vector")).alias("queries")
    query_blocks = query_rows.groupBy(col("group").alias("block")).agg(query_list)
    replicated_blocks = query_blocks.withColumn(
        "shard", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    tree_block_pairs = trees.join(replicated_blocks.hint("merge"), ["shard", "block"])
    hits = tree_block_pairs.mapInArrow(
        partial(_search, width, k), "query_id long, vec_id long, score long"
    )
    top_hits = top_n_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _assign_groups(df: DataFrame, group_size: int) -> tuple[DataFrame, int, int]:
    """Deduplicate the valid rows and hash them into groups of about `group_size` rows.

    Returns the rows with a `group` column, the number of groups, and the maximum vector length.
    """
    is_valid = col("vec_id").isNotNull() & forall("vector", isnotnull)
    valid_rows = df.filter(is_valid).select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    num_rows, width = valid_rows.agg(count("*"), F.max(size("vector"))).first()
    num_groups = max(1, math.ceil(num_rows / group_size))
    return (
        valid_rows.distinct().withColumn(
            "group", pmod(xxhash64("vec_id", "vector"), num_groups)
        ),
        num_groups,
        width or 0,
    )


def _search(
    width: int, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tree, block in zip(batch["tree"], batch["queries"]):
            query_ids, vectors = block.values.flatten()
            hits = pickle.loads(tree.as_buffer()).search(
                query_ids.to_numpy(), padded_matrix(vectors, width, np.int64), k
            )
            query_indices, hit_indices = np.nonzero(hits.scores != LONG.min)
            hit_columns = {
                "vec_id": hits.ids[query_indices, hit_indices],
                "score": hits.scores[query_indices, hit_indices],
            }
            yield pa.record_batch(
                {"query_id": query_ids.take(query_indices), **hit_columns}
            )
