"""Embedding deduplication via random-hyperplane LSH (Charikar, 2002), exact cosine similarity and connected components.

Identical vectors are deduplicated first. Only signatures are shuffled to every hash table; a full vector is sent
only to tables where it has a candidate match. Pairs are compared within tasks and never materialized as rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from peerlift.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    padded_matrix,
    rebatch,
    iter_sorted_groups,
)
from peerlift.llm.buckets import TILE, partition_by_tile
from peerlift.llm.columns import is_finite_vector
from peerlift.llm.components import connected_components, build_star_forest
from peerlift.llm.storage import materialize_parquet
from peerlift.operators.joins import salted_join

MIN_BITS, MAX_BITS = 8, 32
VECTORS_PER_BUCKET = 256
ROWS_PER_BATCH = 10_000

# Hamming distance cutoff, in standard deviations above the mean. A pair at the similarity threshold exceeds it
# with probability below 1e-6.
SCREEN_DEVIATIONS = 6


@dataclass(frozen=True)
class HyperplaneLSH:
    """LSH with `tables` hash tables, each keyed by the signs of `bits` random projections of a vector."""

    width: int
    bits: int
    tables: int
    max_differing_signs: float
    seed: int

    @classmethod
    def design(
        cls, n_vectors: int, width: int, threshold: float, miss_rate: float, seed: int
    ) -> Self:
        """Choose enough bits to keep buckets small for `n_vectors` vectors, and enough tables to meet `miss_rate`."""
        bits = min(
            max(MIN_BITS, (n_vectors // VECTORS_PER_BUCKET).bit_length()), MAX_BITS
        )
        flip_prob = math.acos(threshold) / math.pi
        tables = (
            math.ceil(math.log(miss_rate) / math.log1p(-((1 - flip_prob) ** bits)))
            if flip_prob
            else 1
        )
        expected_distance = bits * tables * flip_prob
        return cls(
            width,
            bits,
            tables,
            expected_distance + SCREEN_DEVIATIONS * math.sqrt(expected_distance + 1),
            seed,
        )

    @property
    def key_type(self) -> np.dtype:
        return np.min_scalar_type((1 << self.bits) - 1)

    def signatures(self, vectors: pa.Array) -> pa.Array:
        """Pack each vector's keys for all tables into one binary value, padded to a multiple of 64 bits."""
        planes = np.random.default_rng(self.seed).standard_normal(
            (self.width, self.tables * self.bits)
        )
        sign_bits = (self.unit_vectors(vectors) @ planes > 0).reshape(
            len(vectors), self.tables, self.bits
        )
        keys = (
            (sign_bits @ (1 << np.arange(self.bits)))
            .astype(self.key_type)
            .view(np.uint8)
        )
        padded = np.pad(keys, ((0, 0), (0, -keys.shape[1] % 8)))
        return unflatten_bytes(
            padded.ravel(), np.arange(len(vectors) + 1) * padded.shape[1]
        )

    def keys(self, signatures: pa.Array) -> np.ndarray:
        return (
            flatten_bytes(signatures)[0]
            .reshape(len(signatures), -1)
            .view(self.key_type)
        )

    def unit_vectors(self, vectors: pa.Array) -> np.ndarray:
        matrix = padded_matrix(vectors, self.width, np.float64)
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    miss_rate: float = 1e-4,
    part_size: int = 1024,
    seed: int = 42,
) -> DataFrame:
    """Match rows that share a `label` and whose `embedding` cosine similarity is at least `threshold`.

    Returns each row's `vec_id`, `n_links` (the number of other rows it matches directly), `component_id` (the
    smallest id in its connected component, including its own) and `kept` (whether `vec_id` equals `component_id`).

    Rows with a null label, or a null, empty, zero or non-finite vector, never match. Shorter vectors are
    zero-padded. Duplicate rows match each other. A row with a null id is matched normally, but never supplies
    the component id and is not kept. Other columns are ignored, and empty input returns an empty result.

    Args:
        miss_rate: False negative rate for a pair exactly at the threshold. It drops sharply for more similar pairs.
        part_size: Larger buckets are compared in parts of about this size.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("The threshold and the miss rate must lie between 0 and 1")
    vector = col("embedding")
    is_valid = (
        col("label").isNotNull()
        & is_finite_vector(vector)
        & exists(vector, lambda x: x != 0)
    )
    content_hash = struct(
        xxhash64("label", vector).alias("high"), xxhash64(vector, "label").alias("low")
    )
    hashed = embeddings.select(
        "vec_id", "label", "embedding", when(is_valid, content_hash).alias("content")
    )
    valid_rows = hashed.filter(col("content").isNotNull())
    by_content = valid_rows.groupBy("content", "label", "embedding")
    deduplicated = by_content.agg(
        count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    nodes = materialize_parquet(
        deduplicated.withColumn("node", monotonically_increasing_id()),
        "distinct-vectors",
    )

    label_stats = nodes.groupBy("label").agg(
        count("*").alias("vectors"), F.max(size(vector)).alias("width")
    )
    max_vectors, width = label_stats.agg(F.max("vectors"), F.max("width")).first()
    hashing = HyperplaneLSH.design(
        max_vectors or 0, width or 1, threshold, miss_rate, seed
    )
    links = materialize_parquet(
        _find_links(nodes, hashing, threshold, part_size), "vector-links"
    )

    clustered = salted_join(
        valid_rows.select("vec_id", "content"),
        _summarize_components(nodes, links),
        ["content"],
    )
    invalid_rows = hashed.filter(col("content").isNull()).select(
        "vec_id", lit(0), "vec_id"
    )
    result = clustered.select("vec_id", "n_links", "component_id").union(invalid_rows)
    return result.withColumn(
        "kept", coalesce(col("vec_id") == col("component_id"), lit(False))
    )


def _find_links(
    nodes: DataFrame, hashing: HyperplaneLSH, threshold: float, part_size: int
) -> DataFrame:
    """Return, per tile, each matched `node` with its matching row count (`links`) and its spanning forest `parent`."""

    @arrow_udf("binary")
    def compute_signatures(vectors: pa.Array) -> pa.Array:
        return hashing.signatures(vectors)

    with_signatures = nodes.withColumn("signature", compute_signatures("embedding"))
    key_bytes = hashing.key_type.itemsize
    bucket = xxhash64(
        "label",
        "table",
        substring("signature", col("table") * key_bytes + 1, key_bytes),
    )
    tables = explode(sequence(lit(0), lit(hashing.tables - 1))).alias("table")
    entries = (
        with_signatures.select("node", "label", "signature", tables)
        .withColumn("bucket", bucket)
        .drop("label")
    )
    prefilter = partial(_filter_candidates, hashing)
    filtered = partition_by_tile(entries, "node", part_size).mapInArrow(
        prefilter, "node long, table int, bucket long"
    )
    vectors = with_signatures.select("node", "signature", "embedding", "copies")
    candidates = materialize_parquet(filtered.distinct(), "suspect-vectors").join(
        vectors, "node"
    )
    verify = partial(_verify_candidates, hashing, threshold)
    return partition_by_tile(candidates, "node", part_size).mapInArrow(
        verify, "node long, parent long, links long"
    )


def _find_candidate_pairs(
    hashing: HyperplaneLSH, tile: pa.RecordBatch
) -> tuple[slice, slice, np.ndarray]:
    """Return a tile's left and right row slices and a mask of the candidate pairs between them.

    A pair is a candidate if it is within the Hamming distance cutoff and did not collide in an earlier table.
    """
    is_single_part = tile["low_part"][0] == tile["high_part"][0]
    n_left = int(
        np.count_nonzero(tile["part"].to_numpy() == tile["low_part"][0].as_py())
    )
    left = slice(0, n_left)
    right = slice(0 if is_single_part else n_left, len(tile))
    keys = hashing.keys(tile["signature"])
    hamming_distances = np.zeros((n_left, right.stop - right.start), np.uint16)
    for word in keys.view(np.uint64).T:
        hamming_distances += np.bitwise_count(word[left, None] ^ word[None, right])
    pair_mask = hamming_distances <= hashing.max_differing_signs
    if is_single_part:
        pair_mask = np.triu(pair_mask, 1)
    for earlier_keys in keys.T[: tile["table"][0].as_py()]:
        if not pair_mask.any():
            break
        pair_mask &= earlier_keys[left, None] != np.ascontiguousarray(
            earlier_keys[right]
        )
    return left, right, pair_mask


def _iter_candidate_tiles(
    hashing: HyperplaneLSH, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for tile in iter_sorted_groups(batches, TILE):
        if len(tile) > 1:
            left, right, pair_mask = _find_candidate_pairs(hashing, tile)
            if pair_mask.any():
                yield tile, left, right, pair_mask


def _filter_candidates(
    hashing: HyperplaneLSH, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep the entries that belong to a new candidate pair in their tile."""

    def select_candidates(
        tile: pa.RecordBatch, _: slice, right: slice, pair_mask: np.ndarray
    ) -> pa.RecordBatch:
        indices = np.union1d(
            np.flatnonzero(pair_mask.any(axis=1)),
            np.flatnonzero(pair_mask.any(axis=0)) + right.start,
        )
        return tile.select(["node", "table", "bucket"]).take(indices)

    return rebatch(
        (select_candidates(*args) for args in _iter_candidate_tiles(hashing, batches)),
        ROWS_PER_BATCH,
    )


def _verify_candidates(
    hashing: HyperplaneLSH, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify each tile's new candidate pairs using exact cosine similarity."""

    def build_links(
        tile: pa.RecordBatch, left: slice, right: slice, pair_mask: np.ndarray
    ) -> pa.RecordBatch:
        vectors = hashing.unit_vectors(tile["embedding"])
        src, dst = np.nonzero(
            pair_mask & (vectors[left] @ vectors[right].T >= threshold)
        )
        dst += right.start
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        counts = np.bincount(src, copies[dst], len(tile)) + np.bincount(
            dst, copies[src], len(tile)
        )
        children, roots = build_star_forest(src, dst)
        parents = nodes.copy()
        parents[children] = nodes[roots]
        return pa.record_batch(
            {"node": nodes, "parent": parents, "links": counts.astype(np.int64)}
        ).filter(counts > 0)

    return rebatch(
        (build_links(*args) for args in _iter_candidate_tiles(hashing, batches)),
        ROWS_PER_BATCH,
    )


def _summarize_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Compute `n_links` and `component_id` for each distinct `content` hash."""
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    joined = nodes.join(degrees, "node", "left").join(
        connected_components(links), "node", "left"
    )
    n_links = zeroifnull("links") + col("copies") - 1
    with_roots = joined.select(
        "content",
        "first_id",
        n_links.alias("n_links"),
        coalesce("root", "node").alias("root"),
    )
    members = materialize_parquet(with_roots, "vector-components")
    return salted_join(
        members,
        members.groupBy("root").agg(F.min("first_id").alias("component_id")),
        ["root"],
    )
