"""Near-duplicate document detection using SimHash fingerprints and BK-trees.

Distinct fingerprints are sharded by blocks of their bits (Manku et al., 2007), so any two within the Hamming
distance threshold share a shard. Each shard is indexed by one or more trees of bounded size. A join on the shard
sends each tree to the tasks that probe it, so the fingerprints are never collected on one machine.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    translate,
    xxhash64,
)

from peerlift.functions.columns import nested_literal
from peerlift.llm.batches import (
    bounded_slices,
    limit_batch_bytes,
    list_lengths,
    rebatch,
)
from peerlift.llm.bk_tree import BkTree
from peerlift.llm.buckets import split_buckets
from peerlift.llm.columns import WORD, find_matches, row_key, shingles, text_or_empty
from peerlift.llm.components import (
    LINKS,
    LINKS_AT_ONCE,
    connected_components,
    build_star_forest,
)
from peerlift.llm.positions import file_position, drop_rows_by_position
from peerlift.llm.selection import deduplicate_by_key
from peerlift.llm.storage import materialize_parquet
from peerlift.operators.joins import salted_join

HASHES_PER_BATCH = 1 << 16
MAX_MASKS = 64


def compute_fingerprints(
    documents: DataFrame, key: Column, shingle_size: int = 3
) -> DataFrame:
    """Return each row's `key` and the SimHash `fingerprint` of its full text as a signed long (0 if it has no words).

    ASCII letters are lowercased, and every word shingle, including duplicates, is hashed with XXH64 (seed 42).
    A fingerprint bit is set if it is set in more than half of these hashes, so ties resolve to 0.
    """
    limit_batch_bytes(documents.sparkSession)
    words = find_matches(
        translate(text_or_empty(), ascii_uppercase, ascii_lowercase), WORD
    )
    hashed = documents.select(
        key.alias("key"), shingles(words, shingle_size, xxhash64).alias("hashes")
    )
    return hashed.mapInArrow(
        _fingerprint_batches,
        f"key {hashed.schema['key'].dataType.simpleString()}, fingerprint long",
    )


def find_near_duplicate_documents(
    documents: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 3,
    tree_size: int = 512,
) -> DataFrame:
    """Cluster documents whose fingerprints are within Hamming distance `max_distance`. No such pair is missed.

    Returns each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.
    Null, empty and blank texts all have fingerprint 0. Duplicate rows are preserved. Rows with a null id are linked
    normally but ignored when choosing the component id. Other columns are ignored, and empty input gives an
    empty result.
    """
    components = _assign_components(
        documents, row_key("text"), shingle_size, max_distance, tree_size
    )
    return components.select(
        "key.doc_id", "fingerprint", col("first.key.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 3,
    tree_size: int = 512,
) -> DataFrame:
    """Keep exactly one row per connected component, choosing one with the smallest `doc_id` and preserving all columns.

    Documents read directly from Parquet are filtered without a shuffle. Other inputs are shuffled once.
    """
    position = file_position(documents)
    key = (
        row_key("text")
        if position is None
        else row_key("text").withField("position", position)
    )
    components = _assign_components(
        documents, key, shingle_size, max_distance, tree_size
    )
    is_representative = col("key") == col("first.key")
    if position is None:
        return deduplicate_by_key(documents, key, components.filter(is_representative))
    return drop_rows_by_position(
        documents,
        position,
        components.filter(~is_representative).select("key.position.*"),
    )


def _assign_components(
    documents: DataFrame,
    key: Column,
    shingle_size: int,
    max_distance: int,
    tree_size: int,
) -> DataFrame:
    """Return each row's `key` and `fingerprint`, with its component's representative in `first`."""
    if not (shingle_size >= 1 and 0 <= max_distance < 64):
        raise ValueError(
            "A shingle needs a word, and the distance must be from 0 to 63"
        )
    fingerprints = materialize_parquet(
        compute_fingerprints(documents, key, shingle_size), "fingerprints"
    )
    nulls_last = struct(isnull("key.doc_id"), "key")
    distinct_fingerprints = materialize_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min(nulls_last).alias("first")),
        "distinct-fingerprints",
    )

    roots = connected_components(
        link_similar_fingerprints(
            distinct_fingerprints.select("fingerprint"), max_distance, tree_size
        )
    )
    joined = distinct_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = joined.withColumn("root", coalesce("root", "fingerprint"))
    with_representatives = salted_join(
        members.drop("first"),
        members.groupBy("root").agg(F.min("first").alias("first")),
        ["root"],
    )
    return salted_join(fingerprints, with_representatives.drop("root"), ["fingerprint"])


def link_similar_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int, tree_size: int
) -> DataFrame:
    """Return edges (`node`, `parent`) forming the same components as all `fingerprint` pairs within `max_distance`."""
    num_fingerprints = distinct_fingerprints.count()
    masks = block_masks(max_distance, num_fingerprints / tree_size)
    num_shards = max(1, math.ceil(2 * num_fingerprints * len(masks) / tree_size))
    masked = distinct_fingerprints.withColumn(
        "mask", explode(nested_literal(masks, "array<bigint>"))
    )
    shard = pmod(
        xxhash64("mask", col("mask").bitwiseAND(col("fingerprint"))), lit(num_shards)
    )
    entries = split_buckets(
        masked.select("fingerprint", shard.alias("bucket")), "fingerprint", tree_size
    )
    parts = entries.groupBy("bucket", "part").agg(
        collect_list("fingerprint").alias("values")
    )
    trees = materialize_parquet(
        parts.mapInArrow(_build_trees, f"{parts.schema.toDDL()}, edges array<long>"),
        "bk-trees",
    )

    parts_to_probe = explode(sequence(lit(0), "part")).alias("part")
    probes = trees.select("bucket", parts_to_probe, col("values").alias("probes"))
    return probes.join(trees.hint("merge"), ["bucket", "part"]).mapInArrow(
        partial(_probe_trees, max_distance), LINKS
    )


def block_masks(max_distance: int, target_cardinality: float) -> list[int]:
    """Return bit masks such that any two values within Hamming distance `max_distance` match under at least one.

    The bits are split into blocks, and each mask excludes `max_distance` blocks. More blocks give wider masks but
    more of them, so this uses the fewest blocks that allow `target_cardinality` distinct masked values, subject to
    `MAX_MASKS`.
    """
    num_blocks = max_distance + 1
    while (
        num_blocks < 64
        and 2 ** (64 * (num_blocks - max_distance) / num_blocks) < target_cardinality
        and math.comb(num_blocks + 1, max_distance) <= MAX_MASKS
    ):
        num_blocks += 1
    block_bits = [
        (1 << end) - (1 << start)
        for start, end in pairwise(64 * n // num_blocks for n in range(num_blocks + 1))
    ]
    masks = [
        sum(selected_blocks)
        for selected_blocks in combinations(block_bits, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        hashes = batch["hashes"]
        chunks = [
            _majority_bits(hashes[row_slice])
            for row_slice in bounded_slices(list_lengths(hashes) + 64, HASHES_PER_BATCH)
        ]
        yield pa.record_batch(
            {"key": batch["key"], "fingerprint": np.concatenate(chunks)}
        )


def _majority_bits(hashes: pa.Array) -> np.ndarray:
    """Compute the bitwise majority of each hash list, counting set bits with a histogram per byte position."""
    hash_counts = list_lengths(hashes)
    bin_offsets = np.repeat(np.arange(len(hashes)) * 256, hash_counts)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=len(hashes) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte_values in hashes.flatten().to_numpy().view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            np.hstack(bit_counts) * 2 > hash_counts[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = [BkTree.build(values.values.to_numpy()) for values in batch["values"]]
        values = pa.array([tree.values for tree in trees], pa.list_(pa.int64()))
        edges = pa.array([tree.edges for tree in trees], pa.list_(pa.int64()))
        yield pa.record_batch(
            {
                "bucket": batch["bucket"],
                "part": batch["part"],
                "values": values,
                "edges": edges,
            }
        )


def _probe_trees(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def find_links(
        probes: pa.ListScalar, values: pa.ListScalar, edges: pa.ListScalar
    ) -> pa.RecordBatch:
        tree = BkTree(values.values.to_numpy(), edges.values.to_numpy())
        left, right = map(
            np.concatenate, zip(*tree.within(probes.values.to_numpy(), max_distance))
        )
        return pa.record_batch(
            list(build_star_forest(left, right)), names=["node", "parent"]
        )

    rows = (
        row
        for batch in batches
        for row in zip(batch["probes"], batch["values"], batch["edges"])
    )
    return rebatch((find_links(*row) for row in rows), LINKS_AT_ONCE)
