import random

import numpy as np
import pytest

from peerlift.llm import queries, simhash
from peerlift.llm.bk_tree import BkTree, hamming
from peerlift.llm.components import build_star_forest
from peerlift.llm.storage import materialize_parquet
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose, has_shuffle
from tests.support import assert_same_rows, make_df

NEAR_DUPLICATES = [
    (
        100 + n,
        f"{prose(1, 3_000)} {prose(n, n)}".upper() if n % 2 else prose(1, 3_000 + n),
    )
    for n in range(12)
]


def expected_groups(rows):
    ids = [row[0] for row in rows]
    fingerprints = np.array([brute_force.simhash(row[1]) for row in rows], np.uint64)
    group_ids = brute_force.component_ids(
        hamming(fingerprints[:, None], fingerprints) <= 3, ids
    )
    return zip(ids, fingerprints.view(np.int64).tolist(), group_ids)


def make_clustered_values(count):
    """Generate 64-bit values by repeatedly flipping one to five bits of an earlier value."""
    rng, values = random.Random(count), [0, 2**64 - 1]
    while len(values) < count:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return np.unique(np.array(values, np.uint64).view(np.int64))


@pytest.mark.parametrize("radius", [0, 3, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    values = make_clustered_values(300)
    probes = make_clustered_values(200)
    actual = [
        pair
        for level in BkTree.build(values).within(probes, radius)
        for pair in zip(*level)
    ]
    left, right = np.nonzero(hamming(probes[:, None], values) <= radius)
    assert sorted(actual) == sorted(zip(probes[left], values[right]))


@pytest.mark.parametrize(("wanted_keys", "masks"), [(1, 4), (10**6, 10), (10**9, 20)])
def test_at_least_one_block_mask_excludes_any_three_flipped_bits(wanted_keys, masks):
    block_masks = simhash.block_masks(3, wanted_keys)
    flips = [
        sum(1 << bit for bit in random.Random(seed).sample(range(64), 3))
        for seed in range(2_000)
    ]
    assert len(block_masks) == masks and all(
        any(mask & flip == 0 for mask in block_masks) for flip in flips
    )


def test_splitting_oversized_shards_preserves_connected_components(spark):
    values = make_clustered_values(600)
    edges = simhash.link_similar_fingerprints(
        make_df(spark, zip(values.tolist()), "fingerprint long"), 3, tree_size=16
    ).toArrow()
    left, right = np.nonzero(hamming(values[:, None], values) <= 3)
    actual = build_star_forest(edges["node"].to_numpy(), edges["parent"].to_numpy())
    assert np.array_equal(actual, build_star_forest(values[left], values[right]))


def test_edge_case_and_near_duplicate_groups_match_brute_force(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *NEAR_DUPLICATES,
        (20, "a b"),
        (21, "A\tB"),
        (22, "a b c d"),
        (23, "É"),
        (24, "é"),
    ]
    assert_same_rows(
        simhash.find_near_duplicate_documents(make_documents_df(spark, rows)),
        expected_groups(rows),
    )


@pytest.mark.parametrize("is_stored", [False, True], ids=["computed", "stored"])
def test_drop_near_duplicates_keeps_one_unmodified_row_per_group(spark, is_stored):
    documents = make_documents_df(spark, [*EDGE_CASE_ROWS, *NEAR_DUPLICATES])
    deduplicated_df = simhash.drop_near_duplicates(
        materialize_parquet(documents, "documents") if is_stored else documents
    )
    assert has_shuffle(deduplicated_df) != is_stored
    rows = deduplicated_df.collect()
    assert set(rows) <= set(documents.collect())
    assert_same_rows(
        [row[:1] for row in rows], zip([1, 4, 5, 6, 7, None, -(2**63), 2**63 - 1, 100])
    )


def test_empty_input_returns_no_groups(no_documents):
    assert simhash.find_near_duplicate_documents(no_documents).collect() == []


def test_simhash_query_formats_fingerprints_as_hex(spark, folder, texts):
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", group_id)
        for doc_id, fingerprint, group_id in expected_groups(texts)
    ]
    assert_same_rows(queries.simhash_duplicates(spark, folder), expected)
