import math

import numpy as np
import pyarrow as pa
import pytest

from peerlift.llm import queries
from peerlift.llm.embedding_dedup import HyperplaneLSH, find_near_duplicate_vectors
from tests.llm import brute_force
from tests.llm.corpus import EMBEDDINGS, with_conflicting_columns
from tests.support import assert_same_rows, make_df

WIDTH = 64


def expected_groups(rows):
    def normalize(vector):
        padded = np.pad(np.array(vector or [], float), (0, WIDTH - len(vector or [])))
        return (
            padded / np.linalg.norm(padded)
            if np.isfinite(padded).all() and padded.any()
            else np.zeros(WIDTH)
        )

    ids, vectors, labels = zip(*rows)
    unit_vectors = np.array([normalize(vector) for vector in vectors])
    labels = np.array(labels, float)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    groups = zip(
        ids, adjacency.sum(axis=1).tolist(), brute_force.component_ids(adjacency, ids)
    )
    return [
        (vec_id, degree, root_id, vec_id is not None and vec_id == root_id)
        for vec_id, degree, root_id in groups
    ]


def test_degrees_and_components_match_brute_force_with_skew_and_edge_cases(spark):
    rng = np.random.default_rng(0)
    centers = rng.standard_normal((20, WIDTH))
    dispersed = [centers[0] + 0.27 * rng.standard_normal(WIDTH) for _ in range(120)]
    clustered = [
        center + 0.05 * rng.standard_normal(WIDTH)
        for center in centers
        for _ in range(3)
    ]
    arc = [[math.cos(step * 0.3), math.sin(step * 0.3)] for step in range(12)]
    rows = [
        (i, list(vec), 1)
        for i, vec in enumerate([*dispersed, *clustered, *arc, *[centers[1]] * 100])
    ]
    base_vec = list(centers[2])
    edge_cases = [
        (-1, base_vec, 2),
        (-2, base_vec, None),
        (-3, base_vec, None),
        (None, base_vec, 1),
        (None, base_vec, 3),
        *[(-4, [1e30, 0, 5e30], 4)] * 2,
    ]
    invalid = [
        None,
        [],
        [0.0] * WIDTH,
        [*base_vec[1:], None],
        [*base_vec[1:], math.nan],
        [*base_vec[1:], math.inf],
    ] * 2
    df = make_df(
        spark,
        [*rows, *edge_cases, *[(-10 - i, vec, 1) for i, vec in enumerate(invalid)]],
        EMBEDDINGS,
    )
    actual = find_near_duplicate_vectors(
        with_conflicting_columns(df), miss_rate=1e-7, part_size=20
    )
    assert_same_rows(actual, expected_groups(df.collect()))


@pytest.mark.parametrize("vectors", [1_000, 1_000_000])
def test_lsh_meets_target_recall_at_similarity_threshold(vectors):
    lsh = HyperplaneLSH.design(vectors, WIDTH, 0.93, miss_rate=0.01, seed=1)
    rng = np.random.default_rng(2)
    orthonormal_bases = np.linalg.qr(rng.standard_normal((3_000, WIDTH, 2)))[0]
    pair = orthonormal_bases[:, :, 0], orthonormal_bases @ [
        0.93,
        math.sqrt(1 - 0.93**2),
    ]
    left_keys, right_keys = (
        lsh.keys(lsh.signatures(pa.array(list(side))))[:, : lsh.tables] for side in pair
    )
    assert (left_keys == right_keys).any(axis=1).mean() >= 0.98
    assert (left_keys == np.roll(right_keys, 1, axis=0)).mean() < 0.01


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_vectors(make_df(spark, [], EMBEDDINGS)).collect() == []


def test_duplicates_query_matches_brute_force_for_every_vector(spark, folder):
    rows = (
        queries.read_table(spark, folder, "embeddings")
        .select("vec_id", "embedding", "label")
        .collect()
    )
    assert_same_rows(queries.embedding_duplicates(spark, folder), expected_groups(rows))
