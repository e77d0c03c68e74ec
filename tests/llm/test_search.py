import math

import numpy as np
import pytest

from peerlift.llm import queries
from peerlift.llm.m_tree import MTree
from peerlift.llm.search import quantize, top_inner_products
from tests.llm.corpus import EMBEDDINGS, with_conflicting_columns
from tests.support import assert_matches_sql, assert_same_rows, make_df

RANDOM = np.random.default_rng(0)
VECTOR_SETS = {
    "spread": RANDOM.integers(-256, 256, (300, 16)),
    "ties": RANDOM.integers(-1, 2, (300, 3)),
    "copies": np.repeat(RANDOM.integers(-9, 9, (3, 4)), 100, axis=0),
    "zeros": np.zeros((40, 2), int),
    "unequal lengths": RANDOM.integers(-9, 9, (300, 4))
    * 10 ** RANDOM.integers(0, 6, (300, 1)),
    "beyond doubles": 2**30 + RANDOM.integers(0, 3, (60, 4)),
}


def brute_force_top_k(query_id, query, candidates, k):
    scored = [
        (-sum(x * y for x, y in zip(query, vector)), vec_id)
        for vec_id, vector in candidates
        if vec_id != query_id
    ]
    return [(vec_id, -neg_score) for neg_score, vec_id in sorted(scored)[:k]]


@pytest.mark.parametrize("page_size", [2, 16])
@pytest.mark.parametrize("name", VECTOR_SETS)
def test_m_tree_search_matches_brute_force(name, page_size):
    vectors = VECTOR_SETS[name]
    ids = np.random.default_rng(1).permutation(len(vectors))
    hits = MTree(ids, vectors, page_size).search(ids[:30], vectors[:30], 5)
    rows = list(zip(ids.tolist(), vectors.tolist()))
    expected = [brute_force_top_k(*row, rows, 5) for row in rows[:30]]
    assert [
        list(zip(*query_hits)) for query_hits in zip(hits.ids, hits.scores)
    ] == expected


def test_m_tree_prunes_most_inner_products_on_clustered_vectors():
    centers = RANDOM.standard_normal((32, 16))
    centers *= 1_000 / np.linalg.norm(centers, axis=1, keepdims=True)
    vectors = (np.tile(centers, (128, 1)) + RANDOM.normal(0, 3, (4_096, 16))).astype(
        int
    )
    hits = MTree(np.arange(4_096), vectors, page_size=16).search(
        np.arange(64), vectors[:64], 5
    )
    assert hits.products_computed < 0.3 * 64 * 4_096


@pytest.mark.parametrize("k", [3, 100])
def test_top_k_is_exact_across_shards_and_blocks(spark, k):
    valid_rows = [
        (n, list(vector / 8)) for n, vector in enumerate(VECTOR_SETS["ties"][:60])
    ]
    valid_rows += [(2**63 - 1, [-0.001, 5.0]), (-(2**63), []), (70, [0.5] * 9)]
    invalid_rows = [
        (80, None),
        (81, [1.0, None]),
        (82, [math.nan]),
        (83, [-math.inf]),
        (None, [9.0]),
    ]
    vectors = quantize(
        with_conflicting_columns(
            make_df(spark, valid_rows + valid_rows[:5] + invalid_rows, EMBEDDINGS)
        ),
        256,
    )
    rows = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    expected = [
        (row[0], rank, *hit)
        for row in rows
        for rank, hit in enumerate(brute_force_top_k(*row, rows, k), start=1)
    ]
    assert_same_rows(
        top_inner_products(
            vectors, vectors, k, shard_size=16, block_size=25, page_size=4
        ),
        expected,
    )


def test_empty_inputs_and_self_matches_return_no_hits(spark):
    single_row_df, empty_df = (
        quantize(make_df(spark, rows, EMBEDDINGS), 256) for rows in ([(1, [1.0])], [])
    )
    for queries_df, candidates_df in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert top_inner_products(queries_df, candidates_df, 5).collect() == []


def test_nearest_vectors_query_matches_reference_sql(spark, folder):
    assert_matches_sql(
        queries.nearest_vectors(spark, folder), queries.NEAREST_VECTORS_SQL, folder
    )
