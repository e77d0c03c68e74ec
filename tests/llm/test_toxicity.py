import random

import numpy as np
import pytest
from pyspark.sql.functions import col, isnotnull

from peerlift.llm import queries
from peerlift.llm.batches import lengths_to_offsets
from peerlift.llm.block_max import BlockMaxIndex, SparseRows
from peerlift.llm.toxicity import fit_toxicity
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose
from tests.support import assert_same_rows, make_df

LABELS = "doc_id long, toxic int"

# Synthetic placeholders for abusive terms.
INSULTS = ["zxqv", "qqzy", "vyxz", "jjqx"]


def abusive(seed, words):
    return f"{prose(seed, words)} {' '.join(random.Random(seed).choices(INSULTS, k=2 + words // 50))}!"


def to_sparse_rows(matrix):
    rows, terms = np.nonzero(matrix)
    return SparseRows(
        lengths_to_offsets(np.bincount(rows, minlength=len(matrix))),
        terms,
        matrix[rows, terms],
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a corpus with many near-duplicates of one toxic text that has words found nowhere else."""
    rows = [
        (n, (abusive if n % 8 == 0 else prose)(n, 20 + n % 200)) for n in range(800)
    ]
    near_duplicates = [
        (1_000 + n, f"rare topic {abusive(1, 300)} {prose(n, 1)}") for n in range(400)
    ]
    labels = [
        *[(n, int(n % 8 == 0)) for n in range(800)],
        *[(n, 1) for n, _ in near_duplicates],
        (None, 1),
        (3, None),
        (8, 0),
        (-5, 1),
    ]
    return fit_toxicity(
        make_documents_df(spark, [*rows, *near_duplicates, *EDGE_CASE_ROWS]),
        make_df(spark, labels, LABELS),
    )


@pytest.mark.parametrize("levels", [2, 1_000], ids=["many ties", "few ties"])
def test_block_max_index_matches_brute_force_and_skips_blocks(levels):
    rng = np.random.default_rng(levels)
    matrix = (
        rng.integers(1, levels + 1, (700, 30)) / levels * (rng.random((700, 30)) < 0.08)
    )
    index_vectors = matrix[:600][np.lexsort(matrix[:600].T)]
    query_vectors = matrix[600:]
    rows, products, scored_blocks = BlockMaxIndex(
        to_sparse_rows(index_vectors), 30, block_size=8
    ).search(to_sparse_rows(query_vectors), 5)
    expected_products = (query_vectors @ index_vectors.T).round(12)
    top_indices = np.argsort(-expected_products, axis=1, kind="stable")[:, :5]
    assert np.array_equal(
        products, np.take_along_axis(expected_products, top_indices, axis=1)
    )
    assert np.array_equal(rows, np.where(products > 0, top_indices, -1))
    assert scored_blocks < 0.3 * 100 * 75


def test_near_duplicates_do_not_add_benign_terms_to_vocabulary(model):
    assert model.space.vocabulary == sorted(INSULTS)


def test_scores_unseen_texts_and_reports_nearest_neighbors(spark, model):
    rows = [
        (n, (abusive if n % 2 else prose)(n, n % 300).upper())
        for n in range(5_010, 5_090)
    ]
    scored = model.score(
        make_documents_df(spark, [*rows, (2, "rare topic"), (3, abusive(3, 50_000))])
    ).collect()
    assert [row[:3] for row in scored if (row.score >= 0.3) != row.doc_id % 2] == []
    for row in (row for row in scored if row.doc_id % 2):
        similarities = [neighbor.cosine for neighbor in row.neighbors]
        assert (
            similarities == sorted(similarities, reverse=True)
            and row.neighbors[0].toxic_share == 1
        )
        assert row.terms and set(row.terms) <= set(INSULTS)


def test_edge_case_rows_are_scored_and_pass_filter_unchanged(
    odd_documents, no_documents, model
):
    scored = model.score(odd_documents).collect()
    assert_same_rows([row[:1] for row in scored], [row[:1] for row in EDGE_CASE_ROWS])
    assert all(
        row.score == 0 and not row.neighbors
        for row in scored
        if row.doc_id in (1, 2, 3)
    )
    assert_same_rows(model.keep_clean(odd_documents, 0.3), odd_documents)
    assert model.score(no_documents).collect() == []


@pytest.mark.parametrize(
    "labels",
    [[], [(4, 0)], [(1, 0), (2, 1)]],
    ids=["none", "one", "only of empty texts"],
)
def test_scores_stay_below_threshold_without_toxic_examples(
    spark, odd_documents, labels
):
    scored = (
        fit_toxicity(odd_documents, make_df(spark, labels, LABELS))
        .score(odd_documents)
        .collect()
    )
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < 0.3 for row in scored
    )


def test_max_examples_limits_model_size(spark):
    documents = make_documents_df(spark, [(n % 200, prose(n, 30)) for n in range(400)])
    labels = make_df(spark, [(n, n % 2) for n in range(200)], LABELS)
    assert fit_toxicity(documents, labels, max_examples=50).counts.sum() == 50


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labelled_df = queries.toxicity_scores(spark, folder).join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    )
    held_out = labelled_df.where(col("held_out") & isnotnull("toxic")).toPandas()
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.9
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.02
    assert held_out.score.mean() == pytest.approx(held_out.toxic.mean(), abs=0.02)
