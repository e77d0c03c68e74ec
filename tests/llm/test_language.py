import zlib

import numpy as np
import pyarrow as pa
import pytest

from peerlift.llm import language, queries
from peerlift.llm.language import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    ngram_features,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose
from tests.support import assert_same_rows

# Nine synthetic languages with overlapping alphabets.
ALPHABETS = {
    f"l{n}": "abcdefghijklmnopqrstuvwxyzäöüßéñ"[3 * n : 3 * n + 8] for n in range(9)
}


@pytest.mark.parametrize("languages", [2, 4, 6, 7, 60])
def test_decode_corrects_bit_errors_up_to_code_capacity(languages):
    codewords = build_codewords(languages)
    min_distance = int(
        (
            codewords.shape[1]
            - (codewords @ codewords.T)[np.triu_indices(languages, 1)].max()
        )
        / 2
    )
    assert (
        min_distance >= codewords.shape[1] / 4
        and (np.abs(codewords.sum(axis=0)) < languages).all()
    )
    names = [f"{n:02d}" for n in range(languages)]
    model = LanguageModel(
        names, codewords, np.empty(0), np.full(codewords.shape, 1 / codewords.shape[1])
    )
    margins = np.where(
        np.arange(codewords.shape[1]) < (min_distance - 1) // 2, -codewords, codewords
    )
    assert model.decode(margins, np.ones(languages, bool))[0].to_pylist() == names


def test_ngram_features_are_normalized_and_independent_of_batch_size(monkeypatch):
    texts = pa.array(["Ab", None, prose(1, 3_000), "é😀"])
    features = np.vstack(list(ngram_features(texts)))
    monkeypatch.setattr(language, "BYTES_AT_ONCE", 101)
    assert np.array_equal(features, np.vstack(list(ngram_features(texts))))
    assert np.allclose(np.linalg.norm(features, axis=1), 1)


def test_predicts_language_of_unseen_texts_and_flags_mixed_texts(spark, monkeypatch):
    monkeypatch.setattr(language, "EXAMPLES_PER_SHARD", 40)
    rows = [
        (n, prose(n, 40, letters), name)
        for name, letters in ALPHABETS.items()
        for n in range(3 if name == "l8" else 60)
    ]
    ignored_rows = [
        (1, None, "xx"),
        (2, "123", "xx"),
        (3, "abc", None),
        *[rows[0]] * 300,
    ]
    model = fit_language_model(
        make_documents_df(spark, rows + ignored_rows), examples_per_language=25
    )
    assert model.languages == sorted(ALPHABETS)

    monolingual_rows = [
        (n, prose(999, 30, letters).upper().replace("SS", "ß"))
        for n, letters in enumerate(ALPHABETS.values())
    ]
    misleading_prefix_row = (
        20,
        f"{prose(1, 500, ALPHABETS['l0'])} {prose(1, 60_000, ALPHABETS['l5'])}",
    )
    mixed_row = (
        21,
        f"{prose(1, 300, ALPHABETS['l1'])} {prose(1, 300, ALPHABETS['l5'])}",
    )
    documents = make_documents_df(
        spark,
        [
            *monolingual_rows,
            misleading_prefix_row,
            mixed_row,
            (30, None),
            (31, ""),
            (32, "12 + ٣ 😀"),
        ],
    )
    predictions = {row.doc_id: row for row in model.predict(documents).collect()}
    assert [(predictions[n].lang_pred, predictions[n].ambiguous) for n in range(9)] == [
        (name, False) for name in ALPHABETS
    ]
    assert (
        predictions[20].lang_pred == "l5"
        and predictions[21].lang_pred in ("l1", "l5")
        and predictions[21].ambiguous
    )
    assert all(predictions[n][1:3] == ("und", 0.0) for n in (30, 31, 32))


def test_fit_and_predict_handle_edge_case_rows(odd_documents, no_documents):
    model = fit_language_model(odd_documents)
    predictions = model.predict(odd_documents).collect()
    assert_same_rows(
        [row[:1] for row in predictions], [row[:1] for row in EDGE_CASE_ROWS]
    )
    assert all(
        0 <= row.score <= 1 and row.lang_pred in ("de", "en", "fr", "und")
        for row in predictions
    )
    assert model.predict(no_documents).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0.0, True)), ([(1, "a", "en")], ("en", 1.0, False))],
)
def test_prediction_is_constant_with_fewer_than_two_languages(spark, rows, expected):
    predictions = fit_language_model(make_documents_df(spark, rows)).predict(
        make_documents_df(spark, [(5, "word")])
    )
    assert_same_rows(predictions, [(5, *expected)])


def test_fit_raises_when_max_languages_is_exceeded(odd_documents):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(odd_documents, max_languages=2)


def test_language_query_is_accurate_on_held_out_documents(spark, folder):
    documents = queries.read_table(spark, folder, "documents").select("doc_id", "lang")
    rows = queries.document_languages(spark, folder).join(documents, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.99
