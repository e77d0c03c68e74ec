import hashlib
import json
import random
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from peerlift.llm import bpe, byte_bpe, queries
from peerlift.llm.byte_bpe import ByteBpe, CachingEncoder
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose
from tests.support import assert_same_rows, make_df

# Covers all whitespace types, letters and digits from recent Unicode versions, contractions and the special token.
FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0 ᠎ ​   　﻿",
    *"aZé漢\U00031350\U0001e4d0\U0001e4f07.,'’$<|>_-\x00́😀",
    *[" ", "  ", "'s", "'ll", "the", "<|endoftext|>"] * 2,
]
EDGE_CASE_TEXTS = [
    "".join(random.Random(seed).choices(FRAGMENTS, k=seed % 25))
    for seed in range(3_000)
]


def encode_to_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_per_word_encoding_matches_full_text_encoding_and_round_trips(spark, tokenizer):
    rows = [*EDGE_CASE_ROWS, *enumerate(EDGE_CASE_TEXTS)]
    encoded = bpe.encode(make_documents_df(spark, rows), queries.tokenizer_path())
    expected = [
        (doc_id, encode_to_ids(tokenizer, text), text or "")
        for doc_id, text, *_ in rows
    ]
    assert_same_rows(bpe.decode(encoded, queries.tokenizer_path()), expected)
    assert_same_rows(
        bpe.round_trip(make_documents_df(spark, rows), queries.tokenizer_path()),
        expected,
    )


def test_each_distinct_word_is_encoded_once(spark):
    encoded_word_count = spark.sparkContext.accumulator(0)
    original_encode_words = ByteBpe.encode_words

    def count_and_encode(self, words):
        encoded_word_count.add(len(words))
        return original_encode_words(self, words)

    documents = make_documents_df(
        spark, [(doc_id, " to be or not to be") for doc_id in range(50)]
    )
    with mock.patch.object(
        bpe,
        "ByteBpe",
        type("CountingBpe", (ByteBpe,), {"encode_words": count_and_encode}),
    ):
        assert len(bpe.encode(documents, queries.tokenizer_path()).collect()) == 50
    assert encoded_word_count.value == 4


def test_encodes_words_missing_from_partition_lookup_table(tokenizer):
    batch = pa.record_batch({"doc_id": [1], "words": [["known", " stray"]]})
    lookup = pa.record_batch(
        {
            "word": ["known"],
            "ids": pa.array([encode_to_ids(tokenizer, "known")], bpe.ID_LIST),
        }
    )
    [joined] = bpe._join_by_position(batch, lookup, ByteBpe(queries.tokenizer_path()))
    assert joined["ids"].to_pylist() == [encode_to_ids(tokenizer, "known stray")]


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(
    spark, tokenizer, tiny_batches
):
    id_lists = [
        random.Random(seed).choices([*range(94, 256), 262, 50256, 70_000], k=seed % 9)
        for seed in range(300)
    ]
    encoded = make_df(
        spark,
        [*enumerate(id_lists), (-1, None), (-2, [None, 262])],
        "row int, ids array<int>",
    )
    expected = [
        (i, tokenizer.decode(ids, skip_special_tokens=False))
        for i, ids in enumerate(id_lists)
    ]
    decoded = bpe.decode(encoded.withColumn("text", lit(0)), queries.tokenizer_path())
    assert_same_rows(decoded.drop("ids"), [*expected, (-1, ""), (-2, " the")])


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_input_without_words_produces_no_token_ids(spark, rows):
    digests = queries.round_trip_digests(make_documents_df(spark, rows))
    assert_same_rows(
        digests, [(doc_id, [], 0, sha256(""), sha256("")) for doc_id, _ in rows]
    )


def test_round_trip_query_returns_digests_for_every_document(
    spark, folder, texts, tokenizer
):
    encoded = [(doc_id, encode_to_ids(tokenizer, text), text) for doc_id, text in texts]
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text or ""))
        for doc_id, ids, text in encoded
    ]
    assert_same_rows(queries.bpe_round_trip(spark, folder), expected)


def test_caching_encoder_matches_reference_under_cache_eviction(tokenizer, monkeypatch):
    monkeypatch.setattr(byte_bpe, "CACHED_WORDS", 100)
    encoder = CachingEncoder(ByteBpe(queries.tokenizer_path()))
    texts = pa.array([None, "", *EDGE_CASE_TEXTS, prose(1, 2_000), prose(2, 2_000)])
    for batch in [
        texts[:0],
        texts[:2],
        *[texts[start : start + 500] for start in range(0, len(texts), 500)],
    ]:
        assert encoder.encode(batch).to_pylist() == [
            encode_to_ids(tokenizer, text) for text in batch.to_pylist()
        ]
        assert len(encoder.words) <= 100


def test_rejects_tokenizer_with_normalizer(tmp_path):
    tokenizer_config = json.loads(Path(queries.tokenizer_path()).read_text()) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "tokenizer.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(str(tmp_path / "tokenizer.json"))
