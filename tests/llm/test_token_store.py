import io
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from peerlift.llm import queries
from peerlift.llm.perfect_hash import PerfectHash
from peerlift.llm.token_store import TokenStore, write_token_store
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose
from tests.support import assert_same_rows, make_df

ROWS = [*EDGE_CASE_ROWS, *[(1_000 - n, prose(n, n)) for n in range(100)]]
END_ID = 70_000


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Build a store with many shards and index partitions, plus an orphaned file from a simulated task failure."""
    folder = tmp_path_factory.mktemp("tokens")
    write_token_store(
        make_documents_df(spark, ROWS),
        str(folder),
        queries.tokenizer_path(),
        END_ID,
        2_000,
        keys_per_part=3,
    )
    (folder / "shards" / "00000000-000000-abandoned.ids").write_bytes(b"\xff" * 64)
    return TokenStore.open(spark, str(folder))


@pytest.mark.parametrize("size", [0, 1, 2, 63, 20_000])
def test_hash_is_minimal_and_perfect_after_round_trip(size):
    keys = np.random.default_rng(size).integers(0, 2**64, (size, 2), np.uint64)
    buffer = io.BytesIO()
    PerfectHash.build(keys).write(buffer)
    assert sorted(PerfectHash.read(io.BytesIO(buffer.getvalue())).slots(keys)) == list(
        range(size)
    )
    assert 8 * buffer.tell() <= 4 * size + 1_000


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 2), np.uint64))


def test_all_rows_round_trip_through_raw_shards_in_id_order(spark, store, tokenizer):
    rows = sorted(store.fetch(store.keys(spark)).collect(), key=lambda row: row.start)
    token_stream = np.concatenate(
        [np.fromfile(f"{store.folder}/shards/{name}", "<u4") for name in store.shards]
    )
    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, END_ID])
        for doc_id, text, *_ in ROWS
    ]

    assert_same_rows(
        [(row.doc_id, np.frombuffer(row.payload, "<u4").tolist()) for row in rows],
        expected,
    )
    assert [row.doc_id for row in rows] == sorted(
        (row[0] for row in ROWS), key=lambda key: (key is None, key)
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    assert (
        token_stream.tobytes() == b"".join(row.payload for row in rows)
        and len(store.shards) > 5
    )
    for doc_id, count in Counter(row[0] for row in ROWS).items():
        assert [row.repeat for row in rows if row.doc_id == doc_id] == list(
            range(count)
        )
    assert all(
        store.get(row.doc_id, row.repeat).tobytes() == row.payload for row in rows
    )


def test_fingerprint_check_rejects_unknown_keys(spark, store):
    assert all(store.get(doc_id) is None for doc_id in range(2_000, 2_500))
    lookup_keys = [(4, 0), (4, 0), (4, 1), (990, 0), *[(n, 0) for n in range(10, 200)]]
    keys_df = make_df(spark, lookup_keys, "doc_id long, repeat int")
    assert sorted(row.doc_id for row in store.fetch(keys_df).collect()) == [4, 4, 990]


def test_overwriting_existing_store_or_opening_incomplete_store_raises(
    spark, store, no_documents, tmp_path
):
    with pytest.raises(FileExistsError):
        write_token_store(no_documents, store.folder, queries.tokenizer_path(), END_ID)
    with pytest.raises(FileNotFoundError):
        TokenStore.open(spark, str(tmp_path))


def test_empty_input_writes_empty_store(spark, no_documents, tmp_path):
    empty_store = write_token_store(
        no_documents, str(tmp_path), queries.tokenizer_path(), END_ID
    )
    assert (
        empty_store.fetch(empty_store.keys(spark)).collect() == []
        and empty_store.get(1) is None
    )


def test_token_query_reports_offset_length_and_checksum(
    spark, folder, texts, tokenizer
):
    expected, offset = [], 0
    for doc_id, text in sorted(texts):
        token_ids = np.array([*tokenizer.encode(text or "").ids, 2], "<u4")
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert_same_rows(queries.stored_token_ids(spark, folder), expected)
