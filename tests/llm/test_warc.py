"""The pages, and the damage done to archives here, are made up for the tests."""

import base64
import hashlib
import io
import struct
from pathlib import Path

import pytest
import zstandard

from peerlift.llm import queries, warc_format
from peerlift.llm.warc import list_archives, read_archives, write_archives
from peerlift.llm.warc_format import (
    DICTIONARY_MAGIC,
    ArchiveError,
    read_records,
    serialize,
)
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import assert_same_rows, make_df

PAGES = "page_id long, url string, html string"
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:uuid:1>",
    "WARC-Date": "2025-01-01T00:00:00Z",
}
RECORD = serialize(HEADERS, b"hello")
REPORT_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def expected_records(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    for page_id, payload in payloads:
        canonical_id = max(
            (
                other_id
                for other_id, other_payload in payloads
                if other_payload == payload and other_id is not None
            ),
            default=None,
        )
        record_fields = (
            ("response", None, payload)
            if page_id == canonical_id
            else ("revisit", canonical_id, None)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *record_fields


def read_record_blocks(data):
    return [
        record.block
        for record in read_records(io.BytesIO(data), max_record_bytes=1 << 20)
    ]


def test_edge_case_pages_round_trip_across_multiple_archives(
    spark, tmp_path, either_join
):
    pages = [
        *[
            (n, f"https://example.org/{n}", f"<p>{prose(n, 200)}</p>")
            for n in range(100, 400)
        ],
        *[(n, "https://example.org/hot", "<p>hot</p>") for n in range(400, 550)],
        *[
            (1, None, None),
            (2, "", ""),
            (
                3,
                "https://example.org/é x\r\nWARC-Type: revisit",
                "é😀\r\n\r\nWARC/1.1\r\n",
            ),
        ],
        (4, "u", prose(4, 200_000)),
        *[
            (5, "u", "twice"),
            (5, "u", "twice"),
            (None, "u", "twice"),
            (None, "u", "alone"),
        ],
    ]
    archives = write_archives(
        with_conflicting_columns(make_df(spark, pages, PAGES)),
        str(tmp_path),
        archive_bytes=40_000,
    )
    records = read_archives(archives)
    assert_same_rows(
        records.select(*REPORT_COLUMNS, "payload"), expected_records(pages)
    )
    magic_numbers = [Path(row.path).read_bytes()[:4] for row in archives.collect()]
    assert (
        len(magic_numbers) > 3 and struct.pack("<I", DICTIONARY_MAGIC) in magic_numbers
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = make_df(
        spark,
        [(1, "a b", "abc"), (2, None, "abc"), (3, "c", "abcd"), (4, "d", "abcd")],
        PAGES,
    )
    write_archives(pages, str(tmp_path), min_revisit_bytes=4)
    records = read_archives(list_archives(spark, str(tmp_path))).select(
        "page_id", "url", "refers_to"
    )
    assert_same_rows(
        records,
        [(1, "a%20b", None), (2, "about:blank", None), (3, "c", 4), (4, "d", None)],
    )


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert (
        read_archives(
            write_archives(make_df(spark, [], PAGES), str(tmp_path))
        ).collect()
        == []
    )


def test_reader_handles_uncompressed_dictionary_and_unknown_skippable_frames():
    blocks = [prose(n, 100).encode() for n in range(100)]
    records = [serialize(HEADERS, block) for block in blocks]
    dictionary = zstandard.train_dictionary(4_096, records)
    frames = [
        zstandard.ZstdCompressor(
            dict_data=dictionary, write_content_size=False
        ).compress(record)
        for record in records
    ]
    dictionary_frame = (
        struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary.as_bytes()
    )
    assert (
        read_record_blocks(
            dictionary_frame + (struct.pack("<II", 0x184D2A50, 2) + b"..").join(frames)
        )
        == blocks
    )
    with pytest.raises(ArchiveError, match="(?i)dictionary"):
        read_record_blocks(frames[0])


@pytest.mark.parametrize(
    ("data", "problem"),
    [
        (zstandard.compress(RECORD)[:-3], "ends inside"),
        (zstandard.compress(RECORD) + b"junk", "no frame"),
        (zstandard.compress(RECORD * 2), "not 5 bytes"),
        (zstandard.compress(RECORD.replace(b"Length: 5", b"Length: 6")), "not 6 bytes"),
        (zstandard.compress(RECORD.replace(b"WARC/1.1", b"WARC/9.9")), "version"),
        (zstandard.compress(RECORD.replace(b"WARC-Date", b"Some-Date")), "warc-date"),
        (zstandard.compress(RECORD.replace(b"WARC-Type:", b"WARC-Type")), "no name"),
        (
            zstandard.compress(
                serialize(
                    HEADERS
                    | {"WARC-Block-Digest": warc_format.format_sha1_digest(b"a")},
                    b"b",
                )
            ),
            "digest",
        ),
        (zstandard.compress(serialize(HEADERS, bytes(2 << 20))), "larger than"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_archive_raises_descriptive_error(data, problem):
    with pytest.raises(ArchiveError, match=problem):
        read_record_blocks(data)


def test_non_strict_read_keeps_records_before_corruption(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes((zstandard.compress(RECORD) * 2)[:-5])
    archives = list_archives(spark, str(tmp_path))
    valid_row, error_row = read_archives(archives, strict=False).collect()
    assert valid_row.payload == b"hello" and "ends inside" in error_row.error
    with pytest.raises(Exception, match="cut.warc.zst"):
        read_archives(archives).collect()


def test_warc_round_trip_query_reports_every_page(spark, folder):
    pages = (
        queries.read_table(spark, folder, "pages")
        .select("page_id", "url", "html")
        .collect()
    )
    assert_same_rows(
        queries.warc_round_trip(spark, folder),
        [record[:-1] for record in expected_records(pages)],
    )
