import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from peerlift.schemas import LONG, RIDE_EXTRACT, RIDES, STRING, TIMESTAMP, build_schema
from peerlift.sources.csv_files import read_csv, union_csv, write_csv
from tests.support import assert_same_rows, at, make_df

NOTES_SCHEMA = build_schema(first=STRING, number=LONG, time=TIMESTAMP, last=STRING)

text_strategy = st.none() | st.text("ab \t\r\n\"',\\#N\0\ufeff\u2028é📦", max_size=6)
note_row_strategy = st.tuples(
    text_strategy,
    st.none() | st.integers(-(2**63), 2**63 - 1),
    st.none() | st.datetimes(),
    text_strategy,
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(rows=st.lists(note_row_strategy, min_size=40, max_size=60))
@example(
    rows=[
        (None, None, None, None),
        ("", 0, at("2024-03-10 02:30:00.000001"), "é" * 20_000),
    ]
)
def test_csv_round_trip_is_lossless(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("csv") / "notes")
    write_csv(make_df(spark, rows, NOTES_SCHEMA), path)
    assert_same_rows(read_csv(spark, path, NOTES_SCHEMA), rows)


def test_union_csv_matches_columns_by_name(spark, tmp_path):
    contents = {
        "a": "first,number\nx,1\nx,1\n",
        "b": ' number , last ,unknown\n2,"",?\n',
        "c": "number\n",
        "d": "",
    }
    for name, text in contents.items():
        (tmp_path / name).write_text(text)
    (tmp_path / "e").mkdir()
    assert_same_rows(
        union_csv(spark, [str(tmp_path / name) for name in "abcde"], NOTES_SCHEMA),
        [("x", 1, None, None), ("x", 1, None, None), (None, 2, None, "")],
    )


# Synthetic export rows, two of which are intentionally malformed.
RAW_ROWS = [
    (1, 10, " 007", "2025-01-02T03:04:05.5", " kept as is ", "+1"),
    (2, 11, "8", "2025-02-30", None, "one"),
    (3, None, "9", "2025-01-02", "", ""),
]


def test_read_csv_handles_crlf_and_preserves_quoted_line_breaks(spark, tmp_path):
    (tmp_path / "rides.csv").write_bytes(
        b'note,status\r\n"a\r\nb\nc",DELIVERED\r\n,\r\nd,"e\r"\r\n'
    )
    rides_df = read_csv(spark, str(tmp_path), RIDES).select("note", "status")
    assert_same_rows(rides_df, [("a\r\nb\nc", "DELIVERED"), (None, None), ("d", "e\r")])
