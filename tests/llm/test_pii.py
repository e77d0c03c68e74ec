"""All addresses, card numbers and identifiers in these tests are synthetic."""

import hashlib
import random
from collections import Counter

from pyspark.sql.functions import col

from peerlift.llm import queries
from peerlift.llm.pii import BootstrapConfig, find_personal_data, redact
from peerlift.llm.pii_spans import drop_overlapping_spans
from peerlift.llm.storage import materialize_parquet
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose, has_shuffle
from tests.support import assert_same_rows, make_df

RULES_ONLY = BootstrapConfig(passes=0)
FRAGMENTS = [
    *"@.+-_ ()%😀é\nab1٣",
    *[
        "a@b.c",
        "x.y@mail.example.org",
        "10.0.0.255",
        "1.2.3.256",
        "000000000007.1.1.1",
        "99999999999.1.1.1",
    ],
    *[
        "4111111111111111",
        "4111 1111-1111 1111",
        "4111111111111112",
        "+1 (555) 010-0199",
        "+1234567",
    ],
]


def find_identifier_values(documents, rows, config):
    texts = dict(rows)
    spans_by_doc = find_personal_data(documents, config).collect()
    return {
        texts[doc_id][start:end]
        for doc_id, spans in spans_by_doc
        for kind, start, end in spans
        if kind == "identifier"
    }


def test_rule_spans_match_reference_regexes(spark):
    fuzzed_rows = [
        (n % 1_900, "".join(random.Random(n).choices(FRAGMENTS, k=n % 14)))
        for n in range(2_000)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *fuzzed_rows,
        (8, "a@b.c_d@e.f"),
        *[(None, "😀 a@b.c")] * 2,
    ]
    actual = find_personal_data(make_documents_df(spark, rows), RULES_ONLY).collect()
    expected = [
        (doc_id, brute_force.find_rule_spans(text)) for doc_id, text, *_ in rows
    ]
    assert_same_rows(
        [(doc_id, list(map(tuple, spans))) for doc_id, spans in actual], expected
    )


def test_redact_handles_long_repetitive_texts_and_many_spans(spark):
    long_texts = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + " @",
        "a." * 100_000 + "@",
        "+1" + " " * 200_000,
    ]
    rows = [
        *enumerate(long_texts),
        (8, "a@b" + ".c" * 100_000),
        (9, "é 10.0.0.1 " * 20_000),
    ]
    expected = [*enumerate(long_texts), (8, "<EMAIL>"), (9, "é <IP> " * 20_000)]
    assert_same_rows(
        redact(make_documents_df(spark, rows)).select("doc_id", "text"), expected
    )


def test_bootstrapping_learns_patterns_iteratively_and_ignores_common_phrases(
    spark, either_join
):
    handles = [f"handle_{n}" for n in range(6)]
    lines = [
        *[f"contact: person{n}@example.org" for n in range(30)],
        *[f"contact: {handle}" for handle in handles],
        *[f"alias {handle}" for handle in [*handles, "ZX-99812"]],
        *[f"of the 10.0.0.{n}" for n in range(10)],
        *["of the people"] * 50,
        *["copied 10.9.9.9"] * 50,
        "of the 1234567, copied 7654321, price 99.999",
    ]
    rows = list(enumerate(lines))
    documents = make_documents_df(spark, rows)
    assert find_identifier_values(documents, rows, BootstrapConfig(passes=1)) == set(
        handles
    )
    assert find_identifier_values(documents, rows, BootstrapConfig()) == {
        *handles,
        "ZX-99812",
    }


def test_redact_merges_overlapping_spans_and_preserves_other_data(spark):
    filler = prose(1, 700) + " 😀"
    cases = {
        "😀 a@b.org, 10.0.0.1": "😀 <EMAIL>, <IP>",
        "root@10.0.0.1 or 4111111111111111@example.org.": "<EMAIL> or <CARD>.",
        f"{filler} +1 (555) 010-0199\n{filler} a@b.org {filler}": f"{filler} <PHONE>\n{filler} <EMAIL> {filler}",
    }
    redacted_df = redact(
        make_documents_df(
            spark, [*EDGE_CASE_ROWS, *[(None, text) for text in cases] * 2]
        )
    )
    assert_same_rows(
        redacted_df,
        make_documents_df(
            spark, [*EDGE_CASE_ROWS, *[(None, text) for text in cases.values()] * 2]
        ),
    )


def test_redacts_both_discovered_identifiers_and_seed_matches(spark, either_join):
    cases = {
        **{f"contact: person{n}@example.org": "contact: <EMAIL>" for n in range(30)},
        "😀 Contact: ZX-99812 or 10.0.0.1, price 99.999": "😀 Contact: <IDENTIFIER> or <IP>, price 99.999",
        "contact: x/jo@example.org": "contact: x/<EMAIL>",
        "contact: handle_1, 10.0.0.1; "
        * 5_000: "contact: <IDENTIFIER>, <IP>; "
        * 5_000,
    }
    redacted_df = redact(make_documents_df(spark, list(enumerate(cases))))
    assert_same_rows(redacted_df.select("doc_id", "text"), enumerate(cases.values()))


def test_redact_does_not_shuffle_text(odd_documents):
    assert not has_shuffle(redact(materialize_parquet(odd_documents, "documents")))


def test_drop_overlapping_spans_matches_brute_force(spark):
    rows = []
    for rng in map(random.Random, range(500)):
        bounds = sorted(rng.sample(range(20), 2 * rng.randrange(5)))
        starts = rng.choices(range(20), k=rng.randrange(4))
        rows.append(
            (
                list(zip(bounds[::2], bounds[1::2])),
                [(start, start + rng.randint(1, 6)) for start in starts],
            )
        )
    spans_type = "array<struct<start: int, end: int>>"
    df = make_df(spark, rows, f"spans {spans_type}, others {spans_type}")
    for spans, others, actual in df.select(
        "*", drop_overlapping_spans(col("spans"), col("others"))
    ).collect():
        assert actual == [
            span
            for span in spans
            if all(end <= span.start or span.end <= start for start, end in others)
        ]


def test_empty_input_returns_no_spans(no_documents):
    assert find_personal_data(no_documents).collect() == []


def test_personal_data_query_counts_and_hashes_rule_spans(spark, folder, texts):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, folder).collect()
    }
    assert len(rows_by_id) == len(texts)
    for doc_id, text in texts:
        spans = brute_force.find_rule_spans(text)
        counts, serialized = Counter(kind for kind, *_ in spans), ",".join(
            ":".join(map(str, span)) for span in spans
        )
        assert rows_by_id[doc_id][1:5] == tuple(
            counts[kind] for kind in ("email", "ip", "card", "phone")
        )
        assert (
            rows_by_id[doc_id].base_sha256
            == hashlib.sha256(serialized.encode()).hexdigest()
        )
        assert rows_by_id[doc_id].spans.startswith(serialized)
