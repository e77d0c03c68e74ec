"""Small test corpora. All texts, addresses and numbers are synthetic."""

import contextlib
import io
import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS = "doc_id long, text string, lang string, source string"
EMBEDDINGS = "vec_id long, embedding array<float>, label int"

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "_salt block bucket content copies count fingerprint group hash ids key kind node origin part payload "
    "place rank repeat row score size spans start toxic vector words"
).split()


def prose(seed: int, words: int, alphabet: str = "abcdefghiklmnoprstuw") -> str:
    """Generate random text from a 500-word vocabulary."""
    vocab_rng = random.Random(alphabet)
    text_rng = random.Random(seed)
    vocabulary = [
        "".join(vocab_rng.choices(alphabet, k=vocab_rng.randint(2, 8)))
        for _ in range(500)
    ]
    return " ".join(text_rng.choices(vocabulary, k=words))


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\r\n\x0b\x0c ", "en", "web"),
    (4, "One", None, "books"),
    (
        5,
        "It's  two,  \n\nLINES… don't <|endoftext|> 12.5% \x00 Éa 😀 漢字 ",
        "fr",
        None,
    ),
    (6, prose(6, 60_000), "en", "web"),
    *[(7, prose(7, 40), "de", "books")] * 3,
    (7, prose(8, 30), "de", "news"),
    (None, prose(9, 50), "en", "news"),
    (None, None, None, None),
    (-(2**63), prose(7, 40), "en", ""),
    (2**63 - 1, "x" * 20_000, "en", "Web"),
]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame with extra, conflicting column names. Fields after `text` are optional."""
    return with_conflicting_columns(make_df(spark, rows, DOCUMENTS))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    ).coalesce(3)


def has_shuffle(df: DataFrame) -> bool:
    """Return whether the physical plan of `df` contains a shuffle. Broadcast exchanges do not count."""
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return bool(re.search(r"\bExchange\b", plan.getvalue()))
