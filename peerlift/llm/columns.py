"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    forall,
    get,
    greatest,
    isnull,
    lit,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def find_matches(text: Column, pattern: str) -> Column:
    """Return all leftmost, non-overlapping matches of `pattern`."""
    return regexp_extract_all(text, lit(pattern), 0)


def row_key(*content_cols: str) -> Column:
    """Build a join key from `doc_id` and a content hash, so that joins handle null and duplicate ids."""
    hash_inputs = [expr for name in content_cols for expr in (col(name), isnull(name))]
    return struct(col("doc_id"), xxhash64(*hash_inputs).alias("content"))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once per row.

    Spark would re-evaluate it for each array element if a lambda referenced it directly.
    """
    return transform(array(value), lambda x: func(x))[0]


def shingles(
    words: Column, length: int, hash_func: Callable[[Column], Column]
) -> Column:
    """Apply `hash_func` to each shingle of `length` consecutive words, joined by spaces.

    An array with fewer than `length` words yields one shingle, and an empty array yields none.
    """

    def hash_shingles(word_array: Column) -> Column:
        starts = sequence(lit(0), greatest(size(word_array) - length, lit(0)))
        hashes = transform(
            starts,
            lambda start: hash_func(
                concat_ws(" ", *[get(word_array, start + i) for i in range(length)])
            ),
        )
        return when(size(word_array) > 0, hashes).otherwise(array())

    return evaluate_once(words, hash_shingles)


def is_finite_vector(vector: Column) -> Column:
    """Check that the vector is not null and has no null, NaN or infinite elements."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), lit(False)
    )


def uniform(*key: Column) -> Column:
    """Return a pseudorandom number in (0, 1) that depends only on `key`, so task retries are deterministic."""
    return (shiftrightunsigned(xxhash64(*key), 12) + 0.5) / float(1 << 52)
