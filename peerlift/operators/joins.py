"""Join utilities for skewed data, where one key may account for a large share of the rows.

Most joins on customer ID do not need these: rides are aggregated by day first, leaving few rows per customer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    desc,
    explode,
    get,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from peerlift.session import get_broadcast_limit

SALT_COL = "_salt"

# A key is hot if its row count, estimated from a sample, exceeds this threshold. The estimate affects
# only partitioning, never the join result.
HOT_KEY_THRESHOLD = 10_000
SKEW_SAMPLE_FRACTION = 0.01

# Both the maximum number of salted keys and the buckets per key, so no bucket holds much over 0.1% of the rows.
SALT_BUCKETS = 1_000

# The Bloom filter allocates one 64-bit word for every few keys, up to 32 MB.
BLOOM_KEYS_PER_WORD = 2
MAX_BLOOM_WORDS = 1 << 22


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    lookup_size: int | None = None,
) -> DataFrame:
    """Join a large, possibly skewed `df` to a smaller `lookup_df`. Supports inner, left, left_semi and left_anti.

    A small lookup table is broadcast to avoid shuffling `df`. A larger one falls back to `salted_join`.

    Args:
        lookup_size: An upper bound on the row count of `lookup_df`. If omitted, the rows are counted.
    """
    if (
        lookup_df.count() if lookup_size is None else lookup_size
    ) <= get_broadcast_limit(df.sparkSession):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Shuffle-join `df` to a `lookup_df` of any size, salting the hot keys in `df`.

    The salt is derived from the source partition ID, which spreads out even exact duplicates and is stable
    across task retries. Lookup rows for hot keys are replicated for every salt value.
    """
    key_hash = xxhash64(
        *[col(key).cast(df.schema[key].dataType.simpleString()) for key in join_keys]
    )
    counts = (
        df.select(key_hash.alias("key"))
        .sample(SKEW_SAMPLE_FRACTION, seed=0)
        .groupBy("key")
        .count()
    )
    hot_keys = (
        counts.filter(col("count") > HOT_KEY_THRESHOLD * SKEW_SAMPLE_FRACTION)
        .orderBy(desc("count"))
        .take(SALT_BUCKETS)
    )
    is_hot = key_hash.isin([row["key"] for row in hot_keys])

    salted_df = df.withColumn(
        SALT_COL, when(is_hot, spark_partition_id() % SALT_BUCKETS).otherwise(0)
    )
    salted_lookup = lookup_df.withColumn(
        SALT_COL, explode(sequence(lit(0), when(is_hot, SALT_BUCKETS - 1).otherwise(0)))
    )
    # Force a sort-merge join: Spark's size estimate ignores the rows added by explode, so it might wrongly broadcast.
    return salted_df.join(
        salted_lookup.hint("merge"), [*join_keys, SALT_COL], how
    ).drop(SALT_COL)


def bloom_might_contain(
    key_hash: Column, lookup_df: DataFrame, lookup_size: int
) -> Column:
    """Return a Bloom filter predicate that is true for every `key_hash` in `lookup_df`, with few false positives.

    Use it to filter rows before a shuffle when `lookup_df`, of at most `lookup_size` rows, is too large to broadcast.
    """
    num_words = min(lookup_size // BLOOM_KEYS_PER_WORD + 1, MAX_BLOOM_WORDS)
    word_index = pmod(shiftright(key_hash, 12), lit(num_words))
    first_bit, second_bit = (
        call_function("shiftleft", lit(1).cast("long"), _extract_six_bits(key_hash, n))
        for n in (0, 6)
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    zero_words = lookup_df.sparkSession.range(num_words).select(
        col("id").alias("word"), lit(0).cast("long").alias("bits")
    )
    filter_words = (
        zero_words.union(lookup_df.select(word_index, bitmask))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
    )
    bitset = filter_words.agg(
        sort_array(collect_list(struct("word", "bits")))["bits"]
    ).scalar()
    return get(bitset, word_index.cast("int")).bitwiseAND(bitmask) == bitmask


def _extract_six_bits(value: Column, offset: int) -> Column:
    return shiftright(value, offset).bitwiseAND(63).cast("int")
