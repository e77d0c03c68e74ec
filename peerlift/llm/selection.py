"""Apply deduplication and sampling results to documents, shuffling the document text only once.

Results are joined to rows by key. Only identical rows share a key, so only exact duplicates need extra handling.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, struct

from peerlift.llm.storage import materialize_parquet
from peerlift.operators.joins import lookup_join, salted_join


def deduplicate_by_key(
    documents: DataFrame, key: Column, selected_keys: DataFrame
) -> DataFrame:
    """Return one row of `documents` for each `key` in `selected_keys`.

    Each selected key must appear as many times in `selected_keys` as it does in `documents`.
    """
    keyed_rows = _pack_with_key(documents, key)
    key_counts = materialize_parquet(
        selected_keys.groupBy("key").count(), "chosen-keys"
    )
    deduplicated = salted_join(
        keyed_rows, key_counts.filter(col("count") == 1).select("key"), ["key"]
    )
    duplicate_keys = key_counts.filter(col("count") > 1)
    if num_duplicate_keys := duplicate_keys.count():
        deduplicated = deduplicated.unionByName(
            _select_one_row_per_key(keyed_rows, duplicate_keys, num_duplicate_keys)
        )
    return deduplicated.select("row.*")


def replicate_rows(documents: DataFrame, key: Column, plan: DataFrame) -> DataFrame:
    """Replicate each row of `documents` by its `copies` count in `plan`. Rows missing from the plan are dropped.

    Rows that share a `key` each get that key's minimum copy count. Any remaining copies are made from one
    representative row.
    """
    keyed_rows = _pack_with_key(documents, key)
    copy_ranges = materialize_parquet(
        plan.groupBy("key").agg(
            F.min("copies").alias("fewest"), F.max("copies").alias("most")
        ),
        "copies",
    )
    min_copies = copy_ranges.filter(col("fewest") > 0).select(
        "key", col("fewest").alias("copies")
    )
    selected_rows = salted_join(keyed_rows, min_copies, ["key"])
    varying_keys = copy_ranges.filter(col("most") > col("fewest"))
    if num_varying_keys := varying_keys.count():
        varying_plan = lookup_join(
            plan.select("key", "copies"),
            varying_keys,
            ["key"],
            lookup_size=num_varying_keys,
        )
        remaining_copies = varying_plan.select(
            "key", (col("copies") - col("fewest")).alias("copies")
        )
        extra_copies = materialize_parquet(
            remaining_copies.filter(col("copies") > 0), "extra-copies"
        )
        selected_rows = selected_rows.unionByName(
            salted_join(
                extra_copies,
                _select_one_row_per_key(keyed_rows, varying_keys, num_varying_keys),
                ["key"],
            )
        )
    return selected_rows.select("row", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )


def _pack_with_key(documents: DataFrame, key: Column) -> DataFrame:
    return documents.select(key.alias("key"), struct("*").alias("row"))


def _select_one_row_per_key(
    keyed_rows: DataFrame, keys: DataFrame, num_keys: int
) -> DataFrame:
    """Return one row per key in `keys`. Each task deduplicates before the shuffle, so hot keys cause no skew."""
    return lookup_join(
        keyed_rows, keys.select("key"), ["key"], "left_semi", num_keys
    ).dropDuplicates(["key"])
