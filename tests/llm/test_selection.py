from pyspark.sql.functions import col

from peerlift.llm.columns import row_key
from peerlift.llm.selection import deduplicate_by_key, replicate_rows
from tests.llm.corpus import make_documents_df
from tests.support import assert_same_rows, make_df

PLAN_ROWS = [
    (1, "a", 0),
    (2, "b", 3),
    (2, "c", 1),
    *[(3, "d", n) for n in (1, 2, 3)],
    (None, None, 0),
    (None, None, 1),
]


def make_plan_df(spark, rows):
    return make_df(spark, rows, "doc_id long, text string, copies long").select(
        row_key("text").alias("key"), "copies"
    )


def test_replicate_rows_sums_copies_per_key_and_drops_unplanned_rows(
    spark, either_join
):
    documents = make_documents_df(
        spark, [*[row[:2] for row in PLAN_ROWS], (9, "unplanned")]
    )
    replicated_df = replicate_rows(
        documents, row_key("text"), make_plan_df(spark, PLAN_ROWS)
    )
    assert replicated_df.dtypes == documents.dtypes
    assert_same_rows(
        replicated_df.select("doc_id", "text"),
        [row[:2] for row in PLAN_ROWS for _ in range(row[2])],
    )


def test_deduplicate_keeps_one_row_per_selected_key(spark, either_join):
    documents = make_documents_df(spark, [row[:2] for row in PLAN_ROWS])
    selected_keys = documents.filter(~col("text").eqNullSafe("b")).select(
        row_key("text").alias("key")
    )
    deduplicated_df = deduplicate_by_key(documents, row_key("text"), selected_keys)
    assert deduplicated_df.dtypes == documents.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, "a"), (2, "c"), (3, "d"), (None, None)],
    )
