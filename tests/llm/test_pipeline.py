import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from peerlift.llm import queries
from peerlift.llm.storage import materialize_parquet
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose
from tests.llm.test_toxicity import LABELS, abusive
from tests.support import assert_same_rows, make_df


def collect_stage_results(spark, rows, labels, folder):
    """Run the pipeline stages in order and return their output rows, keyed by stage name."""
    make_df(spark, labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    input_df = df = make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_df.dtypes
        df = materialize_parquet(stage(spark, df, str(folder)), name)
        results[name] = df.collect()
    return results


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, tokenizer):
    labelled_rows = [
        (n, (abusive if n % 5 == 0 else prose)(n, 80), "en", "web")
        for n in range(100, 400)
    ]
    # The email address is synthetic.
    pii_row = (500, f"{prose(500, 80)} jo@example.org", "en", "books")
    unlabelled_rows = [
        (501, prose(501, 2_000), "en", "web"),
        (502, prose(501, 2_001), "en", "news"),
        (503, abusive(503, 80)),
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(100, 400)]
    results = collect_stage_results(
        spark,
        [*EDGE_CASE_ROWS, *labelled_rows, pii_row, *unlabelled_rows],
        labels,
        tmp_path,
    )
    ids = {name: [row.doc_id for row in rows] for name, rows in results.items()}

    clean_ids = [n for n, toxic in labels if not toxic]
    assert_same_rows(
        zip(ids["toxicity"]),
        zip([*[row[0] for row in EDGE_CASE_ROWS], *clean_ids, 500, 501, 502]),
    )
    assert_same_rows(
        zip(ids["near_duplicates"]), zip(set(ids["toxicity"]) - {2, 3, 502})
    )
    [redacted_row] = set(results["personal_data"]) - set(results["near_duplicates"])
    assert (
        redacted_row.text == f"{prose(500, 80)} <EMAIL>"
        and redacted_row.n_chars == len(redacted_row.text)
    )
    assert (
        set(results["source_mix"]) <= set(results["personal_data"])
        and ids["source_mix"].count(500) == 3
    )
    expected_tokens = [
        (row.doc_id, tokenizer.encode(row.text or "").ids)
        for row in results["source_mix"]
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in results["bpe"]], expected_tokens)


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None, None)]], ids=["no rows", "only nulls"]
)
def test_all_stages_handle_empty_or_null_input(spark, tmp_path, rows):
    results = collect_stage_results(spark, rows, [], tmp_path)
    assert [len(stage_rows) for stage_rows in results.values()] == [len(rows)] * 3 + [
        0,
        0,
    ]


def test_pipeline_output_excludes_toxic_training_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    result_df = corpus_pipeline.run(spark, folder)
    toxic_df = queries.read_table(spark, folder, "labels").filter(
        (col("toxic") == 1) & ~queries.in_fold(4, 2)
    )
    assert result_df.count() > 50 and result_df.join(toxic_df, "doc_id").isEmpty()
