import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from peerlift.llm import queries
from peerlift.llm.columns import uniform
from peerlift.llm.mixing import (
    apply_mix,
    sample_mix,
    cyclic_weights,
    compute_source_targets,
)
from peerlift.llm.storage import materialize_parquet
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, has_shuffle
from tests.support import assert_same_rows, make_df

EQUAL_WEIGHTS = cyclic_weights([1])


def test_assigns_weights_in_code_point_order_and_redistributes_excess_over_cap(spark):
    # At 80 words per unit of weight, Z is capped at 30. The rate rises to 1170 / 10 = 117, capping a at 210 and leaving 960 / 8.
    sizes = [("Z", 10), ("a", 70), ("é", 820), ("😀", 200), (None, 100)]
    sources = cyclic_weights([5, 2, 1])(
        make_df(spark, reversed(sizes), "source string, source_size long")
    )
    expected = [("Z", 30.0), ("a", 210.0), ("é", 120.0), ("😀", 600.0), (None, 240.0)]
    assert_same_rows(
        compute_source_targets(sources, 1.0, 3).select("source", "target"), expected
    )
    assert_same_rows(
        compute_source_targets(sources, 9.0, 3).select("source", "target"),
        [(name, 3.0 * n) for name, n in sizes],
    )


def test_sample_size_is_fixed_and_duplicate_rows_are_sampled_individually(spark):
    rows = [
        *[(n, "two words", None, "distinct") for n in range(200)],
        *[(-1, "two words", None, "hot")] * 200,
    ]
    mixes = [
        sample_mix(make_documents_df(spark, rows), EQUAL_WEIGHTS, share=1.25, seed=seed)
        for seed in (1, 2)
    ]
    plans = [mix.plan().collect() for mix in mixes]
    for plan in plans:
        counts = Counter((row.doc_id < 0, row.copies) for row in plan)
        assert counts == {
            (False, 1): 150,
            (False, 2): 50,
            (True, 1): 150,
            (True, 2): 50,
        }
    assert len({row.doc_id for plan in plans for row in plan if row.copies == 2}) > 70


def test_sampling_is_proportional_to_size_and_approximates_target_word_count(spark):
    sizes = random.Random(0).choices(range(20, 200), k=4_000)
    documents = make_documents_df(
        spark, [(n, "w " * size) for n, size in enumerate(sizes)]
    )
    plan = (
        sample_mix(documents, EQUAL_WEIGHTS, share=0.3, length_bias=1.0)
        .plan()
        .drop("key")
        .toPandas()
    )
    rate = 0.3 * sum(sizes) / sum(size**2 for size in sizes)
    for _, size_bucket in plan.groupby(plan["size"] // 70):
        assert size_bucket.copies.sum() == pytest.approx(
            rate * size_bucket["size"].sum(), rel=0.1
        )
    assert plan.taken.sum() == pytest.approx(0.3 * sum(sizes), rel=0.01)


def test_edge_case_plan_is_order_independent_and_matches_output(
    spark, odd_documents, either_join
):
    mix = queries.weighted_mix(odd_documents)
    plan = mix.plan()
    plan_rows = plan.collect()
    assert_same_rows(
        [row[:2] for row in plan_rows],
        [(row[0], len((row[1] or "").encode().split())) for row in EDGE_CASE_ROWS],
    )
    assert all(
        0 <= row.copies <= 3 and row.taken == row.copies * row.size for row in plan_rows
    )
    assert_same_rows(
        queries.weighted_mix(
            make_documents_df(spark, EDGE_CASE_ROWS[::-1]).repartition(5)
        ).plan(),
        plan_rows,
    )

    mixed_rows = apply_mix(odd_documents, plan).collect()
    assert set(mixed_rows) <= set(odd_documents.collect())
    assert Counter(row.doc_id for row in mixed_rows) == Counter(
        row.doc_id for row in plan_rows for _ in range(row.copies)
    )
    assert_same_rows(mix.documents(), mixed_rows)


def test_samples_rows_with_lowest_odds_ratios_without_shuffle(spark):
    # All of these sizes fall in the same size band.
    sizes = random.Random(1).choices(range(65, 76), k=500)
    documents = materialize_parquet(
        make_documents_df(spark, [(n, "w " * size) for n, size in enumerate(sizes)]),
        "documents",
    )
    mix = sample_mix(documents, EQUAL_WEIGHTS, share=0.4, length_bias=1.0, seed=7)
    draws = dict(
        mix.sizes.select(
            "key.doc_id", uniform(lit(7), col("key"), col("repeat"))
        ).collect()
    )
    sample_size = round(0.4 * sum(sizes) ** 2 / sum(size**2 for size in sizes))

    def odds_ratio(doc_id):
        inclusion_prob = sample_size * sizes[doc_id] / sum(sizes)
        return (
            draws[doc_id]
            / (1 - draws[doc_id])
            / (inclusion_prob / (1 - inclusion_prob))
        )

    mixed_df = mix.documents()
    assert not has_shuffle(mixed_df) and mixed_df.dtypes == documents.dtypes
    assert_same_rows(
        mixed_df.select("doc_id"), zip(sorted(draws, key=odds_ratio)[:sample_size])
    )


def test_partially_sampled_duplicate_rows_match_planned_counts(spark, either_join):
    rows = [
        *[(n, "two words", None, "distinct") for n in range(40)],
        *[(None, "two words", None, None)] * 40,
    ]
    mixed_df = sample_mix(
        make_documents_df(spark, rows), EQUAL_WEIGHTS, share=0.25
    ).documents()
    assert_same_rows(mixed_df.groupBy("source").count(), [("distinct", 10), (None, 10)])


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_samples_nothing_from_empty_or_blank_input(spark, rows):
    plan = queries.weighted_mix(make_documents_df(spark, rows)).plan().drop("key")
    assert_same_rows(plan, [(doc_id, 0, 0, 0.0, 0, 0) for doc_id, _ in rows])


def test_source_mix_query_approximates_each_source_target(spark, folder):
    mix_df = queries.source_mix(spark, folder).join(
        queries.read_table(spark, folder, "documents"), "doc_id"
    )
    sources = (
        mix_df.groupBy("source", "source_size", "target")
        .agg(F.sum("size"), F.sum("taken"), F.max("size"))
        .collect()
    )
    assert sum(row.target for row in sources) == pytest.approx(
        sum(row.source_size for row in sources)
    )
    for _, source_size, target, total_words, sampled_words, max_size in sources:
        assert (
            total_words == source_size
            and target <= 3 * source_size
            and abs(sampled_words - target) <= max_size / 2
        )
