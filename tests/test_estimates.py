import pytest
from pyspark.sql.functions import explode, lit, sequence

from peerlift.analysis.estimates import estimate_baseline
from peerlift.operators.frames import create_empty_df
from peerlift.queries import models as queries
from peerlift.queries import sql
from peerlift.schemas import CUSTOMER_COL, FEATURE_COLUMNS, SEGMENT_LABELS
from tests.support import make_ride, make_rides_df, run_sql


@pytest.fixture(params=["sample", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


def test_approx_baseline_has_exact_totals_and_distinct_counts_within_tolerance(
    spark, data, either_join
):
    estimated = sorted(queries.approx_segment_baseline(spark, data.folder).collect())
    exact = sorted(
        run_sql(sql.baseline_query(sql.labelled_rides(sql.HISTORY_RIDES)), data.folder)
    )
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    assert [row.unique_customers for row in estimated] == pytest.approx(
        [row[4] for row in exact], rel=0.03
    )
    for row in estimated:
        assert row.avg_rides_per_customer == (
            row.unique_customers and row.total_rides / row.unique_customers
        )


def test_estimate_is_within_tolerance_when_cardinality_far_exceeds_sketch_buckets(
    spark,
):
    customer_ids = explode(sequence(lit(1), lit(300_000)))
    rides_df = make_rides_df(spark, [make_ride(0, "2025-01-01")]).withColumn(
        CUSTOMER_COL, customer_ids
    )
    [row] = estimate_baseline(
        rides_df, create_empty_df(spark, SEGMENT_LABELS)
    ).collect()
    assert row.unique_customers == pytest.approx(300_000, rel=0.03)


def test_approx_window_population_has_exact_row_counts_and_distinct_counts_within_tolerance(
    spark, data
):
    window_counts_sql = f"""
    SELECT run_date, count(created_date), count(DISTINCT {CUSTOMER_COL})
    FROM ({sql.date_series("2024-03-01", "2025-02-05", "run_date")})
    LEFT JOIN rides ON created_date::DATE BETWEEN run_date - 56 AND run_date GROUP BY 1"""
    estimated = sorted(queries.approx_window_population(spark, data.folder).collect())
    exact = sorted(run_sql(window_counts_sql, data.folder))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row.customers for row in estimated] == pytest.approx(
        [row[2] for row in exact], rel=0.03
    )


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data):
    features_pdf = (
        data.features.join(data.segments, CUSTOMER_COL, "left")
        .fillna(0, "cluster")
        .toPandas()
    )
    rows = queries.approx_feature_quantiles(spark, data.folder).collect()
    assert (
        len({row[:3] for row in rows})
        == len(rows)
        == features_pdf.cluster.nunique() * len(FEATURE_COLUMNS) * 5
    )
    for row in rows:
        values = features_pdf[row.feature][features_pdf.cluster == row.cluster]
        rank = row.percentile / 100 * len(values)
        assert row.customers == len(values)
        assert row.feature_value in set(values)
        assert (
            (values < row.feature_value).sum() - 1
            <= rank
            <= (values <= row.feature_value).sum() + 1
        )
