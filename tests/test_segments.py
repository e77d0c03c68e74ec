from dataclasses import replace
from itertools import permutations

import numpy as np
import pytest

from peerlift.analysis.segment_choice import compare_segment_counts
from peerlift.analysis.segment_quality import silhouettes
from peerlift.operators import kmeans
from peerlift.operators.frames import MAX_SEGMENTS
from peerlift.operators.matching import SegmentCenters, compute_centroid_distances
from peerlift.operators.segments import (
    align_segment_labels,
    refine_segments,
    segment_customers,
)
from peerlift.queries import segments as queries
from peerlift.queries.dataset import DEFAULT_CONFIG
from peerlift.schemas import (
    CUSTOMER_COL,
    DOUBLE,
    FEATURE_COLUMNS,
    LONG,
    SEGMENT_LABELS,
    build_schema,
)
from peerlift.session import changed_settings
from tests import brute_force
from tests.support import assert_same_rows, make_df

FEATURE_SCHEMA = build_schema(
    customer_request_id=LONG, **dict.fromkeys(FEATURE_COLUMNS, DOUBLE)
)


def make_customer_features(spark, points):
    return make_df(
        spark,
        [(customer_id, *map(float, point)) for customer_id, point in enumerate(points)],
        FEATURE_SCHEMA,
    )


def make_diagonal_customer_features(spark, levels):
    return make_customer_features(
        spark, [[level] * len(FEATURE_COLUMNS) for level in levels]
    )


def collect_cluster_labels(labeled_df):
    return np.array(
        [
            cluster
            for _, cluster in sorted(
                labeled_df.select(CUSTOMER_COL, "cluster").collect()
            )
        ]
    )


@pytest.fixture(scope="module")
def points(sample):
    return brute_force.standardized(brute_force.feature_matrix(sample.kept_features)[1])


@pytest.fixture(scope="module")
def fitted(spark, sample):
    return queries.segment_customers(spark, sample.folder)


def test_matching_scales_by_profiles_without_clipping_and_breaks_ties_by_lowest_cluster_id(
    spark,
):
    profiles_df = make_df(
        spark,
        [(1, 100.0, 1.0), (0, 0.0, 0.0)],
        "cluster bigint, ` a ` double, b double",
    )
    centers = SegmentCenters.from_profiles(profiles_df, ["a", "b"])
    customers_df = make_df(
        spark,
        [(1, 60, 0), (2, 50, 0.5), (3, 300, 0)],
        f"{CUSTOMER_COL} bigint, a double, b double",
    )
    assert list(collect_cluster_labels(centers.label(customers_df))) == [0, 0, 1]
    assert_same_rows(
        compute_centroid_distances(customers_df, centers),
        [
            (1, 0, 0.6, 1),
            (1, 1, 1.16**0.5, 2),
            (2, 0, 0.5**0.5, 1),
            (2, 1, 0.5**0.5, 2),
            (3, 0, 3.0, 2),
            (3, 1, 5**0.5, 1),
        ],
    )


def test_from_profiles_rejects_more_than_max_segments(spark):
    with pytest.raises(ValueError, match="at most"):
        SegmentCenters.from_profiles(
            spark.range(MAX_SEGMENTS + 1).selectExpr("id AS cluster", "1D AS a"), ["a"]
        )


def test_segmentation_cost_is_close_to_reference_kmeans(sample, points, fitted):
    assert_same_rows(fitted.drop("cluster"), sample.kept_features)
    labels = collect_cluster_labels(fitted)
    cost, nearest_centroid_rate = brute_force.evaluate_clustering(points, labels)
    assert set(labels) == set(range(5))
    assert nearest_centroid_rate >= 0.99
    assert cost <= 1.02 * brute_force.best_cost(points, 5)


def test_segments_do_not_depend_on_partitioning(spark, sample, fitted, monkeypatch):
    monkeypatch.setattr(kmeans, "FEW_PARTITIONS", 1)
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        refit_df = segment_customers(sample.features.repartition(5), DEFAULT_CONFIG)
    assert list(collect_cluster_labels(refit_df)) == list(
        collect_cluster_labels(fitted)
    )


def test_recovers_well_separated_imbalanced_clusters_labeled_by_ascending_activity(
    spark,
):
    true_labels = np.repeat(range(5), [1500, 300, 20, 100, 4])
    noise = np.random.default_rng(0).normal(
        scale=0.01, size=(len(true_labels), len(FEATURE_COLUMNS))
    )
    keep_outliers_config = replace(DEFAULT_CONFIG, outlier_threshold=100)
    assert list(
        collect_cluster_labels(
            segment_customers(
                make_customer_features(spark, true_labels[:, None] + noise),
                keep_outliers_config,
            )
        )
    ) == list(true_labels)


def test_segment_count_is_capped_by_distinct_point_count(spark):
    for num_distinct in (5, 2):
        levels = list(range(num_distinct)) * 3
        assert (
            list(
                collect_cluster_labels(
                    segment_customers(
                        make_diagonal_customer_features(spark, levels), DEFAULT_CONFIG
                    )
                )
            )
            == levels
        )


def test_segmentation_raises_with_fewer_customers_than_segments(spark):
    with pytest.raises(ValueError, match="5 segments from 4 customers"):
        segment_customers(
            make_diagonal_customer_features(spark, range(4)), DEFAULT_CONFIG
        )


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_refinement_matches_reference_lloyd_iterations(request, spark, tables):
    data = request.getfixturevalue(tables)
    customer_ids, raw_points = brute_force.feature_matrix(data.kept_features)
    cluster_ids, stored_centers = brute_force.feature_matrix(
        data.profiles.withColumnRenamed("cluster", CUSTOMER_COL)
    )
    scaled_points = brute_force.standardized(raw_points)
    centers, iterations = brute_force.lloyd(
        scaled_points,
        (stored_centers - raw_points.mean(axis=0)) / brute_force.safe_std(raw_points),
    )
    expected = [
        (
            customer_id,
            cluster_ids[distances.argmin()],
            float(distances.min()),
            iterations,
        )
        for customer_id, distances in zip(
            customer_ids, brute_force.distances(scaled_points, centers)
        )
    ]
    assert_same_rows(queries.refine_stored_segments(spark, data.folder), expected)


def test_refinement_returns_no_rows_for_empty_input(spark, odd):
    assert refine_segments(make_customer_features(spark, []), odd.profiles).isEmpty()


def test_label_alignment_finds_optimal_assignment_where_greedy_fails(spark):
    label_pairs = [(0, 0)] * 5 + [(0, 1)] * 4 + [(1, 0)] * 4 + [(2, 7), (2, None)]
    current_df = make_df(
        spark,
        [(customer_id, new) for customer_id, (new, _) in enumerate(label_pairs)],
        SEGMENT_LABELS,
    )
    previous_df = make_df(
        spark,
        [
            (customer_id, old)
            for customer_id, (_, old) in enumerate(label_pairs)
            if old is not None
        ],
        SEGMENT_LABELS,
    )
    assert_same_rows(
        align_segment_labels(current_df, previous_df, 3).select(
            "previous_cluster", "cluster", "moved"
        ),
        [(0, 1, True)] * 5
        + [(1, 1, False)] * 4
        + [(0, 0, False)] * 4
        + [(7, 2, True), (None, 2, None)],
    )


def test_refit_preserves_clustering_and_maximizes_unchanged_labels(
    spark, sample, fitted
):
    refit_df = queries.refit_keeping_numbers(spark, sample.folder)
    assert (
        len(set(zip(collect_cluster_labels(refit_df), collect_cluster_labels(fitted))))
        == 5
    )
    rows = refit_df.collect()
    unchanged_counts = [
        sum(label_mapping[row.cluster] == row.previous_cluster for row in rows)
        for label_mapping in permutations(range(5))
    ]
    assert sum(row.moved is False for row in rows) == max(unchanged_counts)


def test_segment_count_report_matches_metrics_recomputed_from_centroids(
    spark, sample, points
):
    report_pdf = (
        queries.choose_segment_count(spark, sample.folder)
        .toPandas()
        .sort_values(["k", "cluster"])
    )
    assert list(zip(report_pdf.k, report_pdf.cluster)) == [
        (k, cluster) for k in range(2, 9) for cluster in range(k)
    ]
    assert set(report_pdf.total_customers) == {len(points)}
    for k, fit_pdf in report_pdf.groupby("k"):
        centroid_distances = brute_force.distances(
            points, fit_pdf[list(FEATURE_COLUMNS)].to_numpy()
        )
        assert list(fit_pdf.customers) == list(
            np.bincount(centroid_distances.argmin(axis=1))
        )
        assert fit_pdf.cost.to_numpy() == pytest.approx(
            np.square(centroid_distances.min(axis=1)).sum()
        )
        assert fit_pdf.cost.max() <= 1.05 * brute_force.best_cost(points, k)


def test_segment_counts_above_distinct_point_count_are_skipped(spark):
    report_df = compare_segment_counts(
        make_diagonal_customer_features(spark, [1, 1, 2, 3, 3]), DEFAULT_CONFIG
    )
    assert {row.k for row in report_df.collect()} == {2, 3}


def test_stability_report_matches_metrics_recomputed_from_labels(spark, sample, points):
    report_pdf = (
        queries.segment_stability(spark, sample.folder)
        .toPandas()
        .sort_values(CUSTOMER_COL)
    )
    summary_pdf = (
        report_pdf[["cost", "start_number", "is_best"]]
        .drop_duplicates()
        .sort_values(["cost", "start_number"])
    )
    assert list(summary_pdf.is_best) == [True] + [False] * 9

    def get_same_cluster_mask(run_pdf):
        labels = run_pdf.cluster.to_numpy()
        return (labels[:, None] == labels)[np.triu_indices(len(labels), 1)]

    best_mask = get_same_cluster_mask(report_pdf[report_pdf.is_best])
    for _, run_pdf in report_pdf.groupby("start_number"):
        cost, nearest_centroid_rate = brute_force.evaluate_clustering(
            points, run_pdf.cluster.to_numpy()
        )
        run_mask = get_same_cluster_mask(run_pdf)
        chance_agreement = run_mask.mean() * best_mask.mean()
        adjusted_rand_index = ((run_mask & best_mask).mean() - chance_agreement) / (
            (run_mask.mean() + best_mask.mean()) / 2 - chance_agreement
        )
        assert nearest_centroid_rate >= 0.99
        assert run_pdf.cost.to_numpy() == pytest.approx(cost, rel=1e-9)
        assert run_pdf.agreement.to_numpy() == pytest.approx(
            adjusted_rand_index, rel=1e-9
        )


@pytest.mark.parametrize(
    ("levels", "clusters", "expected"),
    [
        ([0, 0, 9], [0, 0, 1], [(1, 1.0), (1, 1.0), (0, 0.0)]),
        ([0.1] * 6 + [5], [0, 0, 0, 1, 1, 1], [(1, 0.0)] * 3 + [(0, 0.0)] * 3),
        ([0, 1], [3, 3], [(None, None)] * 2),
    ],
)
def test_silhouettes_handle_singletons_identical_segments_and_single_segment(
    spark, levels, clusters, expected
):
    scored_df = silhouettes(
        make_diagonal_customer_features(spark, levels),
        make_df(spark, enumerate(clusters), SEGMENT_LABELS),
    )
    assert_same_rows(scored_df.select("next_cluster", "silhouette"), expected)
