"""Tests for k-means iteration semantics and the clustering jobs built on them."""

import math
import random

import pytest
from pyspark.sql import functions as F

from flowtally.clustering import (
    classifier,
    grouped,
    job,
    kmeans,
    reports,
    seeding,
    tuning,
)
from flowtally.clustering.resumable import fit_with_checkpoints
from flowtally.clustering.sampled import fit_sampled, draw_weighted_sample
from flowtally.clustering.vectors import cluster_vectors
from flowtally.operators.side_input import SideInput
from flowtally.sources.delimited import CENTRE_LAYOUT, read_delimited
from flowtally.sources.tables import read_centre_set, read_table
from flowtally.sources.text import read_lines
from tests import brute_force as plain
from tests.comparing import assert_same_rows


@pytest.fixture
def cloud(spark, awkward_dir):
    return kmeans.filter_valid_points(read_table(spark, awkward_dir, "points"))


@pytest.mark.parametrize(
    ("positions", "start", "expected"),
    [
        pytest.param(
            [(0, 0), (2, 0)], [(1, 0, 0), (2, 99, 99)], [(1, 1, 0, 2)], id="vanishing"
        ),
        pytest.param(
            [(0, 0), (10, 0)], [(1, 0, 0), (1, 10, 0)], [(1, 5, 0, 2)], id="shared id"
        ),
        pytest.param(
            [(0, 0), (0, 0), (3, 0)], [(1, 5, 5)], [(1, 1, 0, 3)], id="equal points"
        ),
        pytest.param([(0, 0)], [(7, 1, 0), (3, -1, 0)], [(3, 0, 0, 1)], id="tie"),
        pytest.param([(0, 0), (2, 2)], [], [(-1, 1, 1, 2)], id="no centres"),
        pytest.param([], [(1, 0, 0)], [], id="no points"),
        pytest.param(
            [(0, 0), (None, 4)],
            [(1, 1, 1)],
            [(1, 0, 0, 1), (-1, math.nan, 4, 1)],
            id="unreachable",
        ),
    ],
)
def test_fit_edge_cases(points, centres, positions, start, expected):
    assert_same_rows(
        kmeans.fit(points(*positions), centres(*start), rounds=2), expected
    )


def test_iterations_after_convergence_reuse_result(points, centres):
    iterations = list(
        kmeans.run_rounds(points((0, 0), (2, 0), (None, 1)), centres((1, 5, 5)), 1000)
    )
    assert len(iterations) == 1000 and iterations[-1] is iterations[1]


def test_fit_requires_at_least_one_iteration(points, centres):
    with pytest.raises(ValueError, match="at least one round"):
        kmeans.fit(points((0, 0)), centres((1, 0, 0)), rounds=0)


def test_multi_block_fit_matches_single_block(spark, awkward_dir, cloud):
    initial_centres = read_centre_set(spark, awkward_dir, "fine")
    multi_block_df = kmeans.fit_until_converged(
        cloud, SideInput(initial_centres, 15), tolerance=99, max_rounds=3
    )
    assert multi_block_df.count() > 15
    assert_same_rows(
        multi_block_df,
        kmeans.fit_until_converged(cloud, initial_centres, tolerance=99, max_rounds=3),
    )


def test_multi_block_compare_initializations_matches_single_block(
    spark, awkward_dir, cloud
):
    centre_sets_df = read_table(spark, awkward_dir, "centroids").where(
        "set_name LIKE 'trial%'"
    )
    multi_block_df = tuning.compare_initializations(
        cloud, SideInput(centre_sets_df, 8), rounds=2
    )
    assert_same_rows(
        multi_block_df, tuning.compare_initializations(cloud, centre_sets_df, rounds=2)
    )


def test_fit_reports_non_convergence_at_iteration_limit(points, centres):
    fitted_df = kmeans.fit_until_converged(
        points((0, 0)), centres((1, 0, 0)), 0.2, max_rounds=1
    )
    assert_same_rows(fitted_df, [(1, 0, 0, 1, 1, False)])


def test_fit_warm_starts_from_saved_centres(spark, awkward_dir, tmp_path):
    points_df = read_table(spark, awkward_dir, "points")
    initial_centres = read_centre_set(spark, awkward_dir, "small")
    kmeans.save_centres(
        kmeans.fit(points_df, initial_centres, 1), f"{tmp_path}/centres"
    )
    warm_started_df = kmeans.fit(
        points_df, read_delimited(spark, f"{tmp_path}/centres", CENTRE_LAYOUT), 1
    )
    assert_same_rows(warm_started_df, kmeans.fit(points_df, initial_centres, 2))


def test_resumed_fit_recomputes_only_incomplete_checkpoint(
    spark, awkward_dir, cloud, tmp_path
):
    initial_centres = read_centre_set(spark, awkward_dir, "small")
    checkpoint_dir = tmp_path / "stopped"
    interrupted_df = fit_with_checkpoints(
        cloud, initial_centres, str(checkpoint_dir), 4, stop_after=3
    )
    assert interrupted_df.agg(F.max("round")).first()[0] == 3
    success_marker = next(checkpoint_dir.glob("round-000003/*/_SUCCESS"))
    success_marker.unlink()
    resumed_df = fit_with_checkpoints(
        cloud, initial_centres.limit(0), str(checkpoint_dir), 4
    )
    assert_same_rows(
        resumed_df,
        fit_with_checkpoints(cloud, initial_centres, f"{tmp_path}/unbroken", 4),
    )
    assert [
        len(list(round_dir.iterdir())) for round_dir in sorted(checkpoint_dir.iterdir())
    ] == [1, 1, 2, 1]


@pytest.fixture
def files(tmp_path):
    (tmp_path / "points.txt").write_text("1.2 2.3\n5.3 7.2\n5.3 7.2\n")
    (tmp_path / "centres.txt").write_text("1 6.2 3.2\n2 0 2\n")
    return [str(tmp_path / name) for name in ("points.txt", "centres.txt", "output")]


def test_cluster_files_end_to_end(spark, files):
    assignments_df = job.cluster_files(spark, *files, rounds=2)
    assert_same_rows(assignments_df, [(2, 1.2, 2.3), (1, 5.3, 7.2), (1, 5.3, 7.2)])
    assert_same_rows(
        read_lines(spark, files[2]), zip(["2 1.2 2.3", "1 5.3 7.2", "1 5.3 7.2"])
    )
    with pytest.raises(FileExistsError):
        job.cluster_files(spark, *files)


@pytest.mark.parametrize("name", ["points.txt", "centres.txt"])
def test_cluster_files_rejects_header_in_either_input(spark, files, tmp_path, name):
    (tmp_path / name).write_text("x y\n")
    with pytest.raises(Exception, match="malformed line"):
        job.cluster_files(spark, *files)
    assert not (tmp_path / "output").exists()


def test_only_missing_input_falls_back_to_built_in_data(spark, points, caplog):
    assignments_df = job.assign_clusters(spark, points((-30, -40), (70, 80)), rounds=1)
    assert_same_rows(assignments_df, [(1, -30, -40, 1), (2, 70, 80, 2)])
    assert "built-in centres" in caplog.text and "built-in points" not in caplog.text


@pytest.mark.parametrize("set_name", ["main", "trial_c", "missing"])
def test_groups_are_fitted_independently(spark, awkward_dir, cloud, set_name):
    initial_centres = plain.read_centroid_set(awkward_dir, set_name)
    rows = plain.read_valid_point_rows(awkward_dir)
    expected = []
    for origin in {row.origin_id for row in rows}:
        group_points = [(row.x, row.y) for row in rows if row.origin_id == origin]
        expected += [
            (origin, label, *centre)
            for label, centre in plain.run_lloyd(group_points, initial_centres, 3)
        ]
    fitted_df = grouped.fit_per_group(
        cloud, "origin_id", read_centre_set(spark, awkward_dir, set_name), 3
    )
    assert_same_rows(fitted_df.drop("n"), expected)


def test_multi_block_fit_per_group_matches_single_block(spark, awkward_dir, cloud):
    initial_centres = read_centre_set(spark, awkward_dir, "main")
    multi_block_df = grouped.fit_per_group(
        cloud, "origin_id", SideInput(initial_centres, 4), 3
    )
    assert_same_rows(
        multi_block_df, grouped.fit_per_group(cloud, "origin_id", initial_centres, 3)
    )


def test_vector_clusters_are_unchanged_when_model_exceeds_size_limit(
    table, monkeypatch
):
    rng = random.Random(5)
    rows = [(key, [float(rng.randrange(4)) for _ in range(3)]) for key in range(80)]
    vectors_df = table("key INT, vector ARRAY<DOUBLE>", [*rows, (80, None)])
    expected = cluster_vectors(vectors_df, "key", 3, k=9, rounds=2).collect()
    monkeypatch.setattr("flowtally.clustering.vectors.MAX_MODEL_NUMBERS", 6)
    assert_same_rows(cluster_vectors(vectors_df, "key", 3, k=9, rounds=2), expected)


def test_fit_sampled_keeps_final_centre_with_no_assigned_points(points, centres):
    points_df = points((-1.2, 0), (-0.9, 0), (0.9, 0), (1.2, 0))
    assert_same_rows(
        fit_sampled(points_df, centres((1, -2, 0), (2, 0, 0), (3, 2, 0)), rounds=1),
        [(1, -1.2, 0, 2, 0.09), (2, 0, 0, 0, 0), (3, 1.2, 0, 2, 0.09)],
    )


def test_multi_block_seeding_matches_single_block(points, monkeypatch):
    rng = random.Random(1)
    points_df = points(*((rng.randrange(256), rng.randrange(256)) for _ in range(160)))
    expected = seeding.fit_with_auto_init(points_df, k=100, rounds=1).collect()
    monkeypatch.setattr(SideInput.__init__, "__defaults__", (90,))
    assert len(expected) == 100
    assert_same_rows(seeding.fit_with_auto_init(points_df, k=100, rounds=1), expected)


def test_weighted_sample_approximates_fraction_and_keeps_outlier(spark, centres):
    points_df = spark.range(100_000).selectExpr(
        "id AS point_id", "if(id = 5, 2e3, sin(id)) x", "0D y"
    )
    sample_df = draw_weighted_sample(
        points_df, centres((1, 0, 0)), fraction=0.1, min_points=5000, seed=0
    )
    sample_size, total_weight, max_x = sample_df.agg(
        F.count("*"), F.sum("weight"), F.max("x")
    ).first()
    assert 5000 <= sample_size <= 11_000
    assert total_weight == pytest.approx(100_000, rel=0.05)
    assert max_x == 2000


def test_seeding_caps_k_at_distinct_point_count(points):
    points_df = points(*[(0, 0)] * 500, (3, 4), (3, 4), (-1, 0))
    expected_seeds = [(1, 1, 0, 0, None), (2, 501, 3, 4, 5), (3, 503, -1, 0, 1)]
    assert_same_rows(seeding.farthest_first(points_df, k=10**6), expected_seeds)
    expected_centres = [(1, -1, 0, 1, 0), (2, 0, 0, 500, 0), (3, 3, 4, 2, 0)]
    assert_same_rows(seeding.fit_with_auto_init(points_df, k=10**5), expected_centres)


def test_silhouette_is_zero_for_singleton_clusters_and_single_cluster_models(
    points, centres
):
    points_df = points((0, 0), (0, 0), (9, 9))
    two_cluster_scores = reports.silhouettes(points_df, centres((1, 0, 0), (2, 9, 9)))
    assert_same_rows(two_cluster_scores, [(1, 2, 1), (2, 1, 0)])
    assert_same_rows(reports.silhouettes(points_df, centres((1, 0, 0))), [(1, 3, 0)])


def test_classifier_accuracy_on_held_out_points(table, tmp_path):
    rng = random.Random(3)
    schema = "truth STRING, x DOUBLE, y DOUBLE"
    classes = [("left", -5), ("right", 5)] * 200
    rows = [(label, rng.gauss(mean_x, 2), rng.gauss(0, 2)) for label, mean_x in classes]
    classifier.train(table(schema, rows[:200]), "truth", f"{tmp_path}/model")
    predictions_df = classifier.predict(table(schema, rows[200:]), f"{tmp_path}/model")
    assert predictions_df.where("predicted = truth").count() >= 0.97 * 200
