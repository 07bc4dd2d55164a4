"""Tests that all nearest-centre search strategies return identical, exact results."""

import math
import random
import subprocess
import sys
from functools import partial

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from flowtally.clustering.nearest import (
    get_assigned_points,
    with_nearest,
    with_proximity,
    with_runner_up,
)
from flowtally.clustering.neighbours import find_nearest_neighbours
from flowtally.clustering.search import (
    QuadtreeIndex,
    find_nearest_by_matmul,
    nearest_of_all,
    build_searcher,
)
from flowtally.operators.side_input import BLOCK_ROWS, SideInput
from flowtally.streaming.feeds import read_parquet_stream
from flowtally.streaming.sinks import start_table, stopping
from tests import brute_force as plain
from tests.comparing import assert_same_rows

EDGE_CASE_POINTS = [
    (None, 0.0),
    (math.nan, 0.0),
    (math.inf, 0.0),
    (1e200, 0.0),
    (1e150, 1e150),
    (5e-324, 0.0),
]

# The (number of centres, block size) pair that triggers each strategy.
ASSIGNMENT_STRATEGIES = {
    "no centres": (0, BLOCK_ROWS),
    "generated code": (12, BLOCK_ROWS),
    "batches": (150, BLOCK_ROWS),
    "blocks": (150, 64),
}


@pytest.fixture(params=ASSIGNMENT_STRATEGIES)
def scene(request, points, centres):
    """Generate points and centres on a small grid so ties, shared IDs and duplicates are common."""
    k, block_rows = ASSIGNMENT_STRATEGIES[request.param]
    rng = random.Random(k)

    def sample_position():
        return rng.randrange(-12, 12) / 2, rng.randrange(-12, 12) / 2

    positions = [sample_position() for _ in range(200)] + EDGE_CASE_POINTS
    centre_coords = [sample_position() for _ in range(k)] + (
        EDGE_CASE_POINTS[:3] if k else []
    )
    centre_rows = [
        (rng.choice([-(2**31), *range(-2, k)]), *position) for position in centre_coords
    ]
    reference_centres = [
        (label, (math.nan if x is None else x, y)) for label, x, y in centre_rows
    ]
    return (
        points(*positions),
        SideInput(centres(*centre_rows), block_rows),
        positions,
        reference_centres,
    )


def test_nearest_matches_brute_force(scene):
    points, centres, positions, reference_centres = scene
    actual = (
        with_nearest(points, centres)
        .select("point_id", "cluster_id", "distance")
        .collect()
    )
    assert sorted(actual) == [
        (n, *plain.nearest(p, reference_centres)) for n, p in enumerate(positions, 1)
    ]


def test_second_nearest_matches_brute_force(scene):
    points, centres, positions, reference_centres = scene
    expected = []
    for point_id, position in enumerate(positions, start=1):
        label, distance = plain.nearest(position, reference_centres)
        second_label, second_distance = plain.nearest(
            position, [c for c in reference_centres if c[0] != label]
        )
        second_nearest = (
            (None, None)
            if second_distance is None
            else (second_label, second_distance - distance)
        )
        expected.append((point_id, label, *second_nearest))
    assert_same_rows(with_runner_up(points, centres).drop("x", "y"), expected)


def test_proximity_matches_brute_force(scene):
    points, centres, positions, reference_centres = scene
    expected = []
    for point_id, position in enumerate(positions, start=1):
        finite_distances = [
            d
            for _, d in (plain.nearest(position, [c]) for c in reference_centres)
            if d is not None
        ]
        mean_distance = (
            sum(finite_distances) / len(finite_distances) if finite_distances else None
        )
        expected.append(
            (
                point_id,
                len(reference_centres),
                sum(d <= 2.5 for d in finite_distances),
                mean_distance,
            )
        )
    assert_same_rows(
        with_proximity(points, centres, radius=2.5).drop("x", "y"), expected
    )


def test_distances_are_compared_after_sqrt(points, centres):
    # The squared distances are 1.0 and the next double above it; both square roots round to 1.0.
    assignments_df = with_nearest(
        points((0, 0)), centres((7, 1.0, 0.0), (3, 1.0, 2.0**-26))
    )
    assert assignments_df.first().cluster_id == 3


def test_centre_id_may_equal_unassigned_sentinel(points, centres):
    assignments_df = get_assigned_points(points((0, 0), (None, 0)), centres((-1, 3, 4)))
    assert_same_rows(assignments_df, [(1, 0.0, 0.0, -1, 5.0)])


@pytest.mark.parametrize("n_examples, tile_examples", [(1, 5), (120, 2), (120, 1000)])
def test_nearest_neighbour_is_found_across_tiles(points, n_examples, tile_examples):
    rng = random.Random(n_examples)
    positions = [(rng.randrange(9) ** 2, rng.randrange(-20, 20)) for _ in range(200)]
    positions += [(0, 0)] * 100 + [(1e99, -1e99), (-5000, 3), (1e-200, 0)]
    rng.shuffle(positions)
    examples = list(enumerate(positions[:n_examples], start=1))
    expected = []
    for point_id, position in enumerate(positions, start=1):
        neighbour_id, distance = plain.nearest(
            position, [e for e in examples if e[0] != point_id]
        )
        expected += (
            []
            if distance is None
            else [(point_id, distance, neighbour_id, str(neighbour_id))]
        )
    points_df = points(*positions)
    labelled_df = points_df.where(f"point_id <= {n_examples}").selectExpr(
        "*", "string(point_id) AS label"
    )
    assert_same_rows(
        find_nearest_neighbours(points_df, labelled_df, tile_examples), expected
    )


COORDINATES = (
    st.integers(-5, 5).map(float) | st.floats(-100, 100) | st.floats(-1e300, 1e300)
)
POSITIONS = st.lists(st.tuples(COORDINATES, COORDINATES), min_size=8, max_size=80)


@settings(max_examples=200, deadline=None, database=None)
@given(POSITIONS, POSITIONS, st.sampled_from([1.0, 1e-160, 1e-12]))
def test_quadtree_matches_brute_force(positions, centre_coords, scale):
    batch = np.array(positions + centre_coords) * scale
    centres = np.array(centre_coords) * scale
    actual = QuadtreeIndex(centres).nearest(batch)
    np.testing.assert_array_equal(actual, nearest_of_all(batch, centres))


@settings(max_examples=200, deadline=None, database=None)
@given(POSITIONS, POSITIONS, st.integers(0, 40), st.sampled_from([1.0, 1e-160, 1e-12]))
def test_matmul_search_matches_brute_force(positions, centre_coords, k, scale):
    batch = np.array(positions + centre_coords + EDGE_CASE_POINTS, float) * scale
    centres = np.array(centre_coords)[:k] * scale
    (index, distance), expected = build_searcher(centres)(batch), nearest_of_all(
        batch, centres
    )
    np.testing.assert_array_equal(distance, expected[1])
    np.testing.assert_array_equal(
        index[distance < np.inf], expected[0][distance < np.inf]
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    POSITIONS,
    POSITIONS,
    st.integers(1, 60),
    st.booleans(),
    st.sampled_from([1.0, 1e-160]),
)
def test_quadtree_matches_brute_force_with_excluded_ids(
    positions, centre_coords, n_ids, is_3d, scale
):
    rng = np.random.default_rng(n_ids)
    batch = np.array(positions + centre_coords) * scale
    centres = np.array(centre_coords) * scale
    if is_3d:
        centres = np.c_[centres, rng.integers(4, size=len(centres)) * scale]
        batch = np.c_[batch, rng.random(len(batch)) < 0.1]
    ids = rng.integers(n_ids, size=len(centres))
    excluded_ids = ids[nearest_of_all(batch, centres)[0]]
    actual = QuadtreeIndex(centres, ids).nearest(batch, excluded_ids)
    np.testing.assert_array_equal(
        actual, nearest_of_all(batch, centres, ids, excluded_ids)
    )


@pytest.mark.parametrize(
    "measure", [with_runner_up, partial(with_proximity, radius=2.5)]
)
def test_streaming_results_match_batch(spark, scene, tmp_path, measure):
    points, centres, _, _ = scene
    points.write.parquet(f"{tmp_path}/in")
    streaming_df = read_parquet_stream(spark, f"{tmp_path}/in", points.schema)
    stream = start_table(measure(streaming_df, centres), f"{tmp_path}/out")
    with stopping(stream):
        stream.catch_up()
    assert_same_rows(stream.read(), measure(points, centres))


def test_pickled_searcher_runs_on_executors_without_package_installed(tmp_path):
    payload = cloudpickle.dumps(
        (build_searcher(np.arange(200.0).reshape(-1, 2)), np.array([[4.0, 5.0]]))
    )
    script = "import pickle, sys; find, batch = pickle.load(sys.stdin.buffer); print(find(batch)[0])"
    stdout = subprocess.check_output(
        [sys.executable, "-E", "-c", script], input=payload, cwd=tmp_path
    )
    assert stdout.strip() == b"[2]"


def test_matmul_search_resolves_high_dimensional_near_ties_exactly():
    rng = np.random.default_rng(0)
    batch = 1e8 + rng.normal(size=(200, 16))
    centres = 1e8 + rng.normal(size=(5, 16))
    centres = np.concatenate([centres, centres])
    actual = find_nearest_by_matmul(batch, centres)
    np.testing.assert_array_equal(actual, nearest_of_all(batch, centres)[0])
