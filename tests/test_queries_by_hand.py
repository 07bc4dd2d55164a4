"""Boundary tests for built-in queries, using small inputs and hand-computed expected results."""

import math
from datetime import date

import pytest

from flowtally.clustering.kmeans import fit
from flowtally.plans import clusters, kmeans, streams, user_functions, words
from flowtally.sources.delimited import CENTRE_LAYOUT, read_delimited
from flowtally.sources.tables import SCHEMAS, read_table
from tests.awkward import at, write_rows
from tests.comparing import assert_same_rows
from tests.conftest import get_data_dir

SECONDS_PER_DAY = 86_400


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes the given tables to a temporary directory and runs a query."""

    def run_query(query, **tables):
        for name, rows in tables.items():
            write_rows(tmp_path / f"{name}.parquet", SCHEMAS[name], rows)
        return query(spark, str(tmp_path))

    return run_query


def feed(*lines, sender=1):
    """Build `feed_lines` rows from (arrival time in seconds, text) pairs."""
    return [(0, sender, 9999, at(seconds), None, text) for seconds, text in lines]


def make_text_line_rows(*lines):
    """Build `text_lines` rows from (file ID, text) pairs."""
    return [
        (file_id, line_number, None, text)
        for line_number, (file_id, text) in enumerate(lines)
    ]


def make_point_rows(*positions, origin=1, day=0, first_id=1):
    indexed_positions = enumerate(positions, start=first_id)
    return [
        (point_id, origin, at(day * SECONDS_PER_DAY), x, y, None)
        for point_id, (x, y) in indexed_positions
    ]


def make_served_centroid_rows(*centres):
    return [("served", *centroid) for centroid in centres]


def test_gap_of_exactly_thirty_seconds_does_not_start_new_session(run):
    lines = feed((0, "a,b"), (30, None), (30, None), (60.000001, "c, ,"))
    lines += feed((15, ""), sender=2) + feed((45, "x"), sender=None)
    assert_same_rows(
        run(streams.stream_sender_sessions, feed_lines=lines),
        [
            (1, at(0), at(30), 3, 2),
            (1, at(60.000001), at(60.000001), 1, 2),
            (2, at(15), at(15), 1, 0),
        ],
    )


def test_trending_count_and_growth_thresholds_are_inclusive(run):
    lines = feed(
        (0, "five," * 5 + "four," * 4 + " ," * 9),
        (59.999999, "triple,triple,short,short"),
        (60, " Triple," * 6 + "short," * 5),
        (120, "five," * 5),
    )
    assert_same_rows(
        run(streams.stream_trending_words, feed_lines=lines),
        [(at(0), "five", 5, 0), (at(60), "triple", 6, 2), (at(120), "five", 5, 0)],
    )


def test_minute_rollup_reports_window_count_and_peak(run):
    lines = feed((0, "a,A"), (4.999999, "a"), (5, "a, a"), (59.999999, "a"), (60, "a"))
    assert_same_rows(
        run(streams.stream_minute_rollup, feed_lines=lines),
        [(at(0), "a", 5, 3, 3), (at(0), " a", 1, 1, 1), (at(60), "a", 1, 1, 1)],
    )


def test_word_is_counted_in_six_sliding_windows(run):
    counts_df = run(
        streams.stream_sliding_word_count, feed_lines=feed((0, " A"), (29.999999, "a"))
    )
    expected = dict.fromkeys(range(-25, 30, 5), 1) | {0: 2}
    assert_same_rows(
        counts_df,
        [(at(start), at(start + 30), "a", n) for start, n in expected.items()],
    )


def test_line_at_allowed_lateness_boundary_is_late(run):
    lines = [
        (0, 1, 9999, at(arrival), at(4), "") for arrival in (4.999999, 5, 6.999999, 15)
    ]
    profile_df = run(streams.feed_wait_profile, feed_lines=lines + feed((0, "untimed")))
    late_counts = {0: 3, 1: 2, 2: 1, 5: 1, 10: 1, 30: 0, 60: 0, 300: 0, 3600: 0}
    assert_same_rows(
        profile_df, [(9999, 4, delay, n, n / 4) for delay, n in late_counts.items()]
    )


def test_bigrams_skip_empty_tokens_and_do_not_span_lines(run):
    lines = make_text_line_rows((1, "A a  b"), (1, "c"), (2, "a b a"), (2, None))
    assert_same_rows(
        run(words.word_pair_count, text_lines=lines),
        [("a", "a", 1, 1 / 3), ("a", "b", 2, 2 / 3), ("b", "a", 1, 1)],
    )


def test_tfidf_excludes_files_without_words(run):
    lines = make_text_line_rows(
        (1, "all rare"), (1, "Rare"), (2, "all"), (3, "  "), (4, None)
    )
    assert_same_rows(
        run(words.file_word_weights, text_lines=lines),
        [(1, "all", 1, 2, 0), (2, "all", 1, 2, 0), (1, "rare", 2, 1, 2 * math.log(2))],
    )


def test_point_at_exactly_three_times_rms_distance_is_not_outlier(run):
    # Clusters 1 and 2 both have an RMS distance of 1: sqrt(9 / 9) and sqrt(16 / 16).
    points = make_point_rows(
        (104, 0), *[(100, 0)] * 15, (0, 3), *[(0, 0)] * 8, (50, 50), (None, 0)
    )
    centroids = make_served_centroid_rows((1, 0, 0), (2, 100, 0), (3, 50, 50))
    outliers_df = run(clusters.cluster_outliers, points=points, centroids=centroids)
    assert_same_rows(outliers_df, [(1, 2, 4, 4)])


def test_border_margin_threshold_is_inclusive(run):
    points = make_point_rows(
        (4.5, 0), (5, 0), (5.75, 0), (0, 0), (29, 0), (math.nan, 0)
    )
    centroids = make_served_centroid_rows((2, 0, 0), (1, 10, 0), (3, 30, 0))
    assert_same_rows(
        run(clusters.cluster_borders, points=points, centroids=centroids),
        [(1, 2, 4, 2, 0.5), (1, 3, 1, 0, 0)],
    )


def test_drift_is_measured_from_last_non_empty_day(run):
    points = make_point_rows((0, 0), (2, 0)) + make_point_rows(
        (4, 4), day=2, first_id=3
    )
    assert_same_rows(
        run(
            clusters.cluster_daily_drift,
            points=points,
            centroids=make_served_centroid_rows((7, 0, 0)),
        ),
        [(7, date(2024, 3, 10), 2, 1, 0, None), (7, date(2024, 3, 12), 1, 4, 4, 5)],
    )


def test_geometric_median_runs_ten_iterations(run):
    # For points at 0, 0 and 3000, each iteration doubles the ratio (3000 - x) / x, which starts at 2.
    points = make_point_rows((0, 5), (0, 5), (3000, 5), (1e100, 5)) + make_point_rows(
        (7, 8), origin=None, first_id=9
    )
    assert_same_rows(
        run(kmeans.robust_origin_centres, points=points),
        [(1, 3, 3000 / (1 + 2 * 2**10), 5), (None, 1, 7, 8)],
    )


def test_fit_runs_ten_iterations_by_default(spark):
    embeddings_df = read_table(spark, get_data_dir("sf0.01"), "embeddings")
    points_df = embeddings_df.selectExpr(
        "int(vec_id + 1) AS id", "embedding[0] AS x", "embedding[1] AS y"
    )
    initial_centroids_df = points_df.where("id <= 4")
    fitted_df = fit(points_df, initial_centroids_df).selectExpr(
        "id", "round(x, 6)", "round(y, 6)", "n"
    )
    assert_same_rows(
        fitted_df,
        [
            (1, 0.119436, 0.08999, 104),
            (2, -0.117902, -0.082126, 129),
            (3, 0.089201, -0.092525, 151),
            (4, -0.08275, 0.111488, 116),
        ],
    )


def test_centroids_are_saved_to_given_path_or_logged_default(
    spark, awkward_dir, tmp_path, caplog
):
    fitted_df = kmeans.kmeans_centroids(
        spark, awkward_dir, save_to=f"{tmp_path}/centres"
    ).drop("n")
    assert_same_rows(
        read_delimited(spark, f"{tmp_path}/centres", CENTRE_LAYOUT), fitted_df
    )
    kmeans.kmeans_centroids(spark, awkward_dir)
    assert_same_rows(
        read_delimited(spark, caplog.records[-1].args[-1], CENTRE_LAYOUT), fitted_df
    )


def test_nearest_point_search_partitions_points_across_tasks(run):
    points = make_point_rows(
        (None, 0), (1e200, 0), (3, 4), (-3, 4), (4, 3), (0, -5), (20, 1), (50, 50)
    )
    centroids = [(1, 0, 0), (1, 0, 0), (1, 20, 0), (2, math.nan, 0)]
    centroid_rows = [("main", *centroid) for centroid in centroids]
    result_df = run(
        user_functions.udf_large_side_input, points=points, centroids=centroid_rows
    )
    nearest_points = [(3, 5), (3, 5), (7, 1), (None, None)]
    assert_same_rows(
        result_df,
        [
            (*centroid, 8, *nearest)
            for centroid, nearest in zip(centroids, nearest_points)
        ],
    )
    # Spark can only partition inputs scanned by the query plan, which excludes side inputs.
    assert any(file.endswith("points.parquet") for file in result_df.inputFiles())


def test_nearest_point_tie_break_sorts_null_ids_last(run):
    points = [(None, 1, at(0), 5, 0, None), *make_point_rows((3, 4))]
    result_df = run(
        user_functions.udf_large_side_input,
        points=points,
        centroids=[("main", 1, 0, 0)],
    )
    assert_same_rows(result_df, [(1, 0, 0, 2, 1, 5)])


def test_centroid_row_is_preserved_when_points_are_empty(run):
    result_df = run(
        user_functions.udf_large_side_input, points=[], centroids=[("main", 1, 0, 0)]
    )
    assert_same_rows(result_df, [(1, 0, 0, 0, None, None)])
