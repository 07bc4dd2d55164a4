"""Validate built-in queries without reference SQL against brute-force results or error bounds."""

import math
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np

from flowtally.plans import clusters, files, kmeans, streams, words
from tests import brute_force as plain
from tests.comparing import assert_same_rows


def count_archive_words(data_dir, key=lambda line: None):
    counts = defaultdict(Counter)
    for line in plain.read_rows(data_dir, "text_lines"):
        counts[key(line)].update(plain.words(line.line_text))
    return counts


def is_close_count(estimate, exact_count):
    return abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def assert_cluster_metrics(result, points):
    """Assert that each cluster's `n` and `sse` are correct and return the total SSE."""
    centroids = {row.cluster_id: (row.x, row.y) for row in result}
    expected = [
        (
            label,
            *centroids[label],
            len(members),
            sum(plain.squared_distance(p, centroids[label]) for p in members),
        )
        for label, members in plain.clusters(points, list(centroids.items())).items()
    ]
    assert_same_rows(result, expected)
    return sum(row.sse for row in result)


def test_approx_vocabulary_size_within_error_bounds(spark, data_dir):
    counts_by_folder = count_archive_words(data_dir, lambda line: line.folder)
    exact_counts = {
        (False, folder): counts for folder, counts in counts_by_folder.items() if counts
    }
    exact_counts[True, None] = count_archive_words(data_dir)[None]
    result = words.approx_vocabulary_size(spark, data_dir).collect()
    assert Counter(row[:2] for row in result) == Counter(list(exact_counts))
    for row in result:
        assert row.n_words == exact_counts[row[:2]].total()
        assert is_close_count(row.distinct_estimate, len(exact_counts[row[:2]]))


def test_approx_frequent_words_within_error_bounds(spark, data_dir):
    exact_counts = count_archive_words(data_dir)[None]
    n_words = exact_counts.total()
    result = words.approx_frequent_words(spark, data_dir).collect()
    assert {word for word, n in exact_counts.items() if n >= n_words / 1000} <= {
        r.word for r in result
    }
    for row in result:
        assert row.n_words == n_words
        assert (
            exact_counts[row.word]
            >= n_words / 2000
            >= abs(row.estimate - exact_counts[row.word])
        )


def test_approx_word_lookup_within_error_bounds(spark, data_dir):
    exact_counts = count_archive_words(data_dir)[None]
    entries = [
        e.word
        for e in plain.read_rows(data_dir, "word_lists")
        if e.list_name == "watch"
    ]
    watchlist = {entry.lower() for entry in entries if entry is not None}
    result = words.approx_word_lookup(spark, data_dir).collect()
    assert sorted(row.word for row in result) == sorted(watchlist)
    assert {row.n_words for row in result} == {exact_counts.total()}
    errors = [row.estimate - exact_counts[row.word] for row in result]
    assert min(errors) >= 0
    assert (
        sum(error > math.ceil(exact_counts.total() / 10_000) for error in errors)
        <= len(errors) / 100
    )


def test_render_records_matches_expected_format(spark, data_dir):
    def format_nullable(value):
        return "null" if value is None else value

    def format_position(row):
        return f"{plain.number_text(row.x)} {plain.number_text(row.y)}"

    expected = [
        ("point", format_position(row)) for row in plain.read_rows(data_dir, "points")
    ]
    expected += [
        ("centre", f"{c.id} {format_position(c)}")
        for c in plain.read_rows(data_dir, "centroids")
    ]
    for row in plain.read_rows(data_dir, "word_records"):
        expected.append(
            ("tuple", f"({format_nullable(row.word)},{format_nullable(row.amount)})")
        )
        expected.append(
            (
                "named",
                f"WC{{word='{format_nullable(row.word)}', count={format_nullable(row.amount)}}}",
            )
        )
    assert_same_rows(files.render_records(spark, data_dir), expected)


def test_silhouette_matches_pairwise_computation(spark, data_dir):
    points_by_cluster = plain.clusters(
        plain.read_valid_points(data_dir), plain.read_centroid_set(data_dir, "served")
    )
    members = {label: np.array(points) for label, points in points_by_cluster.items()}

    def silhouette_score(point, label):
        distance_sums = {
            other: ((points - point) ** 2).sum() for other, points in members.items()
        }
        if len(members[label]) == 1 or len(members) == 1:
            return 0.0
        a = distance_sums.pop(label) / (len(members[label]) - 1)
        b = min(total / len(members[other]) for other, total in distance_sums.items())
        return (b - a) / max(a, b)

    expected = [
        (
            label,
            len(points),
            np.mean([silhouette_score(point, label) for point in points]),
        )
        for label, points in members.items()
    ]
    assert_same_rows(clusters.cluster_silhouette(spark, data_dir), expected)


def test_approx_distance_quantiles_within_error_bounds(spark, data_dir):
    centroids = plain.read_centroid_set(data_dir, "served")
    distances = defaultdict(list)
    for row in plain.read_rows(data_dir, "points"):
        label, distance = plain.nearest((row.x, row.y), centroids)
        if distance is not None:
            distances[label].append(distance)
    result = clusters.approx_distance_quantiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in result], [(c, len(d)) for c, d in distances.items()]
    )
    for row in result:
        sorted_distances = sorted(distances[row.cluster_id])
        for quantile, estimate in zip((0.5, 0.9, 0.99), (row.p50, row.p90, row.p99)):
            min_rank = max(math.floor((quantile - 0.002) * row.n), 1)
            max_rank = min(math.ceil((quantile + 0.002) * row.n) + 1, row.n)
            assert (
                sorted_distances[min_rank - 1]
                <= estimate
                <= sorted_distances[max_rank - 1]
            )


def test_kmeans_until_stable_matches_brute_force(spark, data_dir):
    points, centroids = plain.read_valid_points(data_dir), plain.read_centroid_set(
        data_dir, "main"
    )
    for iteration in range(1, 51):
        members = plain.clusters(points, centroids)
        new_centroids = {
            label: plain.mean(cluster_points)
            for label, cluster_points in members.items()
        }
        converged = iteration > 1 and all(
            label in new_centroids and math.dist(position, new_centroids[label]) <= 0.2
            for label, position in centroids
        )
        centroids = list(new_centroids.items())
        if converged:
            break
    expected = [
        (c, *position, len(members[c]), iteration, converged)
        for c, position in centroids
    ]
    assert_same_rows(kmeans.kmeans_until_stable(spark, data_dir), expected)


def test_kmeans_vectors_matches_brute_force(spark, data_dir):
    rows = sorted(plain.read_rows(data_dir, "embeddings"), key=lambda row: row.vec_id)
    valid_embeddings = {
        row.vec_id: tuple(row.embedding)
        for row in rows
        if len(row.embedding or []) == 64
        and all(value is not None and math.isfinite(value) for value in row.embedding)
    }
    vectors = list(valid_embeddings.values())
    centroids = plain.run_lloyd(vectors, list(enumerate(vectors[:10], start=1)))
    expected = [
        (r.vec_id, *plain.nearest(valid_embeddings.get(r.vec_id, (None,)), centroids))
        for r in rows
    ]
    assert_same_rows(kmeans.kmeans_vectors(spark, data_dir), expected)


def test_sampled_fit_sse_within_tolerance_of_full_fit(spark, data_dir):
    points = plain.read_valid_points(data_dir)
    initial_centroids = plain.read_centroid_set(data_dir, "served")
    result = kmeans.kmeans_sampled(spark, data_dir).collect()
    assert {row.cluster_id for row in result} <= set(dict(initial_centroids))
    sse = assert_cluster_metrics(result, points)
    assert sse <= 1.03 * plain.sum_squared_errors(
        points, plain.run_lloyd(points, initial_centroids)
    )


def test_self_seeded_fit_sse_within_tolerance_of_served_centroids(spark, data_dir):
    points = plain.read_valid_points(data_dir)
    served_centroids = plain.read_centroid_set(data_dir, "served")
    result = sorted(
        kmeans.kmeans_self_seeded(spark, data_dir).collect(), key=lambda row: row[1:3]
    )
    k = len({position for _, position in served_centroids})
    assert [row.cluster_id for row in result] == list(range(1, k + 1))
    sse = assert_cluster_metrics(result, points)
    assert sse <= 1.15 * plain.sum_squared_errors(points, served_centroids)


def test_farthest_first_seeds_match_brute_force(spark, data_dir):
    rows = sorted(plain.read_valid_point_rows(data_dir), key=lambda row: row.point_id)
    expected = []
    min_distances = [math.inf] * len(rows)
    while len(expected) < 12 and max(min_distances) > 0:
        seed = rows[min_distances.index(max(min_distances))]
        seed_distance = max(min_distances) if expected else None
        expected.append(
            (len(expected) + 1, seed.point_id, seed.x, seed.y, seed_distance)
        )
        distances = (
            math.sqrt(plain.squared_distance((row.x, row.y), (seed.x, seed.y)))
            for row in rows
        )
        min_distances = list(map(min, min_distances, distances))
    assert_same_rows(kmeans.seed_farthest_first(spark, data_dir), expected)


def build_file_vectors(data_dir):
    """Build L2-normalized TF-IDF vectors for the files in the archive.

    Return the sorted file IDs, the vocabulary, a mask of files with a non-zero
    vector, and the vectors for those files.
    """
    counts_by_file = count_archive_words(data_dir, lambda line: line.file_id)
    totals = count_archive_words(data_dir)[None]
    vocabulary = sorted(totals, key=lambda word: (-totals[word], word))[:500]
    counts = np.array(
        [
            [counts_by_file[file_id][word] for word in vocabulary]
            for file_id in sorted(counts_by_file)
        ]
    )
    tfidf = counts * np.log(
        sum(map(bool, counts_by_file.values())) / (counts > 0).sum(axis=0)
    )
    non_zero = tfidf.any(axis=1)
    vectors = tfidf[non_zero] / np.linalg.norm(tfidf[non_zero], axis=1, keepdims=True)
    return sorted(counts_by_file), vocabulary, non_zero, vectors


def test_file_clustering_sse_within_tolerance_of_reference_kmeans(spark, data_dir):
    all_file_ids, _, non_zero, vectors = build_file_vectors(data_dir)

    def compute_sse(labels):
        groups = (vectors[labels == label] for label in set(labels))
        return sum(group.var(axis=0).sum() * len(group) for group in groups)

    centroids = vectors[:8]
    for _ in range(10):
        reference_labels = np.argmin(
            [((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=0
        )
        centroids = [
            vectors[reference_labels == c].mean(axis=0)
            for c in np.unique(reference_labels)
        ]

    file_ids, labels = np.array(
        sorted(kmeans.cluster_files_by_words(spark, data_dir).collect())
    ).T
    assert list(file_ids) == all_file_ids
    assert list(labels != -1) == list(non_zero)
    assert set(labels[non_zero]) <= set(range(1, 9))
    assert compute_sse(labels[non_zero]) <= 1.1 * compute_sse(reference_labels)


def test_topic_words_have_highest_tfidf_per_cluster(spark, data_dir):
    _, vocabulary, non_zero, vectors = build_file_vectors(data_dir)
    _, labels = np.array(
        sorted(kmeans.cluster_files_by_words(spark, data_dir).collect())
    ).T
    result = sorted(kmeans.topic_words(spark, data_dir).collect())
    assert {row.cluster_id for row in result} == set(labels[non_zero])
    for label, rows in groupby(result, lambda row: row.cluster_id):
        cluster_vectors = vectors[labels[non_zero] == label]
        _, ranks, top_words, weights, n_files = zip(*rows)
        columns = cluster_vectors[:, [vocabulary.index(word) for word in top_words]]
        top_weights = sorted(filter(None, cluster_vectors.sum(axis=0)), reverse=True)[
            :10
        ]
        assert list(ranks) == list(range(1, len(top_weights) + 1))
        assert list(n_files) == list((columns > 0).sum(axis=0))
        np.testing.assert_allclose(
            [weights, columns.sum(axis=0)], [top_weights, top_weights]
        )


def test_live_word_counts_sum_to_exact_totals(spark, data_dir):
    feed = plain.read_rows(data_dir, "feed_lines")
    exact_counts = Counter(
        word for line in feed for word in plain.words(line.line_text, ",")
    )
    result = streams.stream_word_count_live(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in result], exact_counts.items())
    assert all(1 <= row.n_windows <= row.total for row in result)


def test_approx_distinct_counts_per_minute_within_error_bounds(spark, data_dir):
    events_by_minute = defaultdict(list)
    for line in plain.read_rows(data_dir, "feed_lines"):
        for word in plain.words(line.line_text, ",", trim=True):
            events_by_minute[line.arrived_at.timestamp() // 60 * 60].append(
                (word, line.sender_id)
            )
    result = streams.stream_approx_distinct_words(spark, data_dir).collect()
    assert sorted(row.window_start.timestamp() for row in result) == sorted(
        events_by_minute
    )
    for row in result:
        window_words, senders = zip(*events_by_minute[row.window_start.timestamp()])
        assert row.n_words == len(window_words)
        assert is_close_count(row.word_estimate, len(set(window_words)))
        assert is_close_count(row.sender_estimate, len(set(senders) - {None}))


def test_stream_kmeans_updates_centroids_daily(spark, data_dir):
    initial_positions = defaultdict(list)
    for label, position in plain.read_centroid_set(data_dir, "served"):
        if all(map(math.isfinite, position)):
            initial_positions[label].append(position)
    centroids = {
        label: plain.mean(positions) for label, positions in initial_positions.items()
    }
    weights = dict.fromkeys(centroids, 0.0)
    expected = []
    rows = sorted(plain.read_valid_point_rows(data_dir), key=lambda row: row.arrived_at)
    for day, batch in groupby(rows, lambda row: row.arrived_at.date()):
        members = plain.clusters(
            [(row.x, row.y) for row in batch], list(centroids.items())
        )
        for label in centroids:
            cluster_points = members[label]
            decayed_weight = weights[label] / 2
            weights[label] = decayed_weight + len(cluster_points)
            if cluster_points:
                weighted_sum = decayed_weight * np.array(centroids[label]) + np.sum(
                    cluster_points, axis=0
                )
                centroids[label] = tuple(weighted_sum / weights[label])
            expected.append(
                (day, label, *centroids[label], weights[label], len(cluster_points))
            )
    assert_same_rows(streams.stream_kmeans(spark, data_dir), expected)
