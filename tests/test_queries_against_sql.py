"""Validate built-in queries against their reference SQL."""

import pytest

from flowtally.plans import clusters, files, kmeans, streams, user_functions, words
from tests.comparing import assert_matches_sql

SQL_BY_QUERY = {
    words.tokenize_space: words.TOKENIZE_SPACE_SQL,
    words.tokenize_comma: words.TOKENIZE_COMMA_SQL,
    words.tokenize_comma_trim: words.TOKENIZE_COMMA_TRIM_SQL,
    words.line_shapes: words.LINE_SHAPES_SQL,
    words.group_sum: words.GROUP_SUM_SQL,
    words.word_count_delimiters: words.WORD_COUNT_DELIMITERS_SQL,
    words.top_words: words.TOP_WORDS_SQL,
    words.top_words_per_file: words.TOP_WORDS_PER_FILE_SQL,
    words.word_rank_coverage: words.WORD_RANK_COVERAGE_SQL,
    words.folder_word_profile: words.FOLDER_WORD_PROFILE_SQL,
    words.word_pair_count: words.WORD_PAIR_COUNT_SQL,
    words.file_word_weights: words.FILE_WORD_WEIGHTS_SQL,
    words.vocabulary_compare: words.VOCABULARY_COMPARE_SQL,
    words.route_files_to_folders: words.MOST_SIMILAR_FOLDERS_SQL,
    words.word_count_incremental: words.WORD_COUNT_INCREMENTAL_SQL,
    words.word_count_revisions: words.WORD_COUNT_REVISIONS_SQL,
    files.scan_points: files.SCAN_POINTS_SQL,
    files.scan_centroids: files.SCAN_CENTROIDS_SQL,
    files.point_file_audit: files.POINT_FILE_AUDIT_SQL,
    files.sink_delimited: files.SINK_DELIMITED_SQL,
    user_functions.udf_flat_map: user_functions.UDF_FLAT_MAP_SQL,
    user_functions.udf_rich_flat_map: user_functions.UDF_RICH_FLAT_MAP_SQL,
    user_functions.udf_map: user_functions.UDF_MAP_SQL,
    user_functions.udf_rich_map: user_functions.UDF_RICH_MAP_SQL,
    user_functions.udf_large_side_input: user_functions.NEAREST_REAL_POINTS_SQL,
    user_functions.udf_reduce: user_functions.UDF_REDUCE_SQL,
    clusters.point_arithmetic: clusters.POINT_ARITHMETIC_SQL,
    clusters.centre_proximity: clusters.CENTRE_PROXIMITY_SQL,
    clusters.nearest_centroid: clusters.NEAREST_CENTROID_SQL,
    clusters.second_nearest_centroid: clusters.SECOND_NEAREST_CENTROID_SQL,
    clusters.cluster_profile: clusters.CLUSTER_PROFILE_SQL,
    clusters.cluster_outliers: clusters.CLUSTER_OUTLIERS_SQL,
    clusters.cluster_exemplars: clusters.CLUSTER_EXEMPLARS_SQL,
    clusters.cluster_borders: clusters.CLUSTER_BORDERS_SQL,
    clusters.cluster_daily_drift: clusters.CLUSTER_DAILY_DRIFT_SQL,
    clusters.cluster_label_agreement: clusters.CLUSTER_LABEL_AGREEMENT_SQL,
    clusters.cluster_totals_merge: clusters.CLUSTER_TOTALS_MERGE_SQL,
    clusters.nearest_centroid_classifier: clusters.NEAREST_CENTROID_CLASSIFIER_SQL,
    clusters.spread_hand_labels: clusters.NEAREST_LABELLED_NEIGHBOURS_SQL,
    kmeans.counted_assignments: kmeans.COUNTED_ASSIGNMENTS_SQL,
    kmeans.origin_cluster_sums: kmeans.ORIGIN_CLUSTER_SUMS_SQL,
    kmeans.origin_cluster_means: kmeans.ORIGIN_CLUSTER_MEANS_SQL,
    kmeans.default_centres_step: kmeans.DEFAULT_CENTRES_STEP_SQL,
    kmeans.kmeans_step: kmeans.KMEANS_STEP_SQL,
    kmeans.kmeans_centroids: kmeans.KMEANS_CENTROIDS_SQL,
    kmeans.kmeans_assignments: kmeans.KMEANS_ASSIGNMENTS_SQL,
    kmeans.kmeans_default_centres: kmeans.KMEANS_DEFAULT_CENTRES_SQL,
    kmeans.kmeans_resume: kmeans.KMEANS_RESUME_SQL,
    kmeans.kmeans_round_history: kmeans.KMEANS_ROUND_HISTORY_SQL,
    kmeans.kmeans_large_k: kmeans.KMEANS_LARGE_K_SQL,
    kmeans.kmeans_per_origin: kmeans.KMEANS_PER_ORIGIN_SQL,
    kmeans.robust_origin_centres: kmeans.ROBUST_ORIGIN_CENTRES_SQL,
    kmeans.kmeans_compare_starts: kmeans.KMEANS_COMPARE_STARTS_SQL,
    kmeans.kmeans_refit_merge: kmeans.KMEANS_REFIT_MERGE_SQL,
    streams.stream_word_count: streams.WINDOW_WORD_COUNT_SQL,
    streams.stream_word_count_trim: streams.WINDOW_TRIMMED_WORD_COUNT_SQL,
    streams.stream_emitted_lines: streams.EMITTED_LINES_SQL,
    streams.stream_word_count_named: streams.WINDOW_NAMED_RECORDS_SQL,
    streams.stream_captured_connection: streams.DEFAULT_PORT_WORD_COUNT_SQL,
    streams.stream_word_count_restart: streams.WINDOW_WORD_COUNT_SQL,
    streams.stream_word_count_event_time: streams.EVENT_TIME_WORD_COUNT_SQL,
    streams.feed_wait_profile: streams.WAIT_PROFILE_SQL,
    streams.stream_late_corrections: streams.CORRECTED_WORD_COUNT_SQL,
    streams.stream_word_count_once: streams.DISTINCT_LINE_WORD_COUNT_SQL,
    streams.stream_word_totals: streams.RUNNING_WORD_TOTALS_SQL,
    streams.stream_lines: streams.LANDED_LINES_SQL,
    streams.stream_sliding_word_count: streams.SLIDING_WORD_COUNT_SQL,
    streams.stream_sender_sessions: streams.SENDER_SESSIONS_SQL,
    streams.stream_top_words: streams.WINDOW_TOP_WORDS_SQL,
    streams.stream_trending_words: streams.TRENDING_WORDS_SQL,
    streams.stream_watchlist_count: streams.WATCHLIST_COUNT_SQL,
    streams.stream_minute_rollup: streams.MINUTE_ROLLUP_SQL,
    streams.stream_port_compare: streams.PORT_COMPARE_SQL,
    streams.stream_window_sum: streams.WINDOW_SUM_SQL,
    streams.batch_window_sum: streams.WINDOW_SUM_SQL,
    streams.window_count_backfill: streams.HOURLY_WINDOW_COUNT_SQL,
    streams.stream_cluster_windows: streams.CLUSTER_TRAFFIC_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)
