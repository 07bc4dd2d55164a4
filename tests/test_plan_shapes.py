"""Tests for the physical plan properties that jobs rely on for performance at scale."""

import io
import re
from contextlib import redirect_stdout

import pytest

from flowtally.clustering.kmeans import step
from flowtally.clustering.nearest import (
    get_assigned_points,
    with_proximity,
    with_runner_up,
)
from flowtally.clustering.reports import silhouettes
from flowtally.clustering.unrolled import MAX_COORDINATES
from flowtally.operators.skew import ShardedRows
from flowtally.plans import clusters, files, kmeans, streams, words
from flowtally.sources.tables import read_table
from flowtally.streaming.windows import windowed_word_count


def explain_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (words.tokenize_space, 0),
        (words.word_count_delimiters, 1),
        (words.group_sum, 1),
        (files.scan_centroids, 0),
        (files.render_records, 0),
        (clusters.centre_proximity, 0),
        (clusters.second_nearest_centroid, 0),
        (kmeans.counted_assignments, 0),
        (kmeans.kmeans_step, 1),
        (streams.batch_window_sum, 1),
    ],
)
def test_core_queries_run_in_jvm_and_shuffle_only_partial_aggregates(
    spark, awkward_dir, query, n_shuffles
):
    plan = explain_plan(query(spark, awkward_dir))
    assert not re.search("Python|MapInArrow|Join|Cartesian", plan)
    assert plan.count("Exchange") == plan.count("functions=[partial_") == n_shuffles


def test_scans_prune_unused_columns(spark, awkward_dir):
    assert "struct<line_text:string>" in explain_plan(
        words.word_count_delimiters(spark, awkward_dir)
    )
    assert "struct<x:double,y:double>" in explain_plan(
        kmeans.kmeans_step(spark, awkward_dir)
    )


def test_batch_windowed_count_shuffles_once_on_window_time(spark, awkward_dir):
    plan = explain_plan(
        windowed_word_count(read_table(spark, awkward_dir, "feed_lines"))
    )
    assert plan.count("Exchange") == plan.count("hashpartitioning(window_time#") == 1


def test_stop_word_join_runs_after_aggregation(spark, awkward_dir):
    plan = explain_plan(words.top_words(spark, awkward_dir))
    assert plan.index("Join") < plan.index("HashAggregate")


def test_filter_on_trimmed_words_does_not_recompute_trim(spark, awkward_dir):
    trimmed_df = words.tokenize_comma_trim(spark, awkward_dir)
    assert explain_plan(trimmed_df.where("word > 'a'")).count("trim(") == 1


def test_large_centre_set_search_evaluates_udf_once_without_shuffle(spark, awkward_dir):
    plan = explain_plan(
        clusters.nearest_centroid(spark, awkward_dir).where("distance > 1")
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "query", [words.top_words_per_file, clusters.cluster_exemplars]
)
def test_top_n_per_group_applies_partial_limit_before_shuffle(
    spark, awkward_dir, query
):
    assert re.search(
        r"WindowGroupLimit .* Partial", explain_plan(query(spark, awkward_dir))
    )


def test_filter_on_distance_does_not_recompute_distance(points, centres):
    assert (
        explain_plan(
            get_assigned_points(points((0, 0)), centres((1, 0, 0), (2, 1, 1)))
        ).count("SQRT")
        == 2
    )


@pytest.mark.parametrize("k", [MAX_COORDINATES // 3, MAX_COORDINATES // 2])
@pytest.mark.parametrize("measure", [step, with_runner_up, silhouettes, with_proximity])
def test_codegen_methods_stay_below_jit_size_limit(
    spark, awkward_dir, centres, measure, k
):
    points_df = read_table(spark, awkward_dir, "points")
    centre_coords = (
        points_df.where("abs(x) BETWEEN 1 AND 99 AND abs(y) < 99")
        .select("x", "y")
        .take(k)
    )
    radius_args = [25] if measure is with_proximity else []
    result_df = measure(
        points_df,
        centres(*((n, *coords) for n, coords in enumerate(centre_coords))),
        *radius_args
    )
    result_df.collect()
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain_plan(result_df, "codegen")
    )
    assert 0 < max(map(int, method_sizes)) < 8000


def test_join_does_not_reshuffle_pinned_rows(spark):
    df = spark.range(1000).selectExpr("id", "least(id, 600) AS key")
    with ShardedRows.of(df, "key", spread_by="id").pinned("id") as sharded:
        plan = explain_plan(
            sharded.join(spark.range(601).selectExpr("id AS key", "1 AS value"))
        )
    assert "ShuffledHashJoin" in plan and plan.count("ENSURE_REQUIREMENTS") == 1
