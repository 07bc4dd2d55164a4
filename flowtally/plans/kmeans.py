"""K-means fitting queries, from a single iteration to end-to-end jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.clustering import grouped, job, kmeans, seeding, tuning
from flowtally.clustering.maintained import PointLabels
from flowtally.clustering.nearest import with_nearest
from flowtally.clustering.resumable import fit_with_checkpoints
from flowtally.clustering.sampled import fit_sampled
from flowtally.clustering.topics import TopicModel
from flowtally.clustering.vectors import cluster_vectors, valid_or_null
from flowtally.operators.keyed import with_unit_count
from flowtally.operators.side_input import SideInput
from flowtally.plans import sql
from flowtally.sources.scratch import resolve_output_path, scratch_path
from flowtally.sources.tables import read_centre_set, read_table
from flowtally.sources.text import folder_sink

_MAIN_CENTRES = sql.centre_set("main")
_SERVED_CENTRES = sql.centre_set("served")


def counted_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the k-means assignment step, returning each point with its cluster and a count of 1."""
    assignments = with_nearest(
        _read_points(spark, data_dir), read_centre_set(spark, data_dir, "main")
    )
    return with_unit_count(assignments.select("point_id", "cluster_id", "x", "y"), "n")


COUNTED_ASSIGNMENTS_SQL = f"""
    SELECT point_id, cluster_id, x, y, 1::BIGINT AS n FROM {sql.assign_clusters("points", _MAIN_CENTRES)}
"""


def kmeans_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's count, sums and centre after one iteration from the main centres."""
    return kmeans.step(
        _read_points(spark, data_dir), read_centre_set(spark, data_dir, "main")
    )


KMEANS_STEP_SQL = f"""
    SELECT *, sum_x / n AS x, sum_y / n AS y
    FROM (SELECT cluster_id, count(*) AS n, sum({sql.X}) AS sum_x, sum({sql.Y}) AS sum_y
          FROM {sql.assign_clusters("points", _MAIN_CENTRES)} GROUP BY cluster_id)
"""


def origin_cluster_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute partial aggregates (count and coordinate sums) per origin and served cluster."""
    assignments = with_nearest(
        _read_valid_points(spark, data_dir), read_centre_set(spark, data_dir, "served")
    )
    return kmeans.aggregate_cluster_sums(assignments, by=["origin_id"])


ORIGIN_CLUSTER_SUMS_SQL = f"""
    SELECT origin_id, cluster_id, count(*) AS n, sum(x) AS sum_x, sum(y) AS sum_y
    FROM {sql.assign_clusters(sql.VALID_POINTS, _SERVED_CENTRES)} GROUP BY ALL
"""


def origin_cluster_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean position per origin and served cluster."""
    return kmeans.with_means(origin_cluster_sums(spark, data_dir)).drop(
        "sum_x", "sum_y"
    )


ORIGIN_CLUSTER_MEANS_SQL = f"""
    SELECT origin_id, cluster_id, n, sum_x / n AS x, sum_y / n AS y FROM ({ORIGIN_CLUSTER_SUMS_SQL})
"""


def kmeans_centroids(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Run ten iterations from the main centres, then save and return the fitted centres."""
    fitted_centres = kmeans.fit(
        _read_points(spark, data_dir), read_centre_set(spark, data_dir, "main")
    )
    kmeans.save_centres(fitted_centres, resolve_output_path(spark, save_to, "centres"))
    return _rename_id_to_cluster_id(fitted_centres)


KMEANS_CENTROIDS_SQL = f"""
    {sql.kmeans_ctes("points", _MAIN_CENTRES)} SELECT id AS cluster_id, x, y, n FROM centres_10
"""


def kmeans_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster assignments after ten iterations, and also write them as `(id,x y)` lines."""
    assignments = job.cluster_tables(
        spark,
        _read_points(spark, data_dir),
        read_centre_set(spark, data_dir, "main"),
        emit=folder_sink(scratch_path(spark, "assignments")),
    )
    return assignments.select("point_id", "cluster_id", "x", "y")


KMEANS_ASSIGNMENTS_SQL = f"""
    {sql.kmeans_ctes("points", _MAIN_CENTRES)}
    SELECT point_id, cluster_id, x, y FROM {sql.assign_clusters("points", "centres_10")}
"""


def kmeans_default_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the points using the default initial centres and iteration count."""
    return job.assign_clusters(spark, _read_points(spark, data_dir)).select(
        "point_id", "cluster_id"
    )


_DEFAULT_CENTRES = f"""(
    SELECT id, x::DOUBLE AS x, y::DOUBLE AS y
    FROM (VALUES {", ".join(map(str, job.DEFAULT_CENTRES))}) defaults(id, x, y)
)"""

KMEANS_DEFAULT_CENTRES_SQL = f"""
    {sql.kmeans_ctes("points", _DEFAULT_CENTRES)}
    SELECT point_id, cluster_id FROM {sql.assign_clusters("points", "centres_10")}
"""


def default_centres_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One round from the built-in centres, to see whether they suit the points at all."""
    return kmeans.step(_read_points(spark, data_dir), job.default_centres(spark))


DEFAULT_CENTRES_STEP_SQL = KMEANS_STEP_SQL.replace(_MAIN_CENTRES, _DEFAULT_CENTRES)


def kmeans_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a fit after four iterations, resume it and return the saved centres of all ten."""
    points = _read_points(spark, data_dir)
    initial_centres = read_centre_set(spark, data_dir, "main")
    checkpoint_path = scratch_path(spark, "saved-rounds")
    fit_with_checkpoints(points, initial_centres, checkpoint_path, stop_after=4)
    return _rename_id_to_cluster_id(
        fit_with_checkpoints(points, initial_centres, checkpoint_path)
    )


KMEANS_RESUME_SQL = sql.kmeans_ctes("points", _MAIN_CENTRES) + " UNION ALL".join(
    f" SELECT {iteration} AS round, id AS cluster_id, x, y, n FROM centres_{iteration}"
    for iteration in range(1, 11)
)


def kmeans_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit until no centre moves by more than 0.2 in an iteration, up to fifty iterations."""
    initial_centres = read_centre_set(spark, data_dir, "main")
    return _rename_id_to_cluster_id(
        kmeans.fit_until_converged(
            _read_valid_points(spark, data_dir),
            initial_centres,
            tolerance=0.2,
            max_rounds=50,
        )
    )


def kmeans_round_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the SSE and reassignment count over ten iterations from the main centres."""
    return tuning.compute_round_history(
        _read_valid_points(spark, data_dir), read_centre_set(spark, data_dir, "main")
    )


_LABELS_BY_ROUND = " UNION ALL ".join(
    f"SELECT {iteration + 1} AS round, * FROM {sql.assign_clusters('fitted_points', f'centres_{iteration}')}"
    for iteration in range(10)
)

KMEANS_ROUND_HISTORY_SQL = f"""
    {sql.kmeans_ctes(sql.VALID_POINTS, _MAIN_CENTRES)}
    SELECT round, count(DISTINCT cluster_id) AS n_clusters, sum(distance * distance) AS sse,
        sum((cluster_id <> earlier_id)::INT)::BIGINT AS n_moved
    FROM (SELECT *, lag(cluster_id) OVER (PARTITION BY point_id ORDER BY round) AS earlier_id
          FROM ({_LABELS_BY_ROUND}))
    GROUP BY round
"""


def kmeans_large_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the points as about a thousand centres weighted by cluster size."""
    return _rename_id_to_cluster_id(
        kmeans.fit(
            _read_valid_points(spark, data_dir),
            read_centre_set(spark, data_dir, "fine"),
        )
    )


KMEANS_LARGE_K_SQL = f"""
    {sql.kmeans_ctes(sql.VALID_POINTS, sql.centre_set("fine"))}
    SELECT id AS cluster_id, x, y, n FROM centres_10
"""


def kmeans_per_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate small k-means model for each origin."""
    initial_centres = read_centre_set(spark, data_dir, "small")
    return _rename_id_to_cluster_id(
        grouped.fit_per_group(
            _read_valid_points(spark, data_dir), "origin_id", initial_centres
        )
    )


_INITIAL_CENTRES_PER_ORIGIN = (
    f"(FROM (SELECT DISTINCT origin_id FROM points), {sql.centre_set('small')})"
)

KMEANS_PER_ORIGIN_SQL = f"""
    {sql.kmeans_ctes(sql.VALID_POINTS, _INITIAL_CENTRES_PER_ORIGIN, group="origin_id")}
    SELECT origin_id, id AS cluster_id, x, y, n FROM centres_10
"""


def robust_origin_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each origin's geometric median, an outlier-robust centre, in ten iterations."""
    return grouped.compute_geometric_medians(
        _read_valid_points(spark, data_dir), "origin_id", rounds=10
    )


ROBUST_ORIGIN_CENTRES_SQL = f"""
    WITH RECURSIVE steps AS (
        SELECT 0 AS step, origin_id, count(*) AS n, avg(x) AS x, avg(y) AS y
        FROM {sql.VALID_POINTS} GROUP BY origin_id
        UNION ALL
        SELECT step + 1, origin_id, count(*), sum(weight * x) / sum(weight),
            sum(weight * y) / sum(weight)
        FROM (SELECT step, p.origin_id, p.x, p.y, 1 / greatest({sql.distance()}, 0.001) AS weight
              FROM {sql.VALID_POINTS} p
              JOIN steps c ON p.origin_id IS NOT DISTINCT FROM c.origin_id
              WHERE step < 10)
        GROUP BY step, origin_id
    )
    SELECT origin_id, n, x, y FROM steps WHERE step = 10
"""


def kmeans_compare_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final SSE of each trial initialization and flag the best for each k."""
    trial_centres = read_table(spark, data_dir, "centroids").where(
        F.col("set_name").startswith("trial_")
    )
    return tuning.compare_initializations(
        _read_valid_points(spark, data_dir), trial_centres
    )


_TRIAL_CENTRES = "(FROM centroids WHERE starts_with(set_name, 'trial_'))"
_POINTS_PER_TRIAL = (
    f"(FROM (SELECT DISTINCT set_name FROM {_TRIAL_CENTRES}), {sql.VALID_POINTS})"
)

KMEANS_COMPARE_STARTS_SQL = f"""
    {sql.kmeans_ctes(_POINTS_PER_TRIAL, _TRIAL_CENTRES, group="set_name")}
    SELECT *, sse <= 1.000001 * min(sse) OVER (PARTITION BY k_start) AS best
    FROM (SELECT set_name, count(DISTINCT id) AS k_start FROM centres_0 GROUP BY ALL)
    JOIN (SELECT set_name, count(*) AS k_final FROM centres_10 GROUP BY ALL) USING (set_name)
    JOIN (SELECT set_name, sum(distance * distance) AS sse
          FROM {sql.assign_clusters("fitted_points", "centres_10", "set_name")} GROUP BY ALL)
        USING (set_name)
"""


def kmeans_refit_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the served centres, update stored labels and count points per old and new cluster."""
    points = _read_valid_points(spark, data_dir)
    served_centres = SideInput(read_centre_set(spark, data_dir, "served"))
    labels = PointLabels(spark, scratch_path(spark, "point-labels"))
    labels.add("in-use", points, served_centres)
    return labels.relabel(
        "refit", points, served_centres, kmeans.fit(points, served_centres)
    )


KMEANS_REFIT_MERGE_SQL = f"""
    {sql.kmeans_ctes(sql.VALID_POINTS, _SERVED_CENTRES)}
    SELECT before.cluster_id AS old_id, after.cluster_id AS new_id, count(*) AS n
    FROM {sql.assign_clusters("fitted_points", "centres_0")} before
    JOIN {sql.assign_clusters("fitted_points", "centres_10")} after USING (point_id)
    GROUP BY ALL
"""


def kmeans_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the 64-dimensional embeddings into ten clusters, labelling invalid vectors -1."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", valid_or_null("embedding", 64).alias("vector")
    )
    return cluster_vectors(vectors, "vec_id", dimensions=64, k=10).drop("vector")


def kmeans_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the served centres on a roughly 10% sample and evaluate them on all valid points."""
    return _rename_id_to_cluster_id(
        fit_sampled(
            _read_valid_points(spark, data_dir),
            read_centre_set(spark, data_dir, "served"),
        )
    )


def kmeans_self_seeded(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Fit and save centres seeded from the data, with k the number of distinct served centres."""
    k = read_centre_set(spark, data_dir, "served").select("x", "y").distinct().count()
    fitted_centres = seeding.fit_with_auto_init(_read_valid_points(spark, data_dir), k)
    kmeans.save_centres(fitted_centres, resolve_output_path(spark, save_to, "centres"))
    return _rename_id_to_cluster_id(fitted_centres)


def seed_farthest_first(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Select twelve initial centres by farthest-first traversal and save them as a centre file."""
    seeds = seeding.farthest_first(_read_valid_points(spark, data_dir), k=12)
    kmeans.save_centres(seeds, resolve_output_path(spark, save_to, "centres"))
    return seeds


def cluster_files_by_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the archive's files into eight topics using its 500 most frequent words."""
    return TopicModel(
        read_table(spark, data_dir, "text_lines"), k=8, n_words=500
    ).of_files()


def topic_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's ten highest-weighted words among the archive's 500 most frequent."""
    return TopicModel(
        read_table(spark, data_dir, "text_lines"), k=8, n_words=500
    ).typical_words(10)


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "points")


def _read_valid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return kmeans.filter_valid_points(_read_points(spark, data_dir))


def _rename_id_to_cluster_id(centres: DataFrame) -> DataFrame:
    return centres.withColumnRenamed("id", "cluster_id")
