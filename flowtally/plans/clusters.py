"""Queries that assign points to given centroids and report on the resulting clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.clustering import classifier, reports
from flowtally.clustering.kmeans import filter_valid_points
from flowtally.clustering.maintained import ClusterTotals
from flowtally.clustering.nearest import with_nearest, with_proximity, with_runner_up
from flowtally.clustering.neighbours import find_nearest_neighbours
from flowtally.functions import geometry
from flowtally.plans import sql
from flowtally.sources.scratch import resolve_output_path, scratch_path
from flowtally.sources.stored import daily_loads
from flowtally.sources.tables import read_centre_set, read_table

_SERVED_ASSIGNMENTS = sql.assigned_points("served")


def point_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance and midpoint between each point and the mean of all valid points."""
    points = read_table(spark, data_dir, "points")
    mean = (
        points.where(geometry.is_valid_point())
        .agg(F.array(F.avg("x"), F.avg("y")))
        .scalar()
    )
    point = geometry.point()
    mean_point = geometry.point(F.col("mean")[0], F.col("mean")[1])
    halfway_x, halfway_y = geometry.divide(geometry.add(point, mean_point), 2)
    return points.withColumn("mean", mean).select(
        "point_id",
        geometry.distance(point, mean_point).alias("distance"),
        halfway_x.alias("halfway_x"),
        halfway_y.alias("halfway_y"),
    )


POINT_ARITHMETIC_SQL = f"""
    SELECT point_id, {sql.distance()} AS distance,
        (p.x + c.x) / 2 AS halfway_x, (p.y + c.y) / 2 AS halfway_y
    FROM (SELECT point_id, {sql.X} AS x, {sql.Y} AS y FROM points) p,
        (SELECT avg(x) AS x, avg(y) AS y FROM {sql.VALID_POINTS}) c
"""


def centre_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the `main` centroids within radius 25 of each point, with the mean distance to all."""
    points = read_table(spark, data_dir, "points").select("point_id", "x", "y")
    return with_proximity(
        points, read_centre_set(spark, data_dir, "main"), radius=25
    ).drop("x", "y")


CENTRE_PROXIMITY_SQL = f"""
    SELECT point_id, count(id) AS n_centres, count(*) FILTER (distance <= 25) AS n_near,
        avg(distance) FILTER (isfinite(distance)) AS mean_distance
    FROM (SELECT point_id, id, {sql.distance()} AS distance
          FROM points p LEFT JOIN {sql.centre_set("main")} c ON true)
    GROUP BY point_id
"""


def nearest_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to the nearest of the 1,000 centroids in the `fine` set."""
    points = read_table(spark, data_dir, "points").select("point_id", "x", "y")
    return with_nearest(points, read_centre_set(spark, data_dir, "fine")).drop("x", "y")


NEAREST_CENTROID_SQL = f"""
    SELECT point_id, cluster_id, distance FROM {sql.assign_clusters("points", sql.centre_set("fine"))}
"""


def second_nearest_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each point's two nearest centroids and the margin, which is small near a boundary."""
    points = read_table(spark, data_dir, "points").select("point_id", "x", "y")
    return with_runner_up(points, read_centre_set(spark, data_dir, "main")).drop(
        "x", "y"
    )


SECOND_NEAREST_CENTROID_SQL = f"FROM {sql.with_second_nearest('main')}"


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, mean, SSE, radius and bounding box of each served cluster."""
    return reports.profile_clusters(*_read_points_and_served_centres(spark, data_dir))


CLUSTER_PROFILE_SQL = f"""
    SELECT cluster_id, count(*) AS n, count(*) / sum(count(*)) OVER () AS share,
        avg(x) AS mean_x, avg(y) AS mean_y, sum(distance * distance) AS sse,
        max(distance) AS radius, min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y
    FROM {_SERVED_ASSIGNMENTS} GROUP BY cluster_id
"""


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score of each served cluster, from -1 to 1."""
    return reports.silhouettes(*_read_points_and_served_centres(spark, data_dir))


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find points more than three times their cluster's RMS distance from its centroid."""
    return reports.find_outliers(
        *_read_points_and_served_centres(spark, data_dir), factor=3
    )


CLUSTER_OUTLIERS_SQL = f"""
    SELECT point_id, cluster_id, distance, distance / spread AS ratio
    FROM (SELECT *, sqrt(avg(distance * distance) OVER (PARTITION BY cluster_id)) AS spread
          FROM {_SERVED_ASSIGNMENTS})
    WHERE distance > 3 * spread
"""


def cluster_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five points closest to the centroid in each served cluster."""
    return reports.find_exemplars(
        *_read_points_and_served_centres(spark, data_dir), k=5
    )


CLUSTER_EXEMPLARS_SQL = f"""
    SELECT cluster_id,
        (row_number() OVER (PARTITION BY cluster_id ORDER BY distance, point_id))::INT AS rank,
        point_id, x, y, distance
    FROM {_SERVED_ASSIGNMENTS} QUALIFY rank <= 5
"""


def cluster_borders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points near each boundary between served clusters, to find merge candidates."""
    return reports.summarize_boundaries(
        *_read_points_and_served_centres(spark, data_dir), width=1.0
    )


CLUSTER_BORDERS_SQL = f"""
    SELECT least(cluster_id, second_id) AS low_id, greatest(cluster_id, second_id) AS high_id,
        count(*) AS n, count(*) FILTER (margin <= 1) AS n_close, n_close / n AS close_share
    FROM {sql.with_second_nearest("served")} WHERE margin NOTNULL GROUP BY low_id, high_id
"""


def cluster_daily_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily drift of each served cluster's mean, to decide when to refit."""
    return reports.compute_daily_drift(
        *_read_points_and_served_centres(spark, data_dir)
    )


CLUSTER_DAILY_DRIFT_SQL = f"""
    SELECT *, sqrt((mean_x - lag(mean_x) OVER days) ^ 2 + (mean_y - lag(mean_y) OVER days) ^ 2)
        AS shift
    FROM (SELECT cluster_id, {sql.utc("arrived_at")}::DATE AS day, count(*) AS n,
              avg(x) AS mean_x, avg(y) AS mean_y
          FROM {_SERVED_ASSIGNMENTS} GROUP BY ALL)
    WINDOW days AS (PARTITION BY cluster_id ORDER BY day)
"""


def cluster_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common hand label and the purity of each served cluster."""
    return reports.compute_cluster_purity(
        *_read_points_and_served_centres(spark, data_dir), label="hand_label"
    )


CLUSTER_LABEL_AGREEMENT_SQL = f"""
    SELECT cluster_id, sum(size)::BIGINT AS n, sum(votes)::BIGINT AS n_labelled,
        first(hand_label ORDER BY votes DESC, hand_label) AS top_label,
        max(votes) / nullif(sum(votes), 0) AS purity
    FROM (SELECT cluster_id, hand_label, count(*) AS size, count(hand_label) AS votes
          FROM {_SERVED_ASSIGNMENTS} GROUP BY ALL)
    GROUP BY cluster_id
"""


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 point-to-centroid distances for each cluster."""
    return reports.estimate_distance_quantiles(
        *_read_points_and_served_centres(spark, data_dir)
    )


def cluster_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge daily batches into stored totals per served cluster, retrying the last batch."""
    points, centres = _read_points_and_served_centres(spark, data_dir)
    totals = ClusterTotals(spark, scratch_path(spark, "cluster-totals"), centres)
    with daily_loads(points.select("arrived_at", "x", "y"), "arrived_at") as batches:
        for day, batch_df in batches + batches[-1:]:
            totals.add(day.isoformat(), batch_df)
    return totals.read()


CLUSTER_TOTALS_MERGE_SQL = f"""
    SELECT cluster_id, count(*) AS n, sum(x) AS sum_x, sum(y) AS sum_y,
        avg(x) AS mean_x, avg(y) AS mean_y
    FROM {_SERVED_ASSIGNMENTS} GROUP BY cluster_id
"""


def nearest_centroid_classifier(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Train and save a classifier, then compare each point's prediction with its hand label."""
    points = read_table(spark, data_dir, "points")
    model_path = resolve_output_path(spark, save_to, "class-centres")
    classifier.train(points, "hand_label", model_path)
    agrees = F.col("predicted") == F.col("hand_label")
    return classifier.predict(points, model_path).select(
        "point_id", "predicted", agrees.alias("agrees")
    )


NEAREST_CENTROID_CLASSIFIER_SQL = f"""
    WITH classes AS (
        SELECT hand_label AS label, avg(x) AS x, avg(y) AS y
        FROM {sql.VALID_POINTS} WHERE hand_label NOTNULL GROUP BY hand_label
    ), predictions AS (
        SELECT point_id, first(label ORDER BY {sql.distance()}, label) AS predicted
        FROM {sql.VALID_POINTS} p, classes c GROUP BY point_id
    )
    SELECT point_id, predicted, predicted = hand_label AS agrees
    FROM points LEFT JOIN predictions USING (point_id)
"""


def spread_hand_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each point's nearest labelled neighbour and check whether their hand labels match."""
    points = read_table(spark, data_dir, "points").withColumnRenamed(
        "hand_label", "label"
    )
    valid_points = filter_valid_points(points)
    neighbours = find_nearest_neighbours(
        valid_points, valid_points.where(F.col("label").isNotNull())
    )
    return points.join(
        neighbours.withColumnRenamed("label", "theirs"), "point_id", "left"
    ).selectExpr(
        "point_id",
        "neighbour_id",
        "theirs AS neighbour_label",
        "distance",
        "theirs = label AS agrees",
    )


NEAREST_LABELLED_NEIGHBOURS_SQL = f"""
    WITH found AS (
        SELECT p.point_id,
            min(struct_pack(d := {sql.distance()}, id := c.point_id, l := c.hand_label)) AS best
        FROM {sql.VALID_POINTS} p
        JOIN {sql.VALID_POINTS} c ON c.hand_label NOTNULL AND c.point_id <> p.point_id
        GROUP BY p.point_id
    )
    SELECT point_id, best.id AS neighbour_id, best.l AS neighbour_label, best.d AS distance,
        best.l = hand_label AS agrees
    FROM points LEFT JOIN found USING (point_id)
"""


def _read_points_and_served_centres(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "points"), read_centre_set(
        spark, data_dir, "served"
    )
