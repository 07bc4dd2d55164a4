"""Summary statistics and quality metrics for the clusters defined by a set of centres."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowtally.clustering.kmeans import sum_squared_errors, filter_valid_points
from flowtally.clustering.nearest import (
    Centres,
    get_assigned_points,
    with_nearest,
    with_runner_up,
)
from flowtally.functions.geometry import point, squared_distance
from flowtally.functions.utc import utc_day
from flowtally.operators.ranking import top_k_per_group
from flowtally.operators.side_input import SideInput
from flowtally.operators.skew import look_up


def profile_clusters(points: DataFrame, centres: Centres) -> DataFrame:
    """Return each cluster's size, share of points, mean, squared error, radius and bounding box."""
    clusters = SideInput(
        get_assigned_points(points, centres)
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("n"),
            F.avg("x").alias("mean_x"),
            F.avg("y").alias("mean_y"),
            sum_squared_errors(),
            F.max("distance").alias("radius"),
            F.min("x").alias("min_x"),
            F.max("x").alias("max_x"),
            F.min("y").alias("min_y"),
            F.max("y").alias("max_y"),
        )
    )
    share = (F.col("n") / sum(cluster.n for cluster in clusters.rows())).alias("share")
    return clusters.frame.select("cluster_id", "n", share, *clusters.frame.columns[2:])


def silhouettes(points: DataFrame, centres: Centres) -> DataFrame:
    """Return each cluster's mean silhouette over all valid points, using squared Euclidean distance.

    Avoids pairwise distances: a point's mean squared distance to a cluster's points is its squared
    distance to their mean plus their variance. Using the standard deviation as a third coordinate
    of the mean therefore reduces finding the closest other cluster to a nearest-centre search.
    """
    assigned_df = with_nearest(
        filter_valid_points(points).select("x", "y"), centres
    ).drop("distance")
    clusters = SideInput(
        assigned_df.groupBy(F.col("cluster_id").alias("id")).agg(
            F.count("*").alias("n"),
            F.avg("x").alias("x"),
            F.avg("y").alias("y"),
            F.sqrt(F.var_pop("x") + F.var_pop("y")).alias("height"),
        )
    )
    neighbour_df = with_nearest(
        assigned_df.withColumn("height", F.lit(0.0)),
        clusters,
        label="neighbour_id",
        coordinates=("x", "y", "height"),
        other_than="cluster_id",
    )
    cluster_stats = clusters.frame.toDF(
        "cluster_id", "n", "mean_x", "mean_y", "deviation"
    )
    n = F.col("n")
    mean_sq_dist = squared_distance(point(), point("mean_x", "mean_y")) + F.pow(
        "deviation", 2
    )
    intra_dist = F.try_divide(mean_sq_dist * n, n - 1)
    inter_dist = F.pow("distance", 2)
    score = F.coalesce(
        F.try_divide(inter_dist - intra_dist, F.greatest(intra_dist, inter_dist)),
        F.lit(0.0),
    )
    return (
        look_up(neighbour_df, cluster_stats, "cluster_id", clusters.is_one_block)
        .groupBy("cluster_id")
        .agg(F.count("*").alias("n"), F.avg(score).alias("silhouette"))
    )


def find_outliers(
    points: DataFrame, centres: Centres, factor: float = 3.0
) -> DataFrame:
    """Return points farther from their centre than `factor` times the cluster's RMS distance."""
    assigned_df = get_assigned_points(points, centres)
    distance = F.col("distance")
    rms_distance = F.col("spread")
    cluster_rms = SideInput(
        assigned_df.groupBy("cluster_id").agg(
            F.sqrt(F.avg(distance * distance)).alias("spread")
        )
    )
    return (
        look_up(assigned_df, cluster_rms.frame, "cluster_id", cluster_rms.is_one_block)
        .where((rms_distance > 0) & (distance > factor * rms_distance))
        .select(
            "point_id",
            "cluster_id",
            "distance",
            (distance / rms_distance).alias("ratio"),
        )
    )


def find_exemplars(points: DataFrame, centres: Centres, k: int = 5) -> DataFrame:
    """Return each cluster's `k` points closest to its centre, breaking ties by lowest `point_id`."""
    closest = top_k_per_group(
        get_assigned_points(points, centres), "cluster_id", ["distance", "point_id"], k
    )
    return closest.select("cluster_id", "rank", "point_id", "x", "y", "distance")


def summarize_boundaries(
    points: DataFrame, centres: Centres, width: float = 1.0
) -> DataFrame:
    """Count points by the unordered pair of their two nearest clusters.

    `n_close` counts those whose two distances differ by at most `width`. A high `close_share` means
    that the boundary crosses a dense region, and that the two clusters may really be one.
    """
    pair = "cluster_id", "second_id"
    return (
        with_runner_up(points.select("x", "y"), centres)
        .where(F.col("margin").isNotNull())
        .groupBy(F.least(*pair).alias("low_id"), F.greatest(*pair).alias("high_id"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("margin") <= width).alias("n_close"),
        )
        .withColumn("close_share", F.col("n_close") / F.col("n"))
    )


def compute_daily_drift(points: DataFrame, centres: Centres) -> DataFrame:
    """Return each cluster's mean per UTC day of `arrived_at` and its `shift` since its last active day."""
    mean = F.col("mean_x"), F.col("mean_y")
    window = Window.partitionBy("cluster_id").orderBy("day")
    previous_mean = F.lag("mean_x").over(window), F.lag("mean_y").over(window)
    return (
        get_assigned_points(points, centres)
        .groupBy("cluster_id", utc_day("arrived_at").alias("day"))
        .agg(
            F.count("*").alias("n"),
            F.avg("x").alias("mean_x"),
            F.avg("y").alias("mean_y"),
        )
        .withColumn("shift", F.sqrt(squared_distance(mean, previous_mean)))
    )


def compute_cluster_purity(
    points: DataFrame, centres: Centres, label: str
) -> DataFrame:
    """Return each cluster's most common label (lowest on ties) and its share of the labelled points."""
    label_count = F.when(F.col(label).isNotNull(), F.col("count"))
    sort_key = F.when(
        label_count.isNotNull(), F.struct(-label_count, F.col(label).alias("label"))
    )
    return (
        get_assigned_points(points, centres)
        .groupBy("cluster_id", label)
        .count()
        .groupBy("cluster_id")
        .agg(
            F.sum("count").alias("n"),
            F.coalesce(F.sum(label_count), F.lit(0)).alias("n_labelled"),
            F.min(sort_key)["label"].alias("top_label"),
            (F.max(label_count) / F.sum(label_count)).alias("purity"),
        )
    )


def estimate_distance_quantiles(
    points: DataFrame, centres: Centres, accuracy: int = 10_000
) -> DataFrame:
    """Estimate each cluster's p50, p90 and p99 distance, with a rank error of at most n / `accuracy`."""
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        "distance", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        get_assigned_points(points, centres)
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("n"),
            *(
                estimates[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )
