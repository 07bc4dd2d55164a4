"""Incrementally maintained tables of cluster sums and point labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.clustering.kmeans import with_means
from flowtally.clustering.nearest import Centres, get_assigned_points, with_nearest
from flowtally.operators.side_input import SideInput
from flowtally.sources.stored import KeyedTable, newest


class ClusterTotals:
    """Running per-cluster counts and sums for fixed centres, so old points are never rescanned."""

    def __init__(self, spark: SparkSession, path: str, centres: Centres):
        self._centres = SideInput.of(centres)
        self._table = KeyedTable(
            spark,
            path,
            "cluster_id INT, n BIGINT, sum_x DOUBLE, sum_y DOUBLE",
            {"n": F.sum, "sum_x": F.sum, "sum_y": F.sum},
        )

    def add(self, load_id: str, points: DataFrame) -> None:
        """Label a load of points and merge its totals. Idempotent, even after an interruption."""
        assignments = get_assigned_points(points, self._centres)
        deltas = assignments.selectExpr(
            "cluster_id", "1 AS n", "x AS sum_x", "y AS sum_y"
        )
        self._table.merge(load_id, deltas)

    def read(self) -> DataFrame:
        """Return the stored sums with each cluster's mean coordinates."""
        return with_means(self._table.read(), "mean_x", "mean_y")


class PointLabels:
    """A table mapping each `point_id` to its `cluster_id` under the current centres."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "point_id BIGINT, cluster_id INT"
        self._table = KeyedTable(
            spark, path, schema, {"cluster_id": newest}, small_loads=True
        )

    def add(self, load_id: str, points: DataFrame, centres: Centres) -> None:
        """Label points using the current centres and upsert them. Idempotent per `load_id`."""
        self._table.merge(load_id, with_nearest(points, centres), unique_keys=True)

    def relabel(
        self,
        load_id: str,
        points: DataFrame,
        old_centres: Centres,
        new_centres: Centres,
    ) -> DataFrame:
        """Reassign the stored points from `old_centres` to `new_centres` as a new load.

        Only changed labels are upserted. They are detected by labelling each point twice in one
        scan, which is far cheaper than joining all points to the table. Returns the point count
        `n` for each (`old_id`, `new_id`) pair.
        """
        assignments = with_nearest(
            with_nearest(points, old_centres, label="old_id"),
            new_centres,
            label="new_id",
        )
        updates = assignments.where(F.col("old_id") != F.col("new_id"))
        self._table.merge(
            load_id, updates.withColumnRenamed("new_id", "cluster_id"), unique_keys=True
        )
        return assignments.groupBy("old_id", "new_id").agg(F.count("*").alias("n"))

    def read(self) -> DataFrame:
        """Return the stored labels."""
        return self._table.read()
