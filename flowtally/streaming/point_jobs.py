"""Streaming clustering jobs for point data."""

import math
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.clustering.kmeans import aggregate_cluster_sums, filter_valid_points
from flowtally.clustering.nearest import Centres, get_assigned_points, with_nearest
from flowtally.functions.utc import HOUR, utc_day
from flowtally.operators.side_input import SideInput
from flowtally.sources.files import Folder
from flowtally.sources.parts import PartFolder
from flowtally.streaming.feeds import ARRIVAL, DropFolder, Feed
from flowtally.streaming.sinks import (
    StreamHandle,
    start_table,
    start_table_sinks,
    stopping,
)
from flowtally.streaming.windows import tumbling_window, with_window_bounds


def start_cluster_traffic(
    feed: Feed, centres: Centres, output_path: str
) -> tuple[StreamHandle, StreamHandle]:
    """Assign points to clusters; return handles for hourly cluster traffic and labelled points.

    The hourly means include only points with a finite distance.
    """
    labelled = with_nearest(feed.rows, centres)
    has_distance = F.col("distance").isNotNull()
    means = (
        F.avg(F.when(has_distance, F.col(name))).alias(f"mean_{name}")
        for name in ("x", "y", "distance")
    )
    traffic = (
        Feed(labelled, feed.ticks)
        .timed()
        .groupBy(tumbling_window(HOUR), "cluster_id")
        .agg(F.count("*").alias("n"), *means)
    )
    return start_table_sinks(
        output_path, traffic=with_window_bounds(traffic), points=labelled
    )


class StreamingKMeans:
    """Streaming k-means with one update per UTC day and exponential decay of older data.

    Each day's points must be assigned using the previous day's centres. Incoming points are
    therefore staged in daily partitions, and a day is processed only once the source marks it
    complete. This makes the result independent of micro-batch boundaries.
    """

    _SAVED = "day DATE, id INT, x DOUBLE, y DOUBLE, weight DOUBLE, n BIGINT"

    def __init__(self, path: str, start: DataFrame, decay: float = 0.5):
        self._start = start
        self._decay = decay
        self._landed = Folder(start.sparkSession, f"{path}/points")
        self._saved = PartFolder(start.sparkSession, f"{path}/centres")

    def catch_up(self, source: DropFolder) -> None:
        """Ingest available points and update the centres for each complete, unprocessed day."""
        # Read the marker before ingesting, so that every point it covers is staged.
        complete_through = source.complete_through()
        staged_points = self._land(source)
        last_day = max(map(date.fromisoformat, self._saved.finished()), default=None)
        centres = SideInput(self._after(last_day) if last_day else self._unweighted())
        for day in self._landed_days():
            is_processed = last_day is not None and day <= last_day
            is_complete = (
                complete_through is not None
                and datetime.combine(day, time.max, UTC) <= complete_through
            )
            if is_complete and not is_processed:
                centres = SideInput(
                    self._moved(centres, staged_points.where(F.col("day") == day))
                )
                self._saved.add_rows(
                    day.isoformat(), centres.compact.withColumn("day", F.lit(day))
                )

    def history(self) -> DataFrame:
        """Return daily snapshots of the centres, with `weight` and that day's point count `n`."""
        return self._saved.read(self._SAVED)

    def _land(self, source: DropFolder) -> DataFrame:
        points = filter_valid_points(source.rows()).select(
            "x", "y", utc_day(ARRIVAL).alias("day")
        )
        staging_stream = start_table(points, self._landed.path, partition_by=["day"])
        with stopping(staging_stream):
            staging_stream.catch_up()
        return staging_stream.read()

    def _landed_days(self) -> list[date]:
        return [
            date.fromisoformat(name.removeprefix("day="))
            for name in self._landed.entries()
        ]

    def _after(self, day: date) -> DataFrame:
        return self._saved.read(self._SAVED, [day.isoformat()])

    def _unweighted(self) -> DataFrame:
        finite_centres = self._start.where(
            (F.abs("x") < math.inf) & (F.abs("y") < math.inf)
        )
        return finite_centres.groupBy("id").agg(
            F.avg("x").alias("x"), F.avg("y").alias("y"), F.lit(0.0).alias("weight")
        )

    def _moved(self, centres: SideInput, points: DataFrame) -> DataFrame:
        """Decay all weights and update each centre with assigned points to the weighted mean."""
        sums = aggregate_cluster_sums(
            get_assigned_points(points, centres)
        ).withColumnRenamed("cluster_id", "id")
        decayed_centres = centres.frame.drop("n").withColumn(
            "weight", F.col("weight") * self._decay
        )
        return decayed_centres.join(sums, "id", "left").selectExpr(
            "id",
            "coalesce((weight * x + sum_x) / (weight + n), x) AS x",
            "coalesce((weight * y + sum_y) / (weight + n), y) AS y",
            "weight + coalesce(n, 0) AS weight",
            "coalesce(n, 0) AS n",
        )
