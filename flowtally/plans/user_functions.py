"""Queries built on Python user-defined functions (UDFs), one per execution mode."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.clustering.kmeans import filter_valid_points
from flowtally.clustering.nearest import NO_CLUSTER, PLANE
from flowtally.functions.text import PADDING_CHARS
from flowtally.operators.side_input import SideRows
from flowtally.operators.user_functions import flat_map, map_records, reduce_by_key
from flowtally.plans import sql
from flowtally.sources.scratch import materialize
from flowtally.sources.tables import (
    read_centre_set,
    read_table,
    repartition_if_small,
    read_word_list,
)


def count_line_words(line: str | None) -> Iterable[tuple[str, int]]:
    """Return `(word, count)` for each distinct lowercased, space-separated word in a line."""
    return Counter(filter(None, (line or "").lower().split(" "))).items()


def udf_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each archive line with a flat-map UDF."""
    lines = repartition_if_small(read_table(spark, data_dir, "text_lines"))
    schema = "word STRING, count BIGINT"
    return flat_map(
        lines, count_line_words, schema, ["line_text"], keep=["file_id", "line_no"]
    )


UDF_FLAT_MAP_SQL = f"""
    SELECT file_id, line_no, word, count(*) AS count FROM {sql.explode_words("text_lines")} GROUP BY ALL
"""


class StopWordTokenizer:
    """Splits a line on commas into trimmed lowercase words, dropping those in side input `stop`."""

    def setup(self, side_inputs: Mapping[str, SideRows]) -> None:
        self._stop_words = {
            row.word.lower() for row in side_inputs["stop"] if row.word is not None
        }

    def __call__(self, line: str | None) -> list[tuple[str]]:
        words = (
            token.strip(PADDING_CHARS)
            for token in (line or "").lower().split(",")
            if token
        )
        return [(word,) for word in words if word not in self._stop_words]

    def teardown(self) -> None:
        del self._stop_words


def udf_rich_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per port, excluding stop words, using a flat-map UDF with lifecycle hooks."""
    words = flat_map(
        repartition_if_small(read_table(spark, data_dir, "feed_lines")),
        StopWordTokenizer(),
        "word STRING",
        inputs=["line_text"],
        keep=["port"],
        side_inputs={"stop": read_word_list(spark, data_dir, "stop")},
    )
    return words.groupBy("port", "word").count()


UDF_RICH_FLAT_MAP_SQL = f"""
    SELECT port, word, count(*) AS count FROM {sql.explode_words("feed_lines", ",", trim=True)}
    WHERE word NOT IN {sql.listed("stop")} GROUP BY ALL
"""


def shift_and_scale(
    x: float | None, y: float | None
) -> tuple[float, float, float, int]:
    """Return the point shifted by (10, -20) and divided by 4, with its norm and a count of 1."""
    new_x = math.nan if x is None else (x + 10) / 4
    new_y = math.nan if y is None else (y - 20) / 4
    return new_x, new_y, math.sqrt(new_x * new_x + new_y * new_y), 1


def udf_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift and scale each point with a map UDF."""
    points = repartition_if_small(read_table(spark, data_dir, "points"))
    schema = "new_x DOUBLE, new_y DOUBLE, norm DOUBLE, n BIGINT"
    return map_records(points, shift_and_scale, schema, ["x", "y"], keep=["point_id"])


UDF_MAP_SQL = f"""
    SELECT point_id, ({sql.X} + 10) / 4 AS new_x, ({sql.Y} - 20) / 4 AS new_y,
        sqrt(new_x * new_x + new_y * new_y) AS norm, 1::BIGINT AS n
    FROM points
"""


class ManhattanNearestCentre:
    """Assigns point arrays to the nearest centre in side input `centres` by Manhattan distance."""

    def setup(self, side_inputs: Mapping[str, SideRows]) -> None:
        self._centres = sorted(side_inputs["centres"], key=lambda centre: centre.id)

    def __call__(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        labels = np.full(len(x), NO_CLUSTER)
        min_distances = np.full(len(x), np.inf)
        with np.errstate(over="ignore", invalid="ignore"):
            for centre in self._centres:
                distances = np.abs(x - centre.x) + np.abs(y - centre.y)
                labels[distances < min_distances] = centre.id
                min_distances = np.fmin(min_distances, distances)
        return labels, np.ma.masked_invalid(min_distances)


def udf_rich_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each point's nearest centre by Manhattan distance, using a map UDF with a side input."""
    return map_records(
        read_table(spark, data_dir, "points"),
        ManhattanNearestCentre(),
        "cluster_id INT, distance DOUBLE",
        inputs=["x", "y"],
        keep=["point_id"],
        side_inputs={"centres": read_centre_set(spark, data_dir, "main")},
        vectorized=True,
    )


UDF_RICH_MAP_SQL = f"""
    SELECT point_id, coalesce(id, -1) AS cluster_id, abs(p.x - c.x) + abs(p.y - c.y) AS distance
    FROM points p
    LEFT JOIN {sql.centre_set("main")} c ON isfinite(abs(p.x - c.x) + abs(p.y - c.y))
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY distance, id) = 1
"""


def nearest_real_points(
    points: pa.RecordBatch, centres: pa.RecordBatch
) -> pa.RecordBatch:
    """Return each centre's nearest point and the number of points scanned, keyed by `place`."""
    xs, ys = (points[axis].to_numpy(zero_copy_only=False) for axis in PLANE)
    point_ids, nearest_distances = [], []
    with np.errstate(over="ignore", invalid="ignore"):
        for x, y in zip(
            *(centres[axis].to_numpy(zero_copy_only=False) for axis in PLANE)
        ):
            distances = np.sqrt(np.square(xs - x) + np.square(ys - y))
            point_id = distance = None
            if (min_distance := np.fmin.reduce(distances, initial=math.inf)) < math.inf:
                nearest_ids = points["point_id"].filter(distances == min_distance)
                point_id, distance = pc.min(nearest_ids).as_py(), float(min_distance)
            point_ids.append(point_id)
            nearest_distances.append(distance)
    return pa.record_batch(
        {
            "place": centres["place"],
            "n_seen": np.full(len(centres), len(points), np.int64),
            "point_id": pa.array(point_ids, pa.int64()),
            "distance": pa.array(nearest_distances, pa.float64()),
        }
    )


def udf_large_side_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the point nearest to each initial centre, reading a side input of any size in batches.

    Each task searches its partition for all centres, and Spark aggregates the partial results.
    Every centre row gets a result, including duplicates. Ties go to the smallest id, nulls last.
    """
    initial_centres = read_centre_set(spark, data_dir, "main")
    # Materialize the generated row ids so that the search and the join see the same values.
    centres = materialize(
        initial_centres.withColumn("place", F.monotonically_increasing_id())
    )
    side_input = SideRows(centres)

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            nearest_real_points(point_batch, centre_batch)
            for point_batch in batches
            for centre_batch in side_input.batches()
        )

    points = repartition_if_small(
        read_table(spark, data_dir, "points").select("point_id", "x", "y")
    )
    candidate = F.struct(
        "distance", F.isnull("point_id").alias("has_no_id"), "point_id"
    )
    best_candidate = F.min(F.when(F.isnotnull("distance"), candidate)).alias("best")
    nearest_points = (
        points.mapInArrow(
            search_partition,
            "place BIGINT, n_seen BIGINT, point_id BIGINT, distance DOUBLE",
        )
        .groupBy("place")
        .agg(F.sum("n_seen").alias("n_seen"), best_candidate)
    )
    return centres.join(nearest_points, "place", "left").selectExpr(
        "id",
        "x",
        "y",
        "coalesce(n_seen, 0) AS n_seen",
        "best.point_id",
        "best.distance",
    )


NEAREST_REAL_POINTS_SQL = f"""
    SELECT id, c.x, c.y, (SELECT count(*) FROM points) AS n_seen, point_id,
        {sql.distance()} AS distance
    FROM (SELECT *, row_number() OVER () AS place FROM {sql.centre_set("main")}) c
    LEFT JOIN points p ON isfinite({sql.distance()})
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY distance, point_id) = 1
"""


def combine_extents(a: tuple, b: tuple) -> tuple:
    """Merge two `(n, sum_x, sum_y, reach)` records, adding totals and keeping the max `reach`."""
    return a[0] + b[0], a[1] + b[1], a[2] + b[2], max(a[3], b[3])


def udf_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each origin's points to a count, coordinate sums and maximum absolute coordinate."""
    records = filter_valid_points(read_table(spark, data_dir, "points")).select(
        "origin_id",
        F.lit(1).cast("bigint").alias("n"),
        F.col("x").alias("sum_x"),
        F.col("y").alias("sum_y"),
        F.greatest(F.abs("x"), F.abs("y")).alias("reach"),
    )
    return reduce_by_key(records, "origin_id", combine_extents)


UDF_REDUCE_SQL = f"""
    SELECT origin_id, count(*) AS n, sum(x) AS sum_x, sum(y) AS sum_y,
        max(greatest(abs(x), abs(y))) AS reach
    FROM {sql.VALID_POINTS} GROUP BY origin_id
"""
