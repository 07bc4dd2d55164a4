"""Clustering job: fit k-means, then assign each point to the nearest fitted centre."""

import logging
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from flowtally.clustering.kmeans import DEFAULT_ROUNDS, fit
from flowtally.clustering.nearest import with_nearest
from flowtally.functions.records import format_assignment_record
from flowtally.sources.collection import from_collection
from flowtally.sources.delimited import (
    ASSIGNMENT_LAYOUT,
    CENTRE_LAYOUT,
    POINT_LAYOUT,
    read_delimited,
    write_delimited,
)
from flowtally.sources.files import require_absent
from flowtally.sources.scratch import cached
from flowtally.sources.text import LineSink, print_lines

logger = logging.getLogger(__name__)

# Initial centres (id, x, y) used when none are provided.
DEFAULT_CENTRES = [
    (1, -31.85, -44.77),
    (2, 35.16, 17.46),
    (3, -5.16, 21.93),
    (4, -24.06, 6.81),
]

# Points (x, y) used when none are provided. Each line has one point from each of four clusters.
DEFAULT_POINTS = [
    (-14.22, -48.01),
    (-22.78, 37.10),
    (56.18, -42.99),
    (35.04, 50.29),
    (-9.53, -46.26),
    (-34.35, 48.25),
    (55.82, -57.49),
    (21.03, 54.64),
    (-13.63, -42.26),
    (-36.57, 32.63),
    (50.65, -52.40),
    (24.48, 34.04),
    (-2.69, -36.02),
    (-38.80, 36.58),
    (24.00, -53.74),
    (32.41, 24.96),
    (-4.32, -56.92),
    (-22.68, 29.42),
    (59.02, -39.56),
    (24.47, 45.07),
    (5.23, -41.20),
    (-23.00, 38.15),
    (44.55, -51.50),
    (14.62, 59.06),
    (7.41, -56.05),
    (-26.63, 28.97),
    (47.37, -44.72),
    (29.07, 51.06),
    (0.59, -31.89),
    (-39.09, 20.78),
    (42.97, -48.98),
    (34.36, 49.08),
    (-21.91, -49.01),
    (-46.68, 46.04),
    (48.52, -43.67),
    (30.05, 49.25),
    (4.03, -43.56),
    (-37.85, 41.72),
    (38.24, -48.32),
    (20.83, 57.85),
]


def default_centres(spark: SparkSession) -> DataFrame:
    """Return the default initial centres as a DataFrame."""
    return from_collection(spark, DEFAULT_CENTRES, "id INT, x DOUBLE, y DOUBLE")


def assign_clusters(
    spark: SparkSession,
    points: DataFrame | None = None,
    centres: DataFrame | None = None,
    rounds: int = DEFAULT_ROUNDS,
) -> DataFrame:
    """Fit k-means and add `cluster_id` to the points, preserving their other columns.

    An omitted input falls back to its built-in dataset and logs a warning.
    """
    if points is None:
        logger.warning("No points were given; using the built-in points.")
        points = from_collection(spark, DEFAULT_POINTS, "x DOUBLE, y DOUBLE")
    if centres is None:
        logger.warning("No centres were given; using the built-in centres.")
        centres = default_centres(spark)
    return with_nearest(points, fit(points, centres, rounds)).drop("distance")


def cluster_tables(
    spark: SparkSession,
    points: DataFrame | None = None,
    centres: DataFrame | None = None,
    rounds: int = DEFAULT_ROUNDS,
    *,
    output_path: str | None = None,
    emit: LineSink = print_lines,
) -> DataFrame:
    """Cluster the points, then output and return the assignments.

    If `output_path` is set, it must not already exist, and points are written as `id x y` lines.
    Otherwise they are passed to `emit` as `(id,x y)` lines.
    """
    if output_path is not None:
        require_absent(spark, output_path)
    assignments = assign_clusters(spark, points, centres, rounds)
    if output_path is None:
        emit(assignments.select(format_assignment_record()))
    else:
        write_delimited(assignments, output_path, ASSIGNMENT_LAYOUT)
    return assignments


def cluster_files(
    spark: SparkSession,
    points_path: str | None = None,
    centres_path: str | None = None,
    output_path: str | None = None,
    rounds: int = DEFAULT_ROUNDS,
) -> DataFrame:
    """Cluster files of `x y` from files of `id x y`; a malformed line in either fails the run.

    Returns the rows read back from the output, or the printed rows if there is no output path.
    """
    points = (
        None
        if points_path is None
        else read_delimited(spark, points_path, POINT_LAYOUT)
    )
    centres = (
        None
        if centres_path is None
        else read_delimited(spark, centres_path, CENTRE_LAYOUT)
    )
    # Cache across both the fit and the final assignment so the text is parsed only once.
    with nullcontext() if points is None else cached(points):
        assignments = cluster_tables(
            spark, points, centres, rounds, output_path=output_path
        )
    if output_path is None:
        return assignments.select(*ASSIGNMENT_LAYOUT)
    return read_delimited(spark, output_path, ASSIGNMENT_LAYOUT)
