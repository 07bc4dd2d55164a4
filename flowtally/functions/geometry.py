"""Arithmetic on 2D points, each represented as a pair of double columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

Point = tuple[Column, Column]

# Below this magnitude, squared distances and their sums cannot overflow a double.
COORDINATE_LIMIT = 1e100


def coordinate(column: Column | str) -> Column:
    """Return the coordinate with null replaced by NaN."""
    return F.coalesce(column, F.lit(math.nan))


def point(x: Column | str = "x", y: Column | str = "y") -> Point:
    """Build a point from two coordinate columns."""
    return coordinate(x), coordinate(y)


def is_valid_point(x: Column | str = "x", y: Column | str = "y") -> Column:
    """Check that both coordinates are numbers within `COORDINATE_LIMIT`; null if one is missing."""
    return (F.abs(x) < COORDINATE_LIMIT) & (F.abs(y) < COORDINATE_LIMIT)


def add(a: Point, b: Point) -> Point:
    """Return the vector sum."""
    return a[0] + b[0], a[1] + b[1]


def divide(a: Point, count: Column | int) -> Point:
    """Divide a vector by a count."""
    return a[0] / count, a[1] / count


def squared_distance(a: Point, b: Point) -> Column:
    """Return the squared Euclidean distance."""
    dx, dy = a[0] - b[0], a[1] - b[1]
    return dx * dx + dy * dy


def distance(a: Point, b: Point) -> Column:
    """Return the Euclidean distance, or infinity if the squared distance overflows."""
    return F.sqrt(squared_distance(a, b))
