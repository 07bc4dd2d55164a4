"""Brute-force Python reference implementations for results that are hard to express in SQL."""

import math
from collections import defaultdict
from collections.abc import Iterable
from decimal import Decimal
from types import SimpleNamespace

import pyarrow.parquet as pq

from flowtally.sources.tables import table_path

Point = tuple[float, ...]
Centroid = tuple[int, Point]


def read_rows(data_dir: str, table_name: str) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(table_path(data_dir, table_name)).to_pylist()
    ]


def read_valid_point_rows(data_dir: str) -> list[SimpleNamespace]:
    return [
        row
        for row in read_rows(data_dir, "points")
        if all(value is not None and abs(value) < 1e100 for value in (row.x, row.y))
    ]


def read_valid_points(data_dir: str) -> list[Point]:
    return [(row.x, row.y) for row in read_valid_point_rows(data_dir)]


def read_centroid_set(data_dir: str, set_name: str) -> list[Centroid]:
    return [
        (c.id, (c.x, c.y))
        for c in read_rows(data_dir, "centroids")
        if c.set_name == set_name
    ]


def words(line: str | None, delimiter: str = " ", trim: bool = False) -> list[str]:
    padding = "".join(map(chr, range(33))) if trim else ""
    return [
        token.strip(padding) for token in (line or "").lower().split(delimiter) if token
    ]


def squared_distance(a: Point, b: Point) -> float:
    total = 0.0
    for p, q in zip(a, b):
        total += (p - q) * (p - q)
    return total


def nearest(point: Point, centres: Iterable[Centroid]) -> tuple[int, float | None]:
    if None in point:
        return -1, None
    distances = (
        (math.sqrt(squared_distance(point, position)), label)
        for label, position in centres
    )
    distance, label = min(
        (pair for pair in distances if math.isfinite(pair[0])), default=(None, -1)
    )
    return label, distance


def clusters(
    points: Iterable[Point], centres: list[Centroid]
) -> dict[int, list[Point]]:
    points_by_cluster = defaultdict(list)
    for point in points:
        points_by_cluster[nearest(point, centres)[0]].append(point)
    return points_by_cluster


def mean(points: list[Point]) -> Point:
    return tuple(sum(axis) / len(points) for axis in zip(*points))


def run_lloyd(
    points: list[Point], centres: list[Centroid], n_iterations: int = 10
) -> list[Centroid]:
    for _ in range(n_iterations):
        centres = [
            (label, mean(members))
            for label, members in clusters(points, centres).items()
        ]
    return centres


def sum_squared_errors(points: Iterable[Point], centres: list[Centroid]) -> float:
    return sum(nearest(point, centres)[1] ** 2 for point in points)


def number_text(value: float | None) -> str:
    if value is None or math.isnan(value):
        return "NaN"
    if math.isinf(value):
        return "Infinity" if value > 0 else "-Infinity"
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return repr(value)
    mantissa, exponent = f"{Decimal(repr(value)).normalize():E}".split("E")
    return f"{mantissa if '.' in mantissa else mantissa + '.0'}E{int(exponent)}"
