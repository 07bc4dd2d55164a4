"""Nearest-neighbour search against a set of examples that is too large to broadcast.

The plane is partitioned into tiles with roughly equal example counts. Each point probes its own tile
first, then only the tiles that could contain a closer example. Skewed tiles are salted on both
sides to bound the size of each search. Points must be valid and have a `point_id`.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from flowtally.clustering.search import build_excluding_searcher
from flowtally.operators.ranking import top_k_per_group
from flowtally.session import shuffle_partitions
from flowtally.sources.scratch import materialize

EXAMPLES_PER_TILE = 10_000

_POINTS_PER_EXAMPLE = 20
# Caps the number of strips and of tiles per strip, bounding the data collected and sent to executors.
_MAX_STRIPS = 1000
_PROBE_SCHEMA = "point_id BIGINT, x DOUBLE, y DOUBLE, tile BIGINT"
_NEIGHBOUR_SCHEMA = "point_id BIGINT, x DOUBLE, y DOUBLE, distance DOUBLE, neighbour_id BIGINT, label STRING"


def find_nearest_neighbours(
    points: DataFrame, examples: DataFrame, examples_per_tile: int = EXAMPLES_PER_TILE
) -> DataFrame:
    """Return the `distance`, `neighbour_id` and `label` of the nearest example for each `point_id`.

    Self-matches are excluded and ties go to the lowest id. Points without a neighbour are omitted.
    """
    # Among examples with identical coordinates, only the two lowest ids can be a nearest neighbour.
    keyed_df = examples.select(
        "point_id", "x", "y", "label", F.struct("x", "y").alias("at")
    )
    pruned_df = materialize(
        top_k_per_group(keyed_df, "at", ["point_id"], 2).drop("at", "rank")
    )
    tiling = _Tiling(pruned_df, examples_per_tile)
    tiled_df = materialize(tiling.with_tile(pruned_df))
    tiling.enclose(tiled_df)

    same_tile_df = _search_tiles(
        tiling.with_tile(points.select("point_id", "x", "y")),
        tiled_df,
        examples_per_tile,
    )
    same_tile_df = materialize(same_tile_df)
    probes = same_tile_df.select("point_id", "x", "y", "distance").mapInArrow(
        tiling.visits, _PROBE_SCHEMA
    )
    matches = same_tile_df.union(
        _search_tiles(probes, tiled_df, examples_per_tile)
    ).where(F.col("distance") < math.inf)
    best = F.min(F.struct("distance", "neighbour_id", "label")).alias("best")
    return matches.groupBy("point_id").agg(best).select("point_id", "best.*")


class _Tiling:
    """Spatial partitioning into strips by x quantiles, then into tiles by each strip's y quantiles."""

    def __init__(self, examples: DataFrame, examples_per_tile: int):
        self._side = n_strips = min(
            math.isqrt(examples.count() // examples_per_tile) + 2, _MAX_STRIPS
        )
        quantiles = [i / n_strips for i in range(1, n_strips)]
        x_splits, y_splits = (
            F.percentile_approx(axis, quantiles, 20 * n_strips) for axis in "xy"
        )
        self._x_cuts = np.array(examples.agg(x_splits).first()[0] or [])
        self._y_cuts = np.full((n_strips, n_strips - 1), np.inf)
        self._boxes = np.full((4, n_strips * n_strips), np.nan)
        for first_tile, splits in (
            self.with_tile(examples).groupBy("tile").agg(y_splits).collect()
        ):
            self._y_cuts[first_tile // n_strips] = splits

    def with_tile(self, df: DataFrame) -> DataFrame:
        """Add a `tile` column identifying the tile that contains each row."""

        @F.arrow_udf("bigint")
        def assign_tile(x: pa.Array, y: pa.Array) -> pa.Array:
            return pa.array(self._tiles(self._x_cuts.searchsorted(x), y.to_numpy()))

        return df.withColumn("tile", assign_tile("x", "y"))

    def enclose(self, tiled_df: DataFrame) -> None:
        """Compute and store the bounding box of each tile's examples."""
        bounds = (agg_fn(axis) for axis in "xy" for agg_fn in (F.min, F.max))
        tiles, *boxes = (
            c.to_numpy() for c in tiled_df.groupBy("tile").agg(*bounds).toArrow()
        )
        self._boxes[:, tiles] = boxes

    def visits(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a probe row for each other tile whose bounding box is within a point's `distance`."""
        for batch in batches:
            x, y, distance = (column.to_numpy() for column in batch.columns[1:])
            # Pad the search radius well beyond any rounding or underflow error in the distance.
            radius = distance * (1 + 1e-9) + 1e-150
            own_tile = self._tiles(self._x_cuts.searchsorted(x), y)
            first, last = self._x_cuts.searchsorted([x - radius, x + radius])
            for rows, strips in _iter_ranges(np.arange(len(x)), first, last):
                low, high = (
                    self._tiles(strips, y[rows] + sign * radius[rows])
                    for sign in (-1, 1)
                )
                for row, tile in _iter_ranges(rows, low, high):
                    left, right, bottom, top = self._boxes[:, tile]
                    dx = x[row].clip(left, right) - x[row]
                    dy = y[row].clip(bottom, top) - y[row]
                    should_probe = (np.hypot(dx, dy) <= radius[row]) & (
                        tile != own_tile[row]
                    )
                    if should_probe.any():
                        yield batch.take(row[should_probe]).set_column(
                            3, "tile", pa.array(tile[should_probe])
                        )

    def _tiles(self, strips: np.ndarray, y: np.ndarray) -> np.ndarray:
        tiles = strips * self._side
        for strip in np.unique(strips):
            tiles[strips == strip] += self._y_cuts[strip].searchsorted(
                y[strips == strip]
            )
        return tiles


def _iter_ranges(
    rows: np.ndarray, first: np.ndarray, last: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Iterate over all rows' inclusive ranges in lockstep, yielding active rows and their values."""
    while len(rows):
        yield rows, first
        has_next = first < last
        rows = rows[has_next]
        first = first[has_next] + 1
        last = last[has_next]


def _search_tiles(
    probes: DataFrame, examples: DataFrame, examples_per_tile: int
) -> DataFrame:
    """Search each tile by cogrouping every salted bucket of probes with every block of examples."""
    probes = materialize(probes)

    def count_buckets(df: DataFrame, bucket_size: int, output_col: str) -> DataFrame:
        return df.groupBy("tile").agg(
            F.ceil(F.count("*") / bucket_size).alias(output_col)
        )

    bucket_counts = materialize(
        count_buckets(probes, _POINTS_PER_EXAMPLE * examples_per_tile, "part").join(
            count_buckets(examples, 2 * examples_per_tile, "block"), "tile", "left"
        )
    ).fillna(1)

    def salt_and_group(df: DataFrame, salt_col: str, replica_col: str) -> GroupedData:
        joined_df = df.join(
            F.broadcast(bucket_counts.toDF(*bucket_counts.columns)), "tile"
        )
        salted_df = joined_df.withColumn(salt_col, F.pmod(F.hash("point_id"), salt_col))
        replicated_df = salted_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        )
        keys = "tile", "part", "block"
        return replicated_df.repartition(
            shuffle_partitions(df.sparkSession), *keys
        ).groupBy(*keys)

    cogrouped = salt_and_group(probes, "part", "block").cogroup(
        salt_and_group(examples, "block", "part")
    )
    return cogrouped.applyInArrow(_search_block, _NEIGHBOUR_SCHEMA)


def _search_block(visitors: pa.Table, examples: pa.Table) -> pa.Table:
    def get_coordinates(table: pa.Table) -> np.ndarray:
        return np.column_stack([table["x"], table["y"]])

    examples = examples.sort_by("point_id")
    index = pa.nulls(len(visitors), pa.int64())
    distance = np.full(len(visitors), np.inf)
    if len(examples):
        search = build_excluding_searcher(
            get_coordinates(examples), examples["point_id"].to_numpy()
        )
        index, distance = search(
            get_coordinates(visitors), visitors["point_id"].to_numpy()
        )
    nearest = examples.take(index)
    match_columns = {
        "distance": distance,
        "neighbour_id": nearest["point_id"],
        "label": nearest["label"],
    }
    return pa.table(
        {name: visitors[name] for name in ("point_id", "x", "y")} | match_columns
    )
