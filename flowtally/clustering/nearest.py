"""Nearest-centre search and distance statistics, without shuffling or exploding the input rows.

The strategy depends on the number of centres, and all strategies give the same result:

- a few dozen centres are compiled into the stage that scans the rows (`unrolled`);
- up to one side input block of centres is searched in Arrow batches (`search`);
- larger sets are processed block by block, with a running result on each row. A stream cannot be
  materialized between blocks, so each streaming task iterates over the stored blocks itself.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from flowtally.clustering import search, unrolled
from flowtally.functions.names import quoted
from flowtally.operators.side_input import SideInput, SideRows
from flowtally.sources.scratch import truncate_lineage

Centres = DataFrame | SideInput

# Sentinel label for points with no centre at a finite distance.
NO_CLUSTER = -1

PLANE = ("x", "y")

_NEAREST_SCHEMA = "_found_id INT, _found DOUBLE"
_TOTALS_SCHEMA = "_near BIGINT, _finite BIGINT, _finite_sum DOUBLE"
# Number of streaming Arrow batches processed per pass over the stored blocks.
_BATCHES_PER_PASS = 100

# Id and distance of the nearer centre: the best from earlier blocks or from the current block.
_UPDATE_NEAREST_EXPRS = (
    "if(_held IS NULL OR _found < _held OR (_found = _held AND _found_id < _held_id),"
    " _found_id, _held_id)",
    "least(_found, _held)",
)


class CentreBlock(NamedTuple):
    """A block of centres with finite coordinates, sorted by id."""

    ids: np.ndarray
    positions: np.ndarray

    @classmethod
    def of(
        cls, rows: Sequence[Row], coordinates: Sequence[str] = PLANE
    ) -> "CentreBlock":
        """Build a block from centre rows, dropping those with non-finite coordinates."""
        rows = sorted(rows, key=itemgetter("id"))
        ids = np.array([row["id"] for row in rows], np.int32)
        positions = np.array(
            [[row[name] for row in rows] for name in coordinates], float
        ).T
        is_finite = np.isfinite(positions).all(axis=1)
        return cls(ids[is_finite], positions[is_finite])

    @property
    def can_unroll(self) -> bool:
        """Whether the block is small enough for generated code."""
        return self.positions.size <= unrolled.MAX_COORDINATES


def with_nearest(
    rows: DataFrame,
    centres: Centres,
    *,
    label: str = "cluster_id",
    distance: str = "distance",
    coordinates: Sequence[str] = PLANE,
    other_than: str | None = None,
) -> DataFrame:
    """Add the nearest centre's id and distance to each row of a batch or streaming DataFrame.

    Ties resolve to the lowest id. A row with no centre at a finite distance gets `NO_CLUSTER` and a
    null distance; a real centre may also have that id, so use the distance to distinguish them.
    `other_than` names a column holding a centre id to exclude for that row.
    """
    passthrough_cols = [
        quoted(name) for name in rows.columns if name not in (label, distance)
    ]
    best_id, best_dist = "int(null)", "double(null)"
    for block_index, block in enumerate(_get_centre_blocks(rows, centres, coordinates)):
        if block_index:
            rows = truncate_lineage(
                rows.selectExpr(
                    *passthrough_cols, f"{best_id} AS _held_id", f"{best_dist} AS _held"
                )
            )
        search_fn = (
            _search_stored_blocks if isinstance(block, SideRows) else _search_block
        )
        rows = search_fn(rows, block, coordinates, other_than)
        best_id, best_dist = (
            _UPDATE_NEAREST_EXPRS if block_index else ("_found_id", "_found")
        )
    return rows.selectExpr(
        *passthrough_cols,
        f"coalesce({best_id}, {NO_CLUSTER}) AS {quoted(label)}",
        f"{best_dist} AS {quoted(distance)}",
    )


def get_assigned_points(points: DataFrame, centres: Centres) -> DataFrame:
    """Return the points that have a nearest centre, with their `cluster_id` and `distance`."""
    return with_nearest(points, centres).where(F.col("distance").isNotNull())


def with_runner_up(points: DataFrame, centres: Centres) -> DataFrame:
    """Add `cluster_id`, the second-nearest cluster as `second_id`, and their distance `margin`."""
    centres = SideInput.of(centres)
    top_two_df = with_nearest(
        with_nearest(points, centres),
        centres,
        label="second_id",
        distance="second_distance",
        other_than="cluster_id",
    )
    margin = F.col("second_distance") - F.col("distance")
    return top_two_df.withColumns(
        {"second_id": F.when(margin.isNotNull(), F.col("second_id")), "margin": margin}
    ).drop("distance", "second_distance")


def with_proximity(points: DataFrame, centres: Centres, radius: float) -> DataFrame:
    """Compute each point's distance statistics over all centre rows, including duplicates.

    Adds `n_centres`, `n_near` (centres within `radius`) and `mean_distance` (over finite distances
    only). All points are preserved, even when there are no centres.
    """
    centres = SideInput.of(centres)
    passthrough_cols = list(map(quoted, points.columns))
    totals_df = points.selectExpr(
        "*", "0L AS n_near", "0L AS _n_finite", "0D AS _total"
    )
    for block_index, block in enumerate(_get_centre_blocks(points, centres, PLANE)):
        totals_fn = (
            _with_stored_distance_totals
            if isinstance(block, SideRows)
            else _with_block_distance_totals
        )
        totals_df = totals_fn(
            truncate_lineage(totals_df) if block_index else totals_df, block, radius
        ).selectExpr(
            *passthrough_cols,
            "n_near + bigint(_near) AS n_near",
            "_n_finite + bigint(_finite) AS _n_finite",
            "_total + _finite_sum AS _total",
        )
    return totals_df.selectExpr(
        *passthrough_cols,
        f"{centres.count()}L AS n_centres",
        "n_near",
        "try_divide(_total, _n_finite) AS mean_distance",
    )


def _get_centre_blocks(
    points: DataFrame, centres: Centres, coordinates: Sequence[str]
) -> Iterable[CentreBlock | SideRows]:
    centres = SideInput.of(centres)
    if points.isStreaming and not centres.is_one_block:
        return [SideRows(centres.frame, max_bytes=0, batch_rows=centres.block_rows)]
    return _iter_valid_blocks(centres.blocks(), coordinates)


def _iter_valid_blocks(
    blocks: Iterable[Sequence[Row]], coordinates: Sequence[str]
) -> Iterator[CentreBlock]:
    return (
        block
        for rows in blocks
        if len((block := CentreBlock.of(rows, coordinates)).ids)
    )


def _search_block(
    rows: DataFrame,
    block: CentreBlock,
    coordinates: Sequence[str],
    other_than: str | None,
) -> DataFrame:
    """Add the block's nearest centre as `_found_id` and its distance as `_found`."""
    ids, positions = block
    if block.can_unroll:
        rows_with_centres = unrolled.with_centre_columns(rows, positions)
        return unrolled.with_nearest_centre(
            rows_with_centres, ids, coordinates, other_than
        )

    search_fn = _build_block_searcher(block, other_than)

    @F.arrow_udf(_NEAREST_SCHEMA)
    def search_batch(*columns: pa.Array) -> pa.Array:
        index, distance = search_fn(search.to_matrix(columns))
        return _to_nearest_struct(ids[index], distance)

    input_cols = [*coordinates, other_than] if other_than else coordinates
    return _with_struct_fields(rows, search_batch(*map(quoted, input_cols)))


def _search_stored_blocks(
    rows: DataFrame,
    stored: SideRows,
    coordinates: Sequence[str],
    other_than: str | None,
) -> DataFrame:
    def search_blocks(values: np.ndarray, blocks: Iterator[CentreBlock]) -> pa.Array:
        best_ids = np.zeros(len(values), np.int32)
        best_dist = np.full(len(values), np.inf)
        for block in blocks:
            index, distance = _build_block_searcher(block, other_than)(values)
            is_better = (distance < best_dist) | (
                (distance == best_dist) & (block.ids[index] < best_ids)
            )
            best_ids[is_better], best_dist[is_better] = (
                block.ids[index[is_better]],
                distance[is_better],
            )
        return _to_nearest_struct(best_ids, best_dist)

    input_cols = [*coordinates, other_than] if other_than else coordinates
    return _with_struct_fields(
        rows,
        _apply_batched_udf(
            search_blocks, _NEAREST_SCHEMA, stored, coordinates, input_cols
        ),
    )


def _build_block_searcher(
    block: CentreBlock, other_than: str | None
) -> Callable[[np.ndarray], search.SearchResult]:
    """Build a coordinate matrix searcher. With `other_than`, the last column is the excluded id."""
    if not other_than:
        return search.build_searcher(block.positions)
    search_fn = search.build_excluding_searcher(block.positions, block.ids)
    return lambda values: search_fn(values[:, :-1], values[:, -1])


def _to_nearest_struct(ids: np.ndarray, distance: np.ndarray) -> pa.Array:
    is_unassigned = pa.array(np.isinf(distance))
    return pa.StructArray.from_arrays(
        [ids, distance], ["_found_id", "_found"], mask=is_unassigned
    )


def _with_block_distance_totals(
    rows: DataFrame, block: CentreBlock, radius: float
) -> DataFrame:
    """Add the block's centre count within `radius`, and the count and sum of finite distances."""
    positions = block.positions
    if block.can_unroll:
        rows_with_centres = unrolled.with_centre_columns(rows, positions)
        return unrolled.with_distance_totals(
            rows_with_centres, len(positions), PLANE, radius
        )

    @F.arrow_udf(_TOTALS_SCHEMA)
    def compute_batch_totals(x: pa.Array, y: pa.Array) -> pa.Array:
        return _compute_totals(search.to_matrix([x, y]), [block], radius)

    return _with_struct_fields(rows, compute_batch_totals(*PLANE))


def _with_stored_distance_totals(
    rows: DataFrame, stored: SideRows, radius: float
) -> DataFrame:
    totals_fn = partial(_compute_totals, radius=radius)
    return _with_struct_fields(
        rows, _apply_batched_udf(totals_fn, _TOTALS_SCHEMA, stored, PLANE, PLANE)
    )


def _compute_totals(
    values: np.ndarray, blocks: Iterable[CentreBlock], radius: float
) -> pa.Array:
    totals = search.distance_totals(values, np.empty((0, len(PLANE))), radius)
    for block in blocks:
        totals = list(
            map(np.add, totals, search.distance_totals(values, block.positions, radius))
        )
    return pa.StructArray.from_arrays(totals, ["_near", "_finite", "_finite_sum"])


def _apply_batched_udf(
    compute_fn: Callable,
    schema: str,
    stored: SideRows,
    coordinates: Sequence[str],
    input_cols: Sequence[str],
) -> Column:
    """Apply `compute_fn` to each batched input matrix and all blocks, returning a struct column."""

    @F.arrow_udf(schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch_group in batched(batches, _BATCHES_PER_PASS):
            blocks = _iter_valid_blocks(
                (batch.to_pylist() for batch in stored.batches()), coordinates
            )
            yield compute_fn(
                search.to_matrix(pa.concat_arrays(batch_group).flatten()), blocks
            )

    return process_batches(F.struct(*map(quoted, input_cols)))


def _with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    return rows.select("*", F.inline(F.array(struct_col)))
