"""Find all pairs of 64-bit fingerprints within a Hamming distance, using a grid range join.

Each fingerprint is embedded as a point whose 32 coordinates are the popcounts of its two-bit
segments. Flipping a bit changes one coordinate by one, so the Manhattan distance between two points
never exceeds the Hamming distance between their fingerprints.

Probing all cells within distance 3 in 32 dimensions would take thousands of probes. Instead, there
are several grids, each over a subset of the axes, chosen so that two nearby points fall in the same
or adjacent cells of at least one grid. Cells are split into blocks of bounded size. Spark joins
each block to those in its own and adjacent cells, and prunes the pairs by bounding box distance.
Tasks verify the candidates on the fingerprints and return a spanning forest instead of all edges.

Each coordinate is stored in unary: 00, 01 or 11. The Manhattan distance is then the popcount of an
XOR, and the corners of a bounding box are the bitwise AND and bitwise OR of its points.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.llm.batches import balanced_ranges, lengths_to_offsets, expand_lengths
from flowtally.llm.components import EDGE_SCHEMA, contract_edges
from flowtally.sources.scratch import materialize

N_AXES = 32
BLOCK_POINTS = 256

Grids = list[tuple[int, ...]]

_LOW_BITS = 0x5555555555555555
_PAIRS_PER_BATCH = 2**19
# Probabilities that a coordinate of two random fingerprints is equal, or differs by one.
_EQUAL, _ADJACENT = 3 / 8, 1 / 2
# Shuffling a probe costs about as much as rejecting this many candidates.
_CANDIDATES_PER_PROBE = 50


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    grids: Grids | None = None,
    block_points: int = BLOCK_POINTS,
) -> DataFrame:
    """Return (`node`, `root`) edges that connect distinct, near-duplicate `fingerprint` values.

    The edges give the same connected components as all pairs within `max_distance` would,
    regardless of `grids` (one of `grid_layouts`) and `block_points`.
    """
    if grids is None:
        n_points = fingerprints.count()
        grids = min(
            grid_layouts(max_distance),
            key=lambda layout: _estimate_cost(layout, n_points),
        )
    blocks = materialize(_build_blocks(fingerprints, grids, block_points))
    probes = blocks.withColumn("target", F.explode(_own_and_upper_cells(grids)))
    # Within a cell, join each block pair once, and self-join only blocks with multiple members.
    join_condition = F.expr(
        f"""a.grid = b.grid AND a.target = b.cell
        AND bit_count((a.low & ~b.high) | (b.low & ~a.high)) <= {max_distance}
        AND (a.cell != b.cell OR a.block < b.block OR a.block = b.block AND size(a.members) > 1)"""
    )
    candidates = probes.alias("a").join(blocks.alias("b"), join_condition)
    # Verification is the expensive step, so rebalance the block pairs of skewed cells across tasks.
    pairs = candidates.selectExpr("a.members AS ours", "b.members AS theirs").hint(
        "rebalance"
    )
    return pairs.mapInArrow(
        lambda batches: contract_edges(_verify_candidates(batches, max_distance)),
        EDGE_SCHEMA,
    )


def grid_layouts(max_distance: int) -> list[Grids]:
    """Return grid layouts with no false negatives, from a few coarse grids to many fine ones.

    Axes are assigned to groups round-robin. With more than `max_distance / 2` groups, a matching
    pair differs by at most one in some group. With more groups still, the same bound holds across
    all groups that remain after dropping the `max_distance - 1` with the largest differences.
    """
    if not 0 <= max_distance < 2 * N_AXES:
        raise ValueError(f"the distance must be from 0 to 63 bits, not {max_distance}")
    n_dropped = max(max_distance - 1, 0)
    finer_configs = [
        (n, n - n_dropped)
        for n in range(n_dropped + 3, 13)
        if math.comb(n, n_dropped) <= 100
    ]
    return [
        [
            tuple(axis for axis in range(N_AXES) if axis % n_groups in selected_groups)
            for selected_groups in combinations(range(n_groups), n_selected)
        ]
        for n_groups, n_selected in [(max_distance // 2 + 1, 1), *finer_configs]
    ]


def embed_fingerprint(fingerprint: Column) -> Column:
    """Embed a fingerprint as a point of 32 unary-encoded popcounts."""
    low = fingerprint.bitwiseAND(_LOW_BITS)
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS)
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low).bitwiseOR(high)


def _estimate_cost(grids: Grids, n_points: int) -> float:
    """Estimate the cost per point, in units of rejected candidates."""
    return sum(
        _CANDIDATES_PER_PROBE * len(axes)
        + n_points / 2 * _EQUAL ** len(axes) * (1 + len(axes) * _ADJACENT / _EQUAL)
        for axes in grids
    )


def _build_blocks(
    fingerprints: DataFrame, grids: Grids, block_points: int
) -> DataFrame:
    """Build blocks of up to roughly `block_points` `members`, with bounding box `low` to `high`."""
    masks = F.array(
        *(_signed_long_literal(sum(3 << 2 * axis for axis in axes)) for axes in grids)
    )
    point = embed_fingerprint(F.col("fingerprint")).alias("point")
    grid_points = fingerprints.select(
        "fingerprint", point, F.posexplode(masks).alias("grid", "mask")
    )
    grid_points = grid_points.withColumn("cell", F.expr("point & mask"))
    oversized_cells = (
        grid_points.groupBy("grid", "cell").count().where(F.col("count") > block_points)
    )
    n_blocks = F.coalesce(F.ceil(F.col("count") / block_points), F.lit(1))
    block = F.pmod(F.xxhash64("fingerprint"), n_blocks).alias("block")
    # Grouping by a separate struct key forces a new shuffle, which lets Spark split the skewed join.
    return (
        grid_points.join(materialize(oversized_cells), ["grid", "cell"], "left")
        .groupBy(F.struct("grid", "cell", block).alias("key"))
        .agg(
            F.collect_list("fingerprint").alias("members"),
            F.bit_and("point").alias("low"),
            F.bit_or("point").alias("high"),
        )
        .select("key.*", "members", "low", "high")
    )


def _own_and_upper_cells(grids: Grids) -> Column:
    """Return the cells to probe. Of two adjacent cells, only the lower one probes the other."""
    cell = F.col("cell")

    def increment_axis(axis_bit: Column) -> Column:
        return cell.bitwiseOR(axis_bit).bitwiseOR(
            F.shiftleft(cell.bitwiseAND(axis_bit), 1)
        )

    axis_bits = F.array(
        *(
            F.array(*(_signed_long_literal(1 << 2 * axis) for axis in axes))
            for axes in grids
        )
    )
    upper_neighbors = F.array_remove(
        F.transform(axis_bits[F.col("grid")], increment_axis), cell
    )
    return F.concat(F.array(cell), upper_neighbors)


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        left, right = (column.flatten().to_numpy() for column in batch.columns)
        n_left, n_right = (
            column.value_lengths().to_numpy() for column in batch.columns
        )
        left_offsets = lengths_to_offsets(n_left)
        right_offsets = lengths_to_offsets(n_right)
        for start, end in balanced_ranges(n_left * n_right, _PAIRS_PER_BATCH):
            row_idx, pair_idx = expand_lengths(n_left[start:end] * n_right[start:end])
            left_idx, right_idx = np.divmod(pair_idx, n_right[row_idx + start])
            a = left[left_offsets[row_idx + start] + left_idx]
            b = right[right_offsets[row_idx + start] + right_idx]
            is_match = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance) & (
                a != b
            )
            yield a[is_match], b[is_match]


def _signed_long_literal(bits: int) -> Column:
    return F.lit(bits - (bits >> 63 << 64)).cast("bigint")
