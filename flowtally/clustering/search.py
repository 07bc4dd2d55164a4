"""Exact nearest-centre search within a batch, for searches too large for a column expression.

Points and centres are matrices with one row each; centres must be finite. A search returns, per point,
the index of its nearest centre (lowest on ties) and the distance, which is infinite if none is finite.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa

SearchResult = tuple[np.ndarray, np.ndarray]

# Number of distances computed per block, sized to fit in the CPU cache.
_DISTANCES_PER_BLOCK = 2**15
_PRODUCTS_PER_BLOCK = 2**17

# Up to this many 2D centres, matrix multiplication is faster than a quadtree.
_BRUTE_FORCE_THRESHOLD = 48


def to_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack Arrow columns into a matrix of doubles, converting nulls to NaN."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], float
    ).T


def build_searcher(centres: np.ndarray) -> Callable[[np.ndarray], SearchResult]:
    """Build the fastest search function for these centres, reusable across batches."""
    if centres.shape[1] == 2 and len(centres) > _BRUTE_FORCE_THRESHOLD:
        return QuadtreeIndex(centres).nearest
    return partial(
        _search_by_matmul if len(centres) else nearest_of_all, centres=centres
    )


def build_excluding_searcher(
    centres: np.ndarray, ids: np.ndarray
) -> Callable[..., SearchResult]:
    """Build a search function that also takes a centre id to exclude for each point."""
    if centres.shape[1] in (2, 3):
        return QuadtreeIndex(centres, ids).nearest
    return lambda points, barred_ids: nearest_of_all(points, centres, ids, barred_ids)


def distance_matrix(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute all point-to-centre distances, with the same rounding as the column expressions."""
    sq_dists = np.zeros((len(points), len(centres)))
    with np.errstate(over="ignore", invalid="ignore"):
        for axis in range(points.shape[1]):
            delta = points[:, axis, None] - centres[:, axis]
            sq_dists += np.multiply(delta, delta, out=delta)
    return np.sqrt(sq_dists, out=sq_dists)


def nearest_of_all(
    points: np.ndarray,
    centres: np.ndarray,
    ids: np.ndarray | None = None,
    barred_ids: np.ndarray | None = None,
) -> SearchResult:
    """Search by brute force. Given `ids`, exclude centres matching a point's entry in `barred_ids`."""
    index = np.zeros(len(points), np.intp)
    distance = np.full(len(points), np.inf)
    for rows in _row_blocks(len(points), len(centres)):
        matrix = distance_matrix(points[rows], centres)
        if ids is not None:
            matrix[barred_ids[rows, None] == ids] = np.inf
        index[rows] = matrix.argmin(axis=1)
        distance[rows] = matrix[np.arange(len(matrix)), index[rows]]
    return index, np.fmin(distance, np.inf)


def distance_totals(
    points: np.ndarray, centres: np.ndarray, radius: float
) -> list[np.ndarray]:
    """Return each point's centre count within `radius`, and the count and sum of its finite distances."""
    n_near, n_finite = np.zeros((2, len(points)), np.int64)
    total = np.zeros(len(points))
    for rows in _row_blocks(len(points), len(centres)):
        distances = distance_matrix(points[rows], centres)
        is_finite = np.isfinite(distances)
        n_near[rows] = (is_finite & (distances <= radius)).sum(axis=1)
        n_finite[rows] = is_finite.sum(axis=1)
        total[rows] = distances.sum(axis=1, where=is_finite)
    return [n_near, n_finite, total]


def find_nearest_by_matmul(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Find nearest-centre indices by matrix multiplication, falling back to brute force on near ties."""
    index = np.zeros(len(points), np.intp)
    is_unambiguous = np.zeros(len(points), bool)
    centre_indices = np.arange(len(centres), dtype=np.min_scalar_type(len(centres)))[
        :, None
    ]
    with np.errstate(over="ignore", invalid="ignore"):
        point_norms, centre_norms = (
            np.einsum("ij,ij->i", m, m) for m in (points, centres)
        )
        scaled_centres = -2 * centres
        for rows in _row_blocks(len(points), len(centres), _PRODUCTS_PER_BLOCK):
            # Squared distances minus the point's squared norm, which is the same for every centre.
            scores = scaled_centres @ points[rows].T
            scores += centre_norms[:, None]
            tolerance = _rounding_margin(point_norms[rows] + centre_norms.max())
            is_candidate = scores <= scores.min(axis=0) + tolerance
            index[rows] = (is_candidate * centre_indices).max(axis=0)
            is_unambiguous[rows] = (
                is_candidate.sum(axis=0, dtype=centre_indices.dtype) == 1
            )
    index[~is_unambiguous] = nearest_of_all(points[~is_unambiguous], centres)[0]
    return index


class QuadtreeIndex:
    """A quadtree whose leaves store the candidate nearest centres for their region of the plane.

    Its size is linear in the number of centres. A lookup costs a short traversal and a few distance
    computations, regardless of the number of centres. The tree is stored in flat arrays with cells
    in breadth-first order, so traversal is vectorized over a whole batch of points.

    Given the centres' `ids`, leaves also store the candidates needed when any one id is excluded.
    Centres may have a third coordinate, their height above the plane.
    """

    _LEAF_CENTRES = 6
    # Near-duplicate centres cannot be separated, so splitting also stops at a maximum depth or number
    # of candidate entries per centre. Leaves then hold more candidates; none is ever dropped.
    _MAX_DEPTH = 40
    _MAX_GROWTH = 32
    _QUADRANTS = np.array([[False, False], [True, False], [False, True], [True, True]])

    def __init__(self, centres: np.ndarray, ids: np.ndarray | None = None):
        self._centres, self._ids = centres, ids
        self._leaf_centres = self._LEAF_CENTRES * (1 if ids is None else 2)
        with np.errstate(over="ignore", invalid="ignore"):
            self._lift = np.square(centres[:, 2:]).sum(axis=1)
            self._low, self._high = _robust_bounding_box(centres[:, :2])
            levels = list(self._levels())
        self._middle, is_split, self._n_listed, self._listed = map(
            np.concatenate, zip(*levels)
        )
        self._first_listed = np.cumsum(self._n_listed) - self._n_listed
        # A leaf is its own first child and has an infinite midpoint, so traversal stays at the leaf.
        self._first_child = np.where(
            is_split, 4 * np.cumsum(is_split) - 3, range(len(is_split))
        )
        self._middle[~is_split] = np.inf
        self._depth = len(levels) - 1

    def nearest(
        self, points: np.ndarray, barred_ids: np.ndarray | None = None
    ) -> SearchResult:
        """Find each point's nearest centre, using brute force for the rare points outside the tree."""
        xy = points[:, :2]
        x, y = np.ascontiguousarray(xy.T)
        index, distance = self._nearest_listed(x, y, self._leaves(x, y), barred_ids)
        outside = ((xy < self._low) | (xy > self._high)).any(axis=1) | points[
            :, 2:
        ].any(axis=1)
        exclusion_args = () if barred_ids is None else (self._ids, barred_ids[outside])
        index[outside], distance[outside] = nearest_of_all(
            points[outside], self._centres, *exclusion_args
        )
        return index, distance

    def _leaves(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        mid_x, mid_y = self._middle.T
        cell = np.zeros(len(x), np.intp)
        for _ in range(self._depth):
            cell = self._first_child[cell] + (x > mid_x[cell]) + 2 * (y > mid_y[cell])
        return cell

    def _nearest_listed(
        self,
        x: np.ndarray,
        y: np.ndarray,
        leaf: np.ndarray,
        barred_ids: np.ndarray | None,
    ) -> SearchResult:
        """Scan all points' candidate lists in lockstep; an exhausted list repeats its last centre."""
        centre_x, centre_y, *heights = self._centres.T
        start = self._first_listed[leaf]
        n_candidates = self._n_listed[leaf]
        index = np.zeros(len(x), np.intp)
        distance = np.full(len(x), np.inf)
        with np.errstate(over="ignore", invalid="ignore"):
            for offset in range(n_candidates.max(initial=0)):
                centre = self._listed[start + np.minimum(offset, n_candidates - 1)]
                sq_dist = np.square(x - centre_x[centre]) + np.square(
                    y - centre_y[centre]
                )
                candidate_dist = np.sqrt(
                    sq_dist + self._lift[centre] if heights else sq_dist
                )
                if barred_ids is not None:
                    candidate_dist = np.where(
                        self._ids[centre] == barred_ids, np.inf, candidate_dist
                    )
                index = np.where(candidate_dist < distance, centre, index)
                distance = np.fmin(distance, candidate_dist)
        return index, distance

    def _levels(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each level's cell midpoints, split flags, leaf candidate counts and leaf candidates.

        `cell` and `candidates` are parallel arrays of a level's (cell, centre) pairs, sorted by both.
        """
        low, high = self._low[None], self._high[None]
        dedup_keys = (
            self._centres if self._ids is None else np.c_[self._centres, self._ids]
        )
        candidates = np.sort(np.unique(dedup_keys, axis=0, return_index=True)[1])
        cell = np.zeros(len(candidates), np.intp)
        for depth in range(self._MAX_DEPTH + 1):
            sizes = np.bincount(cell, minlength=len(low))
            midpoint = low / 2 + high / 2
            within_limits = depth < self._MAX_DEPTH and len(
                cell
            ) < self._MAX_GROWTH * len(self._centres)
            is_split = (
                (sizes > self._leaf_centres)
                & np.isfinite(midpoint).all(axis=1)
                & within_limits
            )
            yield midpoint, is_split, np.where(is_split, 0, sizes), candidates[
                ~is_split[cell]
            ]
            if not is_split.any():
                return
            # Copy each split cell's candidates to all four of its quadrants.
            low = np.where(
                self._QUADRANTS, midpoint[is_split, None], low[is_split, None]
            ).reshape(-1, 2)
            high = np.where(
                self._QUADRANTS, high[is_split, None], midpoint[is_split, None]
            ).reshape(-1, 2)
            children = (
                4 * (np.cumsum(is_split) - 1)[cell[is_split[cell]], None] + range(4)
            ).ravel()
            order = np.argsort(children, kind="stable")
            cell, candidates = (
                children[order],
                candidates[is_split[cell]].repeat(4)[order],
            )
            # Prune candidates that cannot be nearest anywhere in their quadrant.
            keep_mask = ~self._is_outdone(candidates, low[cell].T, high[cell].T, cell)
            cell = cell[keep_mask]
            candidates = candidates[keep_mask]

    def _is_outdone(
        self,
        candidates: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        cell: np.ndarray,
    ) -> np.ndarray:
        """Flag candidates dominated throughout a cell by its best centre, well beyond rounding error.

        Given ids, that centre may be excluded, so the best centre with another id must dominate too.
        """
        xy = self._centres[candidates, :2].T
        sq_height = self._lift[candidates]
        max_sq_dist = _squared_norm(np.maximum(xy - low, high - xy)) + sq_height
        starts = np.flatnonzero(np.diff(cell, prepend=-1))

        def argmin_per_cell(sq_dists: np.ndarray) -> np.ndarray:
            min_indices = np.flatnonzero(
                sq_dists == np.minimum.reduceat(sq_dists, starts)[cell]
            )
            return min_indices[np.searchsorted(min_indices, starts)][cell]

        def is_dominated_by(other: np.ndarray) -> np.ndarray:
            # The gap in squared distance is linear across a cell, so it is smallest at this corner.
            corner = np.where(xy > xy[:, other], high, low)
            min_gap = _squared_norm(corner - xy) - _squared_norm(corner - xy[:, other])
            return min_gap + (sq_height - sq_height[other]) > _rounding_margin(
                max_sq_dist
            )

        best = argmin_per_cell(max_sq_dist)
        if self._ids is None:
            return is_dominated_by(best)
        same_id = self._ids[candidates] == self._ids[candidates[best]]
        return is_dominated_by(best) & (
            same_id
            | is_dominated_by(argmin_per_cell(np.where(same_id, np.inf, max_sq_dist)))
        )


def _robust_bounding_box(centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the corners of a padded bounding box, trimming extremes so outliers cannot inflate it."""
    n_trimmed = len(centres) // 20
    sorted_coords = np.sort(centres, axis=0) if len(centres) else np.zeros((1, 2))
    low = sorted_coords[n_trimmed]
    high = sorted_coords[-1 - n_trimmed]
    margin = 1.5 * (high - low).max()
    return low - margin, high + margin


def _rounding_margin(sum_squares: np.ndarray) -> np.ndarray:
    """Return a tolerance well above the rounding or underflow error for these sums of squares."""
    return 1e-9 * sum_squares + 1e-300


def _search_by_matmul(points: np.ndarray, centres: np.ndarray) -> SearchResult:
    index = find_nearest_by_matmul(points, centres)
    with np.errstate(over="ignore", invalid="ignore"):
        sq_dists = sum(
            np.square(point_col - centre_col[index])
            for point_col, centre_col in zip(points.T, centres.T)
        )
    return index, np.fmin(np.sqrt(sq_dists), np.inf)


def _squared_norm(vectors: np.ndarray) -> np.ndarray:
    return vectors[0] * vectors[0] + vectors[1] * vectors[1]


def _row_blocks(
    n_points: int, n_centres: int, max_entries: int = _DISTANCES_PER_BLOCK
) -> list[slice]:
    """Return row slices whose distance matrices each fit in one block; empty if there are no centres."""
    if not n_centres:
        return []
    size = max(1, max_entries // n_centres)
    return [slice(start, start + size) for start in range(0, n_points, size)]
