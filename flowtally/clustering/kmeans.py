"""Lloyd's k-means with caller-supplied initial centres.

Each iteration assigns every point to a cluster and replaces the centres with the cluster means. As
a result, empty clusters are dropped, centres that share an id are merged, and points with no
nearest centre are averaged like any other cluster. No randomness is involved.

Points are cached and never shuffled: each task emits one row per cluster per iteration.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.clustering.nearest import Centres, with_nearest
from flowtally.functions.geometry import divide, is_valid_point
from flowtally.operators.iteration import validate_rounds
from flowtally.operators.side_input import SideInput
from flowtally.sources.delimited import CENTRE_LAYOUT, write_delimited
from flowtally.sources.scratch import cached

DEFAULT_ROUNDS = 10

# Per-iteration expressions are SQL strings, so each needs only one JVM call.
_SUM_EXPRS = (
    "count(*) AS n",
    "sum(coalesce(x, double('NaN'))) AS sum_x",
    "sum(coalesce(y, double('NaN'))) AS sum_y",
)


def filter_valid_points(points: DataFrame) -> DataFrame:
    """Keep points whose coordinates are non-null and within a numerically safe range."""
    return points.where(is_valid_point())


def cache_coordinates(points: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache only the `x` and `y` columns for the duration of the context."""
    return cached(points if points.columns == ["x", "y"] else points.select("x", "y"))


def aggregate_cluster_sums(
    assignments: DataFrame, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n`, `sum_x`, `sum_y` and `extra_aggs` per `cluster_id`. Nulls are summed as NaN."""
    return assignments.groupBy(*by, "cluster_id").agg(
        *map(F.expr, _SUM_EXPRS), *extra_aggs
    )


def sum_squared_errors() -> Column:
    """Return the `sse` aggregate: the sum of squared distances to the assigned centres."""
    return F.expr("sum(distance * distance) AS sse")


def with_means(sums: DataFrame, x_col: str = "x", y_col: str = "y") -> DataFrame:
    """Add the mean position to each row of cluster sums."""
    mean_x, mean_y = divide((F.col("sum_x"), F.col("sum_y")), F.col("n"))
    return sums.withColumns({x_col: mean_x, y_col: mean_y})


def sums_to_centres(sums: DataFrame) -> DataFrame:
    """Convert cluster sums to centres (`id`, `x`, `y`), preserving the other columns."""
    other_cols = "* EXCEPT (cluster_id, sum_x, sum_y)"
    return sums.selectExpr(
        "cluster_id AS id", "sum_x / n AS x", "sum_y / n AS y", other_cols
    )


def step(points: DataFrame, centres: Centres) -> DataFrame:
    """Lazily compute one iteration: each cluster's size `n`, coordinate sums and new centre."""
    return with_means(
        aggregate_cluster_sums(with_nearest(points.select("x", "y"), centres))
    )


def run_rounds(points: DataFrame, centres: Centres, rounds: int) -> Iterator[SideInput]:
    """Yield the centres after each iteration: `id`, `x`, `y` and the cluster size `n`.

    Once the centres reach a fixed point they cannot change, so the points are not scanned again.
    """
    centres, converged = SideInput.of(centres), False
    for _ in range(rounds):
        if not converged:
            sums = aggregate_cluster_sums(with_nearest(points, centres))
            previous = centres
            centres = SideInput(sums_to_centres(sums), centres.block_rows)
            converged = previous.is_one_block and _serialize_centres(
                previous
            ) == _serialize_centres(centres)
        yield centres


def fit(points: DataFrame, centres: Centres, rounds: int = DEFAULT_ROUNDS) -> DataFrame:
    """Return the centres (`id`, `x`, `y`, cluster size `n`) after exactly `rounds` iterations."""
    validate_rounds(rounds)
    with cache_coordinates(points) as coordinates:
        for new_centres in run_rounds(coordinates, centres, rounds):
            centres = new_centres
    return centres.frame.select("id", "x", "y", "n")


def fit_until_converged(
    points: DataFrame, centres: Centres, tolerance: float, max_rounds: int
) -> DataFrame:
    """Fit until no centre is dropped or moves more than `tolerance`, checking from iteration 2 on.

    Returns the centres with the iteration count `rounds` and a `converged` flag.
    """
    validate_rounds(max_rounds)
    previous = None
    with cache_coordinates(points) as coordinates:
        for iteration, current in enumerate(
            run_rounds(coordinates, centres, max_rounds), start=1
        ):
            converged = previous is not None and _has_converged(
                previous, current, tolerance
            )
            if converged:
                break
            previous = current
    return current.frame.select(
        "id",
        "x",
        "y",
        "n",
        F.lit(iteration).alias("rounds"),
        F.lit(converged).alias("converged"),
    )


def with_cluster_sse(centres: Centres, points: DataFrame) -> DataFrame:
    """Add each centre's cluster size `n` and `sse`, both zero if empty. Ids must be unique."""
    centres = SideInput.of(centres)
    cluster_stats = (
        with_nearest(points, centres, label="id")
        .groupBy("id")
        .agg(F.count("*").alias("n"), sum_squared_errors())
    )
    return (
        centres.frame.select("id", "x", "y")
        .join(cluster_stats, "id", "left")
        .fillna(0, ["n", "sse"])
    )


def save_centres(centres: Centres, path: str) -> None:
    """Save centres as `id x y` lines that can initialize a later fit."""
    write_delimited(SideInput.of(centres).compact, path, CENTRE_LAYOUT)


def _serialize_centres(centres: SideInput) -> list[str]:
    """Serialize centres to sorted strings so that NaN values compare equal."""
    return sorted(map(repr, centres.rows()))


def _has_converged(previous: SideInput, current: SideInput, tolerance: float) -> bool:
    n_converged = 0
    for block in previous.blocks():
        old_positions = {row.id: (row.x, row.y) for row in block}
        n_converged += sum(
            row.id in old_positions
            and not math.dist(old_positions[row.id], (row.x, row.y)) > tolerance
            for row in current.rows()
        )
    return n_converged == previous.count()
