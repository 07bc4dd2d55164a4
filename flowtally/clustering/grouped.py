"""Per-group model fitting on valid points, keyed by `point_id`.

The number of models grows with the data, so they stay in a distributed table. Points are
partitioned once, with large groups split into shards; after that only models and sums are shuffled.
"""

import math
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.clustering import unrolled
from flowtally.clustering.kmeans import (
    DEFAULT_ROUNDS,
    sums_to_centres,
    aggregate_cluster_sums,
)
from flowtally.clustering.nearest import NO_CLUSTER, PLANE, Centres, with_nearest
from flowtally.clustering.unrolled import centre_column
from flowtally.functions.geometry import distance, point
from flowtally.operators.iteration import validate_rounds, iterate
from flowtally.operators.side_input import SideInput
from flowtally.operators.skew import ShardedRows
from flowtally.sources.scratch import truncate_lineage

# A model is a group's centres sorted by id. Above the side input block size, it spans several rows.
_MODEL_AGG_EXPR = "sort_array(collect_list(struct(id, x, y, n))) AS centres"


def compute_geometric_medians(
    points: DataFrame,
    group_col: str,
    rounds: int = DEFAULT_ROUNDS,
    min_distance: float = 0.001,
) -> DataFrame:
    """Approximate each group's geometric median, which is more robust to outliers than the mean.

    Uses Weiszfeld's algorithm, starting from the mean: each iteration averages the points weighted
    by inverse distance, with distances clamped to at least `min_distance`.
    """
    validate_rounds(rounds)
    weight = 1 / F.greatest(
        distance(point(), point("at_x", "at_y")), F.lit(min_distance)
    )
    point_count = F.count("*").alias("n")
    means = [F.avg(axis).alias(f"at_{axis}") for axis in "xy"]
    weighted_means = [
        (F.sum(weight * F.col(axis)) / F.sum(weight)).alias(f"at_{axis}")
        for axis in "xy"
    ]
    with _shard_points(points, group_col) as sharded:
        medians = iterate(
            sharded.rows.groupBy(group_col).agg(*means),
            lambda state: sharded.join(state)
            .groupBy(group_col)
            .agg(point_count, *weighted_means),
            rounds,
        )
    return medians.toDF(group_col, "n", "x", "y")


def fit_per_group(
    points: DataFrame, group_col: str, centres: Centres, rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Fit k-means per group from shared initial centres; return the group, `id`, `x`, `y`, `n`."""
    validate_rounds(rounds)
    initial_centres = SideInput.of(centres)
    k = max(initial_centres.count(), 1)
    block_id = F.pmod(
        F.hash("id"), F.lit(math.ceil(k / initial_centres.block_rows))
    ).alias("_block")

    def build_models(assignments: DataFrame) -> DataFrame:
        new_centres = sums_to_centres(
            aggregate_cluster_sums(assignments, by=[group_col])
        )
        return (
            new_centres.groupBy(group_col, block_id)
            .agg(F.expr(_MODEL_AGG_EXPR))
            .drop("_block")
        )

    def update_models(models: DataFrame) -> DataFrame:
        if initial_centres.is_one_block:
            return build_models(_assign_by_group_model(sharded, models, k))
        return build_models(_assign_by_group_blocks(sharded, models))

    with _shard_points(
        points, group_col, *([] if initial_centres.is_one_block else ["point_id"])
    ) as sharded:
        models = truncate_lineage(
            build_models(with_nearest(sharded.rows, initial_centres))
        )
        if rounds > 1:
            models = iterate(models, update_models, rounds - 1)
    return models.select(group_col, F.inline("centres"))


def _shard_points(
    points: DataFrame, group_col: str, *extra_cols: str
) -> AbstractContextManager[ShardedRows]:
    return ShardedRows.of(points, group_col, spread_by="point_id").pinned(
        "x", "y", *extra_cols
    )


def _assign_by_group_blocks(sharded: ShardedRows, models: DataFrame) -> DataFrame:
    """Join each point to every block of its group's model and select the nearest centre."""
    candidates_by_point = sharded.join(models).groupBy(
        sharded.key, "point_id", "x", "y"
    )
    return candidates_by_point.agg(
        _get_cluster_id(F.min(_find_nearest_in_array("centres")))
    )


def _assign_by_group_model(
    sharded: ShardedRows, models: DataFrame, k: int
) -> DataFrame:
    """Add the `cluster_id` of the nearest centre in each point's group (at most `k` centres)."""
    if k * len(PLANE) > unrolled.MAX_COORDINATES:
        return sharded.join(models).select(
            "*", _get_cluster_id(_find_nearest_in_array("centres"))
        )
    id_cols = [f"_id{index}" for index in range(k)]
    exprs = [
        f"get(centres, {index}).id AS {name}" for index, name in enumerate(id_cols)
    ] + [
        f"coalesce(get(centres, {index}).{name}, double('NaN')) AS {centre_column(index, axis)}"
        for index in range(k)
        for axis, name in enumerate(PLANE)
    ]
    nearest_df = unrolled.with_nearest_centre(
        sharded.join(models.selectExpr(sharded.key, *exprs)), id_cols, PLANE
    )
    return nearest_df.selectExpr(
        "*", f"coalesce(_found_id, {NO_CLUSTER}) AS cluster_id"
    )


def _find_nearest_in_array(centres: str) -> Column:
    def to_candidate(centre: Column) -> Column:
        dist = distance(point(), point(centre.x, centre.y))
        return F.when(
            dist < math.inf, F.struct(dist.alias("distance"), centre.id.alias("id"))
        )

    return F.array_min(F.transform(centres, to_candidate))


def _get_cluster_id(nearest: Column) -> Column:
    return F.coalesce(nearest.id, F.lit(NO_CLUSTER)).alias("cluster_id")
