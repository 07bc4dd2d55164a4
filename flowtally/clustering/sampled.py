"""Low-cost k-means refitting that iterates over a weighted sample of the points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.clustering.kmeans import (
    DEFAULT_ROUNDS,
    sums_to_centres,
    with_cluster_sse,
)
from flowtally.clustering.nearest import Centres, get_assigned_points
from flowtally.functions.chance import deterministic_uniform
from flowtally.operators.iteration import validate_rounds
from flowtally.operators.side_input import SideInput
from flowtally.sources.scratch import cached


def fit_sampled(
    points: DataFrame,
    centres: Centres,
    rounds: int = DEFAULT_ROUNDS,
    *,
    fraction: float = 0.1,
    min_points: int = 5000,
    seed: int = 0,
) -> DataFrame:
    """Fit k-means on about `fraction` of the points, which must be valid and have a `point_id`.

    The sample is drawn once and cached to avoid a full table scan per round. The centres are
    returned with `n` and `sse` computed over all points.
    """
    validate_rounds(rounds)
    centres = SideInput.of(centres)
    weight = F.col("weight")
    weighted_sums = [
        F.sum(weight).alias("n"),
        F.sum(weight * F.col("x")).alias("sum_x"),
        F.sum(weight * F.col("y")).alias("sum_y"),
    ]
    with cached(
        draw_weighted_sample(points, centres, fraction, min_points, seed)
    ) as sample:
        for _ in range(rounds):
            sums = (
                get_assigned_points(sample, centres)
                .groupBy("cluster_id")
                .agg(*weighted_sums)
            )
            centres = SideInput(sums_to_centres(sums))
    return with_cluster_sse(centres, points)


def draw_weighted_sample(
    points: DataFrame, centres: Centres, fraction: float, min_points: int, seed: int
) -> DataFrame:
    """Return an importance sample with `x`, `y` and `weight`, the inverse inclusion probability.

    The probability is half uniform and half proportional to the squared distance to the nearest
    centre, so that outliers that can dominate the error are not missed. It has a lower bound that
    yields a sample of at least roughly `min_points`.
    """
    assigned_df = get_assigned_points(points, centres)
    sq_dist = F.col("distance") * F.col("distance")
    n, mean_sq_dist = assigned_df.agg(F.count("*"), F.avg(sq_dist)).first()
    importance = (1 + sq_dist / mean_sq_dist) / 2 if mean_sq_dist else F.lit(1.0)
    probability = F.least(
        F.greatest(fraction * importance, F.lit(min_points / max(n, 1))), F.lit(1.0)
    )
    return assigned_df.where(
        deterministic_uniform("point_id", seed) < probability
    ).select("x", "y", (1 / probability).alias("weight"))
