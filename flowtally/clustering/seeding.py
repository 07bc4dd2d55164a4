"""Centre initialization for k-means. Points must be valid and have a `point_id`."""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from flowtally.clustering.kmeans import run_rounds, with_cluster_sse
from flowtally.clustering.nearest import with_nearest
from flowtally.clustering.search import build_searcher
from flowtally.functions.chance import deterministic_uniform
from flowtally.sources.collection import from_collection
from flowtally.sources.scratch import cached

Position = tuple[float, float]

# Each candidate sampling pass draws max(2k, _MIN_SAMPLE_SIZE) points.
_SAMPLING_PASSES = 3
_MIN_SAMPLE_SIZE = 128

# Search budget for selecting initial centres from the weighted candidates.
_RESTARTS = 12
_SUMMARY_ROUNDS = 15
_LOCAL_TRIALS = 4
# Beyond this many centres, select them in batches so the cost is not quadratic in k.
_MAX_PICKS = 64


def farthest_first(points: DataFrame, k: int) -> DataFrame:
    """Select up to `k` points by farthest-first traversal.

    Starts from the point with the lowest `point_id`, which also breaks ties. Returns `id`,
    `point_id`, `x`, `y` and `gap`, the distance to the nearest previously selected point.
    """
    _validate_k(k)
    selected = []
    with cached(points.select("point_id", "x", "y")) as candidates:
        while len(selected) < k:
            farthest = _find_farthest_point(
                candidates, [(row.x, row.y) for row in selected]
            )
            if farthest is None:
                break
            selected.append(farthest)
    return from_collection(
        points.sparkSession,
        [(centre_id, *row) for centre_id, row in enumerate(selected, start=1)],
        "id INT, point_id BIGINT, x DOUBLE, y DOUBLE, gap DOUBLE",
    )


def fit_with_auto_init(
    points: DataFrame, k: int, rounds: int = 4, seed: int = 0
) -> DataFrame:
    """Fit `k` centres, or one per distinct position if there are fewer, numbered in (x, y) order.

    As in k-means|| (Bahmani et al., 2012), a few passes sample candidates that cover the points.
    Weighted by their assigned point counts, they form an O(k) summary on which many initializations
    can be tried cheaply. The best is then refined on all points. Every returned centre has an
    `n` of at least 1 and includes its `sse`.
    """
    _validate_k(k)
    spark = points.sparkSession
    with cached(points.select("point_id", "x", "y")) as cached_points:
        candidates = _create_centres_df(
            spark, _sample_candidates(cached_points, k, seed)
        )
        summary = next(run_rounds(cached_points, candidates, 1))
        positions = _select_initial_centres(spark, list(summary.rows()), k, seed)
        for fitted in run_rounds(
            cached_points, _create_centres_df(spark, positions), rounds
        ):
            positions = [(row.x, row.y) for row in fitted.rows()]
        return _reseed_empty_clusters(cached_points, positions, k)


def _validate_k(k: int) -> None:
    if k < 0:
        raise ValueError(f"the number of centres cannot be {k}")


def _create_centres_df(spark: SparkSession, positions: list[Position]) -> DataFrame:
    centres = [
        (centre_id, x, y) for centre_id, (x, y) in enumerate(sorted(positions), start=1)
    ]
    return from_collection(spark, centres, "id INT, x DOUBLE, y DOUBLE")


def _exclude_positions(points: DataFrame, positions: list[Position]) -> DataFrame:
    assigned_df = with_nearest(
        points, _create_centres_df(points.sparkSession, positions)
    )
    return assigned_df.where(F.col("distance") > 0).drop("cluster_id")


def _find_farthest_point(points: DataFrame, positions: list[Position]) -> Row | None:
    if not positions:
        return points.withColumn("distance", F.lit(None)).orderBy("point_id").first()
    return (
        _exclude_positions(points, positions)
        .orderBy(F.desc("distance"), "point_id")
        .first()
    )


def _sample_candidates(points: DataFrame, k: int, seed: int) -> list[Position]:
    """Sample candidate centres, weighting points by squared distance to the nearest earlier candidate."""
    candidates: set[Position] = set()
    for pass_num in count(1):
        # Taking the smallest exponential variates, each divided by its weight, gives a weighted sample.
        log_variate = F.log(-F.log(deterministic_uniform("point_id", seed + pass_num)))
        if candidates:
            sorted_df = _exclude_positions(points, list(candidates)).orderBy(
                log_variate - 2 * F.log("distance")
            )
        else:
            sorted_df = points.orderBy(log_variate)
        sample = sorted_df.select("x", "y").take(max(2 * k, _MIN_SAMPLE_SIZE))
        candidates.update(map(tuple, sample))
        if not sample or (pass_num >= _SAMPLING_PASSES and len(candidates) >= k):
            return list(candidates)


def _select_initial_centres(
    spark: SparkSession, summary: list[Row], k: int, seed: int
) -> list[Position]:
    """Fit the summary several times in Spark tasks and return the centres with the lowest error."""
    summary = sorted((row.x, row.y, row.n) for row in summary)
    if not 0 < k < len(summary):
        return [(x, y) for x, y, _ in summary[:k]]
    matrix = np.array(summary)

    @F.udf("error DOUBLE, centres ARRAY<ARRAY<DOUBLE>>", useArrow=False)
    def run_trial(trial_id: int) -> tuple[float, list[list[float]]]:
        return _fit_summary(
            matrix[:, :2], matrix[:, 2], k, np.random.default_rng([seed, trial_id])
        )

    trials = spark.range(_RESTARTS).select(run_trial("id").alias("trial"))
    return list(map(tuple, trials.agg(F.min("trial")).first()[0].centres))


def _fit_summary(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, list[list[float]]]:
    """Run weighted k-means with greedy k-means++ initialization, returning the error and centres."""
    selected = []
    sq_dists = np.full(len(points), np.inf)
    sampling_weights = weights
    while len(selected) < k and sampling_weights.sum() > 0:
        batch_size = min(k // _MAX_PICKS + 1, k - len(selected), len(selected) + 1)
        trials = rng.choice(
            len(points),
            size=(_LOCAL_TRIALS, batch_size),
            p=sampling_weights / sampling_weights.sum(),
        )
        trial_sq_dists = np.minimum(
            sq_dists,
            [build_searcher(points[trial])(points)[1] ** 2 for trial in trials],
        )
        best = (trial_sq_dists @ weights).argmin()
        selected.extend(np.unique(trials[best]))
        sq_dists = trial_sq_dists[best]
        sampling_weights = trial_sq_dists[best] * weights
    centres = points[selected]
    for _ in range(_SUMMARY_ROUNDS):
        nearest, distance = build_searcher(centres)(points)
        sum_weight, sum_x, sum_y = (
            np.bincount(nearest, weights * value) for value in (1, *points.T)
        )
        centres = (
            np.column_stack([sum_x, sum_y])[sum_weight > 0]
            / sum_weight[sum_weight > 0, None]
        )
    return float(weights @ distance**2), centres.tolist()


def _reseed_empty_clusters(
    points: DataFrame, positions: list[Position], k: int
) -> DataFrame:
    """Reseed empty clusters at the farthest points until `k` are non-empty or no candidates remain."""
    spark = points.sparkSession
    while True:
        cluster_stats = with_cluster_sse(
            _create_centres_df(spark, positions), points
        ).where("n > 0")
        non_empty = sorted(cluster_stats.select("x", "y", "n", "sse").take(k))
        positions = [(row.x, row.y) for row in non_empty]
        farthest = (
            _find_farthest_point(points, positions) if len(non_empty) < k else None
        )
        if farthest is None:
            rows = [
                (centre_id, *row) for centre_id, row in enumerate(non_empty, start=1)
            ]
            return from_collection(
                spark, rows, "id INT, x DOUBLE, y DOUBLE, n BIGINT, sse DOUBLE"
            )
        positions.append((farthest.x, farthest.y))
