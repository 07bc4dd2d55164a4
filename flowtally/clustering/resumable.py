"""Resumable k-means fitting with a checkpoint after each round."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.clustering.kmeans import DEFAULT_ROUNDS, cache_coordinates, run_rounds
from flowtally.clustering.nearest import Centres
from flowtally.operators.iteration import validate_rounds
from flowtally.sources.parts import PartFolder

_SAVED = "round INT, id INT, x DOUBLE, y DOUBLE, n BIGINT"


def fit_with_checkpoints(
    points: DataFrame,
    centres: Centres,
    path: str,
    rounds: int = DEFAULT_ROUNDS,
    *,
    stop_after: int | None = None,
) -> DataFrame:
    """Fit k-means, checkpoint each round's centres to `path`, and return all checkpointed centres.

    A later call with the same path resumes after the last complete checkpoint without repeating a
    round. `stop_after` ends this call after that round, so a long fit can be split into short runs.
    """
    validate_rounds(rounds)
    checkpoints = PartFolder(points.sparkSession, path)
    completed = 0
    while checkpoints.location(_checkpoint_name(completed + 1)):
        completed += 1
    if completed:
        centres = checkpoints.read(_SAVED, [_checkpoint_name(completed)])
    last_round = rounds if stop_after is None else min(rounds, stop_after)
    with cache_coordinates(points) as coordinates:
        for round_num, fitted in enumerate(
            run_rounds(coordinates, centres, last_round - completed), completed + 1
        ):
            checkpoints.add_rows(
                _checkpoint_name(round_num),
                fitted.compact.withColumn("round", F.lit(round_num)),
            )
    return checkpoints.read(_SAVED)


def _checkpoint_name(round_num: int) -> str:
    return f"round-{round_num:06d}"
