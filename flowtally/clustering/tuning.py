"""Diagnostics for tuning the number of rounds, the number of clusters and the initialization."""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowtally.clustering.kmeans import (
    DEFAULT_ROUNDS,
    sums_to_centres,
    cache_coordinates,
    aggregate_cluster_sums,
    sum_squared_errors,
)
from flowtally.clustering.nearest import NO_CLUSTER, CentreBlock, Centres, with_nearest
from flowtally.clustering.search import to_matrix, build_searcher
from flowtally.operators.iteration import validate_rounds
from flowtally.operators.side_input import SideInput
from flowtally.session import settings
from flowtally.sources.collection import from_collection

# Errors within this factor of the minimum differ only by rounding and are treated as tied for best.
_TIE_TOLERANCE_FACTOR = 1.000001

# Spark checks the Arrow batch size after every row, which for two doubles costs more than the search.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}

_SUM_COLUMNS = ("n", "sum_x", "sum_y", "sse")


def compute_round_history(
    points: DataFrame, centres: Centres, rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Return each round's non-empty cluster count, starting SSE and number of reassigned points.

    Previous assignments are recomputed from the previous centres, which is far cheaper than
    storing an assignment per point and joining it back.
    """
    validate_rounds(rounds)
    history = []
    previous = None
    current = SideInput.of(centres)
    with cache_coordinates(points) as coordinates:
        for round_num in range(1, rounds + 1):
            assigned_df, is_reassigned = with_nearest(coordinates, current), F.lit(
                False
            )
            if previous:
                assigned_df = with_nearest(
                    assigned_df, previous, label="was", distance="was_distance"
                )
                is_reassigned = F.col("was") != F.col("cluster_id")
            sums = aggregate_cluster_sums(
                assigned_df,
                sum_squared_errors(),
                F.count_if(is_reassigned).alias("n_moved"),
            )
            updated = SideInput(sums_to_centres(sums))
            sse = sum((row.sse or 0.0 for row in updated.rows()), 0.0)
            n_moved = sum(row.n_moved for row in updated.rows()) if previous else None
            history.append((round_num, updated.count(), sse, n_moved))
            previous, current = current, updated
    schema = "round INT, n_clusters BIGINT, sse DOUBLE, n_moved BIGINT"
    return from_collection(points.sparkSession, history, schema)


def compare_initializations(
    points: DataFrame, initial_centres: Centres, rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Fit each `set_name` of initial centres and flag the lowest SSE among sets with the same initial k.

    All sets are fitted together, so the points are scanned once per round for any number of sets.
    """
    validate_rounds(rounds)
    initial_centres = models = SideInput.of(initial_centres)
    with cache_coordinates(points) as coordinates, settings(
        points.sparkSession, _ARROW_BATCH_CONF
    ):
        for _ in range(rounds):
            models = SideInput(sums_to_centres(_aggregate_per_set(coordinates, models)))
        errors = SideInput(_aggregate_per_set(coordinates, models))
    metric_dfs = [
        initial_centres.frame.select("set_name", "id"),
        models.frame.select("set_name", F.col("id").alias("final_id")),
        errors.frame.select("set_name", "sse"),
    ]
    min_sse = F.min("sse").over(Window.partitionBy("k_start"))
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
        )
        .groupBy("set_name")
        .agg(
            F.count_distinct("id").alias("k_start"),
            F.count("final_id").alias("k_final"),
            F.coalesce(F.sum("sse"), F.lit(0.0)).alias("sse"),
        )
        .withColumn("best", F.col("sse") <= _TIE_TOLERANCE_FACTOR * min_sse)
    )


def _aggregate_per_set(points: DataFrame, models: SideInput) -> DataFrame:
    """Compute per-cluster sums and SSE for each set of centres."""
    if models.is_one_block:
        return _aggregate_single_pass(points, models)
    per_set_dfs = (
        aggregate_cluster_sums(
            with_nearest(points, models.frame.where(F.col("set_name") == name)),
            sum_squared_errors(),
        ).withColumn("set_name", F.lit(name))
        for name in {row.set_name for row in models.rows()}
    )
    return reduce(DataFrame.unionByName, per_set_dfs)


def _aggregate_single_pass(points: DataFrame, models: SideInput) -> DataFrame:
    centres_by_set = defaultdict(list)
    for row in models.rows():
        centres_by_set[row.set_name].append(row)
    blocks = {name: CentreBlock.of(rows) for name, rows in centres_by_set.items()}
    searchers = [
        (name, ids, build_searcher(positions))
        for name, (ids, positions) in blocks.items()
    ]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Each set has one extra slot for points that have no nearest centre.
        totals = [
            np.zeros((len(_SUM_COLUMNS), len(ids) + 1)) for _, ids, _ in searchers
        ]
        for batch in batches:
            matrix = to_matrix(batch.columns)
            for (_, ids, search), total in zip(searchers, totals):
                slot, distance = search(matrix)
                is_unassigned = np.isinf(distance)
                slot[is_unassigned], distance[is_unassigned] = len(ids), 0
                for sums, values in zip(total, (None, *matrix.T, distance * distance)):
                    sums += np.bincount(slot, values, len(sums))
        for (name, ids, _), total in zip(searchers, totals):
            cluster_ids = np.append(ids, np.int32(NO_CLUSTER))
            columns = [
                [name] * len(cluster_ids),
                cluster_ids,
                total[0].astype(np.int64),
                *total[1:],
            ]
            yield pa.record_batch(columns, ["set_name", "cluster_id", *_SUM_COLUMNS])

    schema = "set_name STRING, cluster_id INT, n BIGINT, sum_x DOUBLE, sum_y DOUBLE, sse DOUBLE"
    return (
        points.mapInArrow(aggregate_partition, schema)
        .where(F.col("n") > 0)
        .groupBy("set_name", "cluster_id")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    )
