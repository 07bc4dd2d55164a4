"""K-means for high-dimensional vectors.

A vector is either dense (an array of numbers) or sparse (an array of `(index, weight)` structs).
Tasks process Arrow batches with matrix multiplication and emit one partial sum per centre and
iteration. A model too large to ship to tasks stays in shared storage and is read block by block.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.clustering.kmeans import DEFAULT_ROUNDS
from flowtally.clustering.nearest import NO_CLUSTER
from flowtally.clustering.search import find_nearest_by_matmul
from flowtally.operators.iteration import validate_rounds
from flowtally.operators.ranking import rank_all
from flowtally.operators.side_input import SideRows
from flowtally.sources.scratch import cached, materialize

# Maximum number of model values (centres times dimensions) a task holds in memory: 64 MiB.
MAX_MODEL_NUMBERS = 2**23


class _Model(NamedTuple):
    ids: np.ndarray
    centres: np.ndarray


# Represents a model of any size. Each call returns a fresh iterable over the model's blocks.
_BlockLoader = Callable[[], Iterable[_Model]]

_SUMS_SCHEMA = "id INT, axis BIGINT, n BIGINT, total DOUBLE"


def valid_or_null(vector_col: str, dimensions: int) -> Column:
    """Return the vector if it consists of exactly `dimensions` finite numbers, otherwise null."""
    # A null element makes the NaN check evaluate to null, so that vector is rejected too.
    is_valid = (
        (F.size(vector_col) == dimensions)
        & ~F.array_contains(vector_col, math.nan)
        & (F.array_min(vector_col) > -math.inf)
        & (F.array_max(vector_col) < math.inf)
    )
    return F.when(is_valid, F.col(vector_col))


def cluster_vectors(
    df: DataFrame, key_col: str, dimensions: int, k: int, rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Cluster the `vector` column and add each row's `cluster_id` and `distance`.

    The initial centres are the `k` vectors with the lowest keys, numbered from 1. Rows with a null
    vector are excluded from fitting, and get `NO_CLUSTER` and a null distance.
    """
    validate_rounds(rounds)
    if k < 1 or dimensions < 1:
        raise ValueError("at least one centre and one dimension are needed")
    fit = _fit_single_block if k * dimensions <= MAX_MODEL_NUMBERS else _fit_in_blocks
    with cached(
        df.where(F.col("vector").isNotNull()).select(key_col, "vector")
    ) as non_null_df:
        load_blocks = fit(non_null_df.toDF("key", "vector"), dimensions, k, rounds)
    return df.select(
        "*", F.inline(F.array(_nearest_centre_column(load_blocks, dimensions)))
    )


def _fit_single_block(
    present: DataFrame, dimensions: int, k: int, rounds: int
) -> _BlockLoader:
    initial_centres = _to_matrix(
        present.orderBy("key").limit(k).toArrow()["vector"], dimensions
    )
    model = _Model(
        np.arange(1, len(initial_centres) + 1, dtype=np.int32), initial_centres
    )
    for _ in range(rounds if len(initial_centres) else 0):
        model = _update_centres(present.select("vector"), model)
    return lambda: [model]


def _fit_in_blocks(
    present: DataFrame, dimensions: int, k: int, rounds: int
) -> _BlockLoader:
    def materialize_model(model_df: DataFrame) -> _BlockLoader:
        side_input = SideRows(
            materialize(model_df), 0, batch_rows=max(MAX_MODEL_NUMBERS // dimensions, 1)
        )
        return lambda: (
            _Model(batch["id"].to_numpy(), _to_matrix(batch["vector"], dimensions))
            for batch in (
                unsorted_batch.sort_by("id") for unsorted_batch in side_input.batches()
            )
        )

    ranked_df = rank_all(present.withColumn("n", F.lit(1)), ["key"], "n")
    load_blocks = materialize_model(
        ranked_df.where(F.col("rank") <= k).selectExpr("int(rank) AS id", "vector")
    )
    vector_agg = F.expr("sort_array(collect_list(struct(axis, mean))).mean AS vector")
    for _ in range(rounds):
        sums_df = _compute_partial_sums(
            present.select("vector"), load_blocks, dimensions
        )
        load_blocks = materialize_model(
            _compute_means(sums_df).groupBy("id").agg(vector_agg)
        )
    return load_blocks


def _update_centres(vectors_df: DataFrame, model: _Model) -> _Model:
    ids, centres = model
    k, dimensions = centres.shape

    def sum_by_cluster(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(k, np.int64)
        sums = np.zeros(centres.shape)
        for batch in batches:
            matrix = _to_matrix(batch.column(0), dimensions)
            nearest = find_nearest_by_matmul(matrix, centres)
            counts += np.bincount(nearest, minlength=k)
            for centre in np.unique(nearest):
                sums[centre] += matrix[nearest == centre].sum(axis=0)
        yield _to_sums_batch(ids[counts > 0], counts[counts > 0], sums[counts > 0])

    means = _compute_means(
        vectors_df.mapInArrow(sum_by_cluster, _SUMS_SCHEMA)
    ).toArrow()
    means = means.sort_by([("id", "ascending"), ("axis", "ascending")])
    return _Model(
        means["id"].to_numpy()[::dimensions],
        means["mean"].to_numpy().reshape(-1, dimensions),
    )


def _compute_partial_sums(
    vectors_df: DataFrame, load_blocks: _BlockLoader, dimensions: int
) -> DataFrame:
    def sum_by_cluster(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _to_matrix(batch.column(0), dimensions)
            ids, nearest = np.unique(
                _assign_nearest(matrix, load_blocks)[0], return_inverse=True
            )
            sums = np.zeros((len(ids), dimensions))
            np.add.at(sums, nearest, matrix)
            yield _to_sums_batch(ids, np.bincount(nearest), sums)

    return vectors_df.mapInArrow(sum_by_cluster, _SUMS_SCHEMA)


def _to_sums_batch(
    ids: np.ndarray, counts: np.ndarray, sums: np.ndarray
) -> pa.RecordBatch:
    dimensions = sums.shape[1]
    return pa.record_batch(
        {
            "id": ids.repeat(dimensions),
            "axis": np.tile(np.arange(dimensions), len(ids)),
            "n": counts.repeat(dimensions),
            "total": sums.ravel(),
        }
    )


def _compute_means(sums_df: DataFrame) -> DataFrame:
    return sums_df.groupBy("id", "axis").agg(F.expr("sum(total) / sum(n) AS mean"))


def _assign_nearest(
    matrix: np.ndarray, load_blocks: _BlockLoader
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest centre id and distance, breaking ties by lowest id."""
    labels = np.full(len(matrix), NO_CLUSTER, np.int32)
    min_distances = np.zeros(len(matrix))
    for ids, centres in load_blocks():
        nearest = find_nearest_by_matmul(matrix, centres)
        candidate_ids = ids[nearest]
        distances = np.linalg.norm(matrix - centres[nearest], axis=1)
        is_better = (
            (labels == NO_CLUSTER)
            | (distances < min_distances)
            | (distances == min_distances) & (candidate_ids < labels)
        )
        labels[is_better], min_distances[is_better] = (
            candidate_ids[is_better],
            distances[is_better],
        )
    return labels, min_distances


def _nearest_centre_column(load_blocks: _BlockLoader, dimensions: int) -> Column:
    @F.arrow_udf("cluster_id INT, distance DOUBLE")
    def assign_clusters(vectors: pa.Array) -> pa.Array:
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        labels = np.full(len(vectors), NO_CLUSTER, np.int32)
        distances = np.zeros(len(vectors))
        if is_valid.any():
            matrix = _to_matrix(vectors.drop_null(), dimensions)
            labels[is_valid], distances[is_valid] = _assign_nearest(matrix, load_blocks)
        return pa.StructArray.from_arrays(
            [labels, pa.array(distances, mask=~is_valid)], ["cluster_id", "distance"]
        )

    return assign_clusters("vector")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    elements = vectors.flatten()
    if not pa.types.is_struct(elements.type):
        return elements.to_numpy().astype(float, copy=False).reshape(-1, dimensions)
    matrix = np.zeros((len(vectors), dimensions))
    row_indices = np.arange(len(vectors)).repeat(vectors.value_lengths().to_numpy())
    matrix[row_indices, elements.field("index").to_numpy()] = elements.field(
        "weight"
    ).to_numpy()
    return matrix
