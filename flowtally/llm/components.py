"""Connected components of arbitrarily large graphs by iterative contraction.

In each iteration, tasks contract their local edges into stars, and every node is then linked to its
smallest neighbour, as in the large-star and small-star steps of Kiveris et al. (2014). Minima are
aggregated map-side before the shuffle, so no task ever collects a node's full adjacency list.
"""

from collections.abc import Iterable, Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.operators.skew import join_skewed
from flowtally.sources.scratch import materialize, materialized, scratch_scope

EDGE_SCHEMA = "node BIGINT, root BIGINT"
# Maximum number of edges a task holds in memory at a time.
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given `(node, root)` edges, map each `node` to its component's smallest node as `root`.

    Root nodes have no row of their own in the output.
    """
    with ExitStack() as temp_tables:
        edges_df = temp_tables.enter_context(
            materialized(edges_df.select("node", "root"))
        )
        while not _has_converged(
            stars_df := materialize(_contract_partitions(edges_df, edges_per_task))
        ):
            with temp_tables.pop_all(), scratch_scope():
                next_edges_df = _small_star(materialize(_large_star(stars_df)))
                edges_df = temp_tables.enter_context(materialized(next_edges_df))
        return stars_df


def contract_edges(
    edge_batches: Iterable[tuple[np.ndarray, np.ndarray]],
    edges_per_task: int = EDGES_PER_TASK,
) -> Iterator[pa.RecordBatch]:
    """Yield `EDGE_SCHEMA` batches with the same connectivity and at most as many edges."""
    buffer, n_buffered = [], 0
    for endpoints in edge_batches:
        buffer.append(np.stack(endpoints))
        n_buffered += len(endpoints[0])
        if n_buffered >= edges_per_task:
            yield _build_star_edges(np.concatenate(buffer, axis=1))
            buffer, n_buffered = [], 0
    if buffer:
        yield _build_star_edges(np.concatenate(buffer, axis=1))


def _contract_partitions(edges_df: DataFrame, edges_per_task: int) -> DataFrame:
    n_partitions = edges_df.count() // edges_per_task + 1
    # Range partitioning colocates most of a star, but still splits one too large for a task.
    partitioned_df = (
        edges_df.repartitionByRange(n_partitions, "root", "node")
        if n_partitions > 1
        else edges_df
    )
    return partitioned_df.coalesce(n_partitions).mapInArrow(
        lambda batches: _contract_batches(batches, edges_per_task), EDGE_SCHEMA
    )


def _contract_batches(
    batches: Iterable[pa.RecordBatch], edges_per_task: int
) -> Iterator[pa.RecordBatch]:
    edge_batches = (
        (batch["node"].to_numpy(), batch["root"].to_numpy()) for batch in batches
    )
    return contract_edges(edge_batches, edges_per_task)


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = parent != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "root": nodes[parent[is_child]]})


def _has_converged(edges_df: DataFrame) -> bool:
    """Check that each node has at most one root and that no root has a root of its own."""
    endpoints_df = edges_df.selectExpr("stack(2, node, 1, root, 0) AS (id, up)")
    node_stats_df = endpoints_df.groupBy("id").agg(
        F.max("up").alias("has_root"), F.count("*").alias("degree")
    )
    return node_stats_df.where("has_root = 1 AND degree > 1").count() == 0


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    candidates_df = edges_df.selectExpr("root AS node", "root", "1 AS n").union(
        edges_df.selectExpr("*", "0")
    )
    min_neighbours_df = candidates_df.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least"), F.sum("n").alias("n_edges")
    )
    joined_df = join_skewed(
        edges_df, min_neighbours_df.where("n_edges > 0"), "root", "n_edges"
    )
    return joined_df.selectExpr("node", "least AS root").distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to the smallest of them."""
    min_neighbours_df = edges_df.groupBy("node").agg(
        F.min("root").alias("least"), F.count("*").alias("n_edges")
    )
    joined_df = join_skewed(edges_df, min_neighbours_df, "node", "n_edges")
    return joined_df.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()
