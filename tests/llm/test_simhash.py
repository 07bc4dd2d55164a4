"""Tests for SimHash, the grid range join and connected components against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flowtally.llm import queries
from flowtally.llm.components import EDGE_SCHEMA, connected_components
from flowtally.llm.popcount_join import (
    N_AXES,
    embed_fingerprint,
    grid_layouts,
    find_near_duplicate_edges,
)
from flowtally.llm.simhash import drop_near_duplicates
from flowtally.session import settings
from tests.comparing import assert_same_rows


def compute_simhash(text):
    words = text.encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    distinct = set(fingerprints)
    pairs = ((a, b) for a in distinct for b in distinct)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def find_component_roots(edges):
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def build_star_edges(edges):
    return {
        node: root for node, root in find_component_roots(edges).items() if node != root
    }


def signed(value):
    return value - (value >> 63 << 64)


def test_report_and_deduplicated_rows_match_brute_force(spark, corpus):
    fingerprints = [(doc_id, compute_simhash(text)) for doc_id, text in corpus.filled]
    roots = find_component_roots(
        find_near_duplicate_pairs([value for _, value in fingerprints], 3)
    )
    min_id_by_root = {}
    for doc_id, value in sorted(
        fingerprints, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        min_id_by_root.setdefault(roots[value], doc_id)
    assert_same_rows(
        queries.near_duplicate_report(spark, corpus.folder),
        [
            (doc_id, f"{value:016x}", min_id_by_root[roots[value]])
            for doc_id, value in fingerprints
        ],
    )
    documents_df = queries.read_documents(spark, corpus.folder)
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.dtypes == documents_df.dtypes
    assert_same_rows(
        deduped_df.select("doc_id"), [(doc_id,) for doc_id in min_id_by_root.values()]
    )


@pytest.mark.parametrize(
    "max_distance, layout, block_points",
    [(3, 0, 256), (3, 0, 3), (3, 1, 8), (1, 0, 8), (6, 0, 8)],
)
def test_grid_join_components_match_brute_force(
    table, max_distance, layout, block_points
):
    rng, fingerprints = random.Random(max_distance), {0, 1, 2**64 - 1, 2**63 - 1}

    def flip_bits(value, n_bits, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), n_bits))

    for base in [rng.getrandbits(64) for _ in range(400)]:
        n_flips = rng.randint(max(max_distance - 1, 1), max_distance + 1)
        fingerprints |= {base, flip_bits(base, n_flips)}
    fingerprints |= {
        flip_bits(base, rng.randint(0, 9), bit_width=20) for _ in range(300)
    }
    fingerprints = list(map(signed, fingerprints))
    fingerprints_df = table("fingerprint BIGINT", [(value,) for value in fingerprints])
    edges_df = find_near_duplicate_edges(
        fingerprints_df, max_distance, grid_layouts(max_distance)[layout], block_points
    )
    assert build_star_edges(edges_df.collect()) == build_star_edges(
        find_near_duplicate_pairs(fingerprints, max_distance)
    )


@pytest.mark.parametrize("max_distance", range(7))
def test_every_layout_has_a_grid_with_at_most_one_bit_flip(max_distance):
    flipped_axes = np.random.default_rng(0).integers(
        N_AXES, size=(20_000, max_distance)
    )
    for grids in grid_layouts(max_distance):
        assert (
            np.min(
                [np.isin(flipped_axes, axes).sum(axis=1) for axes in grids], axis=0
            ).max()
            <= 1
        )


def test_embedding_encodes_segment_popcounts(spark):
    fingerprints_df = spark.range(200).select(F.xxhash64("id").alias("value"))
    for value, point in fingerprints_df.select(
        "value", embed_fingerprint(F.col("value"))
    ).collect():
        for shift in range(0, 64, 2):
            assert point >> shift & 3 == 2 ** (value >> shift & 3).bit_count() - 1


@pytest.mark.parametrize("task_edges", [60, 10_000])
def test_connected_components_on_path_and_star_graphs(table, task_edges):
    nodes = random.Random(0).sample(range(-500, 500), 400)
    edges = [
        *zip(nodes[:150], nodes[1:151]),
        *((nodes[200], node) for node in nodes[200:330]),
    ]
    edges += zip(nodes[340::2], nodes[341::2])
    components_df = connected_components(table(EDGE_SCHEMA, edges), task_edges)
    assert_same_rows(components_df, build_star_edges(edges).items())


def test_drop_near_duplicates_shuffles_texts_once(spark, docs, capsys):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        drop_near_duplicates(docs("a b c", "a b c", "d e f")).explain("formatted")
    plan_nodes = capsys.readouterr().out.split("\n\n")
    assert sum(") Exchange\n" in node and "doc#" in node for node in plan_nodes) == 1
