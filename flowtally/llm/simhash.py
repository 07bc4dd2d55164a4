"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

Texts are ASCII-lowercased and split into word shingles; a text shorter than the shingle size forms
a single shingle. A fingerprint bit is set if it is set in the XXH64 hash of more than half the
shingles, counting duplicates. Null, empty and blank texts have fingerprint zero, which is clustered
like any other value. Clusters are the connected components of the graph that links fingerprints
within the maximum Hamming distance.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flowtally.llm.batches import (
    texts_to_bytes,
    join_words,
    map_slices,
    split_words,
    expand_lengths,
)
from flowtally.llm.components import connected_components
from flowtally.llm.documents import doc_key, select_documents_by_key, sanitized_text
from flowtally.llm.popcount_join import find_near_duplicate_edges
from flowtally.operators.skew import join_skewed
from flowtally.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 2**18


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, the 64-bit `fingerprint` and `component_id` for each row.

    `component_id` is the smallest `doc_id` in the cluster, or null if all its ids are null.
    Clustering depends only on text, so rows that share an id may end up in different clusters.
    """
    clusters = _classes(docs, shingle_words, max_distance)
    return clusters.selectExpr(
        "doc_key.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per cluster, choosing the smallest `doc_id`."""
    representatives = _find_cluster_representatives(
        _fingerprint_docs(docs, shingle_words), max_distance
    )
    return select_documents_by_key(
        docs, representatives.where("is_root").selectExpr("leader AS doc_key")
    )


def compute_fingerprints(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """Compute the SimHash fingerprint of each text as a signed 64-bit integer."""
    words, word_offsets = split_words(pc.ascii_lower(texts))
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_idx, shingle_idx = expand_lengths(n_shingles)
    starts = word_offsets[text_idx] + shingle_idx
    ends = np.minimum(starts + shingle_words, word_offsets[text_idx + 1])
    # Join all words with spaces so that each shingle is a contiguous byte range.
    joined = texts_to_bytes(join_words(words, np.array([0, len(words)])))[0].tobytes()
    word_starts = texts_to_bytes(words)[1] + np.arange(len(words) + 1)
    hashes = _hash_byte_ranges(joined, word_starts[starts], word_starts[ends] - 1)
    return _bitwise_majority(hashes, n_shingles).view(np.int64)


def _hash_byte_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = np.empty(len(starts), np.uint64)
    for offset in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch = slice(offset, offset + _SHINGLE_BATCH_SIZE)
        shingles = [
            data[a:b] for a, b in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        hashes[batch] = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
    return hashes


def _bitwise_majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each consecutive group of hashes, return the bits set in more than half of them."""
    result = np.zeros(len(counts), np.uint64)
    non_empty = np.flatnonzero(counts)
    starts = (np.cumsum(counts) - counts)[non_empty]
    for bit in np.arange(64, dtype=np.uint64):
        votes = np.add.reduceat(hashes >> bit & np.uint64(1), starts)
        result[non_empty] |= (2 * votes > counts[non_empty]).astype(np.uint64) << bit
    return result


def _fingerprint_docs(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError(f"a shingle needs a word, not {shingle_words}")
    texts = docs.select(doc_key(), sanitized_text())
    return materialize(
        map_slices(
            texts,
            lambda batch: [compute_fingerprints(batch, shingle_words)],
            "fingerprint BIGINT",
        )
    )


def _classes(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    fingerprints = _fingerprint_docs(docs, shingle_words)
    return join_skewed(
        fingerprints,
        _find_cluster_representatives(fingerprints, max_distance),
        "fingerprint",
        "n_rows",
    )


def _find_cluster_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct `fingerprint` to the key of its cluster's representative (`leader`).

    Exactly one row per cluster has `is_root` set.
    """
    sort_key = F.struct(F.isnull("doc_key.doc_id").alias("lacks_id"), "doc_key")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n_rows")
        )
    )
    components = connected_components(
        find_near_duplicate_edges(distinct.select("fingerprint"), max_distance)
    )
    members = distinct.join(components, F.col("fingerprint") == F.col("node"), "left")
    members = materialize(
        members.withColumn("root", F.coalesce("root", "fingerprint")).drop("node")
    )
    clusters = members.groupBy("root").agg(
        F.min("first")["doc_key"].alias("leader"), F.count("*").alias("n_members")
    )
    return join_skewed(members, clusters, "root", "n_members").selectExpr(
        "fingerprint", "n_rows", "leader", "fingerprint = root AS is_root"
    )
