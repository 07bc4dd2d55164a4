"""Find candidate duplicate spans in a corpus using winnowing.

A window's anchor is the minimum hash of its word n-grams (Schleimer et al., 2003). Identical
windows share an anchor, and adjacent windows usually do. Each text therefore splits into runs of
windows with the same anchor, and a run whose anchor occurs only once cannot be a duplicate.

There is roughly one run per five words, too many to shuffle individually, so texts are grouped into
blocks. Each block pre-aggregates its anchor counts and sends one request to each anchor bucket,
which sums the counts and responds with the totals. An anchor appears at most once per request,
regardless of its frequency.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from flowtally.llm import batches as arrays
from flowtally.sources.scratch import materialize, materialized

DOC_KEY_FIELD = "doc_key STRUCT<doc_id: BIGINT, text_hash: BIGINT>"

_ANCHORED_SCHEMA = (
    f"{DOC_KEY_FIELD}, block BIGINT, anchors ARRAY<BIGINT>, n_windows ARRAY<INT>"
)
_RESPONSE_SCHEMA = "block BIGINT, anchors ARRAY<BIGINT>, counts ARRAY<BIGINT>"
_REQUEST_SCHEMA = f"bucket INT, {_RESPONSE_SCHEMA}"
_RUNS_SCHEMA = f"{DOC_KEY_FIELD}, runs ARRAY<STRUCT<anchor: BIGINT, start: INT, n_windows: INT, count: BIGINT>>"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_shared_runs(texts_df: DataFrame, width: int, block_anchors: int) -> DataFrame:
    """Return each `doc_key` with its `runs` of `width`-word windows whose anchor is not unique.

    Each run holds its `anchor`, the `start` of its first window, its `n_windows`, and the `count`
    of runs with that anchor. A task holds about `block_anchors` anchors in memory at a time.
    """
    compute_anchors = partial(
        _compute_anchors, width=width, block_anchors=block_anchors
    )
    with materialized(
        arrays.map_batches(texts_df, compute_anchors, _ANCHORED_SCHEMA)
    ) as anchors_df:
        n_anchors = anchors_df.agg(F.sum(F.size("n_windows"))).first()[0] or 0
        n_buckets = (
            n_anchors // block_anchors
            + texts_df.sparkSession.sparkContext.defaultParallelism
        )
        requests_df = arrays.map_batches(
            anchors_df.select("block", "anchors"),
            lambda batches: _build_count_requests(batches, n_buckets),
            _REQUEST_SCHEMA,
        )
        responses_df = arrays.group_round_robin(
            requests_df, "bucket", n_buckets
        ).applyInArrow(_count_shared_anchors, _RESPONSE_SCHEMA)
        cogrouped = anchors_df.groupBy("block").cogroup(responses_df.groupBy("block"))
        shared_runs_df = cogrouped.applyInArrow(
            _select_shared_runs, _RUNS_SCHEMA
        ).where(F.size("runs") > 0)
        return materialize(shared_runs_df.dropDuplicates(["doc_key"]))


def _compute_anchors(
    batches: Iterable[pa.RecordBatch], width: int, block_anchors: int
) -> Iterator[pa.RecordBatch]:
    first_block_id = TaskContext.get().partitionId() << 32
    anchor_offset = 0
    for batch_slice in arrays.slice_batches(batches):
        anchors, n_windows, offsets = _runs(batch_slice["text"], width)
        yield pa.record_batch(
            {
                "doc_key": batch_slice["doc_key"],
                "block": first_block_id
                + (anchor_offset + offsets[:-1]) // block_anchors,
                "anchors": arrays.to_list_array(anchors, offsets),
                "n_windows": arrays.to_list_array(n_windows, offsets),
            }
        )
        anchor_offset += len(anchors)


def _runs(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's anchor and window count, and each text's offset into the runs."""
    # Shorter n-grams would repeat by chance, and longer ones would produce short runs.
    ngram_size = (width + 2) // 3
    words, offsets = arrays.split_words(texts)
    n_windows = np.maximum(np.diff(offsets) - width + 1, 0)
    row_indices, window_starts = arrays.expand_lengths(n_windows)
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]
    ngram_hashes = _rolling_reduce(
        word_hashes, ngram_size, lambda acc, x: acc * _ODD_MULTIPLIER + x
    )
    anchors = _rolling_reduce(ngram_hashes, width - ngram_size + 1, np.minimum)[
        offsets[row_indices] + window_starts
    ]
    run_starts = np.flatnonzero(arrays.run_starts(anchors) | (window_starts == 0))
    # Split long runs, since periodic text could keep the same anchor indefinitely.
    _, positions = arrays.expand_lengths(np.diff(run_starts, append=len(row_indices)))
    run_starts = np.flatnonzero(positions % width == 0)
    run_lengths = np.diff(run_starts, append=len(row_indices)).astype(np.int32)
    return (
        anchors[run_starts].view(np.int64),
        run_lengths,
        run_starts.searchsorted(arrays.lengths_to_offsets(n_windows)),
    )


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values with `combine`."""
    n_results = max(len(values) - width + 1, 0)
    return reduce(
        combine, (values[offset : offset + n_results] for offset in range(width))
    )


def _build_count_requests(
    batches: Iterable[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        for start, end in pairwise(arrays.run_offsets(block_ids)):
            local_anchors = batch["anchors"][start:end].flatten().to_numpy()
            anchors, counts = np.unique(local_anchors, return_counts=True)
            buckets = (anchors % n_buckets).astype(np.int32)
            order = np.argsort(buckets)
            offsets = arrays.run_offsets(buckets[order])
            yield pa.record_batch(
                {
                    "bucket": buckets[order[offsets[:-1]]],
                    "block": np.full(len(offsets) - 1, block_ids[start]),
                    "anchors": arrays.to_list_array(anchors[order], offsets),
                    "counts": arrays.to_list_array(counts[order], offsets),
                }
            )


def _count_shared_anchors(questions: pa.Table) -> pa.Table:
    anchors, offsets = arrays.flatten_list_array(questions["anchors"])
    counts = arrays.flatten_list_array(questions["counts"])[0]
    inverse_indices = np.unique(anchors, return_inverse=True)[1]
    totals = np.bincount(inverse_indices, counts).astype(np.int64)[inverse_indices]
    is_shared = totals > 1
    offsets = arrays.lengths_to_offsets(is_shared)[offsets]
    return pa.table(
        {
            "block": questions["block"],
            "anchors": arrays.to_list_array(anchors[is_shared], offsets),
            "counts": arrays.to_list_array(totals[is_shared], offsets),
        }
    )


def _select_shared_runs(block: pa.Table, answers: pa.Table) -> pa.Table:
    anchors, offsets = arrays.flatten_list_array(block["anchors"])
    n_windows = arrays.flatten_list_array(block["n_windows"])[0]
    window_offsets = arrays.lengths_to_offsets(n_windows)
    starts = window_offsets[:-1] - np.repeat(
        window_offsets[offsets[:-1]], np.diff(offsets)
    )
    response_indices = pc.index_in(
        anchors, pa.array(arrays.flatten_list_array(answers["anchors"])[0])
    )
    shared_indices = np.flatnonzero(response_indices.is_valid())
    counts = arrays.flatten_list_array(answers["counts"])[0][
        response_indices.drop_null().to_numpy()
    ]
    runs = pa.StructArray.from_arrays(
        [
            anchors[shared_indices],
            starts[shared_indices].astype(np.int32),
            n_windows[shared_indices],
            counts,
        ],
        ["anchor", "start", "n_windows", "count"],
    )
    runs_per_doc = arrays.to_list_array(runs, shared_indices.searchsorted(offsets))
    return pa.table({"doc_key": block["doc_key"], "runs": runs_per_doc})
