"""Exact substring deduplication (Lee et al., 2022), using one FM-index per shard.

A word is removed if it falls in a window of consecutive words that also occurs in a document with a
smaller `doc_id`. Windows are matched against the original input, before any removals.

Querying every shard with every document would be quadratic, so data is partitioned by content. Each
document is split into passages, one per anchor (see `anchors`), which are shuffled by anchor.
Anchors that occur only once are skipped. Each shard indexes its passages and then queries the index
with them. Hashes are only used for partitioning; matching compares the actual words.

A hot anchor would cause shard skew, so its passages are partitioned by a salted hash of their text
instead. This resolves the many passages that are exact duplicates. The rest are exploded into
individual windows and searched in a second pass.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtally.llm import batches as arrays
from flowtally.llm.anchors import DOC_KEY_FIELD, find_shared_runs
from flowtally.llm.documents import (
    doc_key,
    evaluate_once,
    sanitized_text,
    window_starts,
)
from flowtally.llm.fm_index import FmIndex
from flowtally.sources.scratch import materialize, materialized

WINDOW_WORDS = 13
# Target number of words per shard. Indexing uses about 100 bytes per word.
SHARD_WORDS = 500_000

# An anchor is hot if its passages would fill more than 1 / _ANCHORS_PER_SHARD of a shard.
_ANCHORS_PER_SHARD = 256
_PASSAGE_SCHEMA = f"{DOC_KEY_FIELD}, anchor BIGINT, start INT, count BIGINT, n_words INT, passage STRING"
_OUTCOME_SCHEMA = f"{DOC_KEY_FIELD}, start INT, end INT, passage STRING, n_lanes BIGINT"
_RESULT_SCHEMA = "n_words LONG, n_removed LONG, removed ARRAY<STRUCT<start: INT, end: INT>>, text STRING"


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `n_removed`, `removed` spans and deduplicated `text`.

    Spans are zero-based, end-exclusive word offsets. Remaining words are joined with single spaces.
    Nothing is removed from null texts or texts shorter than a window. Rows that share an id are not
    deduplicated against each other, and rows with a null id are excluded from matching.
    `shard_words` limits per-task memory and does not affect the result.
    """
    if window_words < 1:
        raise ValueError(f"a window needs a word, not {window_words}")
    texts = docs.select(doc_key(), sanitized_text())
    matches = _find_duplicate_intervals(
        texts.where("doc_key.doc_id IS NOT NULL"), window_words, shard_words
    )
    intervals = F.collect_set(F.struct("start", "end")).alias("found")
    # Materialize first: Spark only splits skewed partitions (here, heavily duplicated documents)
    # when both sides of the join are plain tables.
    doc_intervals = materialize(matches.groupBy("doc_key").agg(intervals))
    joined = texts.join(doc_intervals, "doc_key", "left").select(
        "doc_key.doc_id", "text", "found"
    )
    return arrays.map_slices(
        joined, _remove_intervals, _RESULT_SCHEMA, reads=("text", "found")
    )


def _find_duplicate_intervals(
    texts: DataFrame, width: int, shard_words: int
) -> DataFrame:
    """Find word intervals that also occur in an earlier document. Intervals may overlap."""
    results = _search_passages(
        _find_candidate_passages(texts, width, shard_words), width, shard_words
    )
    words = F.col("words")
    windows = F.transform(
        window_starts(words, width),
        lambda start: F.array_join(F.slice(words, start, width), " "),
    )
    unresolved = (
        results.where("passage IS NOT NULL")
        .select(
            "doc_key",
            "start",
            "n_lanes",
            evaluate_once(F.split("passage", " ").alias("words")),
        )
        .select(
            "doc_key",
            "start",
            "n_lanes",
            F.posexplode(windows).alias("shift", "passage"),
        )
        .withColumns({"start": F.expr("start + shift"), "n_words": F.lit(width)})
        .withColumn("route", _content_partition_key())
    )
    # The second pass checks each window against all its duplicates, so no third pass is needed.
    results = results.union(_search_passages(unresolved, width, shard_words))
    return results.where("passage IS NULL").select("doc_key", "start", "end")


def _search_passages(passages: DataFrame, width: int, shard_words: int) -> DataFrame:
    """Shard and search the passages. Each output row is a match or an unresolved `passage`."""
    with materialized(passages) as staged:
        n_words = staged.agg(F.sum("n_words")).first()[0] or 0
        n_shards = (
            n_words // shard_words + staged.sparkSession.sparkContext.defaultParallelism
        )
        queries = staged.selectExpr(
            f"int(pmod(xxhash64(route), {n_shards})) AS shard",
            "passage",
            "doc_key.doc_id AS owner",
            "doc_key.text_hash",
            "start",
            "n_lanes",
        )
        # Salting spreads a passage's copies across shards, so replicate the earliest to each one.
        min_doc_id = (
            F.min(F.min("owner")).over(Window.partitionBy("passage")).alias("owner")
        )
        earliest_copies = (
            queries.where("n_lanes > 1").groupBy("passage", "shard").agg(min_doc_id)
        )
        shard_rows = queries.unionByName(earliest_copies, allowMissingColumns=True)
        shards = arrays.group_round_robin(shard_rows, "shard", n_shards)
        return materialize(
            shards.applyInArrow(
                lambda shard: _search_shard(shard, width), _OUTCOME_SCHEMA
            )
        )


def _content_partition_key() -> Column:
    """Build a salted partition key from the passage text.

    Any salt value is valid, but it is nondeterministic, so the key must be materialized.
    """
    return F.xxhash64(
        "passage", F.pmod(F.xxhash64(F.monotonically_increasing_id()), "n_lanes")
    )


def _find_candidate_passages(
    texts: DataFrame, width: int, shard_words: int
) -> DataFrame:
    """Return passages whose anchor occurs more than once, with a partition key in `route`.

    Hot anchors are salted so that each key fills only a small fraction of a shard.
    """
    candidates = texts.join(find_shared_runs(texts, width, shard_words), "doc_key")
    skew_threshold = max(shard_words // (_ANCHORS_PER_SHARD * width), 2)
    return (
        arrays.map_batches(
            candidates,
            lambda batches: _extract_passages(batches, width),
            _PASSAGE_SCHEMA,
        )
        .withColumn("n_lanes", F.ceil(F.col("count") / skew_threshold))
        .withColumn(
            "route",
            F.coalesce(
                F.when(F.col("n_lanes") > 1, _content_partition_key()), "anchor"
            ),
        )
        .drop("anchor", "count")
    )


def _extract_passages(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches):
        words, offsets = arrays.split_words(batch["text"])
        row_idx = arrays.expand_lengths(batch["runs"].value_lengths().to_numpy())[0]
        runs = pa.RecordBatch.from_struct_array(batch["runs"].flatten())
        n_words = runs["n_windows"].to_numpy() + (width - 1)
        run_idx, word_idx = arrays.expand_lengths(n_words)
        run_words = words.take(
            (offsets[row_idx] + runs["start"].to_numpy())[run_idx] + word_idx
        )
        yield pa.record_batch(
            {
                "doc_key": batch["doc_key"].take(row_idx),
                **{name: runs[name] for name in ("anchor", "start", "count")},
                "n_words": n_words,
                "passage": arrays.join_words(
                    run_words, arrays.lengths_to_offsets(n_words)
                ),
            }
        )


def _search_shard(shard: pa.Table, width: int) -> pa.Table:
    """Build an FM-index over a shard's distinct passages and query it with the shard's rows."""
    encoded = shard["passage"].combine_chunks().dictionary_encode()
    passage_ids = encoded.indices.to_numpy().astype(np.int64)
    doc_ranks = np.unique(shard["owner"].to_numpy(), return_inverse=True)[1]
    min_doc_ranks = np.full(len(encoded.dictionary), len(shard))
    np.minimum.at(min_doc_ranks, passage_ids, doc_ranks)
    words, offsets = arrays.split_words(encoded.dictionary)
    symbols = words.dictionary_encode().indices
    index = FmIndex(symbols.to_numpy(), offsets, min_doc_ranks)

    # Copies of a passage in later documents all have the same matches, so they share one query.
    rows = np.flatnonzero(shard["start"].is_valid().to_numpy())
    is_duplicate = doc_ranks[rows] > min_doc_ranks[passage_ids[rows]]
    queries, row_to_query = np.unique(
        2 * passage_ids[rows] + is_duplicate, return_inverse=True
    )
    patterns = arrays.to_list_array(symbols, offsets).take(queries // 2)
    query_idx, starts, ends = index.intervals(
        patterns.values.to_numpy(),
        patterns.offsets.to_numpy().astype(np.int64),
        min_doc_ranks[queries // 2] + queries % 2,
        width,
    )

    n_matches = np.bincount(query_idx, minlength=len(queries))
    row_idx, match_idx = arrays.expand_lengths(n_matches[row_to_query])
    interval_idx = (
        arrays.lengths_to_offsets(n_matches)[row_to_query[row_idx]] + match_idx
    )
    matches = shard.select(["owner", "text_hash", "start"]).take(rows[row_idx])
    passage_starts = matches["start"].to_numpy()
    matches = matches.set_column(
        2, "start", pa.array(passage_starts + starts[interval_idx], pa.int32())
    )
    matches = matches.append_column(
        "end", pa.array(passage_starts + ends[interval_idx], pa.int32())
    )

    # Salted passages were only checked for exact duplicates; their windows may occur elsewhere.
    is_unresolved = (shard["n_lanes"].take(rows).to_numpy() > 1) & ~is_duplicate
    results = pa.concat_tables(
        [matches, shard.take(rows[is_unresolved])], promote_options="default"
    )
    key = pc.make_struct(
        results["owner"], results["text_hash"], field_names=["doc_id", "text_hash"]
    )
    return results.select(["start", "end", "passage", "n_lanes"]).add_column(
        0, "doc_key", key
    )


def _remove_intervals(texts: pa.Array, found: pa.ListArray) -> tuple:
    words, offsets = arrays.split_words(texts)
    text_starts = np.repeat(
        offsets[:-1], pc.list_value_length(found).fill_null(0).to_numpy()
    )
    start_counts, end_counts = (
        np.bincount(text_starts + endpoints.to_numpy(), minlength=len(words) + 1)
        for endpoints in found.flatten().flatten()
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    deduped_offsets = arrays.lengths_to_offsets(~is_removed)[offsets]
    deduped = arrays.join_words(words.filter(~is_removed), deduped_offsets)
    n_words = np.diff(offsets)
    return (
        n_words,
        n_words - np.diff(deduped_offsets),
        _mask_to_spans(is_removed, offsets),
        deduped,
    )


def _mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert a boolean word mask to maximal spans of consecutive true values for each text."""
    is_boundary = np.append(arrays.run_starts(mask), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    run_idx = np.flatnonzero(mask[boundaries[:-1]])
    span_offsets = np.searchsorted(boundaries[run_idx], offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    endpoints = [
        (boundaries[run_idx + side] - text_starts).astype(np.int32) for side in (0, 1)
    ]
    return arrays.to_list_array(
        pa.StructArray.from_arrays(endpoints, ["start", "end"]), span_offsets
    )
