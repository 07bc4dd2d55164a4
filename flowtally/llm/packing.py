"""Best-fit packing of tokenized documents into training sequences (Ding et al., 2024).

Only documents longer than a sequence are split. Pieces of equal length are interchangeable, so
best-fit-decreasing runs on the length histogram, and the plan size is bounded by the sequence
length regardless of corpus size. The plan allocates slots to each length; a piece is assigned to a
slot by its rank among the pieces of the same length.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from flowtally.functions.names import quoted
from flowtally.llm.batches import (
    map_batches,
    lengths_to_offsets,
    slice_batches,
    expand_lengths,
    bytes_to_texts,
)
from flowtally.llm.documents import doc_id, sanitized_text
from flowtally.llm.pretokens import PretokenEncoder
from flowtally.operators.side_input import broadcast_object
from flowtally.session import shuffle_partitions
from flowtally.sources.collection import from_collection
from flowtally.sources.scratch import materialize

SEQUENCE_TOKENS = 2048

_PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
_SLOT_RUN_SCHEMA = (
    "length BIGINT, first_rank BIGINT, n_slots BIGINT, first_sequence BIGINT, per_sequence BIGINT, "
    "first_offset BIGINT"
)
_BUCKET_RULE_SCHEMA = "length BIGINT, n_cells BIGINT, by_serial BOOLEAN"
_BUCKETS_PER_TASK = 8


class SlotRun(NamedTuple):
    """Equal-length slots across consecutive sequences, `per_sequence` contiguous slots in each."""

    length: int
    first_rank: int
    n_slots: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _OpenSequences(NamedTuple):
    room: int
    first: int
    size: int


def pack_sequences(
    docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0
) -> DataFrame:
    """Pack all documents into training sequences. See `assemble_sequences` for the schema."""
    return assemble_sequences(pack_documents(docs, tokenizer, capacity, end_id))


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0
) -> DataFrame:
    """Return the rows of `split_into_pieces` with their assigned `sequence_id` and `offset`."""
    return assign_slots(split_into_pieces(docs, tokenizer, capacity, end_id), capacity)


def split_into_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0
) -> DataFrame:
    """Tokenize each row, append `end_id`, and split into pieces of at most `capacity` tokens.

    Each piece has a `doc_id`, an index `piece`, a `start` token offset in the document, a `length`,
    and `ids` as little-endian 32-bit integers. A null or empty text yields one piece containing
    only `end_id`. Rows with a null or duplicate `doc_id` are processed like any other.
    """
    if capacity < 1:
        raise ValueError(f"a sequence must hold a token, not {capacity}")
    encoder = broadcast_object(docs.sparkSession, PretokenEncoder(tokenizer))

    def encode_and_split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ids, offsets = encoder.value.encode(batch["text"])
            terminated_ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            doc_lengths = np.diff(offsets) + 1
            row_idx, piece_idx = expand_lengths(-(-doc_lengths // capacity))
            lengths = np.minimum(doc_lengths[row_idx] - piece_idx * capacity, capacity)
            packed_ids = bytes_to_texts(
                terminated_ids.view(np.uint8),
                4 * lengths_to_offsets(lengths),
                pa.large_binary(),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": packed_ids.cast(pa.binary()),
                }
            )

    return map_batches(
        docs.select(doc_id(), sanitized_text()), encode_and_split, _PIECE_SCHEMA
    )


def assign_slots(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add `sequence_id` and `offset` to rows that have `doc_id`, `piece` and `length`.

    Sequences are numbered from 0 and filled without gaps. Rows that tie on all three columns, as
    can happen with null or duplicate ids, each get their own slot, in arbitrary order.
    """
    payload_columns = [
        name for name in pieces.columns if name not in ("sequence_id", "offset")
    ]
    payload = F.struct(*map(quoted, payload_columns))
    serial = F.monotonically_increasing_id()
    # Materialize the serial number so that it breaks ties consistently across task retries.
    materialized = materialize(
        pieces.select("length", payload.alias("row"), serial.alias("serial"))
    )
    histogram = dict(
        materialized.groupBy("length").count().limit(capacity + 1).collect()
    )
    slot_runs = from_collection(
        pieces.sparkSession, plan_slots(histogram, capacity), _SLOT_RUN_SCHEMA
    )
    return (
        _rank_within_length(materialized, histogram)
        .join(F.broadcast(slot_runs), "length")
        .withColumn("slot", F.col("rank") - F.col("first_rank"))
        .where("slot >= 0 AND slot < n_slots")
        .selectExpr(
            "row.*",
            "first_sequence + slot DIV per_sequence AS sequence_id",
            "first_offset + slot % per_sequence * length AS offset",
        )
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `length`, `ids`, `doc_ids` and `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRun]:
    """Run best-fit-decreasing bin packing on a histogram of piece lengths.

    Identically filled sequences are handled as one group. The best-fit sequence for a piece remains
    the best fit for that length while it has space, so a whole group can be filled in one step.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    slot_runs, open_groups, n_sequences = [], [], 0
    for length in sorted(histogram, reverse=True):
        rank = 0
        while n_remaining := histogram[length] - rank:
            best_fit_idx = bisect_left(open_groups, (length,))
            if best_fit_idx < len(open_groups):
                free_space, first_id, group_size = open_groups.pop(best_fit_idx)
            else:
                free_space = capacity
                first_id = n_sequences
                group_size = max(n_remaining // (capacity // length), 1)
                n_sequences += group_size
            per_sequence = min(free_space // length, n_remaining)
            n_used = min(group_size, n_remaining // per_sequence)
            slot_runs.append(
                SlotRun(
                    length,
                    rank,
                    n_used * per_sequence,
                    first_id,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += n_used * per_sequence
            if n_used < group_size:
                insort(
                    open_groups,
                    _OpenSequences(free_space, first_id + n_used, group_size - n_used),
                )
            if free_space > per_sequence * length:
                insort(
                    open_groups,
                    _OpenSequences(
                        free_space - per_sequence * length, first_id, n_used
                    ),
                )
    return slot_runs


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based `rank` per length, hash-bucketing frequent lengths to rank in parallel."""
    spark = pieces.sparkSession
    rows_per_bucket = (
        sum(histogram.values()) // (_BUCKETS_PER_TASK * shuffle_partitions(spark)) + 1
    )
    buckets_per_length = {
        length: -(-count // rows_per_bucket) for length, count in histogram.items()
    }
    bucketed, bucket_sizes = _assign_buckets(
        pieces, buckets_per_length, by_serial=set()
    )
    # Pieces with duplicate ids hash to the same bucket, which may then exceed one task's share.
    if skewed_lengths := {
        length
        for length, _, count in bucket_sizes
        if count > _BUCKETS_PER_TASK * rows_per_bucket
    }:
        bucketed, bucket_sizes = _assign_buckets(
            pieces, buckets_per_length, by_serial=skewed_lengths
        )

    offset_rows, running_counts = [], Counter()
    for length, bucket, count in bucket_sizes:
        offset_rows.append((length, bucket, running_counts[length]))
        running_counts[length] += count
    bucket_offsets = from_collection(
        spark, offset_rows, "length BIGINT, cell BIGINT, n_before BIGINT"
    )
    bucket_window = Window.partitionBy("length", "cell").orderBy(
        "row.doc_id", "row.piece", "serial"
    )
    return bucketed.join(F.broadcast(bucket_offsets), ["length", "cell"]).select(
        "length",
        "row",
        (F.col("n_before") + F.row_number().over(bucket_window) - 1).alias("rank"),
    )


def _assign_buckets(
    pieces: DataFrame, buckets_per_length: Mapping[int, int], by_serial: set[int]
) -> tuple[DataFrame, list[Row]]:
    """Return the pieces with their bucket id `cell`, and sorted (length, cell, count) rows.

    There is one bucket per length plus a few per task, so the counts are safe to collect.
    """
    rules = [
        (length, n_buckets, length in by_serial)
        for length, n_buckets in buckets_per_length.items()
    ]
    rules = from_collection(pieces.sparkSession, rules, _BUCKET_RULE_SCHEMA)
    hash_key = F.expr(
        "if(by_serial, xxhash64(serial), xxhash64(row.doc_id, row.piece))"
    )
    bucketed = pieces.join(F.broadcast(rules), "length").withColumn(
        "cell", F.pmod(hash_key, "n_cells")
    )
    return bucketed, sorted(bucketed.groupBy("length", "cell").count().collect())
