"""Tests for chunking documents and packing the chunks into sequences."""

import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowtally.llm import packing, queries
from flowtally.llm.encoding_cache import tokenizer_path
from flowtally.session import settings
from tests.comparing import assert_same_rows
from tests.llm.corpora import prose


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.PACKING_TOKENIZER))
    return lambda text: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def ids_to_bytes(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def best_fit_decreasing(lengths, capacity):
    """Pack chunks one at a time with best-fit decreasing and return the sorted sequence lengths."""
    fill_lengths = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (fill for fill in fill_lengths if fill + length <= capacity), default=0
        )
        if best_fit:
            fill_lengths.remove(best_fit)
        fill_lengths.append(best_fit + length)
    return sorted(fill_lengths)


def get_contiguous_fill_lengths(slots):
    fill_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(slots):
        assert offset == fill_lengths[sequence_id]
        fill_lengths[sequence_id] += length
    assert sorted(fill_lengths) == list(range(len(fill_lengths)))
    return sorted(fill_lengths.values())


def test_report_assigns_every_chunk_to_best_fit_slot(spark, corpus, ids_of):
    expected = []
    for doc_id, text in corpus.filled:
        ids = ids_of(text)
        for chunk_index, start in enumerate(range(0, len(ids), 2048)):
            chunk = ids[start : start + 2048]
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(chunk),
                    zlib.crc32(ids_to_bytes(chunk)),
                )
            )
    report_df = queries.packing_report(spark, corpus.folder)
    assert_same_rows(report_df.drop("sequence_id", "offset"), expected)
    fill_lengths = get_contiguous_fill_lengths(
        report_df.select("sequence_id", "offset", "length").collect()
    )
    assert fill_lengths == best_fit_decreasing([row[3] for row in expected], 2048)


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_histogram_plan_matches_best_fit_decreasing(histogram):
    slots, ranks = [], defaultdict(list)
    for run in packing.plan_slots(histogram, 24):
        for slot in range(run.n_slots):
            sequence_index, position = divmod(slot, run.per_sequence)
            offset = run.first_offset + position * run.length
            slots.append((run.first_sequence + sequence_index, offset, run.length))
            ranks[run.length].append(run.first_rank + slot)
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    assert get_contiguous_fill_lengths(slots) == best_fit_decreasing(
        Counter(histogram).elements(), 24
    )


def test_slot_assignment_with_skewed_lengths_is_independent_of_partitioning(spark):
    chunks_df = spark.range(3000).selectExpr(
        "id AS doc_id",
        "0 AS piece",
        "if(id % 2 = 0, 7, id % 19 + 1) AS length",
        "'x' AS rank",
    )
    assigned_df = packing.assign_slots(chunks_df, 20)
    assert_same_rows(assigned_df, packing.assign_slots(chunks_df.repartition(7), 20))
    slots = assigned_df.select("sequence_id", "offset", "length").collect()
    assert get_contiguous_fill_lengths(slots) == best_fit_decreasing(
        [row.length for row in chunks_df.collect()], 20
    )


@pytest.mark.parametrize("shared_id", ["NULL", "5"])
def test_chunks_with_same_doc_id_are_spread_across_partitions(spark, shared_id):
    chunks_df = spark.range(4000).selectExpr(
        f"bigint({shared_id}) AS doc_id", "0 AS piece", "7 AS length", "id"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assigned_df = packing.assign_slots(chunks_df, 20).withColumn(
            "task", F.spark_partition_id()
        )
        rows = assigned_df.collect()
    assert max(Counter(row.task for row in rows).values()) < 2000
    assert sorted(row.id for row in rows) == list(range(4000))
    assert (
        get_contiguous_fill_lengths(
            (row.sequence_id, row.offset, row.length) for row in rows
        )
        == [14] * 2000
    )


def test_slot_assignment_breaks_ties_by_write_order_not_read_order(spark):
    # Later partitions produce larger files, which Spark reads first.
    chunks_df = spark.range(0, 600, numPartitions=12).selectExpr(
        "id % 100 AS doc_id",
        "0 AS piece",
        "7 AS length",
        "repeat('x', id) AS ids",
        "id",
    )
    assigned_df = packing.assign_slots(chunks_df, 20).orderBy(
        "doc_id", "sequence_id", "offset"
    )
    assert [row.id for row in assigned_df.collect()] == sorted(
        range(600), key=lambda n: n % 100
    )


def test_sequences_contain_document_token_ids(docs, ids_of):
    texts = [prose(seed, seed) for seed in range(12)]
    packed_df = packing.pack_documents(
        docs(*texts), tokenizer_path(queries.PACKING_TOKENIZER), 64
    )
    sequences = packing.assemble_sequences(packed_df).collect()
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == list(
        range(12)
    )
    for row in sequences:
        assert row.ids == b"".join(
            ids_to_bytes(ids_of(texts[doc_id])) for doc_id in row.doc_ids
        )
        assert len(row.ids) == 4 * row.length <= 4 * 64


@pytest.mark.parametrize("length", [0, 25, None])
def test_rejects_invalid_chunk_length(length):
    with pytest.raises(ValueError, match="from 1 to 24"):
        packing.plan_slots({length: 1}, 24)
