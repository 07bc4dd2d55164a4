"""Map-side token counting with a two-tier pre-token lookup.

The first tier is a broadcast hash table with the token counts of the corpus's frequent pre-tokens.
Misses are encoded through each worker's cache. Both tiers are exact, so the table only affects
performance. Individual pre-token occurrences are never shuffled: to find the frequent ones, each
task emits one summary of bounded size.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flowtally.llm.batches import (
    texts_to_bytes,
    to_list_array,
    map_batches,
    map_slices,
    lengths_to_offsets,
    slice_batches,
)
from flowtally.llm.documents import doc_id, sanitized_text
from flowtally.llm.pretokens import PretokenEncoder
from flowtally.operators.side_input import broadcast_object
from flowtally.session import shuffle_partitions

# Maximum number of entries in the broadcast table. Each takes at most 68 bytes.
TABLE_ENTRIES = 2**18
# A key packs the pre-token's bytes and its length into two 64-bit integers.
MAX_KEY_BYTES = 15

_SUMMARY_SCHEMA = "pretokens ARRAY<STRING>, counts ARRAY<BIGINT>"
_SUMMARIES_PER_TASK = 16
# Pre-tokens with a lower count within a task are too rare to include in its summary.
_MIN_COUNT = 3
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenCountTable:
    """An open-addressing hash table from short pre-tokens to token counts (load factor <= 0.5)."""

    ABSENT = 255

    def __init__(self, pretokens: pa.Array, n_tokens: np.ndarray):
        self._bits = max(2 * len(pretokens) - 1, 1).bit_length()
        self._heads, self._tails = np.zeros((2, 2**self._bits), np.uint64)
        self._n_tokens = np.full(2**self._bits, self.ABSENT, np.uint8)
        heads, tails, slots = self._keys(pretokens)
        pending = np.flatnonzero(
            pc.binary_length(pretokens).to_numpy() <= MAX_KEY_BYTES
        )
        while len(pending):
            # When keys collide on a free slot, insert the first and keep probing for the rest.
            candidates = pending[self._n_tokens[slots[pending]] == self.ABSENT]
            free_slots, first_indices = np.unique(slots[candidates], return_index=True)
            inserted = candidates[first_indices]
            self._heads[free_slots], self._tails[free_slots] = (
                heads[inserted],
                tails[inserted],
            )
            self._n_tokens[free_slots] = n_tokens[inserted]
            pending = np.setdiff1d(pending, inserted, assume_unique=True)
            slots[pending] = self._after(slots[pending])

    def look_up(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or `ABSENT` if it is not in the table."""
        heads, tails, slots = self._keys(pretokens)
        n_tokens = np.empty(len(slots), np.int64)
        pending = np.arange(len(slots))
        while len(pending):
            n_tokens[pending] = stored = self._n_tokens[slots]
            is_mismatch = (self._heads[slots] != heads) | (self._tails[slots] != tails)
            collided = np.flatnonzero(is_mismatch & (stored != self.ABSENT))
            pending = pending[collided]
            heads = heads[collided]
            tails = tails[collided]
            slots = self._after(slots[collided])
        return n_tokens

    def _after(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (2**self._bits - 1)

    def _keys(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = texts_to_bytes(pretokens)
        starts = offsets[:-1]
        sizes = np.minimum(np.diff(offsets), MAX_KEY_BYTES + 1)
        padded = np.concatenate([data, np.zeros(16, np.uint8)])
        uint64_view = np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))
        heads = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        tails = uint64_view[starts + 8] & _LOW_BYTE_MASKS[np.clip(sizes - 8, 0, 7)]
        tails = (tails << np.uint64(8)) | sizes.view(np.uint64)
        hashes = heads * _HASH_MULTIPLIER
        hashes = (hashes ^ (hashes >> np.uint64(32)) ^ tails) * _HASH_MULTIPLIER
        return heads, tails, (hashes >> np.uint64(64 - self._bits)).view(np.int64)


def count_tokens(
    docs: DataFrame, tokenizer: str, table: TokenCountTable | None = None
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` per row, using the tokenizer file at `tokenizer`.

    To skip the scan that builds the lookup table, pass a `table` from `build_token_count_table` for
    the same tokenizer and any similar corpus. Null or empty text has zero tokens. Each row is
    counted independently, so null and duplicate ids do not affect the result.
    """
    table = table or build_token_count_table(docs, tokenizer)
    broadcast_tiers = broadcast_object(
        docs.sparkSession, (table, PretokenEncoder(tokenizer))
    )

    def count_batch(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        lookup_table, encoder = broadcast_tiers.value
        pretokens, text_offsets = encoder.split(texts)
        n_tokens = lookup_table.look_up(pretokens)
        misses = np.flatnonzero(n_tokens == lookup_table.ABSENT)
        n_tokens[misses] = np.diff(encoder.ids(pretokens.take(misses))[1])
        return pc.binary_length(texts), np.diff(
            lengths_to_offsets(n_tokens)[text_offsets]
        )

    return map_slices(
        docs.select(doc_id(), sanitized_text()),
        count_batch,
        "n_bytes LONG, n_tokens LONG",
    )


def build_token_count_table(
    docs: DataFrame, tokenizer: str, max_entries: int = TABLE_ENTRIES
) -> TokenCountTable:
    """Build a table of up to `max_entries` pre-tokens, chosen by approximate corpus frequency."""
    encoder = PretokenEncoder(tokenizer)
    broadcast_encoder = broadcast_object(docs.sparkSession, encoder)

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        value_counts = (
            broadcast_encoder.value.split(batch["text"])[0].value_counts()
            for batch in slice_batches(batches)
        )
        return _summarize_top_pretokens(
            (counts.flatten() for counts in value_counts), max_entries
        )

    def merge_summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
        return _summarize_top_pretokens(
            ([column.flatten() for column in row.columns] for row in rows), max_entries
        )

    summaries = map_batches(
        docs.select(sanitized_text()), summarize_partition, _SUMMARY_SCHEMA
    )
    n_tasks = max(shuffle_partitions(docs.sparkSession), 2)
    while n_tasks > 1:
        n_tasks = -(-n_tasks // _SUMMARIES_PER_TASK)
        summaries = map_batches(
            summaries.repartition(n_tasks), merge_summaries, _SUMMARY_SCHEMA
        )
    top_pretokens = summaries.toArrow()["pretokens"].combine_chunks().flatten()
    return TokenCountTable(top_pretokens, np.diff(encoder.ids(top_pretokens)[1]))


def _summarize_top_pretokens(
    partial_counts: Iterable[list[pa.Array]], max_entries: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row with the top pre-tokens and their counts, or nothing if the input is empty."""

    def aggregate_top_k(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by("pretokens", use_threads=False)
        totals = grouped.aggregate([("counts", "sum")]).rename_columns(
            ["pretokens", "counts"]
        )
        return totals.take(
            np.argsort(-totals["counts"].to_numpy(), kind="stable")[:max_entries]
        )

    buffer = []
    for pretokens, counts in partial_counts:
        counts_table = pa.table(
            {"pretokens": pretokens.cast(pa.string()), "counts": counts}
        )
        buffer.append(
            counts_table.filter(
                pc.less_equal(pc.binary_length(pretokens), MAX_KEY_BYTES)
            )
        )
        if sum(map(len, buffer)) > 3 * max_entries:
            buffer = [aggregate_top_k(buffer)]
    if buffer:
        top = aggregate_top_k(buffer)
        top = top.filter(pc.greater_equal(top["counts"], _MIN_COUNT))
        columns = [
            to_list_array(column.combine_chunks(), lengths_to_offsets([len(top)]))
            for column in top
        ]
        yield pa.record_batch(columns, top.column_names)
