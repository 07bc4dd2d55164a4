"""Vectorized text processing within a task, on size-bounded slices of Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowtally.session import is_conf_set, shuffle_partitions

# Intermediate arrays use a few dozen times this much memory. A longer text gets its own slice.
SLICE_BYTES = 2**21

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame,
    run: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run `mapInArrow` on large rows, setting the session's batch size to `SLICE_BYTES` if unset.

    By default Spark would buffer thousands of texts off-heap, with a copy in the Python worker.
    """
    if not is_conf_set(df.sparkSession, _BATCH_BYTES_KEY):
        df.sparkSession.conf.set(_BATCH_BYTES_KEY, SLICE_BYTES)
    return df.mapInArrow(run, schema)


def group_round_robin(df: DataFrame, group_id_col: str, n_groups: int) -> GroupedData:
    """Group rows by a zero-based group id, assigning groups to partitions round-robin."""
    n_partitions = min(n_groups, shuffle_partitions(df.sparkSession))
    return df.repartitionById(n_partitions, group_id_col).groupBy(group_id_col)


def map_slices(
    df: DataFrame,
    compute: Callable[..., Sequence[pa.Array | np.ndarray | list]],
    result_ddl: str,
    reads: Sequence[str] = ("text",),
) -> DataFrame:
    """Replace the `reads` columns with the `result_ddl` columns `compute` derives from them."""
    passthrough_fields = [field for field in df.schema if field.name not in reads]
    result_fields = StructType.fromDDL(result_ddl)
    schema = StructType([*passthrough_fields, *result_fields])
    passthrough_cols = [field.name for field in passthrough_fields]
    result_types = to_arrow_schema(result_fields).types

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_slice in slice_batches(batches, reads[0]):
            results = compute(*(batch_slice[name] for name in reads))
            columns = [
                _to_arrow(values, dtype)
                for values, dtype in zip(results, result_types, strict=True)
            ]
            yield pa.record_batch(
                [*(batch_slice[name] for name in passthrough_cols), *columns],
                schema.names,
            )

    return map_batches(df, process_batches, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries based on the size of a text or list column."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        for start, end in balanced_ranges(
            length_fn(values).fill_null(0).to_numpy(), SLICE_BYTES
        ):
            yield batch.slice(start, end - start)


def balanced_ranges(weights: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Return consecutive index ranges whose weight, excluding the last item, is below `limit`."""
    return list(
        pairwise(run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist())
    )


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each element's parent list index and position in that list."""
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(lengths)[parent_indices],
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    return np.append(np.flatnonzero(run_starts(values)), len(values))


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and each text's offset into it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType | None = None
) -> pa.Array:
    """Invert `texts_to_bytes`, returning an array of `large_string` or another large `dtype`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(dtype or pa.large_string(), len(offsets) - 1, buffers)


def split_texts(
    data: np.ndarray, offsets: np.ndarray, is_start: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split at marked bytes and text boundaries, returning the segments and per-text offsets."""
    is_boundary = np.append(is_start, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return bytes_to_texts(data, boundaries), np.searchsorted(boundaries, offsets)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the flattened words and per-text offsets."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(is_word),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Join each text's words with single spaces."""
    return pc.binary_join(to_list_array(words, offsets), pa.scalar(" ", words.type))


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    lists: pa.ListArray | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists into values and offsets, the inverse of `to_list_array`."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def _to_arrow(values: pa.Array | np.ndarray | list, dtype: pa.DataType) -> pa.Array:
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )
