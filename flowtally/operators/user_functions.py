"""Operators that run user-defined Python functions where column expressions are not enough.

Rows reach Python in Arrow batches. A function receives the values of the `inputs` columns as its
arguments and returns records: tuples that match `schema`. The `keep` columns are passed through
unchanged. An exception in a function fails the job.

A function may be any callable. Each task uses its own instance and calls two optional lifecycle
hooks:

- `setup(side_inputs)`, once before the first row, with a mapping from side input name to
  `SideRows`, which the function may store and iterate over for every row, regardless of size;
- `teardown()`, once after the last row, even if processing a row has failed.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import batched, chain, groupby, repeat
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import AtomicType, StructType

from flowtally.functions.names import quoted
from flowtally.operators.keyed import Field, field_name
from flowtally.operators.side_input import SideRows
from flowtally.sources.collection import as_struct, to_arrow_columns, to_values

SideInputs = Mapping[str, DataFrame] | None

# Maximum number of records a task buffers as Python objects before flushing them to Spark.
MAX_BUFFERED_RECORDS = 100_000


def flat_map(
    rows: DataFrame,
    function: Callable[..., Iterable[tuple]],
    schema: StructType | str,
    inputs: Sequence[str],
    keep: Sequence[str] = (),
    side_inputs: SideInputs = None,
) -> DataFrame:
    """Map each row of a batch or streaming DataFrame to zero or more records."""
    record_schema = as_struct(schema)
    n_passthrough = len(keep)
    arrow_schema = to_arrow_schema(record_schema)
    context = _FunctionContext(function, side_inputs)
    output_schema = StructType([*(rows.schema[name] for name in keep), *record_schema])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with context as func:
            for batch in batches:
                for row_indices, records in _flat_map_in_chunks(
                    func, batch.columns[n_passthrough:]
                ):
                    passthrough = [
                        column.take(row_indices)
                        for column in batch.columns[:n_passthrough]
                    ]
                    yield pa.record_batch(
                        [*passthrough, *to_arrow_columns(records, arrow_schema)],
                        output_schema.names,
                    )

    return rows.select(*map(quoted, keep), *_alias_input_columns(inputs)).mapInArrow(
        process_batches, output_schema
    )


def map_records(
    rows: DataFrame,
    function: Callable[..., tuple],
    schema: StructType | str,
    inputs: Sequence[str],
    keep: Sequence[str] = (),
    side_inputs: SideInputs = None,
    *,
    vectorized: bool = False,
) -> DataFrame:
    """Map each row of a batch or streaming DataFrame to exactly one record.

    A `vectorized` function receives a batch of rows as one NumPy array per input, with numeric
    nulls as NaN, and returns one array of the same length per output field.
    """
    record_schema = as_struct(schema)
    arrow_schema = to_arrow_schema(record_schema)
    context = _FunctionContext(function, side_inputs)
    call = _call_on_arrays if vectorized else _call_on_rows

    @F.arrow_udf(record_schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with context as func:
            for batch in batches:
                # Multiple inputs arrive as a tuple of arrays, a single input as a plain array.
                columns = batch if isinstance(batch, tuple) else [batch]
                yield pa.StructArray.from_arrays(
                    call(func, columns, arrow_schema), arrow_schema.names
                )

    return rows.select(
        *map(quoted, keep),
        F.inline(F.array(process_batches(*_alias_input_columns(inputs)))),
    )


def reduce_by_key(
    rows: DataFrame,
    key: Field,
    combine: Callable[[tuple, tuple], tuple],
    *,
    held_keys: int = MAX_BUFFERED_RECORDS,
) -> DataFrame:
    """Reduce each key's records to one, using an associative and commutative function.

    A record is the tuple of a row's non-key fields. Each task first does a map-side combine,
    buffering up to about `held_keys` keys, so a hot key is mostly reduced before the shuffle. The
    partial results are sorted by key and reduced incrementally, without buffering a whole group.
    """
    key_col = field_name(rows, key)
    if not isinstance(rows.schema[key_col].dataType, AtomicType):
        raise ValueError(f"the key {key_col!r} must be a single value")
    keyed_df = rows.select(
        quoted(key_col), *(quoted(name) for name in rows.columns if name != key_col)
    )
    schema = keyed_df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def reduce_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = {}
        for batch in batches:
            for group_key, record in _to_keyed_records(batch):
                partials[group_key] = (
                    combine(partials[group_key], record)
                    if group_key in partials
                    else record
                )
            if len(partials) >= held_keys:
                yield from _to_record_batches(partials.items(), arrow_schema)
                partials = {}
        yield from _to_record_batches(partials.items(), arrow_schema)

    def reduce_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            chain.from_iterable(map(_to_keyed_records, batches)), itemgetter(0)
        )
        reduced = (
            (group_key, reduce(combine, map(itemgetter(1), group)))
            for group_key, group in groups
        )
        return _to_record_batches(reduced, arrow_schema)

    return (
        keyed_df.mapInArrow(reduce_locally, schema)
        .repartition(quoted(key_col))
        .sortWithinPartitions(quoted(key_col))
        .mapInArrow(reduce_sorted, schema)
    )


class _FunctionContext:
    """A context manager that holds a function's side inputs and runs its hooks in each task."""

    def __init__(self, function: Callable, side_inputs: SideInputs):
        self._function = function
        self._sides = {
            name: SideRows(table) for name, table in (side_inputs or {}).items()
        }

    def __enter__(self) -> Callable:
        if hasattr(self._function, "setup"):
            self._function.setup(self._sides)
        return self._function

    def __exit__(self, *_) -> None:
        if hasattr(self._function, "teardown"):
            self._function.teardown()


def _alias_input_columns(inputs: Sequence[str]) -> list[Column]:
    if not inputs:
        raise ValueError("a function needs at least one input column")
    return [
        F.col(quoted(name)).alias(f"_input{index}") for index, name in enumerate(inputs)
    ]


def _flat_map_in_chunks(
    function: Callable, columns: Sequence[pa.Array]
) -> Iterator[tuple[pa.Array, list]]:
    """Yield a batch's output records in chunks of bounded size, with their source row indices."""
    row_indices, records = [], []
    for row_index, values in enumerate(zip(*map(to_values, columns))):
        records.extend(function(*values))
        row_indices.extend(repeat(row_index, len(records) - len(row_indices)))
        if len(records) >= MAX_BUFFERED_RECORDS:
            yield pa.array(row_indices, pa.int64()), records
            row_indices, records = [], []
    yield pa.array(row_indices, pa.int64()), records


def _call_on_rows(
    function: Callable, columns: Sequence[pa.Array], layout: pa.Schema
) -> list:
    return to_arrow_columns(
        [function(*row) for row in zip(*map(to_values, columns))], layout
    )


def _call_on_arrays(
    function: Callable, columns: Sequence[pa.Array], layout: pa.Schema
) -> list:
    results = function(*(column.to_numpy(zero_copy_only=False) for column in columns))
    fields = [
        pa.array(values, field.type)
        for values, field in zip(results, layout, strict=True)
    ]
    if any(len(field) != len(columns[0]) for field in fields):
        raise ValueError(
            "a vectorized function must return one value per row in every field"
        )
    return fields


# NaN != NaN, but dicts and groupby check identity first, so normalize all NaN keys to this object.
_NAN_KEY = float("nan")


def _to_keyed_records(batch: pa.RecordBatch) -> Iterator[tuple]:
    keys, *fields = map(to_values, batch.columns)
    normalized_keys = (key if key == key else _NAN_KEY for key in keys)
    return zip(normalized_keys, zip(*fields) if fields else repeat(()))


def _to_record_batches(
    pairs: Iterable[tuple], layout: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(
        ((key, *record) for key, record in pairs), MAX_BUFFERED_RECORDS
    ):
        yield pa.record_batch(to_arrow_columns(chunk, layout), schema=layout)
