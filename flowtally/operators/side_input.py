"""Side inputs: tables available to every task, broadcast only after a size check."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, partial
from itertools import chain, islice, starmap
from pathlib import Path

import pyarrow as pa
from pyarrow.parquet import ParquetFile
from pyspark import Broadcast, SparkFiles, cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from flowtally.sources.collection import from_collection, to_values
from flowtally.sources.files import arrow_location, python_can_open
from flowtally.sources.parts import read_folders
from flowtally.sources.scratch import TemporaryFolder, materialize

# Maximum number of narrow rows (a few numeric columns) held in memory or broadcast at a time.
BLOCK_ROWS = 100_000

# Maximum size, measured as JSON text, of a side input of any schema that is needed in full.
WHOLE_BYTES = 64 * 2**20


class SideInput:
    """A table of narrow rows, computed once and read in blocks of bounded size.

    A table of at most `block_rows` rows is held in memory as a single block. A larger one is
    spilled to shared storage and read back one block at a time.
    """

    def __init__(self, table: DataFrame, block_rows: int = BLOCK_ROWS):
        self.block_rows = block_rows
        self._table = table
        self._rows: list[Row] | None = table.take(block_rows + 1)
        self._files: list[str] = []
        if len(self._rows) > block_rows:
            folder = TemporaryFolder(table.sparkSession, "side-input")
            writer = table.hint("rebalance").write.option(
                "maxRecordsPerFile", block_rows
            )
            writer.parquet(f"{folder.path}/blocks")
            self._rows = None
            self._files = [
                f"{folder.path}/blocks/{name}" for name in folder.entries("blocks")
            ]

    @classmethod
    def of(cls, table: "DataFrame | SideInput") -> "SideInput":
        """Wrap a DataFrame in a `SideInput`, or return an existing `SideInput` unchanged."""
        return table if isinstance(table, cls) else cls(table)

    @property
    def is_one_block(self) -> bool:
        """Whether the whole table is small enough to hold in memory or broadcast."""
        return self._rows is not None

    @cached_property
    def frame(self) -> DataFrame:
        """All rows as a DataFrame, without the original lineage."""
        if self._rows is None:
            return self._read(self._files)
        return from_collection(self._table.sparkSession, self._rows, self._table.schema)

    @property
    def compact(self) -> DataFrame:
        """The DataFrame coalesced to at most one partition per block, to avoid small files."""
        return self.frame.coalesce(len(self._files) or 1)

    @property
    def for_join(self) -> DataFrame:
        """The DataFrame with a broadcast hint if it is one block, else as is for a shuffle join."""
        return F.broadcast(self.frame) if self.is_one_block else self.frame

    def blocks(self) -> Iterator[list[Row]]:
        """Yield one or more blocks that together contain every row exactly once."""
        if self._rows is not None:
            yield self._rows
        for file in self._files:
            yield self._read([file]).collect()

    def rows(self) -> Iterator[Row]:
        """Iterate over all rows, keeping one block in memory at a time."""
        return chain.from_iterable(self.blocks())

    def count(self) -> int:
        """Return the number of rows."""
        return self.frame.count() if self._rows is None else len(self._rows)

    def _read(self, files: list[str]) -> DataFrame:
        return read_folders(self._table.sparkSession, files, self._table.schema)


class SideRows:
    """A sized, re-iterable view of a table's rows for use in Python tasks.

    Behaviour is the same at any size. A table within `max_bytes` is broadcast. A larger one stays
    in shared storage and is re-read on every pass, `batch_rows` at a time. Spark copies the files
    to the executors only if Python cannot access that storage.
    """

    def __init__(
        self, table: DataFrame, max_bytes: int | None = None, batch_rows: int = 10_000
    ):
        sc = table.sparkSession.sparkContext
        self._kept: list[Row] | None = None
        self._is_small = fits_in_broadcast(
            table, WHOLE_BYTES if max_bytes is None else max_bytes
        )
        self._read: Callable[[], Iterable[pa.RecordBatch]]
        if self._is_small:
            arrow_table = table.toArrow()
            broadcast_table = sc.broadcast(arrow_table)
            self._n_rows = len(arrow_table)
            self._read = lambda: broadcast_table.value.to_batches(batch_rows)
            return
        materialized_df = materialize(table)
        files = sorted(materialized_df.inputFiles())
        is_reachable = all(map(python_can_open, files[:1]))
        if not is_reachable:
            for file in files:
                sc.addFile(file)
        arrow_schema = to_arrow_schema(table.schema)
        self._n_rows = materialized_df.count()
        self._read = partial(_read_files, files, is_reachable, arrow_schema, batch_rows)

    def __len__(self) -> int:
        return self._n_rows

    def __iter__(self) -> Iterator[Row]:
        rows = chain.from_iterable(map(_batch_to_rows, self.batches()))
        if self._is_small and self._kept is None:
            self._kept = list(rows)
        return iter(self._kept) if self._is_small else rows

    def __getitem__(self, place: int) -> Row:
        """Return the row at an index. Each call is a linear scan, so iterate to read many rows."""
        return next(islice(self, range(len(self))[place], None))

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Yield the rows as Arrow batches, which is much faster than iterating row by row."""
        yield from self._read()


def fits_in_broadcast(table: DataFrame, max_bytes: int = WHOLE_BYTES) -> bool:
    """Return whether a table is small enough to broadcast, measuring it on the executors."""
    return (
        table.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
    ) <= max_bytes


def broadcast_if_small(table: DataFrame, max_bytes: int = WHOLE_BYTES) -> DataFrame:
    """Add a broadcast hint if the table fits; otherwise return it unchanged for a shuffle join."""
    return F.broadcast(table) if fits_in_broadcast(table, max_bytes) else table


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size with its class definition, which executors may lack."""
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(value)))


class _PickledPayload:
    """A wrapper around pickled bytes that unpickles to the original object."""

    def __init__(self, payload: bytes):
        self._payload = payload

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._payload,)


def _read_files(
    files: list[str], is_reachable: bool, layout: pa.Schema, batch_rows: int
) -> Iterator[pa.RecordBatch]:
    for file in files:
        uri = (
            file
            if is_reachable
            else Path(SparkFiles.get(file.rpartition("/")[2])).as_uri()
        )
        fs, path = arrow_location(uri)
        with ParquetFile(
            path, filesystem=fs, coerce_int96_timestamp_unit="us"
        ) as reader:
            yield from (batch.cast(layout) for batch in reader.iter_batches(batch_rows))


def _batch_to_rows(batch: pa.RecordBatch) -> Iterator[Row]:
    return starmap(Row(*batch.schema.names), zip(*map(to_values, batch.columns)))
