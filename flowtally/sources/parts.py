"""Append-only output of named parts, such as batches, days or rounds, each written exactly once."""

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from flowtally.session import settings
from flowtally.sources.collection import from_collection
from flowtally.sources.files import Folder

_PART_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")

_LOW_CARDINALITY_THRESHOLD = 16

# Small row groups parallelize reads of partitions with few files. Dictionary encoding would not
# pay off.
_READ_ONCE_PARQUET_OPTIONS = {
    "parquet.block.size": 4 * 2**20,
    "parquet.enable.dictionary": False,
}


class PartFolder:
    """An append-only directory with the layout `<part>/<attempt>/<files>`.

    A part is committed once Spark writes a `_SUCCESS` marker in one of its attempts. Interrupted
    attempts are ignored, and each retry writes to a new directory. Nothing is overwritten or
    deleted, so concurrent reads are safe. Only one writer at a time is supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def started(self) -> list[str]:
        """Return the sorted names of all parts, including uncommitted ones."""
        return self._folder.entries()

    def finished(self) -> list[str]:
        """Return the sorted names of committed parts."""
        return [name for name in self.started() if self.location(name)]

    def location(self, name: str) -> str | None:
        """Return a part's data directory, or None if the part is not committed."""
        for attempt in self._folder.entries(name):
            if self._folder.exists(f"{name}/{attempt}/_SUCCESS"):
                return f"{self._folder.path}/{name}/{attempt}"
        return None

    def locations(self, names: Iterable[str] | None = None) -> list[str]:
        """Return the directories of committed parts in order, optionally limited to `names`."""
        return list(
            filter(None, map(self.location, self.started() if names is None else names))
        )

    def add(
        self, name: str, writer: DataFrameWriter, subfolders: Iterable[str] = ()
    ) -> None:
        """Write a part unless it is already committed. `subfolders` are created even if empty."""
        validate_part_name(name)
        if self.location(name):
            return
        attempt_dir = f"{name}/{uuid.uuid4().hex}"
        for subfolder in subfolders:
            self._folder.make(f"{attempt_dir}/{subfolder}")
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("append").save(f"{self._folder.path}/{attempt_dir}")

    def add_rows(self, name: str, df: DataFrame) -> None:
        """Write a Parquet part unless it is already committed."""
        self.add(name, df.write.format("parquet"))

    def read(
        self, schema: StructType | str, names: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the committed Parquet parts, optionally limited to `names`."""
        return read_folders(self._spark, self.locations(names), schema)


def validate_part_name(name: str) -> None:
    """Reject part names that Spark would treat as hidden or that allow path traversal."""
    if not _PART_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} may hold only letters, digits, '_', '.' and '-'")


def partitioned_writer(
    df: DataFrame, column: str, n_values: int = 1
) -> DataFrameWriter:
    """Return a Parquet writer partitioned by `column`, which has about `n_values` distinct values.

    At high cardinality, every task would write a small file per partition, so rows are rebalanced
    by the column first. Spark splits skewed partitions that are too large for one task.
    """
    if n_values > _LOW_CARDINALITY_THRESHOLD:
        df = df.hint("rebalance", column)
    return df.write.format("parquet").partitionBy(column)


def write_partitioned_copy(
    df: DataFrame, column: str, path: str, n_values: int = 1
) -> None:
    """Write a partitioned copy optimized for reading each partition once, in sequence."""
    # With one open writer per partition value, tasks do not need to sort their rows first.
    writer_conf = {
        "spark.sql.maxConcurrentOutputFileWriters": str(_LOW_CARDINALITY_THRESHOLD)
    }
    with settings(df.sparkSession, writer_conf):
        partitioned_writer(df, column, n_values).options(
            **_READ_ONCE_PARQUET_OPTIONS
        ).save(path)


def read_folders(
    spark: SparkSession, paths: Iterable[str], schema: StructType | str
) -> DataFrame:
    """Read Parquet directories, returning an empty DataFrame if `paths` is empty."""
    paths = list(paths)
    if not paths:
        return from_collection(spark, [], schema)
    return spark.read.schema(schema).parquet(*paths)
