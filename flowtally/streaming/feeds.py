"""Streaming sources whose watermark is driven by heartbeat ticks instead of the data.

Spark normally derives the watermark from the data, so an idle stream never emits its last window
and rows in out-of-order files are dropped as late. A feed pairs the data with a stream of ticks,
each signalling that input is complete up to its timestamp. Only ticks advance the watermark.
"""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType

from flowtally.functions.names import quoted
from flowtally.functions.utc import EPOCH, from_micros, format_interval, to_micros
from flowtally.sources.files import Folder
from flowtally.sources.text import as_lines
from flowtally.streaming.tuning import batch_bytes

logger = logging.getLogger(__name__)

ARRIVAL = "arrived_at"
DEFAULT_PORT = 9999

# Sentinel timestamp that marks the end of a bounded stream and closes all of its windows.
END_OF_INPUT = datetime(9999, 12, 31, tzinfo=UTC)

# The tick for END_OF_INPUT, in microseconds. It exceeds even a faulty event time in year 9999.
_LAST_TICK = 2**62

# By default, Spark skips subdirectories and files over a week older than the newest file.
_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


@dataclass(frozen=True)
class Feed:
    """A stream of `rows` with an `arrived_at` column, and the `ticks` that drive its watermark."""

    rows: DataFrame
    ticks: DataFrame

    def where(self, condition: Column) -> "Feed":
        """Filter the rows, keeping the same tick stream."""
        return Feed(self.rows.where(condition), self.ticks)

    def timed(
        self, column: str = ARRIVAL, delay: timedelta = timedelta(0)
    ) -> DataFrame:
        """Return the rows with a watermark on `column` that lags the latest tick by `delay`."""
        ticks = self.ticks.select(F.col("tick").alias(column)).withWatermark(
            column, format_interval(delay)
        )
        # Discard the ticks by exploding an empty array. Unlike a filter or null columns, a
        # generator stops the optimizer from pushing downstream filters below the watermark.
        empty_array = F.array().cast(ArrayType(self.rows.drop(column).schema))
        watermarked = ticks.select(column, F.inline(empty_array)).unionByName(
            _reject_pre_epoch(self.rows, column)
        )
        return watermarked.select(*map(quoted, self.rows.columns))


def with_processing_time(rows: DataFrame) -> Feed:
    """Create a feed timestamped with processing time, at micro-batch granularity."""
    rate_stream = rows.sparkSession.readStream.load(
        format="rate", rowsPerSecond=1, numPartitions=1
    )
    now = F.current_timestamp()
    return Feed(rows.withColumn(ARRIVAL, now), rate_stream.select(now.alias("tick")))


class DropFolder:
    """A landing directory for out-of-order Parquet files, with markers that track completeness."""

    def __init__(self, spark: SparkSession, path: str, schema: str, markers_path: str):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._marks = Folder(spark, markers_path)
        self._marks.make()

    def mark(self, timestamp: datetime) -> None:
        """Publish a marker declaring the input complete up to and including `timestamp`."""
        micros = str(to_micros(timestamp))
        if not self._marks.exists(micros):
            self._marks.publish(
                micros, str(_LAST_TICK) if timestamp == END_OF_INPUT else micros
            )

    def complete_through(self) -> datetime | None:
        """Return the timestamp of the latest marker, or None if there are no markers."""
        return max(
            (from_micros(int(name)) for name in self._marks.entries()), default=None
        )

    def feed(self) -> Feed:
        """Create a feed. Each batch reads all new files, so markers never get ahead of the data."""
        reader = self._spark.readStream.schema(self._schema).options(
            **_FILE_SOURCE_OPTIONS
        )
        markers = self._spark.readStream.text(self._marks.path)
        ticks = markers.select(
            F.timestamp_micros(F.col("value").cast("bigint")).alias("tick")
        )
        return Feed(reader.parquet(self._path), ticks)

    def rows(self) -> DataFrame:
        """Create a stream without ticks, rate-limited to spread a backlog over micro-batches."""
        return read_parquet_stream(self._spark, self._path, self._schema)


def read_parquet_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream rows from Parquet files added to a directory."""
    return _rate_limited_reader(spark).schema(schema).parquet(path)


def read_text_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines from text files added to a directory, as `line_text`."""
    return as_lines(_rate_limited_reader(spark).text(path, lineSep="\n"))


def read_socket_stream(
    spark: SparkSession, host: str, port: int | str | None = None
) -> DataFrame:
    """Stream lines from a TCP server, as `line_text`.

    The socket source reads one connection in a single process and cannot replay data after a
    failure. In production, use a file source or a replayable log such as Kafka.
    """
    lines = spark.readStream.load(
        format="socket", host=host, port=port_or_default(port)
    )
    return as_lines(lines)


def port_or_default(port: int | str | None) -> int:
    """Parse a port number, falling back to `DEFAULT_PORT` if it is missing or invalid."""
    text = str(port).removeprefix("+")
    if text.isdecimal() and 0 < int(text) < 2**16:
        return int(text)
    logger.warning("No valid port was given; using port %d.", DEFAULT_PORT)
    return DEFAULT_PORT


def _reject_pre_epoch(rows: DataFrame, column: str) -> DataFrame:
    """Fail on timestamps before the Unix epoch, which the initial watermark would silently drop."""
    error = F.raise_error(
        f"a stream cannot be timed by a value of {column} before 1970"
    )
    return rows.withColumn(
        column, F.when(F.col(column) < EPOCH, error).otherwise(F.col(column))
    )


def _rate_limited_reader(spark: SparkSession) -> DataStreamReader:
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes(spark), **_FILE_SOURCE_OPTIONS
    )
