"""Streaming sinks with exactly-once semantics, including across restarts.

Each stream checkpoints to the hidden `_progress` directory under its output path, which keeps the
checkpoint and data together. Restarting a job with the same output path resumes it.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from flowtally.session import settings
from flowtally.sources.collection import from_collection
from flowtally.sources.files import Folder
from flowtally.sources.parts import PartFolder
from flowtally.sources.scratch import scratch_path
from flowtally.sources.stored import KeyedTable
from flowtally.sources.text import print_lines, read_lines
from flowtally.streaming.tuning import stream_settings, trigger_interval


class StreamHandle(NamedTuple):
    """A started streaming query and a callable that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def catch_up(self) -> None:
        """Block until all available input is processed, raising if the query fails."""
        # The first call can return early if a trigger polled just before the input arrived.
        self.query.processAllAvailable()
        self.query.processAllAvailable()


@contextmanager
def stopping(*streams: StreamHandle) -> Iterator[None]:
    """Stop the streams on context exit, even if an exception is raised."""
    try:
        yield
    finally:
        for stream in streams:
            stream.query.stop()


def run_until_idle(stream: StreamHandle, poll_seconds: float = 0.05) -> DataFrame:
    """Run a processing-time stream until its files and state are drained; return its output."""
    first_progress = None
    with stopping(stream):
        while not stream.query.awaitTermination(poll_seconds):
            progress = stream.query.lastProgress
            # After a restart, the first batch may be a retry that does not check for new files.
            first_progress = first_progress or progress
            if (
                progress
                and progress.batchId > first_progress.batchId
                and _is_idle(progress)
            ):
                break
    return stream.read()


def start_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> StreamHandle:
    """Append a stream to a Parquet directory."""
    writer = (
        rows.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    reader = rows.sparkSession.read.schema(_schema_without_metadata(rows))
    return StreamHandle(_start(rows, writer, path), lambda: reader.parquet(path))


def start_table_sinks(path: str, **tables: DataFrame) -> tuple[StreamHandle, ...]:
    """Append each stream to `path/<name>`. If one fails to start, stop those already started."""
    handles = []
    with ExitStack() as on_failure:
        for name, rows in tables.items():
            handles.append(start_table(rows, f"{path}/{name}"))
            on_failure.callback(handles[-1].query.stop)
        on_failure.pop_all()
    return tuple(handles)


def start_batch_sink(
    rows: DataFrame, path: str, transform: Callable[[DataFrame], DataFrame]
) -> StreamHandle:
    """Write each micro-batch after applying a batch-only transformation, such as ranking."""
    parts = PartFolder(rows.sparkSession, path)
    schema = transform(
        from_collection(rows.sparkSession, [], _schema_without_metadata(rows))
    ).schema

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _add_batch(parts, batch_id, transform(batch))

    writer = rows.writeStream.foreachBatch(write_batch)
    return StreamHandle(_start(rows, writer, path), lambda: parts.read(schema))


def start_record_sink(rows: DataFrame, record: Column, path: str) -> StreamHandle:
    """Write each row as a line of text to `path/lines`, and persist the rows in `path/rows`.

    The text output is a flat directory of committed files, so any reader sees each line only once.
    """
    row_parts = PartFolder(rows.sparkSession, f"{path}/rows")
    line_parts = PartFolder(rows.sparkSession, f"{path}/_lines")
    output_dir = Folder(rows.sparkSession, path)
    output_dir.make("lines")
    schema = _schema_without_metadata(rows)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        name = _add_batch(row_parts, batch_id, batch)
        committed_rows = row_parts.read(schema, [name])
        # Most batches of a live stream close no windows. Skip them to avoid writing empty files.
        if not committed_rows.isEmpty():
            line_parts.add(name, committed_rows.select(record).write.format("text"))
            # Retries are idempotent: nothing is rewritten, and only the remaining files are moved.
            staging_path = line_parts.location(name).removeprefix(f"{path}/")
            for file in output_dir.entries(staging_path):
                output_dir.move(f"{staging_path}/{file}", f"lines/{name}-{file}")

    writer = rows.writeStream.foreachBatch(write_batch)
    return StreamHandle(_start(rows, writer, path), lambda: row_parts.read(schema))


def read_emitted_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines that `start_record_sink` has written under `path` so far, as `line_text`."""
    return read_lines(spark, f"{path}/lines")


def start_console_sink(rows: DataFrame, record: Column) -> StreamHandle:
    """Print each row as a line of text. Rows are not persisted, so `read` returns no rows."""
    spark = rows.sparkSession
    writer = rows.writeStream.foreachBatch(
        lambda batch, _: print_lines(batch.select(record))
    )
    query = _start(rows, writer, scratch_path(spark, "printed-stream"))
    return StreamHandle(
        query, lambda: from_collection(spark, [], _schema_without_metadata(rows))
    )


def start_upsert_sink(changes: DataFrame, table: KeyedTable) -> StreamHandle:
    """Upsert each micro-batch of a stateless stream into a keyed table."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.merge(_batch_name(batch_id), batch)

    writer = changes.writeStream.foreachBatch(upsert)
    return StreamHandle(_start(changes, writer, table.path), table.read)


def _start(rows: DataFrame, writer: DataStreamWriter, path: str) -> StreamingQuery:
    checkpoint_dir = Folder(rows.sparkSession, f"{path}/_progress")
    writer = writer.outputMode("append").trigger(
        processingTime=trigger_interval(checkpoint_dir)
    )
    with settings(
        rows.sparkSession, stream_settings(rows.sparkSession, checkpoint_dir)
    ):
        return writer.option("checkpointLocation", checkpoint_dir.path).start()


def _is_idle(progress: StreamingQueryProgress) -> bool:
    if not progress.stateOperators:
        return False
    file_sources = (
        source for source in progress.sources if "FileStream" in source.description
    )
    has_new_files = any(
        source.startOffset != source.endOffset for source in file_sources
    )
    return not has_new_files and not any(
        state.numRowsTotal for state in progress.stateOperators
    )


def _add_batch(parts: PartFolder, batch_id: int, batch: DataFrame) -> str:
    name = _batch_name(batch_id)
    if parts.location(name):
        # A retried batch is not rewritten, but must still run for Spark to commit its state.
        batch.write.format("noop").mode("append").save()
    else:
        parts.add_rows(name, batch)
    return name


def _batch_name(batch_id: int) -> str:
    return f"batch-{batch_id:010d}"


def _schema_without_metadata(rows: DataFrame) -> StructType:
    """Return a stream's schema without the watermark metadata on its fields."""
    schema = StructType()
    for field in rows.schema:
        schema.add(field.name, field.dataType)
    return schema
