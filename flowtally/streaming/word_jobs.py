"""Streaming word count jobs that read comma-separated lines and write to an output directory."""

from collections.abc import Callable, Iterable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.records import format_named_record, format_tuple_record
from flowtally.functions.text import COMMA
from flowtally.functions.utc import HOUR, hour_label, period_start
from flowtally.operators.keyed import with_unit_count
from flowtally.operators.user_functions import flat_map
from flowtally.sources.stored import KeyedTable
from flowtally.streaming.feeds import (
    ARRIVAL,
    Feed,
    with_processing_time,
    read_socket_stream,
)
from flowtally.streaming.lateness import is_late
from flowtally.streaming.reports import deduplicate_lines, rank_closed_windows
from flowtally.streaming.sinks import (
    StreamHandle,
    start_batch_sink,
    start_console_sink,
    start_record_sink,
    start_table,
    start_table_sinks,
    start_upsert_sink,
)
from flowtally.streaming.windows import (
    WINDOW_DURATION,
    WINDOW_TIME,
    windowed_sum,
    windowed_word_count,
)
from flowtally.words.counting import tokenize


def start_word_count(
    feed: Feed,
    output: str | None = None,
    *,
    trim: bool = False,
    size: timedelta = WINDOW_DURATION,
) -> StreamHandle:
    """Count words per window, and emit each window once, after it closes.

    Counts are formatted as `(a,2)`, or as `WC{word='a', count=2}` if `trim` is set. They are
    written to the `output` directory, or to the console if `output` is None.
    """
    counts = windowed_word_count(feed.timed(), trim=trim, size=size)
    record = format_named_record() if trim else format_tuple_record()
    if output is None:
        return start_console_sink(counts, record)
    return start_record_sink(counts, record, output)


def start_socket_word_count(
    spark: SparkSession,
    host: str = "localhost",
    port: int | str | None = None,
    output: str | None = None,
    *,
    trim: bool = False,
    size: timedelta = WINDOW_DURATION,
) -> StreamHandle:
    """Count words from a TCP socket in processing time. An invalid port falls back to 9999."""
    feed = with_processing_time(read_socket_stream(spark, host, port))
    return start_word_count(feed, output, trim=trim, size=size)


def start_custom_word_count(
    feed: Feed,
    output: str,
    tokenizer: Callable[[str | None], Iterable[tuple]],
    key_field: str,
    count_field: str,
    record_schema: str = "word STRING, count BIGINT",
) -> StreamHandle:
    """Count words per window with a custom tokenizer, which may have `setup` and `teardown` hooks.

    Groups the tokenizer's records by `key_field`, sums `count_field` and writes the results in the
    named record format.
    """
    records = flat_map(
        feed.rows, tokenizer, record_schema, ["line_text"], keep=[ARRIVAL]
    )
    totals = windowed_sum(Feed(records, feed.ticks).timed(), key_field, count_field)
    counts = totals.toDF("window_start", "window_end", "word", "count")
    return start_record_sink(
        counts.withColumn("record", format_named_record()), F.col("record"), output
    )


def start_stored_counts(feed: Feed, output: str) -> StreamHandle:
    """Append each closed window's word counts to a Parquet table, exactly once across restarts."""
    return start_table(windowed_word_count(feed.timed()), output)


def start_distinct_line_count(feed: Feed, output: str) -> StreamHandle:
    """Count words per window after deduplicating lines by `line_id`.

    The state store holds only the lines of open windows. All lines of a window are emitted in the
    same micro-batch, so their words can be counted within that batch.
    """
    # Counting needs only the window. Dropping the arrival time keeps it out of shuffle and state.
    lines = deduplicate_lines(feed.timed()).select(WINDOW_TIME, "line_text")
    return start_batch_sink(
        lines, output, lambda batch: windowed_word_count(batch, time=WINDOW_TIME)
    )


def start_top_words(feed: Feed, output: str, k: int = 3) -> StreamHandle:
    """Write the `k` most frequent trimmed words of each window once, when the window closes."""
    counts = windowed_word_count(feed.timed(), trim=True)
    return start_batch_sink(counts, output, lambda batch: rank_closed_windows(batch, k))


def start_event_time_count(
    feed: Feed, output: str, allowed_lateness: timedelta = timedelta(seconds=10)
) -> tuple[StreamHandle, StreamHandle]:
    """Count words per `sent_at` window and return handles for the counts and the rejected lines.

    A line is late if it arrives `allowed_lateness` or more after its window ends. Lateness depends
    only on the line, not on micro-batch boundaries. Late lines and lines without an event time are
    written to `output/set_aside` with a `reason`.
    """
    reason = F.when(F.col("sent_at").isNull(), "untimed").when(
        is_late("sent_at", allowed_lateness), "late"
    )
    on_time_lines = feed.where(reason.isNull()).timed("sent_at", allowed_lateness)
    rejected_lines = feed.rows.withColumn("reason", reason).where(
        F.col("reason").isNotNull()
    )
    counts = windowed_word_count(on_time_lines, time="sent_at")
    return start_table_sinks(output, counts=counts, set_aside=rejected_lines)


def start_corrected_counts(lines: DataFrame, output: str) -> StreamHandle:
    """Upsert word counts per `sent_at` window, accepting arbitrarily late data.

    Lines without `sent_at` fall back to their arrival time. `late_count` is the part of a count
    that arrived after the window ended. The table is the only state, so nothing expires.
    """
    event_time = F.coalesce("sent_at", ARRIVAL)
    windowed_lines = lines.select(
        period_start(event_time, WINDOW_DURATION).alias("window_start"),
        is_late(event_time).cast("bigint").alias("late_count"),
        "line_text",
    )
    table = KeyedTable(
        lines.sparkSession,
        output,
        "window_start TIMESTAMP, word STRING, count BIGINT, late_count BIGINT",
        {"count": F.sum, "late_count": F.sum},
        small_loads=True,
    )
    return start_upsert_sink(with_unit_count(tokenize(windowed_lines, COMMA)), table)


def start_running_totals(lines: DataFrame, output: str) -> StreamHandle:
    """Upsert each trimmed word's running total and its first and last arrival times."""
    table = KeyedTable(
        lines.sparkSession,
        output,
        "word STRING, count BIGINT, first_seen TIMESTAMP, last_seen TIMESTAMP",
        {"count": F.sum, "first_seen": F.min, "last_seen": F.max},
        small_loads=True,
    )
    timestamped_lines = lines.selectExpr(
        f"{ARRIVAL} AS first_seen", f"{ARRIVAL} AS last_seen", "line_text"
    )
    return start_upsert_sink(
        with_unit_count(tokenize(timestamped_lines, COMMA, trim=True)), table
    )


def start_capture(lines: DataFrame, output: str) -> StreamHandle:
    """Write raw rows and their `arrival_hour` to a directory for later replay.

    The output is partitioned by `hour`, a UTC label that is independent of the reader's time zone.
    """
    hour_columns = {
        "arrival_hour": period_start(ARRIVAL, HOUR),
        "hour": hour_label(ARRIVAL),
    }
    return start_table(lines.withColumns(hour_columns), output, partition_by=["hour"])
