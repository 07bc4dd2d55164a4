"""Keyed aggregations over epoch-aligned windows, with an inclusive start and exclusive end.

Each function returns the same rows for batch and watermarked streaming input. Streaming state is
one row per open window and key; it is emitted once, when the window closes, and then evicted.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.text import COMMA
from flowtally.functions.utc import format_interval, period_start
from flowtally.operators.keyed import Field, field_column, field_sum
from flowtally.streaming.feeds import ARRIVAL
from flowtally.words.counting import tokenize

WINDOW_DURATION = timedelta(seconds=5)
WINDOW_TIME = "window_time"


def tumbling_window(size: timedelta = WINDOW_DURATION, time: str = ARRIVAL) -> Column:
    """Return a tumbling `window` column to group by."""
    return F.window(time, format_interval(size))


def window_end(time: Column | str, size: timedelta = WINDOW_DURATION) -> Column:
    """Return the end of the tumbling window that contains `time`."""
    return period_start(time, size) + size


def with_window_time(
    rows: DataFrame, size: timedelta = WINDOW_DURATION, time: str = ARRIVAL
) -> DataFrame:
    """Add `window_time`, the last instant of each row's tumbling window; drop rows with null times.

    As a grouping key, it is a quarter of the size of `window` and closes at the same watermark.
    """
    windowed = rows.withColumn(WINDOW_TIME, tumbling_window(size, time))
    return windowed.withColumn(WINDOW_TIME, F.window_time(WINDOW_TIME))


def with_window_bounds(grouped: DataFrame) -> DataFrame:
    """Flatten the `window` struct into `window_start` and `window_end` columns."""
    bounds = ["window.start AS window_start", "window.end AS window_end"]
    return grouped.selectExpr(*bounds, "*").drop("window")


def windowed_sum(
    records: DataFrame,
    key: Field,
    value: Field,
    size: timedelta = WINDOW_DURATION,
    time: str = ARRIVAL,
) -> DataFrame:
    """Sum `value` per window and `key` as `total`. Both fields are selected by position or name."""
    grouped = records.groupBy(tumbling_window(size, time), field_column(records, key))
    return with_window_bounds(grouped.agg(field_sum(records, value).alias("total")))


def windowed_word_count(
    lines: DataFrame,
    *,
    trim: bool = False,
    size: timedelta = WINDOW_DURATION,
    time: str = ARRIVAL,
) -> DataFrame:
    """Return the `count` of each comma-separated `word` per tumbling window."""
    words = tokenize(lines, COMMA, trim=trim)
    if lines.isStreaming:
        # Existing checkpoints are keyed by `window`; changing the key would break state recovery.
        return with_window_bounds(
            words.groupBy(tumbling_window(size, time), "word").count()
        )
    counts = with_window_time(words, size, time).groupBy(WINDOW_TIME, "word").count()
    return with_window_bounds(
        counts.select(tumbling_window(size, WINDOW_TIME), "word", "count")
    )


def sliding_word_count(
    lines: DataFrame,
    size: timedelta,
    slide: timedelta = WINDOW_DURATION,
    *,
    trim: bool = False,
    bundle: int = 1,
) -> DataFrame:
    """Count words in sliding windows of duration `size` that start every `slide`.

    By default, words are pre-aggregated per slide interval, so partial counts rather than
    individual occurrences are replicated across overlapping windows.

    Streaming cost is dominated by the number of state rows. With `bundle` > 1, that many
    consecutive windows share one state row per word and are emitted together when the last closes.
    This gives the same counts at much lower cost, but adds up to `bundle - 1` slides of latency.
    """
    if size % slide:
        raise ValueError("a sliding window must be a whole number of slides long")
    if bundle < 1:
        raise ValueError("a bundle must have at least one window")
    words = tokenize(lines, COMMA, trim=trim)
    if bundle > 1:
        return _bundled_count(words, size, slide, bundle)
    panes = words.groupBy(tumbling_window(slide), "word").count()
    window = F.window("window", format_interval(size), format_interval(slide))
    return with_window_bounds(
        panes.groupBy(window, "word").agg(F.sum("count").alias("count"))
    )


def _bundled_count(
    words: DataFrame, size: timedelta, slide: timedelta, bundle: int
) -> DataFrame:
    """Group by one enclosing window per bundle, with a counter for each sliding window in it."""
    period = bundle * slide
    bundle_window = F.window(
        ARRIVAL, format_interval(period - slide + size), format_interval(period)
    )
    size_micros, slide_micros = (
        duration // timedelta(microseconds=1) for duration in (size, slide)
    )
    bundle_start = F.unix_micros("window.start")
    offset = F.col("offset")
    counters = (
        F.count_if(offset.between(i * slide_micros, i * slide_micros + size_micros - 1))
        for i in range(bundle)
    )
    window_start = bundle_start + F.col("place").cast("bigint") * slide_micros
    return (
        words.select(ARRIVAL, "word", bundle_window)
        .withColumn("offset", F.unix_micros(ARRIVAL) - bundle_start)
        .groupBy("window", "word")
        .agg(F.array(*counters).alias("counts"))
        .select("window", "word", F.posexplode("counts").alias("place", "count"))
        .where(F.col("count") > 0)
        .select(
            F.timestamp_micros(window_start).alias("window_start"),
            F.timestamp_micros(window_start + size_micros).alias("window_end"),
            "word",
            "count",
        )
    )
