"""Reports on comma-separated lines, for batch or watermarked streaming DataFrames."""

from datetime import timedelta
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.functions.text import COMMA, split_line
from flowtally.functions.utc import MINUTE, format_interval
from flowtally.operators.ranking import top_k_per_group
from flowtally.operators.side_input import WHOLE_BYTES, fits_in_broadcast
from flowtally.streaming.feeds import ARRIVAL
from flowtally.streaming.windows import (
    WINDOW_DURATION,
    WINDOW_TIME,
    tumbling_window,
    with_window_bounds,
    with_window_time,
)
from flowtally.words.counting import normalize_word_list, tokenize
from flowtally.words.reports import most_frequent_first
from flowtally.words.sketches import distinct_sketch


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines within each window. A stream emits them when the window closes.

    Returns one row per `window_time`, `line_id` and `line_text`, with the earliest `arrived_at`.

    Uses `groupBy` instead of `dropDuplicates` because partial aggregation runs before the
    shuffle, so a heavily duplicated line does not overload a single task.
    """
    # Keying by time first makes RocksDB emit lines by window, so their counts compress well.
    grouped = with_window_time(lines).groupBy(WINDOW_TIME, "line_id", "line_text")
    return grouped.agg(F.min(ARRIVAL).alias(ARRIVAL))


def rank_closed_windows(counts: DataFrame, k: int = 3) -> DataFrame:
    """Return the `k` most frequent non-empty words per window from a batch of final counts.

    All counts for a window are emitted in the same micro-batch, so ranking is stateless.
    """
    non_empty = counts.where(F.col("word") != "")
    ranked = top_k_per_group(non_empty, "window_start", most_frequent_first(), k)
    return ranked.select("window_start", "rank", "word", "count")


def trending_words(
    lines: DataFrame, min_count: int = 5, factor: float = 3, period: timedelta = MINUTE
) -> DataFrame:
    """Find trimmed words whose count reaches `min_count` and `factor` times the previous period's.

    Both periods are counted in one sliding window that closes when the later period ends, so each
    alert is emitted once, with no extra latency and no join.
    """
    start = F.col("window.start") + period
    is_current = F.col(ARRIVAL) >= start
    count = F.col("count")
    previous_count = F.col("previous_count")
    return (
        tokenize(lines, COMMA, trim=True)
        .where(F.col("word") != "")
        .withColumn(
            "window",
            F.window(ARRIVAL, format_interval(2 * period), format_interval(period)),
        )
        .groupBy("window", "word")
        .agg(
            F.count_if(is_current).alias("count"),
            F.count_if(~is_current).alias("previous_count"),
        )
        .where((count >= min_count) & (count >= factor * previous_count))
        .select(start.alias("window_start"), "word", count, previous_count)
    )


def watchlist_counts(
    lines: DataFrame, watch_list: DataFrame, broadcast_bytes: int = WHOLE_BYTES
) -> DataFrame:
    """Count occurrences and distinct non-null senders per window for each trimmed watchlist word.

    A small watchlist is broadcast and applied before aggregation to keep other words out of state.
    A large one is joined after aggregation, so frequent words cannot skew the join.
    """
    watched_words = normalize_word_list(watch_list)
    occurrences = tokenize(lines, COMMA, trim=True)
    if fits_in_broadcast(watched_words, broadcast_bytes):
        return _count_with_senders(
            occurrences.join(F.broadcast(watched_words), "word", "left_semi")
        )
    counts = _count_with_senders(occurrences)
    return counts.join(watched_words, "word", "left_semi").select(*counts.columns)


def _count_with_senders(occurrences: DataFrame) -> DataFrame:
    return with_window_bounds(
        occurrences.groupBy(tumbling_window(), "word", "sender_id")
        .count()
        .groupBy("window", "word")
        .agg(F.sum("count").alias("count"), F.count("sender_id").alias("n_senders"))
    )


def minute_rollup(lines: DataFrame) -> DataFrame:
    """Roll up each word per minute: total count, active 5-second windows and peak window count.

    State is one row per minute and word, with a counter for each window.
    """
    slots = range(MINUTE // WINDOW_DURATION)
    slot = F.floor(
        F.pmod(F.unix_seconds(ARRIVAL), F.lit(MINUTE.seconds)) / WINDOW_DURATION.seconds
    )
    counters = [F.col(f"slot_{i}") for i in slots]
    return (
        tokenize(lines.withColumn("slot", slot), COMMA)
        .groupBy(tumbling_window(MINUTE), "word")
        .agg(*(F.count_if(F.col("slot") == i).alias(f"slot_{i}") for i in slots))
        .select(
            F.col("window.start").alias("minute_start"),
            "word",
            reduce(add, counters).alias("count"),
            F.size(F.array_remove(F.array(*counters), 0))
            .cast("bigint")
            .alias("n_windows"),
            F.greatest(*counters).alias("peak"),
        )
    )


def compare_streams(lines_a: DataFrame, lines_b: DataFrame) -> DataFrame:
    """Compare two streams' windowed word counts. A window closes once both watermarks pass it."""
    from_a = F.col("from_a")
    combined = lines_a.select(
        ARRIVAL, "line_text", F.lit(True).alias("from_a")
    ).unionByName(lines_b.select(ARRIVAL, "line_text", F.lit(False).alias("from_a")))
    return with_window_bounds(
        tokenize(combined, COMMA)
        .groupBy(tumbling_window(), "word")
        .agg(F.count_if(from_a).alias("count_a"), F.count_if(~from_a).alias("count_b"))
    )


def sender_sessions(
    lines: DataFrame, silence: timedelta = timedelta(seconds=30)
) -> DataFrame:
    """Count lines and words per non-null sender's session. A gap over `silence` ends a session."""
    n_words = F.coalesce(F.array_size(split_line("line_text", COMMA)), F.lit(0))
    return (
        lines.where(F.col("sender_id").isNotNull())
        .select("sender_id", ARRIVAL, n_words.alias("n_words"))
        .groupBy("sender_id", F.session_window(ARRIVAL, format_interval(silence)))
        .agg(
            F.min(ARRIVAL).alias("first_at"),
            F.max(ARRIVAL).alias("last_at"),
            F.count("*").alias("n_lines"),
            F.sum("n_words").alias("n_words"),
        )
        .drop("session_window")
    )


def distinct_per_minute(lines: DataFrame) -> DataFrame:
    """Count trimmed words per minute, with HyperLogLog estimates of distinct words and senders."""
    return with_window_bounds(
        tokenize(lines, COMMA, trim=True)
        .groupBy(tumbling_window(MINUTE))
        .agg(
            F.count("*").alias("n_words"),
            F.hll_sketch_estimate(distinct_sketch("word")).alias("word_estimate"),
            F.hll_sketch_estimate(distinct_sketch("sender_id")).alias(
                "sender_estimate"
            ),
        )
    )
