"""Streaming jobs, run by replaying the captured tables."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.text import COMMA, has_words
from flowtally.functions.utc import MINUTE, from_micros
from flowtally.plans import sql
from flowtally.sources.scratch import scratch_path
from flowtally.sources.tables import (
    SCHEMAS,
    read_centre_set,
    read_table,
    table_path,
    read_word_list,
)
from flowtally.streaming import reports, windows, word_jobs
from flowtally.streaming.backfill import WindowCounts, list_arrival_hours
from flowtally.streaming.feeds import (
    ARRIVAL,
    read_parquet_stream,
    with_processing_time,
    port_or_default,
)
from flowtally.streaming.lateness import wait_profile
from flowtally.streaming.point_jobs import StreamingKMeans, start_cluster_traffic
from flowtally.streaming.replay import Replay, replaying
from flowtally.streaming.sinks import (
    StreamHandle,
    read_emitted_lines,
    run_until_idle,
    start_table,
)

# Typical allowed-lateness thresholds to compare.
WAIT_SECONDS = [0, 1, 2, 5, 10, 30, 60, 300, 3600]

_WORDS = sql.explode_words("feed_lines", ",")
_TRIMMED_WORDS = sql.explode_words("feed_lines", ",", trim=True)
_WINDOW_START = f"{sql.window_start()} AS window_start"
_WINDOW_BOUNDS = (
    f"{_WINDOW_START}, {sql.window_start()} + INTERVAL 5 SECOND AS window_end"
)
_MINUTE_START = sql.window_start(seconds=60)
_HOUR_START = sql.window_start(seconds=3600)


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's words per 5-second window, and also emit `(word,count)` lines."""
    with _replay_table(spark, data_dir) as replay:
        return replay.run(
            word_jobs.start_word_count(replay.feed(), _new_output_path(spark))
        )


WINDOW_WORD_COUNT_SQL = (
    f"SELECT {_WINDOW_BOUNDS}, word, count(*) AS count FROM {_WORDS} GROUP BY ALL"
)


def stream_word_count_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trimmed words per window and emit the counts as `WC{word='a', ...}` records."""
    with _replay_table(spark, data_dir) as replay:
        return replay.run(
            word_jobs.start_word_count(
                replay.feed(), _new_output_path(spark), trim=True
            )
        )


WINDOW_TRIMMED_WORD_COUNT_SQL = f"""
    SELECT {_WINDOW_BOUNDS}, word, count(*) AS count FROM {_TRIMMED_WORDS} GROUP BY ALL
"""


def stream_emitted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming word count and read its text output as a downstream consumer would."""
    output_path = _new_output_path(spark)
    with _replay_table(spark, data_dir) as replay:
        replay.run(word_jobs.start_word_count(replay.feed(), output_path))
    return read_emitted_lines(spark, output_path)


EMITTED_LINES_SQL = f"""
    SELECT '(' || word || ',' || count || ')' AS line_text FROM ({WINDOW_WORD_COUNT_SQL})
"""


def comma_tokenizer(line: str | None) -> list[tuple[str, int]]:
    """Split a line on commas and return `(word, 1)` for each non-empty, lowercased token."""
    return [(token, 1) for token in (line or "").lower().split(",") if token]


def stream_word_count_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per window with a Python tokenizer, formatting each count as a named record."""
    with _replay_table(spark, data_dir) as replay:
        job = word_jobs.start_custom_word_count(
            replay.feed(),
            _new_output_path(spark),
            comma_tokenizer,
            key_field="word",
            count_field="count",
        )
        return replay.run(job).drop("window_end")


WINDOW_NAMED_RECORDS_SQL = f"""
    SELECT window_start, word, count,
        'WC{{word=''' || word || ''', count=' || count || '}}' AS record
    FROM ({WINDOW_WORD_COUNT_SQL})
"""


def stream_word_count_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in processing-time windows until the last one closes, then total per word."""
    lines = read_parquet_stream(
        spark, table_path(data_dir, "feed_lines"), "line_text STRING"
    )
    window_counts = run_until_idle(
        word_jobs.start_stored_counts(
            with_processing_time(lines), _new_output_path(spark)
        )
    )
    aggregations = F.sum("count").alias("total"), F.count("*").alias("n_windows")
    return window_counts.groupBy("word").agg(*aggregations)


def stream_captured_connection(
    spark: SparkSession, data_dir: str, port: int | str | None = None
) -> DataFrame:
    """Return the socket job's output for one port, defaulting to 9999 if missing or malformed.

    This replays the lines captured on that port and does not open a connection.
    `word_jobs.start_socket_word_count` runs the same job on a live connection.
    """
    with _replay_table(spark, data_dir) as replay:
        port_feed = replay.feed().where(F.col("port") == port_or_default(port))
        return replay.run(
            word_jobs.start_word_count(port_feed, _new_output_path(spark))
        )


DEFAULT_PORT_WORD_COUNT_SQL = f"""
    SELECT {_WINDOW_BOUNDS}, word, count(*) AS count FROM {_WORDS} WHERE port = 9999 GROUP BY ALL
"""


def stream_word_count_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windowed counts written by a job that is stopped mid-window and restarted."""
    stop_times = _find_mid_window_split(read_table(spark, data_dir, "feed_lines"))
    output_path = _new_output_path(spark)
    with _replay_table(spark, data_dir, cuts=stop_times) as replay:
        for stop_time in stop_times:
            replay.run(
                word_jobs.start_stored_counts(replay.feed(), output_path),
                until=stop_time,
            )
        return replay.run(word_jobs.start_stored_counts(replay.feed(), output_path))


def stream_word_count_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per event-time window with ten seconds of allowed lateness."""
    with _replay_table(spark, data_dir) as replay:
        count_job, side_output_job = word_jobs.start_event_time_count(
            replay.feed(), _new_output_path(spark)
        )
        return replay.run(count_job, side_output_job).drop("window_end")


EVENT_TIME_WORD_COUNT_SQL = f"""
    SELECT {sql.window_start("sent_at")} AS window_start, word, count(*) AS count FROM {_WORDS}
    WHERE {sql.utc("arrived_at")} < window_start + INTERVAL 15 SECOND GROUP BY ALL
"""


def feed_wait_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each port's fraction of late lines for allowed lateness from zero to one hour."""
    return wait_profile(read_table(spark, data_dir, "feed_lines"), WAIT_SECONDS)


WAIT_PROFILE_SQL = f"""
    SELECT port, count(*) AS n_lines, wait_seconds,
        count(*) FILTER (
            {sql.utc("arrived_at")} >= {sql.window_start("sent_at")} + to_seconds(5 + wait_seconds)
        ) AS n_late,
        n_late / n_lines AS late_share
    FROM (SELECT *, unnest({WAIT_SECONDS}) AS wait_seconds FROM feed_lines WHERE sent_at NOTNULL)
    GROUP BY port, wait_seconds
"""


def stream_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store word counts per event-time window and update them as late lines arrive."""
    with _replay_table(spark, data_dir, min_slices=2) as replay:
        return replay.run(
            word_jobs.start_corrected_counts(
                replay.feed().rows, _new_output_path(spark)
            )
        )


_SENT_WINDOW = sql.window_start("coalesce(sent_at, arrived_at)")

CORRECTED_WORD_COUNT_SQL = f"""
    SELECT {_SENT_WINDOW} AS window_start, word, count(*) AS count,
        count(*) FILTER ({sql.utc("arrived_at")} >= {_SENT_WINDOW} + INTERVAL 5 SECOND)
            AS late_count
    FROM {_WORDS} GROUP BY ALL
"""


def stream_word_count_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the captured lines, then count words per window."""
    with _replay_table(spark, data_dir) as replay:
        job = word_jobs.start_distinct_line_count(
            replay.feed(), _new_output_path(spark)
        )
        return replay.run(job).drop("window_end")


DISTINCT_LINE_WORD_COUNT_SQL = f"""
    SELECT {_WINDOW_START}, word, count(*) AS count
    FROM {sql.explode_words("(SELECT DISTINCT * FROM feed_lines)", ",")} GROUP BY ALL
"""


def stream_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a stored running total for each trimmed word across a job restart."""
    return _run_with_restart(spark, data_dir, word_jobs.start_running_totals)


RUNNING_WORD_TOTALS_SQL = f"""
    SELECT word, count(*) AS count, min({sql.utc("arrived_at")}) AS first_seen,
        max({sql.utc("arrived_at")}) AS last_seen
    FROM {_TRIMMED_WORDS} GROUP BY word
"""


def stream_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw feed into hourly partitions, restarting the job midway."""
    ingested_lines = _run_with_restart(
        spark, data_dir, word_jobs.start_capture, state_weight=0
    )
    return ingested_lines.drop("hour")


LANDED_LINES_SQL = f"""
    SELECT line_id, sender_id, port, {sql.utc("arrived_at")} AS arrived_at,
        {sql.utc("sent_at")} AS sent_at, line_text, {_HOUR_START} AS arrival_hour
    FROM feed_lines
"""


def stream_sliding_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trimmed words in 30-second windows that slide every five seconds."""
    window_duration = timedelta(seconds=30)
    # A replay already closes windows one slice at a time, so windows in the same minute can share
    # state. Each line then belongs to at most two window bundles.
    with _replay_table(spark, data_dir, state_weight=2) as replay:
        lines = replay.feed().timed()
        windows_per_bundle = MINUTE // windows.WINDOW_DURATION
        counts = windows.sliding_word_count(
            lines, window_duration, trim=True, bundle=windows_per_bundle
        )
        return replay.run(start_table(counts, _new_output_path(spark)))


SLIDING_WORD_COUNT_SQL = f"""
    SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, word, count(*) AS count
    FROM (SELECT {sql.window_start()} - to_seconds(unnest(range(0, 30, 5))) AS window_start, word
          FROM {_TRIMMED_WORDS})
    GROUP BY ALL
"""


def stream_sender_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and words per sender session, using a 30-second inactivity gap."""
    return _run_streaming_report(spark, data_dir, reports.sender_sessions)


SENDER_SESSIONS_SQL = f"""
    WITH lines AS (
        SELECT sender_id, {sql.utc("arrived_at")} AS instant, len({sql.pieces(",")}) AS n_words,
            instant > lag(instant) OVER (PARTITION BY sender_id ORDER BY instant)
                + INTERVAL 30 SECOND AS follows_silence
        FROM feed_lines WHERE sender_id NOTNULL
    )
    SELECT sender_id, min(instant) AS first_at, max(instant) AS last_at, count(*) AS n_lines,
        coalesce(sum(n_words), 0)::BIGINT AS n_words
    FROM (SELECT *, count(*) FILTER (follows_silence)
              OVER (PARTITION BY sender_id ORDER BY instant) AS burst FROM lines)
    GROUP BY sender_id, burst
"""


def stream_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the three most frequent trimmed words of each window when it closes."""
    with _replay_table(spark, data_dir) as replay:
        return replay.run(
            word_jobs.start_top_words(replay.feed(), _new_output_path(spark), k=3)
        )


WINDOW_TOP_WORDS_SQL = f"""
    SELECT window_start,
        (row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word))::INT AS rank,
        word, count
    FROM ({WINDOW_TRIMMED_WORD_COUNT_SQL}) WHERE word <> '' QUALIFY rank <= 3
"""


def stream_trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a word's per-minute count is at least 5 and at least 3x the previous minute's."""
    return _run_streaming_report(
        spark, data_dir, reports.trending_words, min_count=5, factor=3
    )


TRENDING_WORDS_SQL = f"""
    WITH minutes AS (
        SELECT {_MINUTE_START} AS window_start, word, count(*) AS count
        FROM {_TRIMMED_WORDS} WHERE word <> '' GROUP BY ALL
    )
    SELECT this.*, coalesce(earlier.count, 0) AS previous_count
    FROM minutes this LEFT JOIN minutes earlier
        ON earlier.word = this.word AND earlier.window_start = this.window_start - INTERVAL 1 MINUTE
    WHERE this.count >= 5 AND this.count >= 3 * previous_count
"""


def stream_watchlist_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and distinct senders of each watchlist word per window."""
    watchlist = read_word_list(spark, data_dir, "watch")
    return _run_streaming_report(
        spark, data_dir, reports.watchlist_counts, watch_list=watchlist
    ).drop("window_end")


WATCHLIST_COUNT_SQL = f"""
    SELECT {_WINDOW_START}, word, count(*) AS count, count(DISTINCT sender_id) AS n_senders
    FROM {_TRIMMED_WORDS} WHERE word IN {sql.listed("watch")} GROUP BY ALL
"""


def stream_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up word counts by minute, including each word's peak count in a 5-second window."""
    return _run_streaming_report(spark, data_dir, reports.minute_rollup)


MINUTE_ROLLUP_SQL = f"""
    SELECT date_trunc('minute', window_start) AS minute_start, word, sum(count)::BIGINT AS count,
        count(*) AS n_windows, max(count) AS peak
    FROM ({WINDOW_WORD_COUNT_SQL}) GROUP BY ALL
"""


def stream_port_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the windowed word counts of port 8888 with those of all other ports."""
    is_target_port = F.col("port") == 8888
    with _replay_table(spark, data_dir) as replay:
        target_feed = replay.feed().where(is_target_port)
        other_feed = replay.feed().where(~is_target_port)
        comparison = reports.compare_streams(target_feed.timed(), other_feed.timed())
        return replay.run(start_table(comparison, _new_output_path(spark))).drop(
            "window_end"
        )


PORT_COMPARE_SQL = f"""
    SELECT {_WINDOW_START}, word, count(*) FILTER (port = 8888) AS count_a,
        count(*) FILTER (port <> 8888) AS count_b
    FROM {_WORDS} GROUP BY ALL
"""


def stream_approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct word and sender counts per minute."""
    return _run_streaming_report(
        spark, data_dir, reports.distinct_per_minute, state_weight=0
    ).drop("window_end")


def stream_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the amounts of the streamed word records per word and 5-second window."""
    return _run_streaming_report(
        spark, data_dir, windows.windowed_sum, "word_records", key=0, value=1
    )


def batch_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum amounts per word and window in batch, to validate or backfill the streaming output."""
    return windows.windowed_sum(
        read_table(spark, data_dir, "word_records"), "word", "amount"
    )


WINDOW_SUM_SQL = f"""
    SELECT {_WINDOW_BOUNDS}, word, sum(amount)::BIGINT AS total FROM word_records GROUP BY ALL
"""


def window_count_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill windowed counts by hour from the captured feed, then rebuild the latest hour."""
    lines = read_table(spark, data_dir, "feed_lines")
    counts_table = WindowCounts(spark, _new_output_path(spark))
    hours = list_arrival_hours(lines)
    counts_table.rebuild(lines, hours)
    counts_table.rebuild(lines, hours[-1:])
    return counts_table.read()


HOURLY_WINDOW_COUNT_SQL = f"""
    SELECT {_HOUR_START} AS window_hour, {_WINDOW_START}, word, count(*) AS count FROM {_WORDS} GROUP BY ALL
"""


def stream_cluster_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly counts and mean positions per served cluster, and store labelled points."""
    centres = read_centre_set(spark, data_dir, "served")
    with _replay_table(spark, data_dir, "points", state_weight=0) as replay:
        traffic_job, points_job = start_cluster_traffic(
            replay.feed(), centres, _new_output_path(spark)
        )
        return replay.run(traffic_job, points_job).drop("window_end")


CLUSTER_TRAFFIC_SQL = f"""
    SELECT {_HOUR_START} AS window_start, cluster_id, count(*) AS n,
        avg(x) FILTER (distance NOTNULL) AS mean_x, avg(y) FILTER (distance NOTNULL) AS mean_y,
        avg(distance) AS mean_distance
    FROM {sql.assign_clusters("points", sql.centre_set("served"))} GROUP BY ALL
"""


def stream_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the served centres daily with a decay factor of 0.5 and return their history."""
    model = StreamingKMeans(
        _new_output_path(spark), read_centre_set(spark, data_dir, "served"), decay=0.5
    )
    with _replay_table(
        spark, data_dir, "points", min_slices=2, state_weight=0
    ) as replay:
        for _ in replay.deliveries():
            model.catch_up(replay.folder)
    return model.history().withColumnRenamed("id", "cluster_id")


def _replay_table(
    spark: SparkSession, data_dir: str, table: str = "feed_lines", **slicing
) -> AbstractContextManager[Replay]:
    return replaying(spark, table_path(data_dir, table), SCHEMAS[table], **slicing)


def _new_output_path(spark: SparkSession) -> str:
    return scratch_path(spark, "stream-output")


def _run_streaming_report(
    spark: SparkSession,
    data_dir: str,
    report: Callable[..., DataFrame],
    table: str = "feed_lines",
    state_weight: float = 1,
    **parameters,
) -> DataFrame:
    """Replay a table through a windowed report into a file sink and return the written rows."""
    with _replay_table(spark, data_dir, table, state_weight=state_weight) as replay:
        return replay.run(
            start_table(
                report(replay.feed().timed(), **parameters), _new_output_path(spark)
            )
        )


def _run_with_restart(
    spark: SparkSession,
    data_dir: str,
    start: Callable[[DataFrame, str], StreamHandle],
    state_weight: float = 1,
) -> DataFrame:
    """Run a job on the first half of the feed, stop it and restart it on the same output path."""
    output_path = _new_output_path(spark)
    with _replay_table(
        spark, data_dir, min_slices=2, state_weight=state_weight
    ) as replay:
        replay.run(start(replay.feed().rows, output_path), until=replay.midway)
        return replay.run(start(replay.feed().rows, output_path))


def _find_mid_window_split(lines: DataFrame) -> list[datetime]:
    """Return at most one split timestamp, leaving a window partially processed if possible."""
    arrival_micros = F.unix_micros(ARRIVAL)
    ranked_windows = (
        lines.where(has_words("line_text", COMMA))
        .groupBy(windows.tumbling_window())
        .agg(
            F.min(arrival_micros).alias("first"),
            F.max(arrival_micros).alias("last"),
            F.count("*").alias("n"),
        )
        .orderBy(F.col("first") == F.col("last"), F.desc("n"), "first")
    )
    return [from_micros(window["first"]) for window in ranked_windows.take(1)]
