"""Tests for streaming window finalization and checkpoint recovery."""

import os
from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from flowtally.plans import streams
from flowtally.sources.files import Folder
from flowtally.sources.parts import PartFolder
from flowtally.sources.tables import SCHEMAS, read_table, table_path, read_word_list
from flowtally.streaming import reports, windows, word_jobs
from flowtally.streaming.feeds import (
    END_OF_INPUT,
    DropFolder,
    read_text_stream,
    with_processing_time,
    port_or_default,
    read_socket_stream,
)
from flowtally.streaming.point_jobs import StreamingKMeans, start_cluster_traffic
from flowtally.streaming.replay import replaying, with_slice_number
from flowtally.streaming.sinks import (
    read_emitted_lines,
    run_until_idle,
    start_table,
    start_table_sinks,
    stopping,
)
from tests.awkward import at, write_rows
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.test_queries_against_sql import SQL_BY_QUERY

LINES_SCHEMA = "arrived_at TIMESTAMP, line_text STRING"
POINTS_SCHEMA = "arrived_at TIMESTAMP, x DOUBLE, y DOUBLE"


class Producer:
    """Writes rows to a drop folder. The first field is the arrival time in seconds after midnight."""

    def __init__(self, spark, path, schema=LINES_SCHEMA):
        self._rows, self._schema = path / "rows", schema
        self._rows.mkdir(parents=True)
        self.folder = DropFolder(spark, str(self._rows), schema, str(path / "marks"))

    def send(self, *rows, mark=None):
        file = self._rows / f"{len(list(self._rows.iterdir()))}.parquet"
        write_rows(
            file, self._schema, [(at(seconds), *rest) for seconds, *rest in rows]
        )
        if mark:
            self.folder.mark(mark)


@pytest.fixture
def producer(spark, tmp_path):
    return Producer(spark, tmp_path / "input")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def replay(spark, awkward_dir):
    with replaying(
        spark, table_path(awkward_dir, "feed_lines"), SCHEMAS["feed_lines"]
    ) as feed_replay:
        yield feed_replay


def read_current_result(stream):
    stream.catch_up()
    return stream.read()


def run_once(stream):
    with stopping(stream):
        return read_current_result(stream)


def delete_last_commit(tmp_path):
    """Simulate a crash between writing a batch and committing it to the checkpoint."""
    last_commit = max(
        (tmp_path / "output/_progress/commits").glob("[0-9]*"),
        key=lambda f: int(f.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_window_is_emitted_once_when_watermark_reaches_its_end(spark, producer, output):
    stream = word_jobs.start_word_count(producer.folder.feed(), output)
    with stopping(stream):
        producer.send((16, "b,"), (0, "A,b,,a"), mark=at(1))
        assert read_current_result(stream).isEmpty()
        producer.send((4.999999, "a"), (5, "a"), mark=at(5))
        first_window = [(at(0), at(5), "a", 3), (at(0), at(5), "b", 1)]
        assert_same_rows(read_current_result(stream), first_window)
        producer.folder.mark(at(20))
        later_windows = [(at(5), at(10), "a", 1), (at(15), at(20), "b", 1)]
        assert_same_rows(read_current_result(stream), first_window + later_windows)
    assert_same_rows(
        read_emitted_lines(spark, output), zip(["(a,3)", "(b,1)", "(a,1)", "(b,1)"])
    )


def test_reads_moved_file_with_old_modification_time(spark, tmp_path, output):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines/new.txt").write_text("new")
    (tmp_path / "old.txt").write_text("old")
    os.utime(tmp_path / "old.txt", (1, 1))
    stream = start_table(read_text_stream(spark, str(tmp_path / "lines")), output)
    with stopping(stream):
        assert_same_rows(read_current_result(stream), [("new",)])
        (tmp_path / "old.txt").rename(tmp_path / "lines/old.txt")
        assert_same_rows(read_current_result(stream), [("new",), ("old",)])


def test_stream_without_watermark_splits_backlog_into_batches(
    producer, output, monkeypatch
):
    monkeypatch.setattr("flowtally.streaming.feeds.batch_bytes", lambda _: 1)
    for second in range(3):
        producer.send((second, "a"))
    stream = start_table(producer.folder.rows(), output)
    assert_same_rows(run_once(stream), [(at(second), "a") for second in range(3)])
    assert max(batch.numInputRows for batch in stream.query.recentProgress) == 1


def test_trimmed_counts_are_printed_as_named_records(producer, capsys):
    producer.send((0, " a, ,A"), mark=END_OF_INPUT)
    run_once(word_jobs.start_word_count(producer.folder.feed(), trim=True))
    printed = sorted(capsys.readouterr().out.splitlines())
    assert printed == ["WC{word='', count=1}", "WC{word='a', count=2}"]


def test_restart_resumes_open_window_without_double_counting(producer, output):
    def run():
        counts = windows.windowed_word_count(producer.folder.feed().timed())
        return run_once(start_table(counts, output)).drop("window_end")

    producer.send((-1, "a"), (1, "a"), mark=at(1))
    assert_same_rows(run(), [(at(-5), "a", 1)])
    producer.send((2, "a"), mark=END_OF_INPUT)
    for _ in range(2):
        assert_same_rows(run(), [(at(-5), "a", 1), (at(0), "a", 2)])


def test_rocksdb_state_is_restored_after_restart(producer, output, monkeypatch):
    monkeypatch.setattr("flowtally.streaming.tuning.shared_heap_bytes", lambda _: None)
    for seconds, watermark in [(1, at(1)), (2, END_OF_INPUT)]:
        producer.send((seconds, "a"), mark=watermark)
        stream = word_jobs.start_stored_counts(producer.folder.feed(), output)
        counts = run_once(stream)
    assert (
        "rocksdbPutCount" in stream.query.lastProgress.stateOperators[0].customMetrics
    )
    assert_same_rows(counts, [(at(0), at(5), "a", 2)])


def test_stream_leaves_session_config_unchanged(spark, producer, output):
    original_conf = spark.conf.getAll
    run_once(word_jobs.start_stored_counts(producer.folder.feed(), output))
    assert spark.conf.getAll == original_conf


def test_retried_batch_is_not_emitted_twice(spark, producer, output, tmp_path):
    producer.send((-1, "a"), (1, "a"), mark=at(1))
    run_once(word_jobs.start_word_count(producer.folder.feed(), output))
    delete_last_commit(tmp_path)
    producer.send((2, "a"), mark=END_OF_INPUT)
    run_once(word_jobs.start_word_count(producer.folder.feed(), output))
    assert_same_rows(read_emitted_lines(spark, output), [("(a,1)",), ("(a,2)",)])


def test_readers_see_each_line_exactly_once_after_partial_write(
    spark, producer, output, tmp_path, monkeypatch
):
    def fail_after_first_move(folder, name, new_name, original_move=Folder.move):
        if folder.entries("lines"):
            raise OSError("stopped")
        original_move(folder, name, new_name)

    expected = [f"(w{number},1)" for number in range(50)]
    producer.send(
        (0, ",".join(f"w{number}" for number in range(50))), mark=END_OF_INPUT
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Folder, "move", fail_after_first_move)
        run_once(word_jobs.start_word_count(producer.folder.feed(), output))
    for _ in range(2):
        run_once(word_jobs.start_word_count(producer.folder.feed(), output))
        delete_last_commit(tmp_path)
    files = list(tmp_path.glob("output/lines/*.txt"))
    assert len(files) > 1
    assert sorted(
        line for file in files for line in file.read_text().split()
    ) == sorted(expected)
    assert_same_rows(spark.read.text(f"{output}/lines"), zip(expected))


@pytest.mark.parametrize("n_cuts", [0, 1, 7, 8, 3200])
def test_slice_number_counts_boundaries_before_arrival_time(table, n_cuts):
    arrival_seconds = [-1, 0, 1e-6, 6, 6.5, 7, 7.5, 2047.5, 3199, 9999]
    df = table("arrived_at TIMESTAMP", zip(map(at, arrival_seconds)))
    assert_same_rows(
        with_slice_number(df, list(map(at, range(n_cuts)))),
        [
            (at(seconds), sum(boundary < seconds for boundary in range(n_cuts)))
            for seconds in arrival_seconds
        ],
    )


def test_retried_batch_is_not_merged_twice(producer, output, tmp_path):
    producer.send((9, "a, a"))
    run_once(word_jobs.start_running_totals(producer.folder.feed().rows, output))
    delete_last_commit(tmp_path)
    producer.send((2, "A"))
    totals = run_once(
        word_jobs.start_running_totals(producer.folder.feed().rows, output)
    )
    assert_same_rows(totals, [("a", 3, at(2), at(9))])


def test_late_line_updates_stored_count(spark, tmp_path, output):
    producer = Producer(spark, tmp_path / "input", f"{LINES_SCHEMA}, sent_at TIMESTAMP")
    stream = word_jobs.start_corrected_counts(producer.folder.feed().rows, output)
    with stopping(stream):
        producer.send((1, "a", at(0)), (2, "a", None))
        assert_same_rows(read_current_result(stream), [(at(0), "a", 2, 0)])
        producer.send((90_000, "a,b", at(4)))
        assert_same_rows(
            read_current_result(stream), [(at(0), "a", 3, 1), (at(0), "b", 1, 1)]
        )


def test_counts_lines_within_allowed_lateness_and_quarantines_the_rest(
    spark, tmp_path, output
):
    producer = Producer(spark, tmp_path / "input", f"{LINES_SCHEMA}, sent_at TIMESTAMP")
    count_stream, quarantine_stream = word_jobs.start_event_time_count(
        producer.folder.feed(), output
    )
    with stopping(count_stream, quarantine_stream):
        producer.send(
            (1, "a", at(0)), (2, "ahead", at(3600)), (3, "x", None), mark=at(14.9)
        )
        assert read_current_result(count_stream).isEmpty()
        producer.send((14.999999, "a", at(0)), (15, "a", at(4)), mark=at(15))
        assert_same_rows(read_current_result(count_stream), [(at(0), at(5), "a", 2)])
        reasons = read_current_result(quarantine_stream).select("arrived_at", "reason")
        assert_same_rows(reasons, [(at(3), "untimed"), (at(15), "late")])


def test_end_of_input_closes_far_future_window(spark, tmp_path, output):
    producer = Producer(spark, tmp_path / "input", f"{LINES_SCHEMA}, sent_at TIMESTAMP")
    producer.send((0, "a", END_OF_INPUT + timedelta(hours=23)), mark=END_OF_INPUT)
    count_stream, quarantine_stream = word_jobs.start_event_time_count(
        producer.folder.feed(), output
    )
    with stopping(quarantine_stream):
        assert_same_rows(run_once(count_stream).select("word", "count"), [("a", 1)])


def test_window_stays_open_until_lagging_stream_catches_up(spark, tmp_path, output):
    producer_a = Producer(spark, tmp_path / "a")
    producer_b = Producer(spark, tmp_path / "b")
    comparison_df = reports.compare_streams(
        producer_a.folder.feed().timed(), producer_b.folder.feed().timed()
    )
    stream = start_table(comparison_df.drop("window_end"), output)
    with stopping(stream):
        producer_a.send((0, "x,y"), mark=END_OF_INPUT)
        assert read_current_result(stream).isEmpty()
        producer_b.send((1, "x"), mark=at(5))
        assert_same_rows(
            read_current_result(stream), [(at(0), "x", 1, 1), (at(0), "y", 1, 0)]
        )


def test_deduplicates_across_restarts(spark, tmp_path, output):
    producer = Producer(spark, tmp_path / "input", f"{LINES_SCHEMA}, line_id BIGINT")

    def run():
        return run_once(
            word_jobs.start_distinct_line_count(producer.folder.feed(), output)
        )

    producer.send((1, "a", 1), mark=at(2))
    assert run().isEmpty()
    producer.send((1, "a", 1), (3, "a", 2), mark=END_OF_INPUT)
    assert_same_rows(run(), [(at(0), at(5), "a", 2)])


def test_deduplicates_by_window_id_and_text(spark, tmp_path, output):
    producer = Producer(spark, tmp_path / "input", f"{LINES_SCHEMA}, line_id BIGINT")
    stream = word_jobs.start_distinct_line_count(producer.folder.feed(), output)
    first_window = [
        (at(0), at(5), "a", 3),
        (at(0), at(5), "b", 1),
        (at(0), at(5), "c", 1),
    ]
    with stopping(stream):
        producer.send(
            (0, "a,A", 1), (1, None, 2), (1, ",", 3), (2, "c", None), mark=at(4.999999)
        )
        assert read_current_result(stream).isEmpty()
        producer.send(
            (4.999999, "a,A", 1), (3, "a,b", 1), (3, "c", None), (4, "", 4), mark=at(5)
        )
        assert_same_rows(read_current_result(stream), first_window)
        producer.send((5, "a,A", 1), (0, "a,A", 1), (4, "late", 5), mark=END_OF_INPUT)
        assert_same_rows(
            read_current_result(stream), [*first_window, (at(5), at(10), "a", 2)]
        )


def test_deduplication_does_not_shuffle_window_bounds_or_arrival_times(
    replay, output, capsys
):
    stream = word_jobs.start_distinct_line_count(replay.feed(), output)
    replay.run(stream)
    stream.query.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("hashpartitioning(window_time#") == 1
    assert "min(" not in plan


@pytest.mark.parametrize(
    "size", [timedelta(microseconds=1), windows.WINDOW_DURATION, timedelta(days=1)]
)
def test_batch_counts_match_spark_tumbling_windows(table, size):
    before_epoch = at(-at(1.5).timestamp())
    timestamps = None, before_epoch, at(-0.000001), at(0), at(0), at(4.999999), at(5)
    lines = table(LINES_SCHEMA, [(timestamp, "a") for timestamp in timestamps])
    expected = lines.groupBy(
        windows.tumbling_window(size), F.col("line_text").alias("word")
    ).count()
    counts = windows.windowed_word_count(lines, size=size)
    assert sorted(counts.collect()) == sorted(
        windows.with_window_bounds(expected).collect()
    )


def test_row_older_than_initial_watermark_fails_stream(producer, output):
    producer.send((-at(60).timestamp(), "a"), mark=END_OF_INPUT)
    with pytest.raises(StreamingQueryException, match="before 1970"):
        run_once(word_jobs.start_word_count(producer.folder.feed(), output))


def test_tokenizer_supports_lifecycle_hooks_and_custom_field_names(producer, output):
    class FirstLetterTokenizer:
        def setup(self, side_inputs):
            self.weight = 10

        def __call__(self, line):
            return [(self.weight, token[0]) for token in line.split(",")]

    producer.send((0, "ab,ac"), mark=END_OF_INPUT)
    stream = word_jobs.start_custom_word_count(
        producer.folder.feed(),
        output,
        FirstLetterTokenizer(),
        "letter",
        "n",
        "n INT, letter STRING",
    )
    assert_same_rows(run_once(stream).select("record"), [("WC{word='a', count=20}",)])


def test_failure_propagates_to_caller_and_stops_stream(spark, replay, output):
    failing_stream = word_jobs.start_custom_word_count(
        replay.feed(), output, int, "word", "count"
    )
    with pytest.raises(StreamingQueryException):
        replay.run(failing_stream)
    assert not spark.streams.active


def test_all_streams_stop_if_one_sink_fails_to_start(spark, producer, output):
    df = producer.folder.feed().rows
    with pytest.raises(AnalysisException):
        start_table_sinks(output, sound=df, never_final=df.groupBy("line_text").count())
    assert not spark.streams.active


def test_processing_time_closes_idle_window_and_evicts_state(spark, tmp_path, output):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines/a.txt").write_bytes(b"a,b\r\na\n")
    feed = with_processing_time(read_text_stream(spark, str(tmp_path / "lines")))
    counts = windows.windowed_word_count(feed.timed(), size=timedelta(seconds=1))
    stream = start_table(counts, output)
    assert_same_rows(
        run_until_idle(stream).select("word", "count"), [("a", 2), ("b", 1)]
    )
    states = [
        batch.stateOperators
        for batch in stream.query.recentProgress
        if batch.stateOperators
    ]
    assert (states[0][0].numRowsTotal, states[-1][0].numRowsTotal) == (2, 0)


def test_retried_idle_batch_does_not_end_run_early(spark, tmp_path, output):
    def run():
        feed = with_processing_time(read_text_stream(spark, str(tmp_path / "lines")))
        return run_until_idle(
            word_jobs.start_word_count(feed, output, size=timedelta(seconds=1))
        )

    (tmp_path / "lines").mkdir()
    assert run().isEmpty()
    delete_last_commit(tmp_path)
    (tmp_path / "lines/a.txt").write_text("a")
    run()
    assert_same_rows(read_emitted_lines(spark, output), [("(a,1)",)])
    assert len(PartFolder(spark, f"{output}/_lines").started()) == 1


@pytest.mark.parametrize(
    ("given", "port"),
    [
        (8888, 8888),
        ("+80", 80),
        *((invalid_port, 9999) for invalid_port in (None, "", "8o", "-1", 70000)),
    ],
)
def test_missing_or_invalid_port_falls_back_to_default(given, port):
    assert port_or_default(given) == port


def test_socket_source_builds_streaming_word_count_plan(spark):
    counts = windows.windowed_word_count(
        with_processing_time(read_socket_stream(spark, "localhost")).timed()
    )
    assert counts.isStreaming
    assert counts.columns == ["window_start", "window_end", "word", "count"]


@pytest.mark.parametrize(
    "query", [query for query in SQL_BY_QUERY if "stream" in query.__name__]
)
def test_results_are_independent_of_micro_batch_boundaries(
    spark, awkward_dir, monkeypatch, query
):
    boundaries = [at(2), at(60), at(329.9995)]
    monkeypatch.setattr("flowtally.streaming.replay._even_cuts", lambda *_: boundaries)
    assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)


def test_large_capture_is_replayed_in_slices_with_bounded_state(
    spark, awkward_dir, output, monkeypatch
):
    monkeypatch.setattr("flowtally.streaming.replay.batch_bytes", lambda _: 600)
    with replaying(
        spark, table_path(awkward_dir, "feed_lines"), SCHEMAS["feed_lines"]
    ) as replay:
        stream = word_jobs.start_stored_counts(replay.feed(), output)
        assert_matches_sql(
            replay.run(stream), streams.WINDOW_WORD_COUNT_SQL, awkward_dir
        )
    state_row_counts = [
        s.numRowsTotal
        for batch in stream.query.recentProgress
        for s in batch.stateOperators
    ]
    assert len(replay.cuts) > 16
    assert max(state_row_counts) < stream.read().count() / 4


def test_replayed_sliding_windows_share_state(spark, tmp_path, monkeypatch):
    started_streams = []

    def spy_start_table(*args):
        started_streams.append(start_table(*args))
        return started_streams[-1]

    monkeypatch.setattr(streams, "start_table", spy_start_table)
    rows = [(second, 1, 9999, at(second), None, "a") for second in range(0, 120, 5)]
    write_rows(tmp_path / "feed_lines.parquet", SCHEMAS["feed_lines"], rows)
    counts = streams.stream_sliding_word_count(spark, str(tmp_path))
    assert_matches_sql(counts, streams.SLIDING_WORD_COUNT_SQL, str(tmp_path))
    states = [
        state
        for batch in started_streams[0].query.recentProgress
        for state in batch.stateOperators
    ]
    # The 29 windows start in three different minutes.
    assert sum(state.numRowsUpdated for state in states) == 3


def test_window_bundle_is_emitted_once_when_last_window_closes(producer, output):
    def run():
        lines = producer.folder.feed().timed()
        duration = timedelta(seconds=10)
        return run_once(
            start_table(windows.sliding_word_count(lines, duration, bundle=2), output)
        )

    producer.send((0, "a,a"), (5, "a"), mark=at(14))
    first_bundle = [(at(-5), at(5), "a", 2)]
    assert_same_rows(run(), first_bundle)
    producer.send((14.999999, "a"), (15, "a"), mark=at(15))
    assert_same_rows(
        run(), [*first_bundle, (at(0), at(10), "a", 3), (at(5), at(15), "a", 2)]
    )


@pytest.mark.parametrize("seconds, bundle", [(5, 3), (30, 2), (30, 7)])
def test_sliding_counts_are_independent_of_bundle_size(
    spark, awkward_dir, seconds, bundle
):
    lines = read_table(spark, awkward_dir, "feed_lines")
    duration = timedelta(seconds=seconds)
    bundled_counts = windows.sliding_word_count(lines, duration, bundle=bundle)
    assert_same_rows(bundled_counts, windows.sliding_word_count(lines, duration))


def test_watchlist_counts_match_sql_without_broadcast(
    spark, awkward_dir, replay, output
):
    watchlist = read_word_list(spark, awkward_dir, "watch")
    counts = reports.watchlist_counts(
        replay.feed().timed(), watchlist, broadcast_bytes=0
    )
    result = replay.run(start_table(counts.drop("window_end"), output))
    assert_matches_sql(result, streams.WATCHLIST_COUNT_SQL, awkward_dir)


def test_capture_is_partitioned_by_hour_and_replayable(
    spark, awkward_dir, replay, tmp_path
):
    capture_dir = tmp_path / "landed"
    replay.run(word_jobs.start_capture(replay.feed().rows, str(capture_dir)))
    assert {f.name for f in capture_dir.glob("hour=*")} == {
        "hour=2024-03-09T23",
        "hour=2024-03-10T00",
    }
    with replaying(spark, str(capture_dir), SCHEMAS["feed_lines"]) as capture_replay:
        replayed_df = capture_replay.run(
            start_table(capture_replay.feed().rows, str(tmp_path / "copy"))
        )
    assert_same_rows(replayed_df, read_table(spark, awkward_dir, "feed_lines"))


def test_labelled_points_are_stored_exactly_once(spark, centres, tmp_path, output):
    producer = Producer(spark, tmp_path / "input", POINTS_SCHEMA)
    for row in [(0, 3.0, 4.0), (1, None, 0.0)]:
        producer.send(row)
        traffic_stream, point_stream = start_cluster_traffic(
            producer.folder.feed(), centres((1, 0, 0)), output
        )
        with stopping(traffic_stream):
            points = run_once(point_stream)
    assert_same_rows(points, [(at(0), 3, 4, 1, 5), (at(1), None, 0, -1, None)])


def test_centroids_update_once_per_completed_day(spark, centres, tmp_path, output):
    producer = Producer(spark, tmp_path / "input", POINTS_SCHEMA)
    seconds_per_day = 86_400

    def update_and_read_history():
        model = StreamingKMeans(output, centres((1, 0, 0), (1, 2, 0), (2, 99, 0)))
        model.catch_up(producer.folder)
        return model.history().select(F.day("day"), "id", "x", "weight", "n")

    producer.send((seconds_per_day, 10.0, 0.0), (0, 2.0, 0.0), mark=at(5))
    assert update_and_read_history().isEmpty()
    producer.send((seconds_per_day - 1, 6.0, 0.0), mark=at(seconds_per_day))
    first_day = [(10, 1, 4, 2, 2), (10, 2, 99, 0, 0)]
    assert_same_rows(update_and_read_history(), first_day)
    producer.folder.mark(END_OF_INPUT)
    for _ in range(2):
        assert_same_rows(
            update_and_read_history(), [*first_day, (11, 1, 7, 2, 1), (11, 2, 99, 0, 0)]
        )
    assert PartFolder(spark, f"{output}/centres").finished() == [
        "2024-03-10",
        "2024-03-11",
    ]
