"""Test that stored tables apply each load exactly once, despite retries and interruptions."""

import shutil
from datetime import date, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from flowtally.clustering.kmeans import fit
from flowtally.clustering.maintained import ClusterTotals, PointLabels
from flowtally.session import settings
from flowtally.sources.files import Folder
from flowtally.sources.scratch import (
    TemporaryFolder,
    cached,
    materialized,
    scratch_path,
)
from flowtally.sources.stored import KeyedTable, daily_loads, newest
from flowtally.sources.tables import SCHEMAS
from flowtally.streaming.backfill import WindowCounts
from flowtally.words.totals import CurrentWordTotals
from tests.awkward import at
from tests.comparing import assert_same_rows

COUNTS_SCHEMA = "word STRING, count BIGINT"
TIMESTAMPED_LINES_SCHEMA = "arrived_at TIMESTAMP, line_text STRING"


def get_parquet_mtimes(directory):
    return {file: file.stat().st_mtime_ns for file in directory.rglob("*.parquet")}


@pytest.mark.parametrize("small_loads", [False, True])
def test_repeated_or_interrupted_load_is_applied_exactly_once(
    spark, table, tmp_path, small_loads
):
    def open_table():
        return KeyedTable(
            spark,
            str(tmp_path),
            COUNTS_SCHEMA,
            {"count": F.sum},
            small_loads=small_loads,
        )

    assert open_table().read().isEmpty()
    open_table().merge("monday", table(COUNTS_SCHEMA, [("a", 1), (None, 2)]))
    failing_df = spark.range(2).selectExpr(
        "'a' AS word", "if(id = 0, 1, raise_error('lost')) count"
    )
    with pytest.raises(Exception, match="lost"):
        open_table().merge("tuesday", failing_df)
    assert_same_rows(open_table().read(), [("a", 1), (None, 2)])
    for load_id in ("wednesday", "tuesday", "tuesday", "monday"):
        open_table().merge(load_id, table(COUNTS_SCHEMA, [("b", 5), (None, 1)]))
    assert_same_rows(open_table().read(), [("a", 1), ("b", 10), (None, 4)])


@pytest.mark.parametrize("small_loads, n_superseded", [(False, 2), (True, 1)])
def test_superseded_parts_can_be_deleted(
    spark, table, tmp_path, small_loads, n_superseded
):
    def open_table():
        return KeyedTable(
            spark,
            str(tmp_path),
            COUNTS_SCHEMA,
            {"count": F.sum},
            small_loads=small_loads,
        )

    for load_id in "abc":
        open_table().merge(load_id, table(COUNTS_SCHEMA, [("all", 1), (load_id, 1)]))
    assert len(open_table().superseded()) == n_superseded
    for part_dir in open_table().superseded():
        shutil.rmtree(part_dir)
    for load_id in "ad":
        open_table().merge(load_id, table(COUNTS_SCHEMA, [("all", 1), (load_id, 1)]))
    assert_same_rows(
        open_table().read(), [("all", 4), *((load_id, 1) for load_id in "abcd")]
    )


def test_materialized_table_is_deleted_on_context_exit(spark):
    with materialized(spark.range(3)) as df:
        file = Folder(spark, df.inputFiles()[0])
        assert df.count() == 3 and file.exists()
    assert not file.exists()


def test_small_loads_have_bounded_write_amplification(spark, table, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), COUNTS_SCHEMA, {"count": newest}, small_loads=True
    )
    for i in range(7):
        keyed_table.merge(
            f"load{i}", table(COUNTS_SCHEMA, [("shared", -i), (str(i), 1)])
        )
    assert_same_rows(
        keyed_table.read(), [("shared", -6), *((str(i), 1) for i in range(7))]
    )
    all_parts_df = spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path))
    assert all_parts_df.where("word = '0'").count() == 3


@pytest.mark.parametrize("small_loads", [False, True])
def test_unreferenced_files_can_be_deleted(spark, table, tmp_path, small_loads):
    keyed_table = KeyedTable(
        spark, str(tmp_path), COUNTS_SCHEMA, {"count": F.sum}, small_loads=small_loads
    )
    for load_id in "abc":
        keyed_table.merge(load_id, table(COUNTS_SCHEMA, [("word", 1)]))
    unreferenced_files = [
        f
        for f in get_parquet_mtimes(tmp_path)
        if f.as_uri() not in keyed_table.read().inputFiles()
    ]
    for file in unreferenced_files:
        file.unlink()
    for load_id in "abcd":
        keyed_table.merge(load_id, table(COUNTS_SCHEMA, [("word", 1)]))
    assert unreferenced_files
    assert_same_rows(keyed_table.read(), [("word", 4)])


def test_merge_lists_only_rewritten_parts(spark, table, tmp_path, monkeypatch):
    def open_table():
        return KeyedTable(
            spark, str(tmp_path), COUNTS_SCHEMA, {"count": F.sum}, small_loads=True
        )

    for i in range(9):
        open_table().merge(f"load{i}", table(COUNTS_SCHEMA, [("a", 1)]))
    listed_dirs = set()
    original_entries = Folder.entries
    monkeypatch.setattr(
        Folder,
        "entries",
        lambda f, name="": listed_dirs.add(name) or original_entries(f, name),
    )
    for load_id in ("load9", "load3"):
        open_table().merge(load_id, table(COUNTS_SCHEMA, [("a", 1)]))
    assert {name.rpartition("-")[2] for name in listed_dirs} == {"load8", "load9"}
    assert_same_rows(open_table().read(), [("a", 10)])


def test_part_without_commit_marker_is_ignored(spark, table, tmp_path, monkeypatch):
    keyed_table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, {"count": F.sum})
    keyed_table.merge("first", table(COUNTS_SCHEMA, [("a", 1)]))
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "publish", lambda *_: None)
        keyed_table.merge("second", table(COUNTS_SCHEMA, [("a", 10)]))
    assert_same_rows(keyed_table.read(), [("a", 1)])
    for load_id, count in [("third", 100), ("second", 10), ("first", 1)]:
        keyed_table.merge(load_id, table(COUNTS_SCHEMA, [("a", count)]))
    assert_same_rows(keyed_table.read(), [("a", 111)])


def test_revisions_read_old_text_only_from_loads_with_superseded_versions(
    spark, table, tmp_path
):
    totals = CurrentWordTotals(spark, str(tmp_path))
    totals.add("first", table(SCHEMAS["text_files"], [(1, "a", at(0), "kept")]))
    for file in get_parquet_mtimes(tmp_path / "texts"):
        # Corrupt the file so that any attempt to read it fails.
        file.write_text("unreadable")
    totals.add("second", table(SCHEMAS["text_files"], [(2, "b", at(1), "old")] * 2))
    totals.add("third", table(SCHEMAS["text_files"], [(3, "b", at(2), "new")]))
    assert_same_rows(totals.read(), [("kept", 1, 1), ("new", 1, 1)])


def test_merge_rejects_path_traversal_in_load_id(spark, table, tmp_path):
    with pytest.raises(ValueError, match="may hold only"):
        KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, {"count": F.sum}).merge(
            "../x", table(COUNTS_SCHEMA, [])
        )


def test_revisions_retract_counts_with_out_of_order_loads(spark, table, tmp_path):
    loads = {
        "second": [(2, "a", at(10), "new shared"), (5, "b", at(10), None)],
        "first": [
            (9, "a", at(0), "old shared"),
            (3, "b", at(0), "gone"),
            (4, "c", at(0), "x"),
        ],
        "third": [(1, "a", at(10), "loses the tie"), (7, "c", at(20), "shared shared")],
    }
    totals = CurrentWordTotals(spark, str(tmp_path))
    for load_id in [*loads, "first"]:
        totals.add(load_id, table(SCHEMAS["text_files"], loads[load_id]))
    assert_same_rows(totals.read(), [("new", 1, 1), ("shared", 3, 2)])


def test_revisions_recover_from_crash_between_journal_write_and_merge(
    spark, table, tmp_path, monkeypatch
):
    totals = CurrentWordTotals(spark, str(tmp_path))
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "merge", lambda *_: None)
        totals.add(
            "z",
            table(SCHEMAS["text_files"], [(1, "a", at(0), "x"), (2, "b", at(0), "x")]),
        )
    totals.add(
        "a",
        table(SCHEMAS["text_files"], [(3, "a", at(1), "x x"), (4, "b", at(1), None)]),
    )
    assert_same_rows(totals.read(), [("x", 2, 1)])


def test_rebuild_overwrites_only_requested_hour_partitions(spark, table, tmp_path):
    hours = [at(-3600), at(0), at(3600)]
    counts = WindowCounts(spark, str(tmp_path))
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        counts.rebuild(
            table(TIMESTAMPED_LINES_SCHEMA, [(hour, "old") for hour in hours]), hours
        )
        mtimes_before = get_parquet_mtimes(tmp_path)
        counts.rebuild(
            table(TIMESTAMPED_LINES_SCHEMA, [(at(-1), "new"), (at(1), "unasked")]),
            hours[::2],
        )
    assert_same_rows(
        counts.read(), [(hours[0], at(-5), "new", 1), (at(0), at(0), "old", 1)]
    )
    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()
    assert "hour=2024-03-09T23" in {file.parent.name for file in mtimes_before}


def test_rebuild_requires_hour_aligned_timestamps(spark, table, tmp_path):
    with pytest.raises(ValueError, match="UTC hour"):
        WindowCounts(spark, str(tmp_path)).rebuild(
            table(TIMESTAMPED_LINES_SCHEMA, []), [at(60)]
        )


def test_daily_loads_use_utc_regardless_of_session_time_zone(spark, table):
    pre_epoch = at(-1) - timedelta(days=30_000)
    df = table(
        TIMESTAMPED_LINES_SCHEMA,
        [(at(-1e-6), "a"), (at(0), "b"), (at(86399), "c"), (pre_epoch, "d")],
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        with daily_loads(df, "arrived_at") as loads:
            row_counts = [(day, load_df.count()) for day, load_df in loads]
    assert row_counts == [
        (pre_epoch.date(), 1),
        (date(2024, 3, 9), 1),
        (date(2024, 3, 10), 2),
    ]


def test_cluster_totals_are_upserted(spark, points, centres, tmp_path):
    totals = ClusterTotals(spark, str(tmp_path), centres((-1, 0, 0), (2, 10, 0)))
    totals.add("monday", points((1, 1), (None, 0)))
    totals.add("tuesday", points((3, 1), (9, 0)))
    assert_same_rows(totals.read(), [(-1, 2, 4, 2, 2, 1), (2, 1, 9, 0, 9, 0)])


def test_refit_updates_stored_labels_idempotently(spark, points, centres, tmp_path):
    labels = PointLabels(spark, str(tmp_path))
    points_df = points((0, 0), (2, 0), (10, 0), (12, 0))
    old_centroids = centres((1, 0, 0), (2, 3, 0))
    labels.add("february", points_df, old_centroids)
    assert_same_rows(labels.read(), [(1, 1), (2, 2), (3, 2), (4, 2)])
    new_centroids = fit(points_df, old_centroids, 3)
    assert_same_rows(
        labels.relabel("march", points_df, old_centroids, new_centroids),
        [(1, 1, 1), (2, 1, 1), (2, 2, 2)],
    )
    assert_same_rows(labels.read(), [(1, 1), (2, 1), (3, 2), (4, 2)])
    mtimes_before = get_parquet_mtimes(tmp_path)
    labels.add("february", points_df, old_centroids)
    labels.relabel("march", points_df, old_centroids, new_centroids)
    assert get_parquet_mtimes(tmp_path) == mtimes_before


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch_path(spark, "anything")


def test_temporary_folder_cleanup_preserves_siblings(spark):
    sibling = TemporaryFolder(spark, "copy")
    with pytest.raises(OSError, match="stopped"), TemporaryFolder(
        spark, "copy"
    ) as folder:
        folder.publish("note", "text")
        assert folder.entries() == ["note"]
        raise OSError("stopped")
    assert sibling.exists() and not folder.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "anything")


def test_cached_unpersists_only_dataframes_it_persisted(spark):
    df = spark.range(11)
    precached_df = spark.range(12).cache()
    with cached(df), cached(precached_df):
        assert df.storageLevel.useMemory
    assert precached_df.storageLevel.useMemory and not df.storageLevel.useMemory
    precached_df.unpersist()
