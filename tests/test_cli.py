"""Tests for the command-line jobs."""

import json

import pytest

from flowtally.cli import main
from flowtally.plans import streams, words
from flowtally.plans.catalogue import all_queries
from flowtally.sources.tables import table_path
from flowtally.sources.text import read_lines
from flowtally.streaming.sinks import read_emitted_lines
from tests.comparing import assert_matches_sql, assert_same_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_word_count_prints_every_word(tmp_path, capsys):
    (tmp_path / "poem.txt").write_text("Row, row your boat")
    main(["word-count", "--input", str(tmp_path), "--delimiters", " ,"])
    assert sorted(capsys.readouterr().out.split()) == [
        "(boat,1)",
        "(row,2)",
        "(your,1)",
    ]


def test_kmeans_defaults_to_built_in_data(capsys, caplog):
    main(["kmeans"])
    output_lines = capsys.readouterr().out.splitlines()
    assert output_lines[0] == "(1,-14.22 -48.01)"
    assert [line[1] for line in output_lines] == list("1423" * 10)
    assert "built-in points" in caplog.text and "built-in centres" in caplog.text


def test_stream_word_count_reads_from_directory(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/lines.txt").write_text("a, A\n")
    path_args = ["--input", f"{tmp_path}/in", "--output", f"{tmp_path}/out"]
    main(["stream-word-count", *path_args, "--trim", "--window", "1", "--until-idle"])
    assert_same_rows(
        read_emitted_lines(spark, f"{tmp_path}/out"), [("WC{word='a', count=2}",)]
    )


@pytest.mark.parametrize(
    "way", [[], ["--tolerance", "0.1"], ["--progress", "{}/saved"]]
)
def test_fit_accepts_seed_output_as_initial_centres(spark, tmp_path, way):
    (tmp_path / "old.txt").write_text("0 0\n2 0\n10 0\nNaN 0\n")
    (tmp_path / "new.txt").write_text("3 0\n11 0\n13 2\n")
    seed_path = f"{tmp_path}/start"
    fitted_path = f"{tmp_path}/fitted"
    main(
        [
            "seed",
            "--points",
            f"{tmp_path}/old.txt",
            "--clusters",
            "2",
            "--output",
            seed_path,
        ]
    )
    assert_same_rows(read_lines(spark, seed_path), zip(["1 1.0 0.0", "2 10.0 0.0"]))
    path_args = [
        "--points",
        f"{tmp_path}/new.txt",
        "--centroids",
        seed_path,
        "--output",
        fitted_path,
    ]
    main(
        ["fit", *path_args, "--iterations", "3", *(arg.format(tmp_path) for arg in way)]
    )
    assert_same_rows(read_lines(spark, fitted_path), zip(["1 3.0 0.0", "2 12.0 1.0"]))


@pytest.fixture
def point_file(tmp_path):
    # The malformed third line is synthetic test data.
    (tmp_path / "points.txt").write_text("1 2\n\n3,5 4\n5 6\n")
    return str(tmp_path / "points.txt")


def test_seed_fails_on_malformed_line_despite_skipping_invalid_points(
    point_file, tmp_path
):
    with pytest.raises(Exception, match="malformed line"):
        main(
            [
                "seed",
                "--points",
                point_file,
                "--clusters",
                "1",
                "--output",
                f"{tmp_path}/start",
            ]
        )


def test_audit_reports_first_malformed_line(point_file, capsys):
    main(["audit", "points", "--input", point_file])
    report = json.loads(capsys.readouterr().out)
    assert report["file"].endswith("points.txt")
    assert (report["n_well_formed"], report["first_bad_line"], report["loadable"]) == (
        2,
        3,
        False,
    )


def test_load_quarantines_malformed_lines(spark, point_file, tmp_path):
    table_dir = f"{tmp_path}/table"
    quarantine_dir = f"{tmp_path}/quarantine"
    main(
        [
            "load",
            "points",
            "--input",
            point_file,
            "--output",
            table_dir,
            "--quarantine",
            quarantine_dir,
        ]
    )
    assert_same_rows(
        spark.read.parquet(table_dir).drop("file"), [(1, 1.0, 2.0), (4, 5.0, 6.0)]
    )
    assert_same_rows(
        spark.read.parquet(quarantine_dir).drop("file"), [(3, "3,5 4", "bad_number")]
    )


@pytest.mark.parametrize(
    ("mode", "statement"),
    [
        ([], words.WORD_COUNT_INCREMENTAL_SQL),
        (["--revisions"], words.WORD_COUNT_REVISIONS_SQL),
    ],
    ids=["all deliveries", "current versions"],
)
def test_update_totals_is_idempotent(spark, awkward_dir, tmp_path, mode, statement):
    path_args = [
        "--input",
        table_path(awkward_dir, "text_files"),
        "--table",
        f"{tmp_path}/totals",
    ]
    main(["update-totals", *path_args, *mode, "--load", "week-10"])
    main(
        [
            "update-totals",
            *path_args,
            *mode,
            "--load",
            "week-10",
            "--export",
            f"{tmp_path}/copy",
        ]
    )
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/copy"), statement, awkward_dir)


def test_backfill_rebuilds_all_or_selected_hours(spark, awkward_dir, tmp_path):
    path_args = [
        "--input",
        table_path(awkward_dir, "feed_lines"),
        "--table",
        f"{tmp_path}/counts",
    ]
    main(["backfill", *path_args])
    main(
        [
            "backfill",
            *path_args,
            "--hours",
            "2024-03-09T23",
            "--export",
            f"{tmp_path}/copy",
        ]
    )
    exported_df = spark.read.parquet(f"{tmp_path}/copy")
    assert_matches_sql(exported_df, streams.HOURLY_WINDOW_COUNT_SQL, awkward_dir)


def test_queries_are_listed_and_run_by_name(spark, awkward_dir, tmp_path, capsys):
    main(["list-queries"])
    query_names = [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ]
    assert query_names == list(all_queries())
    main(["query", "top_words", "--data", awkward_dir, "--output", f"{tmp_path}/top"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/top"), words.TOP_WORDS_SQL, awkward_dir
    )
