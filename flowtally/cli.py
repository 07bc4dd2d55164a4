"""Count words in files or streams, cluster points, and keep the results up to date."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.clustering import kmeans
from flowtally.clustering.job import cluster_files
from flowtally.clustering.resumable import fit_with_checkpoints
from flowtally.clustering.seeding import fit_with_auto_init
from flowtally.functions.text import SPACE
from flowtally.plans.catalogue import all_queries, describe_query
from flowtally.session import build_session
from flowtally.sources.delimited import (
    CENTRE_LAYOUT,
    POINT_LAYOUT,
    audit_files,
    load_table,
    parse_lines,
    read_delimited,
)
from flowtally.sources.files import require_absent
from flowtally.sources.tables import SCHEMAS
from flowtally.sources.text import print_lines, read_numbered_lines, folder_sink
from flowtally.streaming.backfill import WindowCounts, list_arrival_hours
from flowtally.streaming.feeds import (
    DEFAULT_PORT,
    read_text_stream,
    with_processing_time,
)
from flowtally.streaming.sinks import run_until_idle, stopping
from flowtally.streaming.windows import WINDOW_DURATION
from flowtally.streaming.word_jobs import start_socket_word_count, start_word_count
from flowtally.words.counting import count_words_in_files
from flowtally.words.totals import CurrentWordTotals, WordTotals

_LAYOUTS = {"points": POINT_LAYOUT, "centroids": CENTRE_LAYOUT}
_INPUT_HELP = "a text file, a folder of them or a glob; subfolders are not read"
_OUTPUT_HELP = "the folder to write to; without it, results are printed"


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job. Exceptions propagate so the process exits with a non-zero status."""
    logging.basicConfig(format="%(message)s")
    options = _build_parser().parse_args(argv)
    options.job(options)


def _run_word_count(options: argparse.Namespace) -> None:
    """Count the words of text files."""
    spark, sink = build_session(), print_lines
    if options.output is not None:
        require_absent(spark, options.output)
        sink = folder_sink(options.output)
    count_words_in_files(spark, options.input, sink, delimiters=options.delimiters)


def _run_stream_word_count(options: argparse.Namespace) -> None:
    """Count the comma-separated words of arriving lines, window by window."""
    spark = build_session()
    count_kwargs = {"trim": options.trim, "size": timedelta(seconds=options.window)}
    if options.input is None:
        address = options.host, options.port
        stream = start_socket_word_count(
            spark, *address, options.output, **count_kwargs
        )
    else:
        lines = with_processing_time(read_text_stream(spark, options.input))
        stream = start_word_count(lines, options.output, **count_kwargs)
    if options.until_idle and options.input is not None:
        run_until_idle(stream)
    else:
        with stopping(stream):
            stream.query.awaitTermination()


def _run_kmeans(options: argparse.Namespace) -> None:
    """Cluster points from given start centres, and label every point."""
    paths = options.points, options.centroids, options.output
    cluster_files(build_session(), *paths, options.iterations)


def _run_seed(options: argparse.Namespace) -> None:
    """Learn a given number of centres from the points alone, and save them as a start."""
    spark = build_session()
    require_absent(spark, options.output)
    points = parse_lines(
        read_numbered_lines(spark, options.points), POINT_LAYOUT, strict=True
    )
    points_with_id = kmeans.filter_valid_points(points).withColumn(
        "point_id", F.xxhash64("file", "line_no")
    )
    kmeans.save_centres(
        fit_with_auto_init(points_with_id, options.clusters), options.output
    )


def _run_fit(options: argparse.Namespace) -> None:
    """Fit k-means from given start centres, and save the centres in place of the labels."""
    spark = build_session()
    rounds = options.iterations
    require_absent(spark, options.output)
    points = read_delimited(spark, options.points, POINT_LAYOUT)
    initial_centres = read_delimited(spark, options.centroids, CENTRE_LAYOUT)
    if options.progress is not None:
        checkpoints = fit_with_checkpoints(
            points, initial_centres, options.progress, rounds
        )
        fitted_centres = checkpoints.where(F.col("round") == rounds)
    elif options.tolerance is not None:
        fitted_centres = kmeans.fit_until_converged(
            points, initial_centres, options.tolerance, rounds
        )
    else:
        fitted_centres = kmeans.fit(points, initial_centres, rounds)
    kmeans.save_centres(fitted_centres, options.output)


def _run_audit(options: argparse.Namespace) -> None:
    """Tell which point or centre files would fail a clustering run, where and why."""
    lines = read_numbered_lines(build_session(), options.input)
    _write_output(audit_files(lines, _LAYOUTS[options.layout], "file"), options.output)


def _run_load(options: argparse.Namespace) -> None:
    """Load point or centre files into a Parquet table, setting malformed lines aside."""
    lines = read_numbered_lines(build_session(), options.input)
    layout = _LAYOUTS[options.layout]
    load_table(lines, layout, options.output, options.quarantine, strict=options.strict)


def _run_update_totals(options: argparse.Namespace) -> None:
    """Merge one load of delivered files into stored word totals, once however often it is run."""
    spark = build_session()
    totals = (CurrentWordTotals if options.revisions else WordTotals)(
        spark, options.table
    )
    totals.add(
        options.load, spark.read.schema(SCHEMAS["text_files"]).parquet(options.input)
    )
    if options.export is not None:
        totals.read().write.parquet(options.export)


def _run_backfill(options: argparse.Namespace) -> None:
    """Rebuild stored window counts from captured lines, replacing only the hours asked for."""
    spark = build_session()
    lines = spark.read.schema(SCHEMAS["feed_lines"]).parquet(options.input)
    counts = WindowCounts(spark, options.table)
    counts.rebuild(lines, options.hours or list_arrival_hours(lines))
    if options.export is not None:
        counts.read().write.parquet(options.export)


def _run_query(options: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of the standard tables."""
    query = all_queries()[options.name]
    save_kwargs = {} if options.save_to is None else {"save_to": options.save_to}
    if not save_kwargs.keys() <= inspect.signature(query).parameters.keys():
        raise SystemExit(f"{options.name} saves nothing, so it takes no --save-to")
    _write_output(query(build_session(), options.data, **save_kwargs), options.output)


def _list_queries(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name}: {describe_query(query)}")


def _write_output(df: DataFrame, output_path: str | None) -> None:
    if output_path is None:
        print_lines(df.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})))
    else:
        df.write.parquet(output_path)


def _parse_utc_hour(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m-%dT%H").replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flowtally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, title="jobs", metavar="JOB")

    def add_command(name: str, job: Callable[[argparse.Namespace], None]) -> Callable:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        return subparser.add_argument

    add_arg = add_command("word-count", _run_word_count)
    add_arg("--input", required=True, help=_INPUT_HELP)
    add_arg("--output", help=_OUTPUT_HELP)
    add_arg("--delimiters", default=SPACE, help="the characters that separate words")

    add_arg = add_command("stream-word-count", _run_stream_word_count)
    add_arg("--input", help="a folder of text files to follow, in place of a socket")
    add_arg("--host", default="localhost", help="the server that sends lines")
    add_arg("--port", nargs="?", help=f"{DEFAULT_PORT} if missing or malformed")
    add_arg("--output", help=_OUTPUT_HELP)
    add_arg("--trim", action="store_true", help="strip the padding around words")
    add_arg(
        "--window",
        type=float,
        default=WINDOW_DURATION.total_seconds(),
        help="in seconds",
    )
    add_arg(
        "--until-idle",
        action="store_true",
        help="with --input: stop once all is counted",
    )

    add_arg = add_command("kmeans", _run_kmeans)
    add_arg("--points", help="files of lines 'x y'; built-in points if left out")
    add_arg("--centroids", help="files of lines 'id x y'; built-in centres if left out")
    add_arg("--output", help=_OUTPUT_HELP)
    add_arg(
        "--iterations", type=int, default=kmeans.DEFAULT_ROUNDS, help="rounds to run"
    )

    add_arg = add_command("seed", _run_seed)
    add_arg("--points", required=True, help="files of lines 'x y'")
    add_arg("--clusters", required=True, type=int, help="how many centres to learn")
    add_arg("--output", required=True, help="the folder for lines 'id x y'")

    add_arg = add_command("fit", _run_fit)
    add_arg("--points", required=True, help="files of lines 'x y'")
    add_arg("--centroids", required=True, help="files of lines 'id x y'")
    add_arg("--output", required=True, help="the folder for lines 'id x y'")
    add_arg(
        "--iterations",
        type=int,
        default=kmeans.DEFAULT_ROUNDS,
        help="the most rounds to run",
    )
    add_exclusive_arg = (
        subparsers.choices["fit"].add_mutually_exclusive_group().add_argument
    )
    add_exclusive_arg(
        "--tolerance", type=float, help="stop once no centre moves further than this"
    )
    add_exclusive_arg(
        "--progress",
        help="a folder in which rounds are saved, and from which a rerun resumes",
    )

    add_arg = add_command("audit", _run_audit)
    add_arg("layout", choices=_LAYOUTS, help="what the files hold")
    add_arg("--input", required=True, help=_INPUT_HELP)
    add_arg("--output", help=_OUTPUT_HELP)

    add_arg = add_command("load", _run_load)
    add_arg("layout", choices=_LAYOUTS, help="what the files hold")
    add_arg("--input", required=True, help=_INPUT_HELP)
    add_arg("--output", required=True, help="the table to make")
    add_arg("--quarantine", required=True, help="the table to make of malformed lines")
    add_arg("--strict", action="store_true", help="fail if there is a malformed line")

    add_arg = add_command("update-totals", _run_update_totals)
    add_arg("--input", required=True, help="a Parquet table laid out like text_files")
    add_arg("--table", required=True, help="the folder of the stored totals")
    add_arg("--load", required=True, help="the name of this load, such as its day")
    add_arg(
        "--revisions",
        action="store_true",
        help="count only each path's latest delivery",
    )
    add_arg("--export", help="a new folder for a plain Parquet copy of the result")

    add_arg = add_command("backfill", _run_backfill)
    add_arg("--input", required=True, help="a Parquet table laid out like feed_lines")
    add_arg("--table", required=True, help="the folder of the stored counts")
    add_arg(
        "--hours",
        nargs="+",
        type=_parse_utc_hour,
        help="in UTC, as 2025-03-05T23; all if left out",
    )
    add_arg("--export", help="a new folder for a plain Parquet copy of the result")

    add_arg = add_command("query", _run_query)
    add_arg(
        "name", choices=all_queries(), metavar="NAME", help="as shown by list-queries"
    )
    add_arg("--data", required=True, help="the folder that holds <table>.parquet")
    add_arg(
        "--save-to",
        help="a new folder for the centres, model or quarantine that it saves",
    )
    add_arg("--output", help=_OUTPUT_HELP)

    add_command("list-queries", _list_queries)
    return parser
