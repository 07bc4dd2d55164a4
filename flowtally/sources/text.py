"""Read UTF-8 text files as lines, and write lines to files or the console."""

import codecs
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from typing import TextIO
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtally.functions.text import drop_carriage_return
from flowtally.sources.collection import from_collection
from flowtally.sources.files import Folder, arrow_location, python_can_open
from flowtally.sources.scratch import TemporaryFolder

# A job's output sink: a callable that consumes a DataFrame with a single string column.
LineSink = Callable[[DataFrame], None]

_BOM = "\N{BYTE ORDER MARK}"
# Checking up to this many files on the driver is faster than launching a Spark job.
_FEW_FILES = 64


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory into a `line_text` column, with one row per line.

    Lines are terminated by LF or CRLF. Everything else is preserved, including any other CR and a
    leading byte order mark (BOM). Large files are split across tasks.
    """
    return read_lines_with_splits(spark, path).select("line_text")


def read_lines_with_splits(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like `read_lines`, adding the source `file` and the byte offset of the `split`."""

    def scan(paths: str | list[str]) -> DataFrame:
        return spark.read.text(paths, lineSep="\n").select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            drop_carriage_return(F.col("value")).alias("line_text"),
        )

    lines = scan(path)
    files = lines.inputFiles()
    bom_files = _find_files_with_bom(spark, files)
    if not bom_files:
        return lines
    # Spark's reader strips a leading BOM. Only affected files need the extra pass to restore it.
    restored = scan(list(map(_uri_to_glob, bom_files))).mapInArrow(
        _restore_boms, lines.schema
    )
    return restored.union(
        scan([_uri_to_glob(file) for file in files if file not in bom_files])
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read files as `file`, `line_no` and `line_text`, with each file's lines numbered from 1.

    Large files are still split across tasks. Lines are numbered within each split, then offset by
    the line count of the file's preceding splits, so only the per-split counts need sorting.
    """
    # Both sides of the join share one file listing, so their generated IDs match.
    lines = read_lines_with_splits(spark, path).withColumn(
        "serial", F.monotonically_increasing_id()
    )
    n_lines = F.count("*")
    lines_before = (
        F.sum(n_lines).over(Window.partitionBy("file").orderBy("split")) - n_lines
    )
    offsets = lines.groupBy("file", "split").agg(
        (lines_before + 1 - F.min("serial")).alias("shift")
    )
    line_no = F.col("serial") + F.col("shift")
    return lines.join(offsets, ["file", "split"]).select(
        "file", line_no.alias("line_no"), "line_text"
    )


def as_lines(source: DataFrame) -> DataFrame:
    """Select the `value` column of a Spark text source as `line_text`, stripping a trailing CR."""
    return source.select(drop_carriage_return(F.col("value")).alias("line_text"))


def folder_sink(path: str) -> LineSink:
    """Return a sink that writes text files to a new directory in parallel."""
    return lambda lines: lines.write.text(path)


def print_lines(lines: DataFrame, out: TextIO | None = None) -> None:
    """Print all lines in order, without truncation. Nulls are printed as empty lines.

    Tasks write to a shared temporary directory in parallel. The files are then streamed to the
    output in 1 MiB chunks, so no partition has to fit in driver memory.
    """
    out = out or sys.stdout
    with TemporaryFolder(lines.sparkSession, "printed") as temp_dir:
        lines.write.text(f"{temp_dir.path}/lines", compression="none")
        for name in sorted(temp_dir.entries("lines"), key=_part_file_sort_key):
            out.writelines(
                codecs.iterdecode(temp_dir.chunks(f"lines/{name}"), "utf-8", "replace")
            )
    out.flush()


def _part_file_sort_key(name: str) -> tuple[int, int]:
    """Parse a part file name into its task index and its file index within that task."""
    numbers = re.findall(r"\d+", name)
    return int(numbers[0]), int(numbers[-1])


def _find_files_with_bom(spark: SparkSession, files: list[str]) -> set[str]:
    """Return the files whose first three bytes are a UTF-8 BOM."""
    bom = _BOM.encode()

    def has_bom(file: str) -> bool:
        filesystem, path = arrow_location(file)
        with filesystem.open_input_stream(path) as stream:
            return stream.read(len(bom)) == bom

    if len(files) > _FEW_FILES and python_can_open(files[0]):
        files_df = from_collection(spark, zip(files), "file STRING")
        bom_files_df = files_df.where(F.udf(has_bom, "boolean", useArrow=False)("file"))
        return {file for (file,) in bom_files_df.collect()}
    get_folder = cache(partial(Folder, spark))
    locations = ((file, *unquote(file).rsplit("/", 1)) for file in files)
    return {
        file
        for file, parent, name in locations
        if get_folder(parent).read(name, len(bom)) == bom
    }


def _uri_to_glob(file: str) -> str:
    """Convert a file URI to an escaped glob pattern that matches only that file."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(file))


def _restore_boms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen_files = set()
    for batch in batches:
        first_split_files = pc.if_else(pc.equal(batch["split"], 0), batch["file"], None)
        prefixes = [""] * len(batch)
        for file in (
            set(first_split_files.unique().drop_null().to_pylist()) - seen_files
        ):
            prefixes[pc.index(first_split_files, file).as_py()] = _BOM
            seen_files.add(file)
        texts = pc.binary_join_element_wise(prefixes, batch["line_text"], "")
        yield batch.set_column(batch.num_columns - 1, "line_text", texts)
