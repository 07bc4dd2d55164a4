"""Queries that load, validate, export and format records."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.clustering.nearest import with_nearest
from flowtally.functions.records import (
    format_centre_record,
    format_named_record,
    format_point_record,
    format_tuple_record,
)
from flowtally.plans import sql
from flowtally.sources import delimited
from flowtally.sources.delimited import ASSIGNMENT_LAYOUT, CENTRE_LAYOUT, POINT_LAYOUT
from flowtally.sources.scratch import resolve_output_path, scratch_path
from flowtally.sources.tables import read_centre_set, read_table
from flowtally.sources.text import folder_sink

_NUMBER_PATTERN = "(NaN|-?Infinity|[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)"
_IS_POINT = f"regexp_full_match(line_text, '{_NUMBER_PATTERN} {_NUMBER_PATTERN}')"


def scan_points(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """The point files loaded into a typed table, with malformed lines set aside in a quarantine."""
    output_path = resolve_output_path(spark, save_to, "point-load")
    lines = read_table(spark, data_dir, "point_lines")
    return delimited.load_table(
        lines, POINT_LAYOUT, f"{output_path}/points", f"{output_path}/quarantine"
    )


SCAN_POINTS_SQL = f"""
    SELECT point_file_id, line_no, try_cast(split_part(line_text, ' ', 1) AS DOUBLE) AS x,
        try_cast(split_part(line_text, ' ', 2) AS DOUBLE) AS y
    FROM point_lines WHERE {_IS_POINT}
"""


def scan_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the non-empty lines of the centre files and flag malformed ones."""
    return delimited.check_lines(
        read_table(spark, data_dir, "centroid_lines"), CENTRE_LAYOUT
    )


SCAN_CENTROIDS_SQL = f"""
    SELECT file_name, line_no,
        regexp_full_match(line_text, '[+-]?[0-9]+ {_NUMBER_PATTERN} {_NUMBER_PATTERN}')
            AND try_cast(fields[1] AS INT) NOTNULL AS well_formed,
        CASE WHEN well_formed THEN try_cast(fields[1] AS INT) END AS id,
        CASE WHEN well_formed THEN try_cast(fields[2] AS DOUBLE) END AS x,
        CASE WHEN well_formed THEN try_cast(fields[3] AS DOUBLE) END AS y
    FROM (SELECT *, string_split(line_text, ' ') AS fields FROM centroid_lines)
    WHERE line_text <> ''
"""


def point_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which point files would fail a strict read, with error counts and first bad line."""
    lines = read_table(spark, data_dir, "point_lines")
    audit = delimited.audit_files(lines, POINT_LAYOUT, "point_file_id")
    return audit.withColumnRenamed("n_well_formed", "n_points")


POINT_FILE_AUDIT_SQL = f"""
    SELECT point_file_id, count(*) FILTER (is_point) AS n_points,
        count(*) FILTER (coalesce(line_text, '') = '') AS n_skipped,
        count(*) FILTER (line_text <> '' AND n_fields <> 2) AS n_wrong_fields,
        count(*) FILTER (n_fields = 2 AND NOT is_point) AS n_bad_number,
        min(line_no) FILTER (line_text <> '' AND NOT is_point) AS first_bad_line,
        first_bad_line IS NULL AS loadable
    FROM (SELECT *, {_IS_POINT} AS is_point, len(string_split(line_text, ' ')) AS n_fields
          FROM point_lines)
    GROUP BY point_file_id
"""


def sink_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign points to the served centres, export them as `id x y` lines and read them back."""
    output_path = scratch_path(spark, "labelled-points")
    points = read_table(spark, data_dir, "points")
    assignments = with_nearest(points, read_centre_set(spark, data_dir, "served"))
    delimited.write_delimited(assignments, output_path, ASSIGNMENT_LAYOUT)
    return delimited.read_delimited(spark, output_path, ASSIGNMENT_LAYOUT)


SINK_DELIMITED_SQL = f"""
    SELECT cluster_id, {sql.X} AS x, {sql.Y} AS y
    FROM {sql.assign_clusters("points", sql.centre_set("served"))}
"""


def render_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all word records, points and centres as strings, and also write them as text lines."""
    record_formats = [
        ("word_records", "tuple", format_tuple_record("word", "amount")),
        ("word_records", "named", format_named_record("word", "amount")),
        ("points", "point", format_point_record()),
        ("centroids", "centre", format_centre_record()),
    ]
    formatted_dfs = (
        read_table(spark, data_dir, table).select(
            F.lit(kind).alias("kind"), record_col.alias("record")
        )
        for table, kind, record_col in record_formats
    )
    records = reduce(DataFrame.unionByName, formatted_dfs)
    folder_sink(scratch_path(spark, "records"))(records.select("record"))
    return records
