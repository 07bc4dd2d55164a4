"""I/O for headerless, single-space-delimited numeric files: points, centroids and assignments.

Spark's CSV reader accepts padding, empty fields, `1.0d` and `Inf` even in FAILFAST mode, so
lines are read as text and validated against the patterns below.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.names import quoted
from flowtally.functions.records import format_double
from flowtally.sources.files import require_absent
from flowtally.sources.text import read_lines_with_splits

# A layout maps field names to data types, in the order the fields appear in a line.
Layout = Mapping[str, str]
POINT_LAYOUT: Layout = {"x": "double", "y": "double"}
CENTRE_LAYOUT: Layout = {"id": "int", "x": "double", "y": "double"}
ASSIGNMENT_LAYOUT: Layout = {"cluster_id": "int", "x": "double", "y": "double"}

# Valid literals for each type. Possessive quantifiers keep matching linear on very long lines.
_TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]++",
    "double": r"(?:NaN|-?Infinity|[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?)",
}

WELL_FORMED = "well_formed"
SKIPPED = "skipped"
WRONG_FIELDS = "wrong_fields"
BAD_NUMBER = "bad_number"


def read_delimited(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read files with the given layout, skipping empty lines and failing on malformed ones."""
    lines = read_lines_with_splits(spark, path).drop("split")
    return parse_lines(lines, layout, strict=True).drop("file")


def write_delimited(df: DataFrame, path: str, layout: Layout) -> None:
    """Write rows as unquoted lines that round-trip exactly. Null coordinates become NaN."""
    require_absent(df.sparkSession, path)
    fields = (
        format_double(name) if dtype == "double" else F.col(name).cast("string")
        for name, dtype in layout.items()
    )
    df.select(F.concat_ws(" ", *fields)).write.text(path)


def parse_lines(lines: DataFrame, layout: Layout, *, strict: bool = False) -> DataFrame:
    """Replace `line_text` with typed columns, keeping only well-formed lines.

    In strict mode, a malformed line fails the job with an error that includes the full row.
    """
    is_valid = _is_well_formed(layout)
    if strict:
        message = F.concat(F.lit("malformed line: "), F.to_json(F.struct("*")))
        is_valid = (
            F.when(_is_skipped(), False)
            .when(is_valid, True)
            .otherwise(F.raise_error(message))
        )
    record = F.struct(
        *(field.alias(name) for name, field in _parse_fields(layout).items())
    )
    # Avoid a filter: Spark could apply a downstream filter on the fields first and skip validation.
    return lines.select(
        *_passthrough_columns(lines), F.inline(F.when(is_valid, F.array(record)))
    )


def check_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse non-empty lines and add a `well_formed` flag. Malformed lines get all-null fields."""
    is_valid = _is_well_formed(layout)
    fields = (
        F.when(is_valid, field).alias(name)
        for name, field in _parse_fields(layout).items()
    )
    return lines.where(~_is_skipped()).select(
        *_passthrough_columns(lines), is_valid.alias(WELL_FORMED), *fields
    )


def quarantine(lines: DataFrame, layout: Layout, path: str) -> None:
    """Write the malformed lines, with all their columns and a `reason`, to a new Parquet table."""
    classified_df = lines.withColumn("reason", _classify_line(layout))
    classified_df.where(F.col("reason").isin(WRONG_FIELDS, BAD_NUMBER)).write.parquet(
        path
    )


def load_table(
    lines: DataFrame,
    layout: Layout,
    table_path: str,
    quarantine_path: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load lines into a new typed table, quarantine malformed lines, and return the table.

    A strict load fails on any malformed line. The quarantine table is written first, so it
    still lists every line that needs fixing.
    """
    require_absent(lines.sparkSession, table_path)
    quarantine(lines, layout, quarantine_path)
    parsed_df = parse_lines(lines, layout, strict=strict)
    parsed_df.write.parquet(table_path)
    return lines.sparkSession.read.schema(parsed_df.schema).parquet(table_path)


def export_clean_files(
    lines: DataFrame, layout: Layout, path: str, quarantine_path: str
) -> None:
    """Write well-formed lines to files that pass a strict read, and quarantine malformed lines."""
    require_absent(lines.sparkSession, path)
    quarantine(lines, layout, quarantine_path)
    lines.where(_is_well_formed(layout)).select("line_text").write.text(path)


def audit_files(lines: DataFrame, layout: Layout, file_column: str) -> DataFrame:
    """Count each file's lines by validation status and find its first malformed `line_no`."""
    status = F.col("kind")
    first_bad_line = F.min(
        F.when(status.isin(WRONG_FIELDS, BAD_NUMBER), F.col("line_no"))
    )
    return (
        lines.withColumn("kind", _classify_line(layout))
        .groupBy(file_column)
        .agg(
            *(
                F.count_if(status == name).alias(f"n_{name}")
                for name in (WELL_FORMED, SKIPPED, WRONG_FIELDS, BAD_NUMBER)
            ),
            first_bad_line.alias("first_bad_line"),
            first_bad_line.isNull().alias("loadable"),
        )
    )


def _passthrough_columns(lines: DataFrame) -> list[str]:
    return [quoted(name) for name in lines.columns if name != "line_text"]


def _parse_fields(layout: Layout) -> dict[str, Column]:
    tokens = F.split("line_text", " ")
    return {
        name: F.get(tokens, index).try_cast(dtype)
        for index, (name, dtype) in enumerate(layout.items())
    }


def _is_skipped() -> Column:
    return F.col("line_text").isNull() | (F.col("line_text") == "")


def _is_well_formed(layout: Layout) -> Column:
    pattern = " ".join(_TYPE_PATTERNS[dtype] for dtype in layout.values())
    is_valid = F.col("line_text").rlike(rf"\A{pattern}\z")
    for name, field in _parse_fields(layout).items():
        if layout[name] == "int":
            # The cast returns null for values that overflow a 32-bit integer.
            is_valid &= field.isNotNull()
    return is_valid


def _classify_line(layout: Layout) -> Column:
    return (
        F.when(_is_skipped(), SKIPPED)
        .when(_is_well_formed(layout), WELL_FORMED)
        .when(F.size(F.split("line_text", " ")) != len(layout), WRONG_FIELDS)
        .otherwise(BAD_NUMBER)
    )
