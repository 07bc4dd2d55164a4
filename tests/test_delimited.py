"""Tests for delimited point and centre files and for record formatting."""

import math
import random
import struct

import pytest
from pyspark.errors import PySparkException

from flowtally.functions import records
from flowtally.sources import delimited
from flowtally.sources.delimited import ASSIGNMENT_LAYOUT, CENTRE_LAYOUT, POINT_LAYOUT
from flowtally.sources.text import read_lines
from tests import brute_force as plain
from tests.comparing import assert_same_rows

# The malformed lines in this module are synthetic test data.
LINES_SCHEMA = "file STRING, line_no BIGINT, line_text STRING"
MIXED_LINES = [
    ("a", 1, "x y"),
    ("a", 2, "1 2"),
    ("a", 3, ""),
    ("a", 4, None),
    ("b", 1, "1;2"),
]


def read(spark, tmp_path, text, layout=POINT_LAYOUT):
    (tmp_path / "input.txt").write_bytes(text.encode())
    return delimited.read_delimited(spark, str(tmp_path / "input.txt"), layout)


def test_read_parses_all_numeric_formats(spark, tmp_path):
    points_df = read(spark, tmp_path, "1.2 2.3\n\n+1. -.5e1\r\nNaN -Infinity")
    assert_same_rows(points_df, [(1.2, 2.3), (1.0, -5.0), (math.nan, -math.inf)])


def test_read_parses_signed_and_zero_padded_centre_ids(spark, tmp_path):
    centres_df = read(spark, tmp_path, "+007 1 2\n-2147483648 3 4\n", CENTRE_LAYOUT)
    assert_same_rows(centres_df, [(7, 1.0, 2.0), (-(2**31), 3.0, 4.0)])


@pytest.mark.parametrize(
    "line", ["1", "1 x", "1  2", "1 2 3", "1 ", "1 2d", '"1" 2', "1 2\x85"]
)
def test_read_fails_on_malformed_line_despite_column_pruning(spark, tmp_path, line):
    with pytest.raises(PySparkException, match=r"(?s)malformed line.*input\.txt"):
        read(spark, tmp_path, f"1 2\n{line}\n").count()


def test_read_fails_on_malformed_line_despite_downstream_filter(spark, tmp_path):
    with pytest.raises(PySparkException, match="malformed line"):
        read(spark, tmp_path, "1 2\nx y\n").where("x > 0").collect()


def test_strict_parse_reports_file_when_id_overflows_int32(table):
    lines_df = table(LINES_SCHEMA, [("wide.txt", 9, "2147483648 1 2")])
    with pytest.raises(PySparkException, match=r"wide\.txt.*9"):
        delimited.parse_lines(lines_df, CENTRE_LAYOUT, strict=True).collect()


def test_load_quarantines_malformed_lines(spark, table, tmp_path):
    loaded_df = delimited.load_table(
        table(LINES_SCHEMA, MIXED_LINES), POINT_LAYOUT, f"{tmp_path}/t", f"{tmp_path}/q"
    )
    assert_same_rows(loaded_df, [("a", 2, 1.0, 2.0)])
    expected_quarantine = [
        ("a", 1, "x y", "bad_number"),
        ("b", 1, "1;2", "wrong_fields"),
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/q"), expected_quarantine)


def test_strict_load_fails_but_still_writes_quarantine(spark, table, tmp_path):
    lines_df = table(LINES_SCHEMA, MIXED_LINES).repartition(2)
    with pytest.raises(Exception, match="malformed line"):
        delimited.load_table(
            lines_df, POINT_LAYOUT, f"{tmp_path}/t", f"{tmp_path}/q", strict=True
        )
    assert spark.read.parquet(f"{tmp_path}/q").count() == 2
    assert not (tmp_path / "t" / "_SUCCESS").exists()


def test_write_emits_unquoted_lines_and_refuses_to_overwrite(spark, table, tmp_path):
    df = table(
        "cluster_id INT, x DOUBLE, y DOUBLE", [(1, 24.0, 1e7), (-1, None, -math.inf)]
    )
    output_path = f"{tmp_path}/out"
    delimited.write_delimited(df, output_path, ASSIGNMENT_LAYOUT)
    with pytest.raises(FileExistsError):
        delimited.write_delimited(df.limit(0), output_path, ASSIGNMENT_LAYOUT)
    assert_same_rows(
        read_lines(spark, output_path), [("1 24.0 1.0E7",), ("-1 NaN -Infinity",)]
    )


def test_doubles_use_shortest_representation_and_round_trip_exactly(
    spark, table, tmp_path
):
    random_doubles = struct.unpack("3000d", random.Random(1).randbytes(24_000))
    values = [
        *filter(math.isfinite, random_doubles),
        2e23,
        2.0**-44,
        0.001,
        9.999e-4,
        9999999.9,
        -0.0,
    ]
    output_path = f"{tmp_path}/out"
    delimited.write_delimited(
        table("x DOUBLE", zip(values)), output_path, {"x": "double"}
    )
    assert_same_rows(
        read_lines(spark, output_path), zip(map(plain.number_text, values))
    )
    parsed_rows = delimited.read_delimited(
        spark, output_path, {"x": "double"}
    ).collect()
    assert sorted(row.x.hex() for row in parsed_rows) == sorted(map(float.hex, values))


def test_record_formats(table):
    df = table(
        "word STRING, count INT, id INT, x DOUBLE, y DOUBLE", [("it's", 2, 1, 6.2, 3.0)]
    )
    formatted_df = df.select(
        records.format_tuple_record(),
        records.format_named_record(),
        records.format_point_record(),
        records.format_centre_record(),
        records.format_assignment_record("id"),
    )
    expected = (
        "(it's,2)",
        "WC{word='it's', count=2}",
        "6.2 3.0",
        "1 6.2 3.0",
        "(1,6.2 3.0)",
    )
    assert_same_rows(formatted_df, [expected])
