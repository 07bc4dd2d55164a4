"""Tests for text I/O, tokenization and the batch word count."""

import gzip
import io
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowtally import session
from flowtally.functions.text import COMMA
from flowtally.sources.text import (
    print_lines,
    read_lines,
    read_numbered_lines,
    folder_sink,
)
from flowtally.words.counting import count_words, count_words_in_files, tokenize
from tests import brute_force as plain
from tests.comparing import assert_same_rows

COMMA_LINES = ("A,b,,a", " a, ,B ,", "", "x y,\tb", None)


def test_default_delimiter_is_space_only(lines):
    counts = count_words(
        lines("The cat  the HAT", "", " cat, cat. ", "a\tb ÉTÉ été", None)
    )
    expected = {"the": 2, "été": 2, "cat": 1, "cat,": 1, "cat.": 1, "hat": 1, "a\tb": 1}
    assert_same_rows(counts, expected.items())


def test_comma_delimited_tokens_preserve_whitespace(lines):
    expected = {"a": 2, "b": 1, " a": 1, " ": 1, "b ": 1, "x y": 1, "\tb": 1}
    assert_same_rows(count_words(lines(*COMMA_LINES), COMMA), expected.items())


def test_blank_token_is_trimmed_to_empty_string(lines):
    counts = count_words(
        lines(*COMMA_LINES, "\x00\N{NO-BREAK SPACE}\x1f"), COMMA, trim=True
    )
    assert_same_rows(
        counts, {"a": 3, "b": 3, "x y": 1, "": 1, "\N{NO-BREAK SPACE}": 1}.items()
    )


def test_lowercasing_follows_unicode_rules(lines):
    assert_same_rows(
        tokenize(lines("ΟΔΟΣ İ")), [("οδος",), ("i\N{COMBINING DOT ABOVE}",)]
    )


def test_positions_skip_empty_tokens(lines):
    assert_same_rows(
        tokenize(lines("  b  a b"), positions=True), [(1, "b"), (2, "a"), (3, "b")]
    )


@pytest.mark.parametrize("delimiters", [".", "|", "\\", "^]-[", "😀", "&&"])
def test_delimiters_are_matched_literally(lines, delimiters):
    counts = count_words(lines(f"a{delimiters}b c{delimiters[-1]}a"), delimiters)
    assert_same_rows(counts, [("a", 2), ("b c", 1)])


def test_rejects_empty_delimiter(lines):
    with pytest.raises(ValueError, match="delimiter"):
        tokenize(lines("a"), "")


@settings(
    max_examples=15,
    deadline=None,
    suppress_health_check=list(HealthCheck),
    database=None,
)
@given(
    st.lists(st.none() | st.text("aAbÉΣς, \t\r\x01\N{IDEOGRAPHIC SPACE}")),
    st.booleans(),
)
def test_counts_match_python_reference(lines, texts, trim):
    expected = Counter(
        word for text in texts for word in plain.words(text, COMMA, trim)
    )
    assert_same_rows(count_words(lines(*texts), COMMA, trim=trim), expected.items())


def test_lines_split_on_lf_or_crlf_and_never_span_files(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(
        "a b\r\nc\rd\n\nx\N{LINE SEPARATOR}y\r\r\ne".encode()
    )
    (tmp_path / "b.txt").write_bytes(b"f\n")
    (tmp_path / "empty.txt").write_bytes(b"")
    lines_df = read_lines(spark, str(tmp_path))
    expected = ["a b", "c\rd", "", "x\N{LINE SEPARATOR}y\r", "e", "f"]
    assert_same_rows(lines_df, zip(expected))


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_line_numbers_are_consecutive_across_file_splits(
    spark, tmp_path, broadcast_bytes
):
    lines_by_file = {
        "long.txt": ["x" * (number % 7) ** 3 for number in range(200)],
        "short.txt": ["a", ""],
    }
    for name, file_lines in lines_by_file.items():
        (tmp_path / name).write_text("".join(f"{text}\r\n" for text in file_lines))
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "200",
        "spark.sql.autoBroadcastJoinThreshold": broadcast_bytes,
    }
    expected = [
        (f"file:{tmp_path}/{name}", *line)
        for name in lines_by_file
        for line in enumerate(lines_by_file[name], 1)
    ]
    with session.settings(spark, small_split_conf):
        assert_same_rows(read_numbered_lines(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("few_files", [0, 64])
def test_bom_is_preserved_and_files_remain_splittable(
    spark, tmp_path, monkeypatch, few_files
):
    monkeypatch.setattr("flowtally.sources.text._FEW_FILES", few_files)
    bom = "\N{BYTE ORDER MARK}"
    bom_file_lines = [f"marked {number}" for number in range(300)]
    (tmp_path / "with [a] mark é 100%.txt").write_text(bom + "\n".join(bom_file_lines))
    (tmp_path / "large*.txt").write_text("plain\n" * 1000)
    (tmp_path / "packed.txt.gz").write_bytes(
        gzip.compress(f"{bom}{bom}x\n{bom}y".encode())
    )
    with session.settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = read_lines(spark, str(tmp_path))
        expected = [
            bom + bom_file_lines[0],
            *bom_file_lines[1:],
            *["plain"] * 1000,
            f"{bom}{bom}x",
            f"{bom}y",
        ]
        assert_same_rows(lines_df, zip(expected))
        for word in ("plain", "marked"):
            rows = lines_df.withColumn("task", F.spark_partition_id()).collect()
            assert len({row.task for row in rows if word in row.line_text}) > 2
        first_lines = (
            read_numbered_lines(spark, str(tmp_path))
            .where("line_no = 1")
            .select("line_text")
        )
        assert_same_rows(
            first_lines, zip([bom + bom_file_lines[0], "plain", f"{bom}{bom}x"])
        )


def test_batch_job_writes_and_returns_same_counts(spark, tmp_path):
    (tmp_path / "in.txt").write_text("Cat cat,\ncat")
    output = str(tmp_path / "out")
    counts = count_words_in_files(spark, str(tmp_path / "in.txt"), folder_sink(output))
    assert_same_rows(counts, [("cat", 2), ("cat,", 1)])
    assert_same_rows(read_lines(spark, output), [("(cat,2)",), ("(cat,,1)",)])


def test_print_lines_does_not_truncate(lines):
    texts = [str(number) * 50 for number in range(100)]
    out = io.StringIO()
    print_lines(lines(*texts), out)
    assert out.getvalue().splitlines() == texts


def test_print_lines_preserves_order_and_multibyte_characters_across_chunks(spark):
    long_line = F.concat_ws(" ", "id", F.repeat(F.lit("漢"), 50_000))
    out = io.StringIO()
    with session.settings(spark, {"spark.sql.files.maxRecordsPerFile": "9"}):
        print_lines(spark.range(0, 36, 1, 3).select(long_line), out)
    assert out.getvalue() == "".join(
        f"{number} {'漢' * 50_000}\n" for number in range(36)
    )
