"""Tests for per-file word ranking with skewed file sizes."""

from collections import Counter, defaultdict

import pytest

from flowtally.words import reports
from tests.comparing import assert_same_rows
from tests.test_plan_shapes import explain_plan

LINES_SCHEMA = "file_id BIGINT, line_text STRING"
SHORT_FILES = [(n, f"b A a w{n} w{n % 3} É é  c d") for n in range(300)]
LARGE_FILE = [(-1, f"the w{n % 7} x{n}") for n in range(300)]
EDGE_CASE_LINES = [
    (None, "no file"),
    (None, "No"),
    (0, None),
    (-2, None),
    (-3, ""),
    (-3, "  "),
]


def get_top_five_words(rows):
    counts_by_file = defaultdict(Counter)
    for file_id, text in rows:
        counts_by_file[file_id].update(filter(None, (text or "").lower().split(" ")))
    for file_id, word_counts in counts_by_file.items():
        sorted_counts = sorted(
            word_counts.items(), key=lambda item: (-item[1], item[0])
        )
        for rank, (word, count) in enumerate(sorted_counts[:5], start=1):
            yield file_id, rank, word, count


@pytest.mark.parametrize(
    "rows",
    [
        [],
        EDGE_CASE_LINES,
        SHORT_FILES,
        SHORT_FILES + LARGE_FILE + EDGE_CASE_LINES + SHORT_FILES[:9],
    ],
)
def test_per_file_ranking_matches_python_reference(table, rows):
    assert_same_rows(
        reports.top_words_per_file(table(LINES_SCHEMA, rows)),
        list(get_top_five_words(rows)),
    )


def test_short_files_are_shuffled_once_before_tokenization(table):
    plan = explain_plan(reports.top_words_per_file(table(LINES_SCHEMA, SHORT_FILES)))
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index(
        "Exchange"
    )


@pytest.mark.parametrize(
    "large",
    [LARGE_FILE, [(-1, "long " * 2_000)], [(-1, None)] * 300, [(None, "a")] * 300],
)
def test_large_file_is_not_shuffled_to_single_partition(table, large):
    unshuffled_df, repartitioned_df = reports._split_by_file_size(
        table(LINES_SCHEMA, SHORT_FILES + large)
    )
    assert_same_rows(unshuffled_df, large)
    assert_same_rows(repartitioned_df, SHORT_FILES)


def test_partition_count_scales_with_input_size(table):
    def count_partitions(n_files):
        lines = table(LINES_SCHEMA, [(n, "a " * 2_000) for n in range(n_files)])
        _, repartitioned_df = reports._split_by_file_size(lines)
        return repartitioned_df.rdd.getNumPartitions()

    assert count_partitions(10) < count_partitions(300) < count_partitions(1_000)


def test_large_file_corpus_shuffles_only_counts(table):
    large_files = [(n, "a " * reports.SHORT_FILE_BYTES) for n in range(100)]
    plan = explain_plan(
        reports.top_words_per_file(table(LINES_SCHEMA, large_files + SHORT_FILES))
    )
    assert plan.rindex("Exchange") < plan.index("Generate")
