"""Tests for exact deduplication, with and without the heavy-hitter split."""

import pytest
from pyspark.sql import functions as F

from flowtally.llm import queries
from flowtally.llm.exact_dedup import drop_copies, find_heavy_hitters, mark_duplicates
from tests.comparing import assert_matches_sql, assert_same_rows


def test_report_matches_sql(spark, corpus):
    report_df = queries.exact_copy_report(spark, corpus.folder)
    assert_matches_sql(report_df, queries.EXACT_DUPLICATES_SQL, corpus.folder)


@pytest.mark.parametrize("counters", [1, None])
def test_heavy_hitter_split_does_not_change_retained_rows(spark, corpus, counters):
    documents_df = queries.read_documents(spark, corpus.folder)
    marked_df = mark_duplicates(documents_df)
    deduped_df = drop_copies(documents_df, counters)
    assert_same_rows(mark_duplicates(documents_df, counters), marked_df)
    assert deduped_df.dtypes == documents_df.dtypes
    assert_same_rows(
        deduped_df.select("doc_id"), marked_df.where("kept").select("doc_id")
    )
    assert deduped_df.exceptAll(documents_df).isEmpty()


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(numbered):
    rows = [
        (1, "ab"),
        (None, "a b"),
        (3, "a\tb"),
        (2, "ab\n"),
        (2, "ab\n"),
        (4, "a\xa0b"),
    ]
    assert_same_rows(
        mark_duplicates(numbered(rows)).drop("digest"),
        [
            *((doc_id, 2, 5, False) for doc_id in (1, None, 3, 2)),
            (2, 2, 5, True),
            (4, 4, 1, True),
        ],
    )


def test_small_sketch_finds_heavy_hitters_with_exact_counts(spark):
    skewed_key = F.expr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 10 = 1 THEN -2 ELSE id DIV 2 END"
    )
    digests_df = spark.range(0, 30_000, 1, 5).select(
        skewed_key.cast("string").cast("binary").alias("digest"),
        F.col("id").alias("rank"),
    )
    heavy_hitters = find_heavy_hitters(digests_df, counters=128).collect()
    assert len(heavy_hitters) <= 128
    assert {(b"-1", 0, 10_000), (b"-2", 1, 2_000)} <= {
        (bytes(d), r, n) for d, r, n in heavy_hitters
    }
