"""Tests for the FM-index and substring deduplication against SQL and brute force."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from flowtally.llm import queries
from flowtally.llm.batches import lengths_to_offsets
from flowtally.llm.fm_index import FmIndex
from flowtally.llm.substring_dedup import remove_repeated_passages
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import prose, words


def brute_force_substring_dedup(texts, width):
    seen = set()
    for doc_id, doc_words in enumerate(map(words, texts)):
        windows = [
            tuple(doc_words[i : i + width]) for i in range(len(doc_words) - width + 1)
        ]
        removed_positions = {
            i + n
            for i, window in enumerate(windows)
            if window in seen
            for n in range(width)
        }
        seen.update(windows)
        deduped_text = " ".join(
            word for i, word in enumerate(doc_words) if i not in removed_positions
        )
        yield doc_id, len(doc_words), len(removed_positions), deduped_text


def test_report_matches_sql(spark, corpus):
    report_df = queries.repeated_passage_report(spark, corpus.folder)
    assert_matches_sql(report_df, queries.REPEATED_PASSAGES_SQL, corpus.folder)


@pytest.mark.parametrize(
    "width, shard_words", [(13, 500_000), (13, 2_000), (6, 2_000), (1, 2_000)]
)
def test_sharding_and_skewed_anchors_do_not_change_result(docs, width, shard_words):
    rng = random.Random(width)
    phrases = [prose(seed, rng.randint(1, 16)) for seed in range(12)] + [
        "a",
        "a a a a a a",
        "b",
    ]
    texts = [" ".join(rng.choices(phrases, k=rng.randint(0, 9))) for _ in range(200)]
    texts += [" ".join(rng.choices("ab", k=60)) for _ in range(60)]
    deduped_df = remove_repeated_passages(docs(*texts), width, shard_words)
    assert_same_rows(
        deduped_df.drop("removed"), brute_force_substring_dedup(texts, width)
    )


def test_removes_only_full_windows_seen_in_lower_id_documents(numbered):
    first, second = prose(1, 13), prose(2, 13)
    partial_window = " ".join(words(first)[:12])
    rows = [
        (7, f"x {first}\ty {second}"),
        (3, f"{first} {first}"),
        (5, f"{partial_window} z {second}"),
    ]
    deduped_df = remove_repeated_passages(numbered(rows))
    assert_same_rows(
        deduped_df.select("doc_id", "removed.start", "removed.end", "text"),
        [
            (7, [1, 15], [14, 28], "x y"),
            (3, [], [], rows[1][1]),
            (5, [], [], rows[2][1]),
        ],
    )


@given(
    st.lists(
        st.tuples(st.text("abc", min_size=1, max_size=14), st.integers(0, 5)),
        min_size=1,
    )
)
def test_fm_index_finds_maximal_matches_in_lower_id_documents(passages):
    texts, doc_ids = zip(*passages)
    symbols = np.unique(list("".join(texts)), return_inverse=True)[1]
    index_args = symbols, lengths_to_offsets(list(map(len, texts))), np.array(doc_ids)
    expected = set()
    for i, (text, doc_id) in enumerate(passages):
        earlier_text = " ".join(
            other_text for other_text, other_id in passages if other_id < doc_id
        )
        spans = (
            (start, end) for end in range(len(text) + 1) for start in range(end - 2)
        )
        matches = {
            (start, end) for start, end in spans if text[start:end] in earlier_text
        }
        expected |= {
            (i, a, b) for a, b in matches if not {(a - 1, b), (a, b + 1)} & matches
        }
    assert sorted(zip(*FmIndex(*index_args).intervals(*index_args, 3))) == sorted(
        expected
    )
