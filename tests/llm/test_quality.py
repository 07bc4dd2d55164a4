"""Tests for the quality rule ledger, filtering policies and rule ablations."""

from zlib import crc32

import pytest

from flowtally.llm import quality, queries
from flowtally.llm.quality import RULE_BITS, Policy
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.conftest import get_data_dir
from tests.llm.corpora import prose


def get_failed_rules(ledger_df):
    rows = ledger_df.orderBy("doc_id").collect()
    return [
        {name for name, bit in RULE_BITS.items() if row.failures & bit} for row in rows
    ]


def test_metrics_match_sql(spark, corpus):
    report_df = queries.quality_report(spark, corpus.folder)
    metrics_df = report_df.drop("kept", "failures", "policy_version")
    assert_matches_sql(metrics_df, queries.QUALITY_MEASURES_SQL, corpus.folder)
    assert report_df.where("base_failed AND kept").isEmpty()


def test_each_rule_flags_only_its_failing_example(docs):
    clean_words = prose(1, 40).split()
    failing_examples = {
        "few_words": prose(1, 19),
        "repeated_passages": " ".join([prose(1, 10)] * 3),
        "many_symbols": " ".join(word + "#" for word in clean_words),
        "repeated_lines": "\n".join(
            f"{prose(1, 5)}\n{prose(n, 3)}" for n in range(2, 9)
        ),
        "short_words": " ".join("abcdefghijklmnopqrstuvwxyz"),
        "long_words": " ".join(word * 8 for word in clean_words),
        "few_letters": " ".join(f"{word} {n:07}" for n, word in enumerate(clean_words)),
        "shouting": " ".join(clean_words).upper(),
        "bullet_list": "\n".join(f"- {prose(n, 6)}" for n in range(8)),
        "cut_off_lines": "\n".join(f"{prose(n, 9)}... " for n in range(8)),
        "broken_encoding": " ".join(clean_words).replace("a", "�"),
        "stuttering": " ".join(f"{word} {word} {word}" for word in clean_words),
    }
    assert list(failing_examples) == list(RULE_BITS)
    ledger_df = quality.build_ledger(docs(prose(1, 20), *failing_examples.values()))
    assert get_failed_rules(ledger_df) == [
        set(),
        *({name} for name in failing_examples),
    ]


def test_allows_exactly_thirty_percent_repeated_words(docs):
    def make_text(n_filler_words):
        return " ".join([prose(1, 9), prose(2, n_filler_words), prose(1, 9)])

    assert get_failed_rules(
        quality.build_ledger(docs(make_text(42), make_text(41)))
    ) == [
        set(),
        {"repeated_passages"},
    ]


def test_window_hash_collisions_are_not_counted_as_repeats(docs):
    word = "plumless"
    colliding_word = "buckeroo"
    suffix = prose(1, 7)
    assert crc32(word.encode()) == crc32(colliding_word.encode())
    ledger_df = quality.build_ledger(
        docs(f"{word} {suffix} {colliding_word} {suffix}", f"{word} {suffix} " * 2)
    )
    assert_same_rows(ledger_df.select("doc_id", "n_repeat_words"), [(0, 0), (1, 16)])


def test_ablations_and_policy_comparison_use_persisted_ledger(spark, docs, tmp_path):
    texts = (
        prose(1, 30),
        prose(2, 5),
        prose(3, 6).upper(),
        prose(4, 7).upper(),
        prose(5, 8),
    )
    quality.build_ledger(docs(*texts), str(tmp_path / "ledger"))
    ledger_df = spark.read.parquet(str(tmp_path / "ledger"))
    assert_same_rows(
        quality.ablations(ledger_df),
        [("few_words", 4, 2, 13, 0), ("shouting", 2, 0, 0, RULE_BITS["few_words"])],
    )
    lenient_policy = Policy(3, ("shouting",))
    assert_same_rows(
        quality.ablations(ledger_df, lenient_policy), [("shouting", 2, 2, 13, 0)]
    )
    assert_same_rows(
        quality.compare_policies(ledger_df, quality.PROSE_POLICY, lenient_policy),
        [(True, True, 1, 30), (False, True, 2, 13), (False, False, 2, 13)],
    )


def test_policy_rejects_unknown_rules():
    with pytest.raises(ValueError, match="no such rules: spelling"):
        Policy(3, ("few_words", "spelling"))


def test_filter_decisions_agree_with_manual_labels(spark):
    data_dir = get_data_dir("sf0.01")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    joined_df = (
        queries.quality_report(spark, data_dir)
        .join(labels_df, "doc_id")
        .where("NOT base_failed")
    )
    pass_rates = dict(
        joined_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.99
    assert pass_rates[0] < 0.1
