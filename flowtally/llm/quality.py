"""Quality filtering based on a ledger of rule failures.

Texts are scanned once to compute metrics and set one bit per failed rule. A policy is a bitmask
over those bits, so evaluating another policy or running rule ablations reads only the ledger.
Everything here is built from Spark SQL functions.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.llm.documents import (
    WHITESPACE_CLASS,
    to_doc_struct,
    doc_id,
    bind_once,
    evaluate_once,
    sanitized_text,
    window_starts,
    extract_words,
)
from flowtally.sources.scratch import materialize

REPEAT_WINDOW = 8

# Failure conditions, mostly following Rae et al. (2021). A rule's position is its bit in stored
# ledgers: append new rules at the end, and use a new rule name when changing a threshold.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines AND 100 * dup_line_chars > 20 * line_chars",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "shouting": "100 * n_capitals > 40 * n_letters",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "broken_encoding": "100 * n_replacements > word_chars",
    "stuttering": "100 * n_doubled_words > 30 * n_words",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass."""

    version: int
    rules: tuple[str, ...]

    def __post_init__(self):
        if unknown := set(self.rules) - set(RULES):
            raise ValueError(f"no such rules: {', '.join(sorted(unknown))}")

    def violations(self) -> Column:
        """Return a ledger row's `failures` bits, masked to this policy's rules."""
        return F.col("failures").bitwiseAND(
            sum(RULE_BITS[name] for name in set(self.rules))
        )

    def keeps(self) -> Column:
        """Return whether a ledger row passes this policy."""
        return self.violations() == 0


BASE_POLICY = Policy(1, ("few_words", "repeated_passages"))
PROSE_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "short_words",
        "long_words",
        "few_letters",
        "shouting",
        "bullet_list",
        "cut_off_lines",
        "broken_encoding",
        "stuttering",
    ),
)


def build_ledger(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write and return a ledger with each row's `doc_id`, metrics and `failures` bitmask.

    The ledger is written to `path`, which must not exist, or by default to the shared scratch
    folder. A null or empty text has all-zero metrics and fails `few_words`. Rows are evaluated
    independently, so null and duplicate ids do not affect the result.
    """
    ledger = _evaluate_rules(docs, doc_id())
    if path is None:
        return materialize(ledger)
    ledger.write.parquet(path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(path)


def apply_policy(ledger: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Add the `kept` flag and the `policy_version` that produced it."""
    return ledger.withColumns(
        {"kept": policy.keeps(), "policy_version": F.lit(policy.version)}
    )


def keep_passing(docs: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Return the rows that pass a policy, unchanged, in one scan without a shuffle."""
    return (
        apply_policy(_evaluate_rules(docs, to_doc_struct(docs)), policy)
        .where("kept")
        .select("doc.*")
    )


def ablations(ledger: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Report the impact of each rule in a policy. Rules that no document fails are omitted.

    `n_failed` documents fail the rule. Without it, `n_regained` more documents with
    `words_regained` words would be kept. `implied` is the bitmask of the other rules that all
    failing documents also fail, so a rule with a nonzero `implied` is redundant.
    """
    rules = F.array(
        *(F.struct(F.lit(name), F.lit(bit)) for name, bit in RULE_BITS.items())
    )
    failures_by_rule = _aggregate_by_failures(ledger).select(
        "*",
        policy.violations().alias("violations"),
        F.inline(rules).alias("rule", "bit"),
    )
    is_only_violation = F.col("violations") == F.col("bit")
    return (
        failures_by_rule.where("violations & bit != 0")
        .groupBy("rule")
        .agg(
            F.sum("n_docs").alias("n_failed"),
            _sum_where(is_only_violation, "n_docs").alias("n_regained"),
            _sum_where(is_only_violation, "n_words").alias("words_regained"),
            F.bit_and(F.expr("violations ^ bit")).alias("implied"),
        )
    )


def compare_policies(ledger: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Count documents and words for each combination of `kept_before` and `kept_after`."""
    kept_flags = old.keeps().alias("kept_before"), new.keeps().alias("kept_after")
    totals = (F.sum(name).alias(name) for name in ("n_docs", "n_words"))
    return _aggregate_by_failures(ledger).groupBy(*kept_flags).agg(*totals)


def _aggregate_by_failures(ledger: DataFrame) -> DataFrame:
    totals = F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    return ledger.groupBy("failures").agg(*totals)


def _sum_where(condition: Column, column_name: str) -> Column:
    return F.sum(F.when(condition, F.col(column_name)).otherwise(0))


def _evaluate_rules(docs: DataFrame, passthrough: Column) -> DataFrame:
    rows = docs.select(passthrough, sanitized_text())
    passthrough_name = rows.columns[0]
    text = F.col("text")
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CLASS}]")
    )
    tokenized = rows.select(
        "*", evaluate_once(extract_words(text).alias("words"), lines.alias("lines"))
    )
    metric_columns = _build_metric_columns(text, F.col("words"), F.col("lines"))
    metrics = tokenized.select(
        passthrough_name,
        evaluate_once(
            *(
                value.cast("bigint").alias(name)
                for name, value in metric_columns.items()
            )
        ),
    )
    failure_bits = (
        F.when(F.expr(condition), RULE_BITS[name]).otherwise(0)
        for name, condition in RULES.items()
    )
    failures = reduce(operator.add, failure_bits).cast("bigint")
    return metrics.withColumn("failures", failures)


def _build_metric_columns(
    text: Column, words: Column, lines: Column
) -> dict[str, Column]:
    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def count_chars(strings: Column) -> Column:
        return F.length(F.array_join(strings, ""))

    def count_lines(predicate: Callable[[Column], Column]) -> Column:
        return F.size(F.filter(lines, predicate))

    def ends_with_ellipsis(line: Column) -> Column:
        return F.right(F.rtrim(line, F.lit(" \t\r")), F.lit(3)).rlike(r"(\.\.\.|…)\z")

    return {
        "n_words": F.size(words),
        "word_chars": count_chars(words),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_windows(words),
        "n_lines": F.size(lines),
        "line_chars": count_chars(lines),
        "dup_line_chars": count_chars(lines) - count_chars(F.array_distinct(lines)),
        "n_letters": count_chars(words)
        - count_matches(rf"[^\p{{L}}\p{{M}}{WHITESPACE_CLASS}]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_bullet_lines": count_lines(lambda line: line.rlike(r"^\s*[-*•‣◦]\s")),
        "n_ellipsis_lines": count_lines(ends_with_ellipsis),
        "n_replacements": F.when(text.contains("�"), count_matches("�")).otherwise(0),
        "n_doubled_words": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
    }


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count words in repeated windows. Candidates are found by hash, then compared exactly."""

    def window_at(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts, lambda start, i: F.least(F.get(starts, i + 1) - start, window_size)
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    def count_repeated_words(hashes: Column) -> Column:
        candidates = _filter_duplicate_key_starts(
            all_starts, lambda start: hashes[start - 1]
        )
        repeated = _filter_duplicate_key_starts(
            candidates, lambda start: F.array_join(window_at(start), " ")
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            bind_once(F.sort_array(repeated), count_covered_words)
        )

    window_size = F.lit(REPEAT_WINDOW)
    all_starts = window_starts(words, REPEAT_WINDOW)
    return bind_once(_window_hashes(words), count_repeated_words)


def _window_hashes(words: Column) -> Column:
    """Return a hash per window by hashing each word once, then repeatedly doubling the width."""

    def double_width(hashes: Column, width: int) -> Column:
        right_hashes = F.slice(hashes, width + 1, F.size(hashes))
        return F.transform(
            right_hashes,
            lambda right, i: F.shiftleft(hashes[i], 4 * width).bitwiseXOR(right),
        )

    hashes = F.transform(words, lambda word: F.crc32(word))
    for power in range(REPEAT_WINDOW.bit_length() - 1):
        hashes = bind_once(hashes, partial(double_width, width=2**power))
    return hashes


def _filter_duplicate_key_starts(
    starts: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the start positions that have a duplicate key, found by sorting in O(n log n)."""

    def find_adjacent_duplicates(sorted_entries: Column) -> Column:
        def has_duplicate_key(entry: Column, i: Column) -> Column:
            return entry["key"].isin(
                F.get(sorted_entries, i - 1)["key"], F.get(sorted_entries, i + 1)["key"]
            )

        return F.filter(sorted_entries, has_duplicate_key)["start"]

    entries = F.transform(
        starts, lambda start: F.struct(key(start).alias("key"), start.alias("start"))
    )
    return bind_once(F.sort_array(entries), find_adjacent_duplicates)
