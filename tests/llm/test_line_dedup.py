"""Tests for template-based line deduplication."""

import math
import re
from collections import Counter, defaultdict

import pytest

from flowtally.llm import queries
from flowtally.llm.line_dedup import (
    TemplateTree,
    drop_recurring_lines,
    recurring_templates,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import prose, words


def brute_force_line_dedup(rows, tree=TemplateTree()):
    def mask_numeric_tokens(line):
        return tuple(
            "<*>" if re.search("[0-9]", word) else word for word in words(line)
        )

    def get_field_keys(tokens):
        return [
            (len(tokens), tokens[: tree.depth], pos, token)
            for pos, token in enumerate(tokens)
        ]

    def infer_template(line):
        tokens = mask_numeric_tokens(line)
        counts = [support[key] for key in get_field_keys(tokens)]
        baseline = sorted(counts)[
            -math.ceil(len(tokens) * tree.min_fixed_percent / 100)
        ]
        return tuple(
            token if 2 * count > baseline else "<*>"
            for token, count in zip(tokens, counts)
        )

    def should_keep_line(doc_id, line):
        matching_docs = docs_by_template[infer_template(line)] if words(line) else ()
        ids = [other_id for other_id, _ in matching_docs if other_id is not None]
        return len(matching_docs) < tree.min_documents or (
            doc_id is not None and doc_id == min(ids)
        )

    masked_lines = {
        mask_numeric_tokens(line) for _, text in rows for line in text.split("\n")
    }
    support = Counter(key for tokens in masked_lines for key in get_field_keys(tokens))
    docs_by_template = defaultdict(set)
    for row in rows:
        for line in filter(words, row[1].split("\n")):
            docs_by_template[infer_template(line)].add(row)
    for doc_id, text in rows:
        lines = text.split("\n") if text else []
        retained_lines = [line for line in lines if should_keep_line(doc_id, line)]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def test_report_matches_brute_force(spark, corpus):
    assert_same_rows(
        queries.without_boilerplate(spark, corpus.folder),
        brute_force_line_dedup(corpus.filled),
    )


def test_masks_variable_fields_and_preserves_prose(docs):
    unique_lines = [f"It was a {prose(n, 9)}" for n in range(4)]
    texts = [
        f"Last edited by {name} on {n + 1} May, all times local\n\n{unique_lines[n]}"
        for n, name in enumerate(["Ash", "Bo", "Cy", "Ash"])
    ]
    assert_same_rows(
        recurring_templates(docs(*texts)),
        [("Last edited by <*> on <*> May, all times local", 4, 4, 0)],
    )
    assert_same_rows(
        drop_recurring_lines(docs(*texts)),
        [
            (0, 3, [], texts[0]),
            *((n, 3, [0], f"\n{unique_lines[n]}") for n in (1, 2, 3)),
        ],
    )


def test_drops_only_lines_recurring_across_documents(docs):
    documents_df = docs("menu\nmenu\nmenu\nhome", "menu\nhome", " home\r")
    assert_same_rows(
        drop_recurring_lines(documents_df, keep_first=False).select("doc_id", "text"),
        [(0, ""), (1, ""), (2, "")],
    )
    lenient_tree = TemplateTree(min_documents=3)
    assert_same_rows(
        drop_recurring_lines(documents_df, lenient_tree, keep_first=False).select(
            "doc_id", "text"
        ),
        [(0, "menu\nmenu\nmenu"), (1, "menu"), (2, "")],
    )


def test_report_deduplicates_lines_shared_by_exactly_two_documents(
    spark, docs, tmp_path
):
    long_line = prose(1, 60)
    footer = "Last edited by {} on 1 May, all times local"
    texts = [
        f"{long_line}\n{footer.format('Ash')}",
        f"own\n{long_line}",
        footer.format("Bo"),
        "echo\necho",
    ]
    docs(*texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        queries.without_boilerplate(spark, str(tmp_path)),
        [(0, 2, 0, texts[0]), (1, 2, 1, "own"), (2, 1, 1, ""), (3, 2, 0, texts[3])],
    )


def test_template_tree_rejects_zero_depth():
    with pytest.raises(ValueError, match="not a usable tree"):
        TemplateTree(depth=0)
