"""Tests for secret patterns, the CRF tagger and redaction. All credentials here are fake."""

import re
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flowtally.llm import queries, secret_scan
from flowtally.llm.crf import OUTSIDE, TAGS, Crf, log_likelihood_gradients
from flowtally.llm.secret_examples import generate_synthetic_examples
from tests.comparing import assert_same_rows
from tests.conftest import get_data_dir
from tests.llm.corpora import hex_digest, prose

SECRET_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def pattern_spans(text):
    matches_by_kind = {
        "assign": (
            m
            for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 8
        ),
        "access": (m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16),
        "hex": (m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32),
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return [
        f"{kind}:{start}:{end}"
        for kind, start, end in sorted(spans, key=lambda s: s[1])
    ]


def extract_secrets(text):
    (spans,) = secret_scan.detect_secret_spans(
        pa.array([text]), secret_scan.default_tagger()
    )
    return [(kind, text[start:end]) for kind, start, end in spans]


def path_score(crf, scores, tags):
    tag_pairs = zip((OUTSIDE, *tags), (*tags, OUTSIDE))
    return scores[range(len(tags)), tags].sum() + sum(
        crf.transitions[pair] for pair in tag_pairs
    )


def test_report_matches_reference_patterns(spark, corpus):
    expected = []
    for doc_id, text in corpus.filled:
        serialized_spans = ",".join(pattern_spans(text))
        counts = (serialized_spans.count(kind) for kind in ("assign", "access", "hex"))
        expected.append(
            (doc_id, *counts, hex_digest(serialized_spans), serialized_spans)
        )
    actual = [
        (
            *row[:-1],
            ",".join(span for span in row.spans.split(",") if "tagged" not in span),
        )
        for row in queries.secret_report(spark, corpus.folder).collect()
    ]
    assert_same_rows(actual, expected)


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    texts = [f'🙂 Token = "{"0f" * 16}"', f"password=1234567 api_key:AKIA{'B' * 12}"]
    pq.write_table(
        pa.table({"doc_id": [1, 2], "text": texts}), tmp_path / "documents.parquet"
    )
    assert_same_rows(
        queries.secret_report(spark, str(tmp_path)).drop("spans"),
        [
            (1, 1, 0, 1, hex_digest("assign:2:43,hex:11:43")),
            (2, 1, 1, 0, hex_digest("assign:17:41,access:25:41")),
        ],
    )


def test_pattern_boundary_cases():
    def get_pattern_matches(text):
        return [match for match in extract_secrets(text) if match[0] != "tagged"]

    assert (
        get_pattern_matches(f"token=1234567 AKIA{'B' * 11} {'a' * 31} ſecret=12345678")
        == []
    )
    assert get_pattern_matches(
        f"🙂 TOKEN' : 12345678 AKIA{'B' * 12} apikey={'a' * 32}"
    ) == [
        ("assign", "12345678"),
        ("access", "AKIA" + "B" * 12),
        ("assign", "a" * 32),
        ("hex", "a" * 32),
    ]


@pytest.mark.parametrize(
    "around, secret",
    [
        ("é clone with {} and push", "ghp_" + "x7Qm2LpZ9" * 4),
        ("Authorization: Bearer {}\nHost: example.com", "Zk3vQ8nW1yTb6RcX0aLm5Jd2"),
        ("postgres://admin:{}@example.com/db", "t7Gq2wLx9Pz"),
        ("user = sam\npwd = '{}'", "x9Kq2!Lm7Zr4"),
    ],
)
def test_tagger_detects_secrets_missed_by_patterns(around, secret):
    assert extract_secrets(around.format(secret)) == [("tagged", secret)]


def test_tagger_is_accurate_on_held_out_examples():
    texts, spans = zip(*generate_synthetic_examples(2000, seed=1))
    expected = {
        (row, *span) for row, row_spans in enumerate(spans) for span in row_spans
    }
    predicted = set(
        secret_scan.predict_spans(pa.array(texts), secret_scan.default_tagger())
    )
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


def test_tagger_does_not_flag_prose_or_personal_data():
    texts = pq.read_table(f"{get_data_dir('sf0.01')}/documents.parquet")[
        "text"
    ].to_pylist()
    clean_texts = [text for text in texts if not pattern_spans(text)]
    assert not any(
        secret_scan.detect_secret_spans(
            pa.array(clean_texts), secret_scan.default_tagger()
        )
    )


@pytest.mark.parametrize("seed", range(20))
def test_crf_decodes_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    crf = Crf(rng.normal(size=(3, 12)) * 3, rng.normal(size=(3, 3)))
    features = [rng.integers(12, size=13)]
    offsets = np.array([0, 6, 6, 7, 13])
    best_paths = [
        max(
            product(TAGS, repeat=len(scores)),
            key=lambda tags: path_score(crf, scores, tags),
        )
        for scores in np.split(crf.emissions(features), offsets[1:-1])
    ]
    assert crf.tag(features, offsets).tolist() == [
        tag for tags in best_paths for tag in tags
    ]


def test_log_likelihood_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = [rng.integers(3, size=7)]
    tags = rng.integers(3, size=7)
    offsets = np.array([0, 4, 5, 7])

    def compute_log_likelihood(parameters):
        crf, total = Crf(*parameters), 0
        for start, end in zip(offsets, offsets[1:]):
            scores = crf.emissions(features)[start:end]
            path_scores = [
                path_score(crf, scores, path)
                for path in product(TAGS, repeat=end - start)
            ]
            total += path_score(crf, scores, tags[start:end]) - np.logaddexp.reduce(
                path_scores
            )
        return total

    weights = rng.normal(size=(2, 3, 3))
    delta = rng.normal(size=(2, 3, 3)) * 1e-6
    gradients = np.array(
        log_likelihood_gradients(Crf(*weights), features, offsets, tags)
    )
    difference = compute_log_likelihood(weights + delta) - compute_log_likelihood(
        weights - delta
    )
    assert difference == pytest.approx(2 * (gradients * delta).sum())


def test_trains_tagger_on_labelled_table(table, docs):
    rows = [
        (f"pin {n * 7919 % 9000 + 1000} {prose(n, 6)}", [(4, 8)]) for n in range(200)
    ]
    schema = "text STRING, spans ARRAY<STRUCT<start: INT, end: INT>>"
    labelled_df = table(schema, [*rows, (None, None)])
    tagger = secret_scan.train_tagger(labelled_df, max_rows=150)
    (row,) = secret_scan.find_secrets(docs("pin 4821 opens it"), tagger).collect()
    assert row.spans == [("tagged", 4, 8)]


def test_redaction_replaces_overlapping_spans_once(table):
    text_with_secrets = f'é token = "{"ab" * 20}" and AKIA{"Z2" * 8}.'
    rows = [(1, text_with_secrets, 0), (2, "clean", 99), (3, None, None)]
    assert_same_rows(
        secret_scan.redact_secrets(table("doc_id INT, text STRING, n_chars INT", rows)),
        [(1, 'é token = "[REDACTED]" and [REDACTED].', 38), *rows[1:]],
    )


def test_no_pattern_matches_after_redaction(spark, corpus):
    documents_df = queries.read_documents(spark, corpus.folder)
    redacted_df = secret_scan.redact_secrets(documents_df)
    assert redacted_df.dtypes == documents_df.dtypes
    texts = [row.text or "" for row in redacted_df.collect()]
    assert len(texts) == len(corpus.rows)
    assert not any(map(pattern_spans, texts))
