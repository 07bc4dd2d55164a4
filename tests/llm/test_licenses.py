"""Tests for exact and fuzzy matching of license notices."""

import pytest

from flowtally.llm import licenses, queries
from flowtally.llm.license_templates import TEMPLATES, Template
from flowtally.llm.licenses import scan_licenses
from tests.comparing import assert_matches_sql
from tests.llm.corpora import prose

NOTICE = prose(1, 40).split()


def collect_spans(documents_df, *args):
    rows = scan_licenses(documents_df, *args).orderBy("doc_id").collect()
    return [
        [(span.label, span.start, span.end, span.score) for span in row.spans]
        for row in rows
    ]


def test_phrases_match_sql(spark, corpus):
    report_df = queries.license_report(spark, corpus.folder)
    assert_matches_sql(
        report_df.drop("labels", "score"), queries.LICENSE_PHRASES_SQL, corpus.folder
    )
    for row in report_df.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_detects_every_builtin_notice_embedded_in_prose(docs):
    texts = [
        f"{prose(1, 7)}\n# {template.text.upper()}\n{prose(2, 5)}"
        for template in TEMPLATES
    ]
    for template, spans in zip(TEMPLATES, collect_spans(docs(*texts)), strict=True):
        assert (template.label, 7, 1.0) in {
            (label, start, score) for label, start, _, score in spans
        }


@pytest.mark.parametrize("broadcast_characters", [licenses.BROADCAST_CHARACTERS, 0])
def test_merges_nearby_alignment_diagonals_into_one_span(
    docs, monkeypatch, broadcast_characters
):
    monkeypatch.setattr(licenses, "BROADCAST_CHARACTERS", broadcast_characters)
    variants = (
        ["x", *NOTICE[:20], "three", "more", "words", *NOTICE[20:]],
        NOTICE[:12] + NOTICE[14:25] + ["other"] + NOTICE[26:],
        NOTICE + NOTICE,
        NOTICE[:20] + prose(2, 30).split() + NOTICE[20:],
        NOTICE[20:] + NOTICE[:20],
        NOTICE[:31],
    )
    assert collect_spans(
        docs(*map(" ".join, variants)), [Template("own", " ".join(NOTICE))]
    ) == [
        [("own", 1, 44, 40 / 43)],
        [("own", 0, 38, 37 / 40)],
        [("own", 0, 40, 1.0), ("own", 40, 80, 1.0)],
        *[[]] * 3,
    ]


def test_detects_notice_preceded_by_partial_match(docs):
    headings = NOTICE[3:8], NOTICE[:5], NOTICE[:3] * 2_000
    texts = [" ".join(heading + NOTICE[:30]) for heading in headings]
    assert collect_spans(docs(*texts), [Template("own", " ".join(NOTICE[:30]))]) == [
        [("own", len(heading), len(heading) + 30, 1.0)] for heading in headings
    ]


def test_repeated_phrase_does_not_merge_consecutive_notices(docs):
    notice = " ".join(f"{prose(n, 3)} you may not" for n in range(5))
    assert collect_spans(docs(f"{notice} {notice}"), [Template("own", notice)]) == [
        [("own", 0, 30, 1.0), ("own", 30, 60, 1.0)]
    ]


def test_distinguishes_short_notices_differing_by_one_word(docs):
    (spans,) = collect_spans(docs("under the GNU General Public License, version 3."))
    assert {label for label, *_ in spans} == {"gpl", "gpl-3.0"}


def test_extracts_only_ngrams_starting_with_template_words(docs):
    documents_df = docs(f"{prose(1, 50)} All RIGHTS reserved, all {prose(2, 50)}")
    ngrams_df = licenses._extract_document_ngrams(
        documents_df, [2, 3], ["all", "reserved", "rights"]
    )
    assert sorted(ngrams_df.dropna().select("at", "gram").collect()) == [
        (50, "all rights"),
        (50, "all rights reserved"),
        (51, "rights reserved"),
        (51, "rights reserved all"),
        (52, "reserved all"),
        (52, f"reserved all {prose(2, 50).split()[0]}"),
    ]


@pytest.mark.parametrize("max_listed_words", [1_000, 0])
def test_case_folding_is_ascii_only(docs, monkeypatch, max_listed_words):
    monkeypatch.setattr(licenses, "MAX_LISTED_WORDS", max_listed_words)
    templates = [Template("fr", "Été libre à tous"), Template("one", "Kopimi")]
    texts = (
        "x ÉTé LIBRE-à_Tous",
        "été libre à tous",
        "\N{KELVIN SIGN}opimi",
        "@KOPIMI[kopimi",
    )
    assert collect_spans(docs(*texts), templates) == [
        [("fr", 1, 5, 1.0)],
        [],
        [],
        [("one", 0, 1, 1.0), ("one", 1, 2, 1.0)],
    ]


def test_null_empty_and_duplicate_rows_are_scanned_independently(numbered):
    rows = [
        (None, "CC BY"),
        (None, None),
        (1, ""),
        (2, " .\0"),
        (3, "cc"),
        (3, "by cc by"),
    ]
    scanned_df = scan_licenses(numbered([*rows, rows[-1]])).select(
        "doc_id", "n_words", "spans.start"
    )
    expected = [
        (None, 2, [0]),
        (None, 0, []),
        (1, 0, []),
        (2, 0, []),
        (3, 1, []),
        (3, 3, [1]),
    ]
    actual = map(tuple, scanned_df.collect())
    assert sorted(actual, key=repr) == sorted([*expected, expected[-1]], key=repr)


@pytest.mark.parametrize("min_score", [0, 1.1])
def test_rejects_out_of_range_min_score(docs, min_score):
    with pytest.raises(ValueError, match="least score"):
        scan_licenses(docs("text"), min_score=min_score)


def test_rejects_template_without_words(docs):
    with pytest.raises(ValueError, match="must have a word"):
        scan_licenses(docs("text"), [Template("none", "...")])
