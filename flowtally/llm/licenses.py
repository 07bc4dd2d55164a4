"""License notice detection using n-gram matching and diagonal voting.

Word n-grams from each document are joined to template n-grams by hash. A copied notice produces
many hits on one diagonal (document position minus template position). An inserted or deleted word
shifts later hits to a neighboring diagonal, so nearby diagonals are merged into a band. Each band
is verified against the actual words, in order, from the start of each of its diagonals. Texts are
scanned once, and only hits are shuffled. N-grams whose leading words appear in no template cannot
match, so they are filtered out before being concatenated and hashed.

Words are sequences of letters, digits and non-ASCII characters. Only ASCII letters are lowercased.
"""

import math
import re
import string
from collections import Counter
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtally.llm.documents import (
    doc_key,
    evaluate_once,
    sanitized_text,
    window_starts,
)
from flowtally.llm.license_templates import TEMPLATES, Template
from flowtally.sources.collection import from_collection
from flowtally.sources.scratch import materialize

GRAM_WORDS = 3
MIN_SCORE = 0.8
# Shorter templates must match exactly, since a single word can indicate a different license.
MIN_INEXACT_WORDS = 10
# Maximum number of words inserted or deleted at a single position.
MAX_DRIFT = 8
# Broadcast the templates up to this total size; above it, use a shuffle join.
BROADCAST_CHARACTERS = 2**21
# Maximum template vocabulary size to inline in the query plan. Above it, all n-grams are joined.
MAX_LISTED_WORDS = 50_000

_WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TEMPLATE_NGRAM_SCHEMA = (
    "template STRUCT<number: INT, label: STRING, exact: BOOLEAN, length: INT, width: INT, "
    "drift: INT, min_score: DOUBLE, max_votes: INT>, template_at INT, template_gram STRING"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = MIN_SCORE,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Find license notices, returning `doc_id`, `n_words` and sorted `spans` for each row.

    Each span has `start` and `end` (0-based word positions, end exclusive), its template's `label`
    and `exact`, and a `score`: the number of words matched in order, divided by the greater of the
    template and span lengths. Spans may overlap, but only the best span per template and end
    position is returned. Null or empty texts have no spans, null ids are treated like any other
    id, and duplicate rows get the same result.
    """
    if not 0 < min_score <= 1:
        raise ValueError(
            f"the least score must be above 0 and at most 1, not {min_score}"
        )
    wordings = [_tokenize_template(template) for template in templates]
    if not wordings or not all(wordings):
        raise ValueError("templates are needed, and each must have a word")
    template_ngrams = _build_template_ngrams(
        docs.sparkSession, templates, wordings, min_score, gram_words
    )
    if sum(len(template.text) for template in templates) <= BROADCAST_CHARACTERS:
        template_ngrams = F.broadcast(template_ngrams)
    widths = sorted({min(gram_words, len(words)) for words in wordings})
    doc_ngrams = _extract_document_ngrams(
        docs, widths, sorted({word for words in wordings for word in words})
    )
    hits = doc_ngrams.join(
        template_ngrams, F.xxhash64("gram") == F.xxhash64("template_gram"), "left"
    )
    # Keep each document's sentinel row (null gram) so documents without hits need no second scan.
    stored_hits = materialize(hits.where("gram IS NULL OR template IS NOT NULL"))
    spans = _verify_bands(
        _merge_diagonals(_group_hits_by_diagonal(stored_hits.where("gram IS NOT NULL")))
    )
    spans_by_doc = spans.groupBy("doc_key").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )
    sentinels = stored_hits.where("gram IS NULL").select("doc_key", "n_words")
    # Force a sort-merge join: spans compress so well that Spark would broadcast a large table.
    return sentinels.join(
        materialize(spans_by_doc).hint("merge"), "doc_key", "left"
    ).select("doc_key.doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans"))


def _tokenize_template(template: Template) -> list[str]:
    lowered = template.text.encode().lower().decode()
    return [word for word in re.split(_WORD_SEPARATOR_PATTERN, lowered) if word]


def _build_template_ngrams(
    spark: SparkSession,
    templates: Sequence[Template],
    wordings: Sequence[list[str]],
    min_score: float,
    gram_words: int,
) -> DataFrame:
    rows = []
    for index, (template, words) in enumerate(zip(templates, wordings)):
        length, width = len(words), min(gram_words, len(words))
        strict = template.exact or length < MIN_INEXACT_WORDS
        # Keep the drift well below the template length so consecutive notices are not merged.
        drift, threshold = (
            (0, 1.0) if strict else (min(MAX_DRIFT, length // 3), float(min_score))
        )
        ngrams = [
            " ".join(words[pos : pos + width]) for pos in range(length - width + 1)
        ]
        # Longer spans score below the threshold, and each position votes once per matching n-gram.
        max_votes = math.ceil(length / threshold) * max(Counter(ngrams).values())
        metadata = (
            index,
            template.label,
            template.exact,
            length,
            width,
            drift,
            threshold,
            max_votes,
        )
        rows += [(metadata, pos, ngram) for pos, ngram in enumerate(ngrams)]
    return from_collection(spark, rows, _TEMPLATE_NGRAM_SCHEMA)


def _extract_document_ngrams(
    docs: DataFrame, widths: list[int], vocabulary: list[str]
) -> DataFrame:
    """Return each candidate `gram` and its position `at`, plus one sentinel per input row."""
    words = F.array_remove(F.split(sanitized_text(), _WORD_SEPARATOR_PATTERN), "")
    shifted = (
        F.slice("words", offset + 1, F.size("words")) for offset in range(max(widths))
    )
    windows_with_sentinel = F.array_append(F.arrays_zip(*shifted), None)
    is_sentinel = F.col("run").isNull()
    window_words = [F.col("run")[str(offset)] for offset in range(max(widths))]
    return (
        docs.select(evaluate_once(doc_key(), words.alias("words")))
        .withColumn("n_words", F.size("words").cast("bigint"))
        .select(
            "doc_key", "n_words", F.posexplode(windows_with_sentinel).alias("at", "run")
        )
        .where(
            is_sentinel | _may_be_in_vocabulary(window_words[: min(widths)], vocabulary)
        )
        .withColumn("width", F.explode_outer(F.when(~is_sentinel, F.lit(widths))))
        .where(is_sentinel | (F.col("at") + F.col("width") <= F.col("n_words")))
        .withColumn(
            "gram", F.array_join(F.slice(F.array(*window_words), 1, "width"), " ")
        )
        .select("doc_key", "n_words", "at", _lower_ascii(F.col("gram")).alias("gram"))
    )


def _may_be_in_vocabulary(words: Sequence[Column], vocabulary: list[str]) -> Column:
    """Check that all words are in the vocabulary. Always true if it is too large to inline."""
    if len(vocabulary) > MAX_LISTED_WORDS:
        return F.lit(True)
    return reduce(and_, (_lower_ascii(word).isin(vocabulary) for word in words))


def _lower_ascii(text: Column) -> Column:
    # On ASCII text, `lower` is equivalent to `translate` and several times faster.
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def _group_hits_by_diagonal(hits: DataFrame) -> DataFrame:
    """Collect each diagonal's hits, at most one per template position. `opens` flags the first."""
    same_words = F.col("gram") == F.col("template_gram")
    diagonal = (F.col("at") - F.col("template_at")).alias("diagonal")
    sorted_hits = F.sort_array(
        F.collect_set(F.when(same_words, F.struct("at", "template_at")))
    )
    votes = F.transform(
        sorted_hits, lambda hit, place: hit.withField("opens", place == 0)
    )
    return hits.groupBy("doc_key", "template", diagonal).agg(votes.alias("votes"))


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    window = Window.partitionBy("doc_key").orderBy("template.number", "diagonal")
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > F.col(
        "template.drift"
    )
    banded = diagonals.withColumn("is_apart", is_new_band).withColumn(
        "band", F.count_if("is_apart").over(window)
    )
    votes = F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes")
    return banded.groupBy("doc_key", "template", "band").agg(votes)


def _verify_bands(bands: DataFrame) -> DataFrame:
    """Return each `span` whose in-order word matches meet the template's minimum score.

    A band may start with spurious hits (e.g. from a heading) or contain several notices, so a chain
    is started from every diagonal. Of the chains that end at the same position, the best is kept.
    """
    chains = F.transform(
        "votes", lambda hit, place: F.when(hit["opens"], _chain_span(hit, place))
    )
    return (
        bands.select("doc_key", "template", F.explode(chains).alias("span"))
        .where("span.score >= template.min_score")
        .groupBy("doc_key", "template.number", "span.end")
        .agg(F.max_by("span", F.struct("span.score", "span.start")).alias("span"))
    )


def _chain_span(first: Column, place: Column) -> Column:
    """Chain hits into a scored span, starting from hit `first` at index `place` in `votes`."""
    template = F.col("template")

    def make_state(hit: Column, n_matched: Column) -> Column:
        return F.struct(hit.alias("last"), n_matched.alias("matched"))

    def extend_chain(chain: Column, hit: Column) -> Column:
        step, template_step = (
            hit[name] - chain["last"][name] for name in ("at", "template_at")
        )
        gain = F.least(template["width"], step, template_step)
        can_extend = (gain > 0) & (F.abs(step - template_step) <= template["drift"])
        return F.when(can_extend, make_state(hit, chain["matched"] + gain)).otherwise(
            chain
        )

    def to_span(chain: Column) -> Column:
        start = first["at"]
        end = chain["last"]["at"] + template["width"]
        score = chain["matched"] / F.greatest(template["length"], end - start)
        return F.struct(
            start.alias("start"),
            end.alias("end"),
            template["label"].alias("label"),
            template["exact"].alias("exact"),
            score.alias("score"),
        )

    candidate_hits = F.slice("votes", place + 1, template["max_votes"])
    return F.aggregate(
        candidate_hits, make_state(first, template["width"]), extend_chain, to_span
    )
