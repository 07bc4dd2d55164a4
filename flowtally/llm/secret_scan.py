"""Detect and redact credentials using regex patterns and a conditional random field (CRF).

Regex matches are always reported. The CRF tagger finds additional secrets by assigning a BIO
(begin, inside, outside) tag to every token. Both run map-side, without a shuffle.
"""

import re
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowtally.functions.names import quoted
from flowtally.llm.batches import map_slices
from flowtally.llm.crf import BEGIN, INSIDE, OUTSIDE, Crf, fit_crf
from flowtally.llm.documents import doc_id, sanitized_text
from flowtally.llm.secret_examples import Example, generate_synthetic_examples
from flowtally.llm.secret_features import N_FEATURES, Tokens

# Maps each kind to its regex and minimum secret length. The last group captures the secret.
PATTERNS = {
    "assign": (
        "(?i:password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
TAGGED = "tagged"
KINDS = (*PATTERNS, TAGGED)

PLACEHOLDER = "[REDACTED]"
TRAINING_ROWS = 3_000
TRAINING_BYTES = 2**23

Span = tuple[str, int, int]

_SPANS_SCHEMA = "spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"


def find_secrets(
    docs: DataFrame, tagger: Crf | None = None, *, whole_matches: bool = False
) -> DataFrame:
    """Return each row's `doc_id` and secret `spans`, sorted by start and then by `KINDS` order.

    Each span has a `kind`, a `start` and an exclusive `end`, with offsets in code points. Spans of
    different kinds may overlap, but tagger spans contained in a regex span are dropped. Null and
    empty texts have no spans. Rows are scanned independently, so ids may be null or duplicated.

    An assignment's span covers only its value, or starts at the keyword if `whole_matches` is set.
    """
    tagger = tagger or default_tagger()
    texts = docs.select(doc_id(), sanitized_text())
    return map_slices(
        texts,
        lambda batch: [detect_secret_spans(batch, tagger, whole_matches)],
        _SPANS_SCHEMA,
    )


def redact_secrets(
    docs: DataFrame, tagger: Crf | None = None, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace secrets with `placeholder`, merging overlapping and adjacent spans.

    If an `n_chars` column exists, it is recomputed for redacted texts. All rows are returned, and
    all other values, including null texts, are unchanged.
    """
    tagger = tagger or default_tagger()

    def redact(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        spans = detect_secret_spans(texts, tagger)
        is_changed = np.fromiter(map(bool, spans), bool)
        replacements = [
            _replace(texts[row].as_py(), spans[row], placeholder)
            for row in np.flatnonzero(is_changed)
        ]
        return (
            pc.replace_with_mask(texts, is_changed, pa.array(replacements, texts.type)),
            is_changed,
        )

    aliases = {
        name: f"column_{idx}" for idx, name in enumerate(docs.columns) if name != "text"
    }
    passthrough_cols = (
        F.col(quoted(name)).alias(alias) for name, alias in aliases.items()
    )
    rows = docs.select(
        *passthrough_cols, F.isnotnull("text").alias("has_text"), sanitized_text()
    )
    out_cols = {name: F.col(alias) for name, alias in aliases.items()}
    out_cols["text"] = F.when(F.col("has_text"), F.col("text"))
    if "n_chars" in aliases:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        out_cols["n_chars"] = F.when(F.col("is_changed"), length).otherwise(
            out_cols["n_chars"]
        )
    redacted = map_slices(rows, redact, "text STRING, is_changed BOOLEAN")
    return redacted.select(*(out_cols[name].alias(name) for name in docs.columns))


def train_tagger(
    labelled_docs: DataFrame,
    max_rows: int = TRAINING_ROWS,
    max_bytes: int = TRAINING_BYTES,
) -> Crf:
    """Train a tagger on rows with `text` and secret `spans` (structs with `start` and `end`).

    Training uses a deterministic hash-based sample, capped at `max_rows` and `max_bytes`.
    """
    hashed = labelled_docs.select(sanitized_text(), "spans").withColumn(
        "draw", F.xxhash64("text")
    )
    candidates = (
        hashed.where(F.octet_length("text") <= max_bytes)
        .orderBy("draw")
        .limit(max_rows)
    )
    cumulative_bytes = F.sum(F.octet_length("text")).over(Window.orderBy("draw"))
    sample = (
        candidates.withColumn("so_far", cumulative_bytes)
        .where(F.col("so_far") <= max_bytes)
        .collect()
    )
    return fit_tagger(
        (row.text, [(s.start, s.end) for s in row.spans or []]) for row in sample
    )


@cache
def default_tagger() -> Crf:
    """Return the default tagger, trained on synthetic examples and independent of the corpus."""
    return fit_tagger(generate_synthetic_examples(TRAINING_ROWS))


def fit_tagger(examples: Iterable[Example]) -> Crf:
    """Fit a tagger on in-memory (text, secret spans) pairs."""
    examples = list(examples)
    tokens = Tokens(pa.array([text for text, _ in examples], pa.large_string()))
    if not len(tokens.starts):
        raise ValueError("there is no text to train on")
    tags = np.full(len(tokens.starts), OUTSIDE)
    for text_start, (text, spans) in zip(tokens.byte_offsets, examples):
        for span in spans:
            start, end = (
                text_start + len(text[:char_offset].encode()) for char_offset in span
            )
            first_token = tokens.ends.searchsorted(start, "right")
            span_tags = tags[first_token : tokens.starts.searchsorted(end)]
            span_tags[:1], span_tags[1:] = BEGIN, INSIDE
    return fit_crf(list(tokens.features()), tokens.offsets, tags, N_FEATURES)


def detect_secret_spans(
    texts: pa.Array, tagger: Crf, whole_matches: bool = False
) -> list[list[Span]]:
    """Return the secret spans for each text, as described in `find_secrets`."""
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, (pattern, min_len) in PATTERNS.items():
        # Prefilter with Arrow's regex engine so that `re` only scans the few matching texts.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
                if len(match[1]) >= min_len:
                    spans_by_row[row].append(
                        (kind, *match.span(0 if whole_matches else 1))
                    )
    for row, start, end in predict_spans(texts, tagger):
        spans_by_row[row].append((TAGGED, start, end))
    return [_resolve_overlaps(spans) if spans else spans for spans in spans_by_row]


def predict_spans(texts: pa.Array, tagger: Crf) -> Iterable[tuple[int, int, int]]:
    """Return (row, start, end) for each span in the most likely tag sequence."""
    tokens = Tokens(texts)
    tags = np.append(tagger.tag(tokens.features(), tokens.offsets), OUTSIDE)
    is_continuation = (tags == INSIDE) & (np.roll(tags, 1) != OUTSIDE)
    is_continuation[tokens.offsets] = False
    first_tokens = np.flatnonzero((tags != OUTSIDE) & ~is_continuation)
    last_tokens = np.flatnonzero((tags[:-1] != OUTSIDE) & ~is_continuation[1:])
    rows = np.searchsorted(tokens.offsets, first_tokens, side="right") - 1
    utf8_continuations = np.flatnonzero(tokens.data >> 6 == 0b10)
    text_starts, starts, ends = (
        offsets - np.searchsorted(utf8_continuations, offsets)
        for offsets in (
            tokens.byte_offsets[rows],
            tokens.starts[first_tokens],
            tokens.ends[last_tokens],
        )
    )
    return zip(
        rows.tolist(), (starts - text_starts).tolist(), (ends - text_starts).tolist()
    )


def _resolve_overlaps(spans: list[Span]) -> list[Span]:
    resolved, max_end = [], 0
    for kind, start, end in sorted(
        spans, key=lambda span: (span[1], KINDS.index(span[0]))
    ):
        if kind != TAGGED or end > max_end:
            resolved.append((kind, start, end))
        max_end = max(max_end, end)
    return resolved


def _replace(text: str, spans: list[Span], placeholder: str) -> str:
    segments, max_end = [], 0
    for _, start, end in spans:
        if start > max_end or not segments:
            segments.append(text[max_end:start])
        max_end = max(max_end, end)
    return placeholder.join([*segments, text[max_end:]])
