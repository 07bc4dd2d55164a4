"""Tokenization and feature extraction for the secret tagger.

A token is a run of letters and digits. Its features describe its shape, surrounding punctuation,
neighbouring tokens and document type. They never include a secret's raw characters, so a model
cannot leak the secrets in its training data.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowtally.llm.batches import texts_to_bytes, lengths_to_offsets

# Keywords that precede a secret, prefix a known credential format, or signal a false positive.
# Matched case-insensitively on their first eight characters.
CUE_WORDS = (
    "password passwd pwd pass passphrase secret token key apikey credentials auth authorization "
    "bearer basic private access client api session "
    "ghp gho ghs glpat xoxb xoxp sk rk live test npm hf "
    "begin end public certificate id uuid version commit sha checksum user name http https "
    "none null true false os env"
).split()
# Prefixes of known key formats that have no separator after the prefix.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "eyJh", "eyJ0", "MIIE")

# Number of feature ids reserved for each feature template.
_TEMPLATE_SIZE = 2**10
N_FEATURES = 20 * _TEMPLATE_SIZE

_LOWER, _UPPER, _DIGIT, _NOT_HEX, _WIDE = (1 << bit for bit in range(5))
# Token separator classes, one bit each. One extra bit covers all other separators.
_GAP_KINDS = (" \t", "\n\r", "=", ":", "\"'`", "_-", ".", "+/", "@")
_LINE_END, _ASSIGNS = 0b10, 0b1100
_LENGTH_BUCKET_BOUNDS = (2, 3, 4, 6, 8, 10, 13, 16, 20, 24, 32, 40, 41, 64, 65)
_NO_TOKEN = 0


def _build_byte_classes() -> np.ndarray:
    """Build a lookup table of shape flags for token bytes and higher-bit flags for separators."""
    classes = np.full(256, 1 << (5 + len(_GAP_KINDS)), np.uint16)
    for bit, characters in enumerate(_GAP_KINDS):
        classes[list(characters.encode())] = 1 << (5 + bit)
    for letters, case in (
        (string.ascii_lowercase, _LOWER),
        (string.ascii_uppercase, _UPPER),
    ):
        classes[list(letters.encode())] = [case] * 6 + [case | _NOT_HEX] * 20
    classes[list(string.digits.encode())] = _DIGIT
    classes[0x80:] = _WIDE
    return classes


_BYTE_CLASSES = _build_byte_classes()
_LENGTH_TO_BUCKET = np.searchsorted(
    _LENGTH_BUCKET_BOUNDS, np.arange(_LENGTH_BUCKET_BOUNDS[-1] + 1), side="right"
)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


class Tokens:
    """A tokenized batch of texts. `starts` and `ends` are byte offsets into `data`."""

    def __init__(self, texts: pa.Array):
        self.data, self.byte_offsets = texts_to_bytes(texts)
        self._classes = np.append(
            _BYTE_CLASSES.take(self.data), np.uint16(_LINE_END << 5)
        )
        in_token = self._classes < 1 << 5
        is_boundary = np.append(True, in_token[1:] != in_token[:-1])
        is_boundary[self.byte_offsets] = True
        self._borders = np.flatnonzero(is_boundary)
        self._runs = np.flatnonzero(in_token[self._borders])
        self.starts, self.ends = (
            self._borders[self._runs],
            self._borders[self._runs + 1],
        )
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        has_tokens = np.diff(self.offsets) > 0
        self._firsts, self._lasts = (
            self.offsets[:-1][has_tokens],
            self.offsets[1:][has_tokens] - 1,
        )

    def features(self) -> Iterator[np.ndarray]:
        """Yield an array of per-token feature ids for each feature template."""
        for template_idx, values in enumerate(self._templates()):
            yield values.astype(np.int64) + template_idx * _TEMPLATE_SIZE

    def _templates(self) -> Iterator[np.ndarray]:
        run_flags = np.bitwise_or.reduceat(self._classes, self._borders)
        token_flags = run_flags[self._runs]
        lengths = self.ends - self.starts
        shape = token_flags << 4 | _LENGTH_TO_BUCKET.take(lengths, mode="clip").astype(
            np.uint16
        )
        sep_before = run_flags[self._runs - 1] >> 5
        sep_after = run_flags[self._runs + 1] >> 5
        sep_before[self._firsts] = sep_after[self._lasts] = _LINE_END
        prefixes = self._first_eight_bytes(lengths)
        lowercased = prefixes | np.uint64(0x2020202020202020) & _LOW_BYTE_MASKS.take(
            lengths, mode="clip"
        )
        cue_ids = _lookup_prefix_ids(lowercased, CUE_WORDS)
        transitions = self._unrest(lengths)

        yield from (shape, self._previous(shape), self._next(shape))
        yield transitions << 4 | shape & 15
        yield np.maximum(
            self._previous(transitions), self._next(transitions)
        ) << 5 | token_flags
        yield _lookup_prefix_ids(
            prefixes & _LOW_BYTE_MASKS[4], KEY_PREFIXES
        ) << 4 | shape & 15
        yield from (
            sep_before,
            sep_after,
            self._previous(sep_before),
            self._next(sep_after),
        )
        yield from (cue_ids, self._next(cue_ids))
        is_assigned = (sep_before & _ASSIGNS > 0).astype(np.uint16)
        for _ in range(3):
            cue_ids = self._previous(cue_ids)
            yield cue_ids << 1 | is_assigned
        yield self._file_kind(is_assigned, token_flags & _DIGIT > 0) << 5 | token_flags

    def _previous(self, values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[self._firsts] = _NO_TOKEN
        return shifted

    def _next(self, values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, -1)
        shifted[self._lasts] = _NO_TOKEN
        return shifted

    def _first_eight_bytes(self, lengths: np.ndarray) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        byte_windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        return byte_windows[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")

    def _unrest(self, lengths: np.ndarray) -> np.ndarray:
        """Count each token's transitions between lowercase, uppercase and digits, capped at 15."""
        flags = self._classes & (_LOWER | _UPPER | _DIGIT)
        transitions = np.flatnonzero(
            (flags[1:] != flags[:-1]) & (flags[1:] > 0) & (flags[:-1] > 0)
        )
        token_idx = np.searchsorted(self.starts, transitions, side="right") - 1
        counts = np.bincount(
            token_idx[transitions + 1 < self.ends[token_idx]], minlength=len(lengths)
        )
        return np.minimum(counts, 15).astype(np.uint16)

    def _file_kind(self, *indicators: np.ndarray) -> np.ndarray:
        """Bucket each indicator's per-document rate into two bits, repeated for every token."""
        n_tokens, doc_type = np.diff(self.offsets), 0
        for indicator in indicators:
            rate = np.diff(lengths_to_offsets(indicator)[self.offsets]) / np.maximum(
                n_tokens, 1
            )
            doc_type = doc_type << 2 | np.searchsorted((0.04, 0.12, 0.3), rate)
        return np.repeat(doc_type.astype(np.uint16), n_tokens)


def _lookup_prefix_ids(
    prefixes: np.ndarray, words: list[str] | tuple[str, ...]
) -> np.ndarray:
    """Return the 1-based index of the word matching each eight-byte prefix, or 0 if none does."""
    vocab = pa.array(
        [int.from_bytes(word.encode()[:8], "little") for word in words], pa.uint64()
    )
    return (pc.index_in(prefixes, vocab).fill_null(-1).to_numpy() + 1).astype(np.uint16)
