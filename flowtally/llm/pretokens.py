"""Vectorized BPE pre-tokenization over batches of texts.

The supported tokenizers split between letters, numbers, whitespace and other characters, and never
merge across a split. This module splits only at boundaries that hold in every Unicode version, with
or without NFC and lowercasing. Around any other character, splitting is left to the tokenizer.
Encoding the pieces separately therefore gives the same ids as encoding the whole text.
"""

import json
import re
import unicodedata
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from flowtally.llm.batches import texts_to_bytes, split_texts
from flowtally.llm.encoding_cache import EncodingCache

_LETTER, _NUMBER, _OTHER, _UNSURE, _SPACE = range(5)
_KIND_OF_CATEGORY = {"L": _LETTER, "N": _NUMBER, "P": _OTHER, "S": _OTHER}
# Code points beyond the Basic Multilingual Plane are clamped to this one, which is `_UNSURE`.
_LAST_CLASSIFIED = 0xFFFF

# Words that all supported tokenizers treat as one pre-token and normalize character by character.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿА-я]+")

# Tokenizer steps known to be compatible with these splits, matched on the relevant settings.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_SAFE_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)


class PretokenEncoder:
    """A broadcastable encoder loaded from a `tokenizers` library file.

    Each Python worker reuses its copy of a broadcast across tasks, including the cache. Token ids
    match the library's, without added special tokens, truncation or padding. Special token strings
    that appear in a text are encoded as those tokens.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        if not _is_supported(config):
            raise ValueError(f"{path} does not split texts in a supported way")
        self._specials = [token["content"].encode() for token in config["added_tokens"]]
        self._kinds = np.fromiter(
            map(_classify_character, map(chr, range(_LAST_CLASSIFIED + 1))), np.uint8
        )
        self._cache: EncodingCache | None = None

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of pre-tokens, and return it with per-text offsets."""
        data, offsets = texts_to_bytes(texts)
        kinds = self._kinds_by_byte(data)
        prev_kinds, next_kinds = kinds[:-1], kinds[1:]
        is_start = np.zeros(len(data), bool)
        is_start[1:] = (
            (prev_kinds != next_kinds) & (prev_kinds < _UNSURE) & (next_kinds < _UNSURE)
        )
        is_whitespace = (data[1:] == ord(" ")) | (data[1:] - np.uint8(ord("\t")) <= 4)
        is_start[1:] |= is_whitespace & (prev_kinds != _SPACE)
        for special_token in self._specials:
            for match in re.finditer(re.escape(special_token), data.data):
                is_start[match.start() + 1 : match.end()] = False
        return split_texts(data, offsets, is_start)

    def ids(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all pre-tokens, and each pre-token's offset."""
        if self._cache is None:
            self._cache = EncodingCache(
                _build_encode_function(Tokenizer.from_str(self._definition))
            )
        return self._cache.ids(pretokens)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset."""
        pretokens, text_offsets = self.split(texts)
        ids, offsets = self.ids(pretokens)
        return ids, offsets[text_offsets]

    def _kinds_by_byte(self, data: np.ndarray) -> np.ndarray:
        kinds = self._kinds.take(data)
        non_ascii_idx = np.flatnonzero(data >= 0x80)
        non_ascii_bytes = data[non_ascii_idx]
        code_points = np.frombuffer(
            non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_idx = np.cumsum(non_ascii_bytes >= 0xC0) - 1
        kinds[non_ascii_idx] = self._kinds[np.minimum(code_points, _LAST_CLASSIFIED)][
            char_idx
        ]
        return kinds


def _build_encode_function(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    """Build a pre-token encoder. Plain words go straight to the BPE merges, which is 3x faster."""
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def preprocess(text: str) -> str:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return "".join(
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )

    is_plain = _PLAIN_WORD.fullmatch
    apply_merges = tokenizer.model.tokenize
    letters = filter(is_plain, map(chr, range(ord("я") + 1)))
    char_map = {ord(letter): preprocess(letter) for letter in letters} | {
        ord(" "): preprocess(" a")[:-1]
    }

    def encode(pretoken: str) -> list[int]:
        if is_plain(pretoken):
            return [token.id for token in apply_merges(pretoken.translate(char_map))]
        return tokenizer.encode(pretoken, add_special_tokens=False).ids

    return encode


def _classify_character(character: str) -> int:
    old_category = unicodedata.ucd_3_2_0.category(character)
    category = unicodedata.category(character)
    if character.isspace() or old_category == "Zs":
        return _SPACE
    is_stable = (
        unicodedata.is_normalized("NFC", character) and len(character.lower()) == 1
    )
    if character == "'" or old_category[0] != category[0] or not is_stable:
        return _UNSURE
    return _KIND_OF_CATEGORY.get(category[0], _UNSURE)


def _is_supported(config: dict) -> bool:
    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    stages = (config["normalizer"], "normalizers"), (
        config["pre_tokenizer"],
        "pretokenizers",
    )
    steps = [
        step
        for stage, steps_key in stages
        if stage
        for step in stage.get(steps_key, [stage])
    ]
    unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        any(matches_any(step, _SPLITTING_STEPS) for step in steps)
        and all(matches_any(step, _SPLITTING_STEPS + _SAFE_STEPS) for step in steps)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        )
        and not any(
            _PLAIN_WORD.fullmatch(token["content"]) for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )
