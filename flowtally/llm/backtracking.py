"""Byte-pair encoding (BPE) by backtracking, without applying merges to the whole text.

A token sequence is the BPE encoding if and only if every adjacent pair, re-encoded on its own,
yields the same two tokens. The encoding can therefore be found from left to right: take the longest
matching token that is compatible with the previous one, and backtrack if there is none. Failed
positions are memoized and never retried, which keeps the search linear in the text length.
"""

import math
from collections.abc import Mapping

import ahocorasick

# Maximum number of cached token-pair compatibility results.
_MAX_CACHE_ENTRIES = 500_000
_NONE = -1


class BacktrackingEncoder:
    """BPE encoder in which the highest-scoring pair merges first, or the leftmost on a tie."""

    def __init__(self, ids: Mapping[str, int], scores: Mapping[str, float]):
        self._scores = scores
        self._texts = [""] * (max(ids.values()) + 2)
        self._next_shorter = [_NONE] * len(self._texts)
        self._verdicts: dict[int, bool] = {}
        self._matcher = ahocorasick.Automaton()
        for text, token in ids.items():
            self._texts[token] = text
            self._matcher.add_word(text, (len(text) - 1, token))
            prefixes = (text[:length] for length in range(len(text) - 1, 0, -1))
            self._next_shorter[token] = next(
                (ids[p] for p in prefixes if p in ids), _NONE
            )
        self._matcher.make_automaton()
        self._lengths = list(map(len, self._texts))

    def encode(self, text: str) -> list[int]:
        """Encode text as token ids. Every character must be in the vocabulary."""
        text_length = len(text)
        token_lengths = self._lengths
        next_shorter = self._next_shorter
        longest_match = [_NONE] * (text_length + 1)
        # Matches are ordered by end position, so the last match for a given start is the longest.
        for last_pos, (start_delta, token) in self._matcher.iter(text):
            longest_match[last_pos - start_delta] = token

        failed_bitset = bytearray(text_length // 8 + 1)
        tokens, pos, token = [_NONE], 0, longest_match[0]
        while pos < text_length:
            if token == _NONE:
                if pos == 0:
                    raise ValueError(
                        "the text has a character that the vocabulary lacks"
                    )
                failed_bitset[pos >> 3] |= 1 << (pos & 7)
                prev_token = tokens.pop()
                pos = pos - token_lengths[prev_token]
                token = next_shorter[prev_token]
                continue
            end = pos + token_lengths[token]
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and self._may_follow(
                tokens[-1], token
            ):
                tokens.append(token)
                pos, token = end, longest_match[end]
            else:
                token = next_shorter[token]
        return tokens[1:]

    def merge(self, text: str) -> list[str]:
        """Split a short text into pieces by applying BPE merges directly."""
        pieces = list(text)
        while len(pieces) > 1:
            scores = [
                self._scores.get(a + b, -math.inf) for a, b in zip(pieces, pieces[1:])
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            pos = scores.index(best_score)
            pieces[pos : pos + 2] = [pieces[pos] + pieces[pos + 1]]
        return pieces

    def _may_follow(self, left: int, right: int) -> bool:
        """Check whether a token pair re-encodes to itself. `left` is `_NONE` at the text start."""
        cache_key = left << 24 | right
        is_compatible = self._verdicts.get(cache_key)
        if is_compatible is None:
            if len(self._verdicts) >= _MAX_CACHE_ENTRIES:
                self._verdicts.clear()
            pieces = [self._texts[token] for token in (left, right) if token != _NONE]
            is_compatible = self._verdicts[cache_key] = (
                self.merge("".join(pieces)) == pieces
            )
        return is_compatible
