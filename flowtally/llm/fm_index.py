"""A compressed FM-index over one shard's passages, with batched pattern search.

The index (Ferragina and Manzini, 2000) stores only the Burrows-Wheeler transform in a wavelet
tree, not the text or suffix array. A second tree stores each suffix's owner (its source document)
to find the earliest document that contains a pattern.
"""

import numpy as np

from flowtally.llm.batches import lengths_to_offsets, run_starts, expand_lengths

_ONE = np.uint64(1)


class BitVector:
    """A packed bit vector with cumulative per-word popcounts for constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words)).astype(
            np.int32
        )
        self.n_zeros = len(bits) - int(self._ones_before[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word = positions >> 6
        mask = (_ONE << (positions & 63).view(np.uint64)) - _ONE
        return self._ones_before.take(word) + np.bitwise_count(
            self._words.take(word) & mask
        )


class WaveletTree:
    """An integer sequence stored as a wavelet matrix, with one bit vector per bit position.

    Ranges are two-row arrays of inclusive starts and exclusive ends.
    """

    def __init__(self, values: np.ndarray):
        self._levels: list[tuple[int, BitVector]] = []
        for shift in reversed(range(int(values.max(initial=1)).bit_length())):
            bits = (values >> shift & 1).astype(bool)
            self._levels.append((shift, BitVector(bits)))
            values = np.concatenate([values.compress(~bits), values.compress(bits)])

    def descend(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each value's occurrence count before its position, plus a per-value offset."""
        for shift, bits in self._levels:
            ones = bits.rank(positions)
            positions = np.where(
                values >> shift & 1, bits.n_zeros + ones, positions - ones
            )
        return positions

    def minimum(self, ranges: np.ndarray) -> np.ndarray:
        """Return the minimum value in each non-empty range."""
        min_values = np.zeros(ranges.shape[1], np.int64)
        for _, bits in self._levels:
            ones = bits.rank(ranges)
            zeros = ranges - ones
            all_ones = zeros[0] == zeros[1]
            ranges = np.where(all_ones, bits.n_zeros + ones, zeros)
            min_values = min_values << 1 | all_ones
        return min_values


class FmIndex:
    """An FM-index over concatenated passages of non-negative symbols, each with an owner id."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, owners: np.ndarray):
        # Terminate each passage with separator 0 so matches cannot cross passage boundaries.
        text = np.insert(symbols.astype(np.int32) + 1, offsets[1:], 0)
        suffixes = _suffix_array(text)
        self._size = len(text)
        self._preceding = WaveletTree(text[suffixes - 1])
        owner_by_position = np.repeat(owners.astype(np.int32), np.diff(offsets) + 1)
        self._owners = WaveletTree(owner_by_position[suffixes])
        counts = np.bincount(text)
        rank_offsets = self._preceding.descend(
            np.arange(len(counts)), np.zeros(len(counts), np.int64)
        )
        self._bucket_shifts = lengths_to_offsets(counts)[:-1] - rank_offsets

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        owners: np.ndarray,
    ) -> np.ndarray:
        """Return the length of each query's longest suffix that occurs under a smaller owner id.

        Queries are slices of `symbols`, which must be in the index's alphabet. Backward search
        prepends one symbol at a time while the suffix array range contains a smaller owner id.
        """
        lengths = np.zeros(len(ends), np.int64)
        active = np.flatnonzero(ends > starts)
        ranges = np.repeat([[0], [self._size]], len(active), axis=1)
        while len(active):
            positions = ends[active] - lengths[active] - 1
            symbol = symbols[positions] + 1
            ranges = self._bucket_shifts[symbol] + self._preceding.descend(
                symbol, ranges
            )
            matches = (ranges[0] < ranges[1]) & (
                self._owners.minimum(ranges) < owners[active]
            )
            lengths[active[matches]] += 1
            can_extend = matches & (positions > starts[active])
            active = active[can_extend]
            ranges = ranges.compress(can_extend, axis=1)
        return lengths

    def intervals(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        owners: np.ndarray,
        min_length: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passage, start and end of each maximal match of at least `min_length`."""
        starts, sizes = offsets[:-1], np.diff(offsets)
        suffix_lengths = self.matching_statistics(symbols, starts, offsets[1:], owners)
        # If a passage matches in full, skip the searches from its other end positions.
        n_ends = np.where(
            suffix_lengths == sizes, 1, np.maximum(sizes - min_length + 1, 1)
        )
        passage, shift = expand_lengths(n_ends)
        ends = sizes[passage] - shift
        lengths = suffix_lengths[passage]
        inner = np.flatnonzero(shift)
        query_starts = starts[passage[inner]]
        lengths[inner] = self.matching_statistics(
            symbols, query_starts, query_starts + ends[inner], owners[passage[inner]]
        )
        is_maximal = (lengths >= min_length) & (
            (shift == 0) | run_starts(ends - lengths)
        )
        return passage[is_maximal], (ends - lengths)[is_maximal], ends[is_maximal]


def _suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling.

    Separators are treated as distinct symbols, so short passages need few iterations.
    """
    is_separator = text == 0
    keys = np.where(is_separator, np.cumsum(is_separator) - len(text), text)
    suffixes = np.arange(len(text))
    ranks = np.zeros(len(text), np.int64)
    tied, prefix_length = np.arange(len(text)), 1
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = sorted_suffixes = suffixes[tied][order]
        is_first = run_starts(keys[order])
        ranks[sorted_suffixes] = np.maximum.accumulate(tied * is_first)
        tied = tied[~(is_first & np.append(is_first[1:], True))]
        keys = ranks[suffixes[tied]] * len(text) + ranks[suffixes[tied] + prefix_length]
        prefix_length *= 2
    return suffixes
