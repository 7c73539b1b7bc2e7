"""FM-index for a single corpus shard. All query methods are vectorized."""

import numpy as np

from venuemill.llm.arrays import sizes_to_bounds, run_start_mask, stable_argsort


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    size, prefix_length = len(symbols), 1
    suffix_array = stable_argsort(symbols)
    keys = symbols[suffix_array]
    tied_rows = np.arange(size)
    ranks = np.empty(size, np.int64)
    while True:
        is_run_start = run_start_mask(keys)
        ranks[suffix_array[tied_rows]] = np.maximum.accumulate(tied_rows * is_run_start)
        tied_rows = tied_rows[~(is_run_start & np.roll(is_run_start, -1))]
        if not len(tied_rows):
            return suffix_array
        suffixes = suffix_array[tied_rows]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        key_order = stable_argsort(keys)
        suffix_array[tied_rows], keys, prefix_length = (
            suffixes[key_order],
            keys[key_order],
            2 * prefix_length,
        )


class BitVector:
    """Packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 16 - len(packed) % 8)).view("<u8")
        self._before = sizes_to_bounds(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def probe(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and its rank (the number of set bits before it)."""
        word_idx = positions >> 6
        mask = np.uint64(1) << (positions & 63).astype(np.uint64)
        words = self._words[word_idx]
        return (words & mask) != 0, self._before[word_idx] + np.bitwise_count(
            words & (mask - np.uint64(1))
        )


class WaveletTree:
    """Wavelet tree in matrix layout, built least significant bit first so its leaves are the sorted symbols."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the total count of smaller symbols plus the count of equal symbols before each position.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for level, bit_vector in enumerate(self._levels):
            stored_bits, ranks = bit_vector.probe(positions)
            bits = stored_bits if symbols is None else symbols >> level & 1
            positions = np.where(bits, bit_vector.zeros + ranks, positions - ranks)
        return positions


class FMIndex:
    """FM-index over positive ``symbols``.

    Stores the Burrows-Wheeler transform and a suffix array sampled at every ``sample_rate``-th text position.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 8):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % sample_rate == 0
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._sampled = BitVector(is_sampled)
        self._positions = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each phrase ``symbols[end - length:end]`` and return its first row and row count.

        A negative value represents a symbol that does not occur in the text.
        """
        low = np.zeros(len(ends), np.int64)
        high = np.full(len(ends), self._size)
        active, match_length = np.arange(len(ends)), 0
        while len(active):
            match_length += 1
            query_symbols = symbols[ends[active] - match_length]
            unmatched = active[query_symbols < 0]
            high[unmatched] = low[unmatched]
            active = active[query_symbols >= 0]
            query_symbols = query_symbols[query_symbols >= 0]
            low[active] = self._transform.sorted_rank(low[active], query_symbols)
            high[active] = self._transform.sorted_rank(high[active], query_symbols)
            active = active[
                (low[active] < high[active]) & (lengths[active] > match_length)
            ]
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled, sample_idx = self._sampled.probe(rows)
            positions[pending[is_sampled]] = (
                self._positions[sample_idx[is_sampled]] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
            steps = steps + 1
        return positions
