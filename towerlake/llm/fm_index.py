"""An FM-index over a sequence of integer symbols (Ferragina and Manzini, 2000), with batched phrase search."""

import numpy as np

from towerlake.llm.shards import lengths_to_offsets, find_run_starts


class BitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self.before = lengths_to_offsets(np.bitwise_count(self.words))

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            (self.words[positions >> 6] >> (positions & 63).astype(np.uint64)) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & mask
        )


class WaveletTree:
    """A wavelet tree for symbol rank queries. The nodes of each level are concatenated into one bit vector."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self.levels = []
        for bit in range(max(1, (alphabet_size - 1).bit_length())):
            is_set = (symbols & (1 << bit)) != 0
            left = symbols.compress(~is_set)
            right = symbols.compress(is_set)
            self.levels.append((BitVector(is_set), len(left)))
            symbols = np.concatenate([left, right])
        self.leaf_starts = np.searchsorted(
            symbols, np.arange(alphabet_size, dtype=symbols.dtype)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        for bit, (vector, num_zeros) in enumerate(self.levels):
            num_ones = vector.rank(positions)
            positions = np.where(
                (symbols >> bit) & 1, num_zeros + num_ones, positions - num_ones
            )
        return positions - self.leaf_starts[symbols]

    def sorted_position(self, positions: np.ndarray) -> np.ndarray:
        """Map each position to its index after a stable sort of the symbols (the LF mapping, for a BWT)."""
        for vector, num_zeros in self.levels:
            num_ones = vector.rank(positions)
            positions = np.where(
                vector.at(positions), num_zeros + num_ones, positions - num_ones
            )
        return positions


class FmIndex:
    """A full-text index over symbols from 1 to ``alphabet_size - 1`` that does not store the original text."""

    def __init__(self, text: np.ndarray, alphabet_size: int, sample_rate: int = 8):
        text = np.append(text, 0).astype(np.int32)
        suffixes = build_suffix_array(text, alphabet_size)
        self.preceding = WaveletTree(text[suffixes - 1], alphabet_size)
        sample_mask = suffixes % sample_rate == 0
        self.is_sampled = BitVector(sample_mask)
        self.samples = suffixes[sample_mask]
        self.size = len(text)

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for the phrases ``symbols[start : start + length]``. Negative symbols never match.

        Returns each phrase's first row in the suffix array and its number of occurrences.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self.size)
        active = np.arange(len(starts))
        for step in range(1, lengths.max(initial=0) + 1):
            active = active[(lengths[active] >= step) & (low[active] < high[active])]
            symbol = symbols[starts[active] + lengths[active] - step]
            is_missing = symbol < 0
            high[active[is_missing]] = low[active[is_missing]]
            active = active[~is_missing]
            symbol = symbol[~is_missing]
            bucket_starts = self.preceding.leaf_starts[symbol]
            low[active] = bucket_starts + self.preceding.rank(symbol, low[active])
            high[active] = bucket_starts + self.preceding.rank(symbol, high[active])
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            at_sample = self.is_sampled.at(rows)
            positions[pending[at_sample]] = (
                self.samples[self.is_sampled.rank(rows[at_sample])] + steps
            )
            pending = pending[~at_sample]
            rows = self.preceding.sorted_position(rows[~at_sample])
            steps += 1
        return positions


def build_suffix_array(text: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only ties. The text must end in a unique 0 sentinel."""
    size = len(text)
    bits = max(1, (alphabet_size - 1).bit_length())
    prefix_len = 63 // bits
    padded = np.concatenate([text, np.zeros(prefix_len, np.int64)])
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys = keys << bits | padded[offset : offset + size]
    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = sorted_suffixes = suffixes[tied][order]
        run_starts = find_run_starts(keys[order])
        run_lengths = np.diff(run_starts, append=len(tied))
        ranks[sorted_suffixes] = np.repeat(tied[run_starts], run_lengths)
        tied = tied[np.repeat(run_lengths > 1, run_lengths)]
        keys = ranks[suffixes[tied]] * size + ranks[suffixes[tied] + prefix_len]
        prefix_len *= 2
    return suffixes
