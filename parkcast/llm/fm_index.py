"""An FM-index over a sequence of integer symbols, with vectorized search for many phrases.

It stores the Burrows-Wheeler transform in a wavelet tree, along with a sampled suffix array
(Ferragina and Manzini, 2000). A task builds one index for each shard of documents that it reads.
"""

import numpy as np

from parkcast.llm.words import expand_ranges, run_starts

SAMPLE_RATE = 8


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        popcounts = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(popcounts) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and the number of set bits before it."""
        words = self.words[positions >> 6]
        mask = np.uint64(1) << (positions & 63).astype(np.uint64)
        return (words & mask) > 0, self.before[positions >> 6] + np.bitwise_count(
            words & (mask - 1)
        )


class WaveletTree:
    """A wavelet tree stored by level, least significant bit first (a wavelet matrix).

    Its leaves are sorted by symbol. Descending from a position along the bits of a symbol therefore
    yields the number of smaller symbols plus the rank of that symbol before the position, which is
    the LF-mapping step of an FM-index.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols >> level & 1).astype(bool)
            self.levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Apply the LF-mapping for `symbols`, defaulting to the symbols stored at `positions`."""
        for level, bit_vector in enumerate(self.levels):
            stored_bits, ranks = bit_vector.read(positions)
            go_right = stored_bits if symbols is None else symbols >> level & 1
            positions = np.where(go_right, bit_vector.zeros + ranks, positions - ranks)
        return positions


class FmIndex:
    """An FM-index over positive integer symbols. The original sequence is not stored."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = build_suffix_array(text)
        self.size = len(text)
        self.greatest = int(text.max())
        self.transform = WaveletTree(text[suffixes - 1])
        is_sampled = suffixes % SAMPLE_RATE == 0
        self.is_sampled = RankBitVector(is_sampled)
        self.samples = suffixes[is_sampled]

    def find(
        self, phrases: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches as (phrase ids, starts). Phrase `p` is `phrases[p, :lengths[p]]`."""
        low = np.zeros(len(lengths), np.int64)
        high = np.full(len(lengths), self.size)
        active_ids = np.arange(len(lengths))
        for n_matched in range(phrases.shape[1]):
            symbols = phrases[active_ids, lengths[active_ids] - 1 - n_matched]
            bounds = np.stack([low[active_ids], high[active_ids]])
            in_alphabet = (symbols > 0) & (symbols <= self.greatest)
            low[active_ids], high[active_ids] = (
                self.transform.descend(bounds, symbols) * in_alphabet
            )
            is_active = (low < high) & (lengths > n_matched + 1)
            active_ids = active_ids[is_active[active_ids]]
        phrase_ids, rows = expand_ranges(low, high)
        return phrase_ids, self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve each row to its text position by stepping backward to a sampled suffix."""
        starts = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_RATE):
            is_sampled, sample_indices = self.is_sampled.read(rows)
            starts[pending[is_sampled]] = (
                self.samples[sample_indices[is_sampled]] + steps
            )
            pending = pending[~is_sampled]
            rows = self.transform.descend(rows[~is_sampled])
        return starts


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. `text` must end with a unique 0 sentinel.

    Suffixes are first sorted by as many symbols as fit in one integer. The prefix length then
    doubles in each round, and only the suffixes that are still tied are sorted again.
    """
    size = len(text)
    bit_width = max(1, int(text.max()).bit_length())
    prefix_length = min(63 // bit_width, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bit_width
        keys[: size - offset] |= text[offset:]

    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        starts = suffixes[tied] = suffixes[tied][order]
        is_run_start = run_starts(keys[order])
        ranks[starts] = np.maximum.accumulate(tied * is_run_start)
        still_tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        tied = tied[still_tied]
        starts = starts[still_tied]
        keys = ranks[starts] * size + ranks[starts + prefix_length]
        prefix_length *= 2
    return suffixes
