"""Tokenize and hash batches of text without allocating a Python object per word."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are not ASCII whitespace (0x20 and 0x09-0x0D)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def letter_or_digit(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are a-z, 0-9 or part of a non-ASCII character."""
    return between(data, "a", "z") | between(data, "0", "9") | (data >= 0x80)


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of bytes within an inclusive ASCII range."""
    return (data >= ord(first)) & (data <= ord(last))


def to_line_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte buffer of newline-terminated texts and the offsets of their boundaries."""
    lines = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    _, offset_buffer, data = lines.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(lines) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


class TokenizedTexts:
    """A batch of texts split into words, with ASCII letters lowercased.

    Word `w` is `data[starts[w]:ends[w]]`. Text `t` spans bytes `bounds[t]:bounds[t + 1]` and words
    `firsts[t]:firsts[t + 1]`.
    """

    def __init__(
        self, texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray]
    ):
        self.data, self.bounds = to_line_buffer(pc.ascii_lower(texts))
        self._edges = np.flatnonzero(np.diff(is_word_byte(self.data), prepend=False))
        self.starts, self.ends = self._edges[0::2].copy(), self._edges[1::2].copy()
        self.firsts = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.firsts)

    def rows(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def encode(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        offsets = np.append(self._edges, len(self.data)).astype(np.int32)
        words_and_separators = pa.StringArray.from_buffers(
            len(self._edges), pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        encoded = words_and_separators.take(
            np.arange(0, len(self._edges), 2)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across processes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64)
        pending = np.arange(len(lengths))
        for offset in range(0, 32, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] * HASH_MULTIPLIER ^ chunk)
            pending = pending[remaining > 8]
        for idx in pending:
            hashes[idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[idx] : self.ends[idx]]
            )
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values; much faster than `np.unique` when most are distinct."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open integer ranges into parallel arrays of range indices and values."""
    sizes = ends - starts
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices)) + (ends - np.cumsum(sizes))[range_indices],
    )
