"""Executor-side helpers that split Arrow batches into shards of whole documents and tokenize them as byte buffers."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SHARD_BYTES = 2 * 2**20
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _build_split_table(is_separator) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps every separator to a space."""
    return bytes(
        0x20 if is_separator(bytes([byte])) else byte for byte in range(256)
    ).lower()


# Split words on ASCII whitespace, or on any non-alphanumeric ASCII character.
WHITESPACE_SPLIT_TABLE = _build_split_table(bytes.isspace)
PUNCTUATION_SPLIT_TABLE = _build_split_table(
    lambda byte: byte.isascii() and not byte.isalnum()
)


def iter_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int = SHARD_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``shard_bytes`` of ``text`` to bound a task's working memory."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
        cumulative_bytes = np.cumsum(sizes)
        # Spark ends a batch with the row that exceeds its size limit, so don't add a shard for that row alone.
        n_shards = (cumulative_bytes[-1] - sizes[-1]) // shard_bytes + 1
        starts = find_run_starts(
            (cumulative_bytes - 1) * n_shards // cumulative_bytes[-1]
        )
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)
    # Spark reuses the worker for later tasks, and Arrow's pool would otherwise retain this task's memory.
    pa.default_memory_pool().release_unused()


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and their start offsets, with the total length as the last offset."""
    binary = strings.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``flatten_strings``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class Words:
    """The words of a shard, in order. Document ``i`` covers the word indices ``bounds[i]:bounds[i + 1]``.

    ``source`` holds the space-padded texts, and ``data`` the same bytes with every separator mapped to a space.
    """

    source: bytes
    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, strings: pa.Array, split_table: bytes) -> "Words":
        """Split on the bytes that a translation table, such as ``WHITESPACE_SPLIT_TABLE``, maps to a space."""
        raw, offsets = flatten_strings(strings)
        texts = (
            raw[start:end]
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())
        )
        source = b" ".join([b"", *texts, b" " * 8])
        data = np.frombuffer(source.translate(split_table), np.uint8)
        in_word = data != 0x20
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        text_starts = offsets + np.arange(1, len(offsets) + 1)
        return cls(
            source,
            data,
            text_starts,
            starts,
            ends,
            np.searchsorted(starts, text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each document."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each word's document."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def code_points(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in ``data`` to code point offsets within the given rows' texts."""
        continuations = np.flatnonzero(
            np.frombuffer(self.source, np.uint8) & 0xC0 == 0x80
        )
        starts = self.text_starts[rows]
        return (
            positions
            - starts
            - (
                continuations.searchsorted(positions)
                - continuations.searchsorted(starts)
            )
        )

    def spelled(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return binary_array(
            self.data[self.data != 0x20], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_slices(self.data, self.starts, self.ends - self.starts)


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash slices of ``data`` in vectorised 8-byte chunks. Requires 7 bytes of padding after the last slice."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    remaining = np.arange(len(lengths))
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = remaining[lengths[remaining] > offset]
        chunk = (
            uint64_view[starts[remaining] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[remaining] - offset, 8)]
        )
        hashes[remaining] = mix64(mix64(hashes[remaining]) ^ chunk)
    for index in remaining[lengths[remaining] > _SHORT_WORD_BYTES]:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, with the total length as the last offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers, sorting is faster than the hash table in ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]
