"""Byte-level BPE encoding and decoding. Merges are applied to all distinct words of a shard at once.

A word is a match of the split pattern. The distinct words of a shard are concatenated into one linked list of tokens.
An inverted index maps each mergeable pair to its positions. Merges are applied in rank order, each to all its
positions at once, and only the neighbours of those positions are reindexed. No shuffle is needed.
"""

import base64
import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, forall, when

from towerlake.llm import frames
from towerlake.llm.shards import (
    binary_array,
    flatten_strings,
    list_array,
    lengths_to_offsets,
    iter_shards,
)

# The split pattern that the public 50k byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_NO_TOKEN = -1
_OUTPUT_BYTES = 2**20


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary, holding token bytes in rank order. A token's rank is also its id."""

    name: str
    tokens: list[bytes]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls,
        name: str = "byte_bpe_50k",
        folder: str | None = None,
        pattern: str = SPLIT_PATTERN,
    ) -> "Vocabulary":
        """Read ``<name>.tiktoken`` from a local folder, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")
        by_rank = {
            int(rank): token
            for token, rank in map(bytes.split, path.read_bytes().splitlines())
        }
        return cls(
            name,
            [base64.b64decode(by_rank[rank]) for rank in range(len(by_rank))],
            pattern,
        )

    def ranks(self) -> dict[bytes, int]:
        return {token: rank for rank, token in enumerate(self.tokens)}


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    shard_bytes: int = 8 * 2**20,
    decoded: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, matching tiktoken's output without special tokens.

    If ``decoded`` is set, the same task also decodes the ids into a binary ``decoded`` column for round-trip checks.
    Null or empty text produces no ids, text longer than ``shard_bytes`` is still encoded in full, and rows are not
    deduplicated. Other columns are ignored, and empty input produces an empty result.
    """
    schema = "doc_id long, ids array<int>" + (", decoded binary" if decoded else "")
    return frames.map_batches(
        frames.select_texts(docs),
        partial(_encode_batches, Encoder(vocabulary), shard_bytes, decoded),
        schema,
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id`` and ``decoded`` bytes, which are null if ``ids`` is null or has an invalid id."""
    tokens = pa.array(vocabulary.tokens, pa.large_binary())
    all_ids_valid = forall("ids", lambda token_id: token_id.between(0, len(tokens) - 1))

    def decode_batches(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array(
                np.arange(batch.num_rows),
                mask=batch["ids"].is_null().to_numpy(zero_copy_only=False),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "decoded": _decode_tokens(tokens, batch["ids"]).take(rows),
                }
            )

    validated = encoded.select(
        col("doc_id").cast("long"), when(all_ids_valid, col("ids")).alias("ids")
    )
    return frames.map_batches(validated, decode_batches, "doc_id long, decoded binary")


class Encoder:
    """A BPE encoder whose vocabulary and merge table are reused across the shards of a task."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._merges = _Merges.of(vocabulary)

    def ids(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text. Requires at least one text."""
        words, word_ids, text_offsets = _dictionary_encode_words(
            regex.compile(self.vocabulary.pattern).findall, texts
        )
        pa.default_memory_pool().release_unused()
        word_tokens = _MergeState(self._merges, words).run().take(word_ids)
        return list_array(
            word_tokens.values, word_tokens.offsets.to_numpy()[text_offsets]
        )


@dataclass(frozen=True)
class _Merges:
    """Lookup tables for each byte's token id and for every token pair whose concatenation is also a token.

    ``by_turn`` lists the merges as (rank, left, right) in rank order. ``pairs`` holds the sorted, bit-packed pairs,
    and ``turns`` holds each pair's merge id, which is its index in ``by_turn``.
    """

    of_byte: np.ndarray
    by_turn: np.ndarray
    pairs: np.ndarray
    turns: np.ndarray

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> "_Merges":
        ranks = vocabulary.ranks()
        merges = sorted(
            (rank, ranks[token[:split_at]], ranks[token[split_at:]])
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        # Append a sentinel larger than any real pair, so that binary search always returns a valid index.
        pairs = np.array([*(left << 32 | right for _, left, right in merges), 2**62])
        merge_ids = pairs.argsort().astype(np.int32)
        byte_to_token = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        return cls(
            byte_to_token, np.array(merges, np.int32), pairs[merge_ids], merge_ids
        )

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the mergeable pairs and their merge ids."""
        indices = self.pairs.searchsorted(pairs)
        mergeable = (self.pairs[indices] == pairs).nonzero()[0]
        return mergeable, self.turns[indices[mergeable]]


class _MergeState:
    """Words as a doubly linked list of tokens. ``_NO_TOKEN`` separates words and marks slots emptied by merges.

    Posting lists grow by a few positions at a time, so each is one packed buffer rather than a list of arrays.
    """

    INDEXED_AT_ONCE = 2**17

    def __init__(self, merges: _Merges, words: pa.Array):
        data, offsets = flatten_strings(words)
        self.merges = merges
        self.tokens = np.insert(merges.of_byte[data], offsets, _NO_TOKEN)
        self.gaps = offsets + np.arange(len(offsets))
        positions = np.arange(len(self.tokens), dtype=np.int32)
        self.previous = positions - 1
        self.next = positions + 1
        self.postings: dict[int, bytearray] = {}
        self.due: list[int] = []
        for start in range(0, len(positions) - 1, self.INDEXED_AT_ONCE):
            self._index(positions[:-1][start : start + self.INDEXED_AT_ONCE])

    def run(self) -> pa.Array:
        """Apply every merge and return each word's tokens."""
        last_rank = _NO_TOKEN
        while self.due:
            merge_id = heapq.heappop(self.due)
            rank, left, right = self.merges.by_turn[merge_id].tolist()
            if rank <= last_rank:
                raise ValueError(
                    f"the ranks are no BPE merge order: token {rank} can form after its turn"
                )
            self._apply(
                rank, left, right, np.frombuffer(self.postings.pop(merge_id), np.int32)
            )
            last_rank = rank
        occupied = np.flatnonzero(self.tokens != _NO_TOKEN)
        return list_array(self.tokens[occupied], occupied.searchsorted(self.gaps))

    def _index(self, positions: np.ndarray) -> None:
        """Add each position to the posting list of the pair that starts there, if that pair is mergeable."""
        pairs = (
            self.tokens[positions].astype(np.int64) << 32
            | self.tokens[self.next[positions]]
        )
        within_word = pairs >= 0
        positions = positions[within_word]
        pairs = pairs[within_word]
        if not len(positions):
            return
        order = pairs.argsort()
        positions = memoryview(positions[order])
        pairs = pairs[order]
        bounds = np.concatenate(
            [[0], (pairs[1:] != pairs[:-1]).nonzero()[0] + 1, [len(pairs)]]
        )
        mergeable, merge_ids = self.merges.find(pairs[bounds[:-1]])
        for merge_id, start, end in zip(
            merge_ids.tolist(),
            bounds[mergeable].tolist(),
            bounds[1:][mergeable].tolist(),
        ):
            if merge_id not in self.postings:
                heapq.heappush(self.due, merge_id)
                self.postings[merge_id] = bytearray()
            self.postings[merge_id] += positions[start:end]

    def _apply(self, rank: int, left: int, right: int, positions: np.ndarray) -> None:
        positions = positions[
            (self.tokens[positions] == left)
            & (self.tokens[self.next[positions]] == right)
        ]
        if not len(positions):
            return
        positions.sort()
        if left == right:
            positions = self._without_overlaps(positions)
        right_positions = self.next[positions]
        successors = self.next[right_positions]
        self.tokens[positions], self.tokens[right_positions] = rank, _NO_TOKEN
        self.next[positions], self.previous[successors] = successors, positions
        predecessors = self.previous[positions]
        self._index(
            np.concatenate([predecessors[self.tokens[predecessors] != rank], positions])
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other position in a run of identical tokens, since pairs merge left to right."""
        indices = np.arange(len(positions))
        is_run_start = np.concatenate(
            [[True], self.next[positions[:-1]] != positions[1:]]
        )
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]


def _encode_batches(
    encoder: Encoder, shard_bytes: int, decoded: bool, batches
) -> Iterator[pa.RecordBatch]:
    tokens = pa.array(encoder.vocabulary.tokens, pa.large_binary())
    for shard in iter_shards(batches, shard_bytes):
        # Ids and decoded bytes are several times the size of the input text, so emit them in smaller batches.
        for chunk in iter_shards(
            [shard.append_column("ids", encoder.ids(shard["text"]))], _OUTPUT_BYTES
        ):
            encoded = chunk.select(["doc_id", "ids"])
            yield (
                encoded.append_column("decoded", _decode_tokens(tokens, chunk["ids"]))
                if decoded
                else encoded
            )


def _dictionary_encode_words(
    split, texts: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, the dictionary index of each occurrence, and each text's offset into the indices."""
    words_by_text = [
        pa.array(split(text.as_py(), concurrent=False), pa.string()) for text in texts
    ]
    text_offsets = lengths_to_offsets(np.fromiter(map(len, words_by_text), np.int64))
    encoded_words = pa.concat_arrays(words_by_text).dictionary_encode()
    return encoded_words.dictionary, encoded_words.indices.to_numpy(), text_offsets


def _decode_tokens(tokens: pa.Array, ids: pa.Array) -> pa.Array:
    data, byte_offsets = flatten_strings(tokens.take(ids.flatten()))
    row_offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    return binary_array(data, byte_offsets[row_offsets]).cast(pa.binary())
