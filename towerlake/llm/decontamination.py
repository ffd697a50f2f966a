"""Benchmark decontamination: find passages from test items in training text, using one FM-index per shard.

Each task indexes its documents shard by shard and searches the index for every benchmark window (word n-gram).
The corpus is never shuffled; only one small row per document is.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    length,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
    zip_with,
)

from towerlake.llm import frames
from towerlake.llm.fm_index import FmIndex
from towerlake.llm.shards import (
    PUNCTUATION_SPLIT_TABLE,
    SHARD_BYTES,
    Words,
    distinct,
    list_array,
    concat_ranges,
    iter_shards,
)

_SPAN_FIELDS = ["first_word", "end_word", "start", "end"]
_SPANS_TYPE = f"array<struct<{','.join(f'{name}:bigint' for name in _SPAN_FIELDS)}>>"
_BETWEEN_DOCUMENTS, _FIRST_WORD = 1, 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
    benchmark_block_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and the ``spans`` to remove.

    Words are split on non-alphanumeric ASCII characters and compared with A-Z lowercased. A window is ``window``
    consecutive words of a benchmark item (``item_id``, ``text``), or all words of a shorter item. Any word inside a
    window match counts as a hit. Overlapping or adjacent matches are merged into one span, given in words
    (``first_word``, ``end_word``) and in code points (``start``, ``end``), with exclusive ends.

    ``item_ids`` are distinct and sorted as strings. Texts that are null or have no words match nothing; an item with
    a null id produces hits but is not listed. The benchmark is sent to the tasks in blocks of about
    ``benchmark_block_bytes``, with one corpus scan per block. Text longer than ``shard_bytes`` is still indexed in
    full. Duplicate rows produce one row, other columns are ignored, and an empty corpus produces an empty result.
    """
    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).dropna(subset="text")
    total_bytes = items.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
    num_blocks = -(-total_bytes // benchmark_block_bytes)
    schema = f"doc_id long, n_words long, item_ids array<string>, spans {_SPANS_TYPE}"

    def search_block(block: int) -> DataFrame:
        block_items = (
            items.filter(pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block)
            .distinct()
            .toArrow()
        )
        matches = frames.map_batches(
            frames.select_texts(docs),
            partial(_search_batches, block_items, window, shard_bytes),
            schema,
        )
        return matches if block == num_blocks - 1 else frames.materialise(matches)

    matches = reduce(DataFrame.union, map(search_block, range(num_blocks)))
    spans = flatten(collect_set("spans"))
    matches_by_doc = matches.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        sort_array(
            array_compact(array_distinct(flatten(collect_set("item_ids"))))
        ).alias("item_ids"),
        *(sort_array(spans[name]).alias(name) for name in _SPAN_FIELDS),
    )
    merged = matches_by_doc.withColumn("spans", _merge_spans())
    hit_count = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return merged.select(
        "doc_id", "n_words", hit_count.alias("n_hit"), "item_ids", "spans"
    )


def drop_contaminated(docs: DataFrame, contamination: DataFrame) -> DataFrame:
    """Drop the documents in which ``find_contamination`` found any match."""
    return frames.exclude_docs(docs, contamination.filter(col("n_hit") > 0))


def remove_contaminated_spans(docs: DataFrame, contamination: DataFrame) -> DataFrame:
    """Return all documents, with the spans found by ``find_contamination`` removed from their text."""
    doc_spans = frames.broadcast_if_small(
        frames.materialise(
            contamination.filter(col("n_hit") > 0).select("doc_id", "spans")
        )
    )
    text, spans = docs["text"], doc_spans["spans"]
    clean_starts = concat(array(lit(0)), spans["end"].cast("array<int>"))
    clean_ends = concat(spans["start"].cast("array<int>"), array(length(text)))
    clean_text = array_join(
        zip_with(
            clean_starts,
            clean_ends,
            lambda start, end: text.substr(start + 1, end - start),
        ),
        "",
    )
    joined = docs.join(doc_spans, docs["doc_id"] == doc_spans["doc_id"], "left")
    return joined.select(
        frames.qualified_columns(docs, text=coalesce(clean_text, text))
    )


@dataclass(frozen=True)
class _Windows:
    """The sliding windows of a benchmark block: each window's start offset in ``words``, length and item row index."""

    item_ids: pa.Array
    words: pa.DictionaryArray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Windows":
        words = Words.split(items["text"].combine_chunks(), PUNCTUATION_SPLIT_TABLE)
        lengths = np.minimum(words.counts, window)
        windows_per_item = np.where(lengths > 0, words.counts - lengths + 1, 0)
        rows = np.repeat(np.arange(len(windows_per_item)), windows_per_item)
        starts = concat_ranges(words.bounds[:-1], windows_per_item)
        return cls(
            items["item_id"].combine_chunks(),
            words.spelled().dictionary_encode(),
            starts,
            lengths[rows],
            rows,
        )

    def symbols(self, vocabulary: pa.Array) -> np.ndarray:
        """Map the benchmark words to a shard's symbol ids, using -1 for words that are not in the shard."""
        benchmark_indices = (
            pc.index_in(vocabulary, self.words.dictionary).fill_null(-1).to_numpy()
        )
        shared = np.flatnonzero(benchmark_indices >= 0)
        symbols = np.full(len(self.words.dictionary), -1)
        symbols[benchmark_indices[shared]] = shared + _FIRST_WORD
        return symbols[self.words.indices.to_numpy()]


def _search_batches(
    items: pa.Table, window: int, shard_bytes: int, batches
) -> Iterator[pa.RecordBatch]:
    windows = _Windows.of(items, window)
    for shard in iter_shards(batches, shard_bytes):
        words = Words.split(shard["text"], PUNCTUATION_SPLIT_TABLE)
        encoded_words = words.spelled().dictionary_encode()
        word_to_doc = words.owners()
        positions = np.arange(len(word_to_doc)) + word_to_doc
        text = np.full(len(word_to_doc) + shard.num_rows, _BETWEEN_DOCUMENTS, np.int32)
        text[positions] = encoded_words.indices.to_numpy() + _FIRST_WORD
        index = FmIndex(text, len(encoded_words.dictionary) + _FIRST_WORD)

        suffix_rows, counts = index.search(
            windows.symbols(encoded_words.dictionary), windows.starts, windows.lengths
        )
        matched = np.flatnonzero(counts)
        # Items often share a phrase, such as an instruction, so deduplicate phrases before locating them.
        phrase_keys = suffix_rows[matched] * (window + 1) + windows.lengths[matched]
        _, first_indices, window_to_phrase = np.unique(
            phrase_keys, return_index=True, return_inverse=True
        )
        phrases = matched[first_indices]
        hits = np.searchsorted(
            positions,
            index.locate(concat_ranges(suffix_rows[phrases], counts[phrases])),
        )
        hit_to_phrase = np.repeat(np.arange(len(phrases)), counts[phrases])

        phrase_doc_keys = distinct(hit_to_phrase * shard.num_rows + word_to_doc[hits])
        phrase_offsets = np.searchsorted(
            phrase_doc_keys, np.arange(len(phrases) + 1) * shard.num_rows
        )
        doc_counts = np.diff(phrase_offsets)[window_to_phrase]
        doc_rows = (
            phrase_doc_keys[concat_ranges(phrase_offsets[window_to_phrase], doc_counts)]
            % shard.num_rows
        )
        item_ids = _build_item_lists(
            windows.item_ids,
            np.repeat(windows.items[matched], doc_counts),
            doc_rows,
            shard.num_rows,
        )
        spans = _build_span_lists(
            words, word_to_doc, hits, windows.lengths[phrases][hit_to_phrase]
        )
        columns = {
            "doc_id": shard["doc_id"],
            "n_words": words.counts,
            "item_ids": item_ids,
            "spans": spans,
        }
        yield pa.record_batch(columns)


def _build_item_lists(
    item_ids: pa.Array, items: np.ndarray, doc_rows: np.ndarray, num_docs: int
) -> pa.Array:
    """Return the ids of the matching benchmark items for each document in a shard."""
    doc_rows, items = np.divmod(
        distinct(doc_rows * len(item_ids) + items), max(1, len(item_ids))
    )
    return list_array(
        item_ids.take(items), np.searchsorted(doc_rows, np.arange(num_docs + 1))
    )


def _build_span_lists(
    words: Words, word_to_doc: np.ndarray, hits: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Return each document's merged spans, given matches that start at the word indices ``hits``."""
    order = np.argsort(hits)
    hits, max_ends = hits[order], np.maximum.accumulate((hits + lengths)[order])
    is_span_start = np.ones(len(hits), bool)
    is_span_start[1:] = (hits[1:] > max_ends[:-1]) | (
        word_to_doc[hits[1:]] != word_to_doc[hits[:-1]]
    )
    starts = hits[is_span_start]
    ends = max_ends[np.roll(is_span_start, -1)]
    rows = word_to_doc[starts]
    word_offsets = [starts - words.bounds[rows], ends - words.bounds[rows]]
    char_offsets = [
        words.code_points(rows, words.starts[starts]),
        words.code_points(rows, words.ends[ends - 1]),
    ]
    spans = pa.StructArray.from_arrays(word_offsets + char_offsets, _SPAN_FIELDS)
    return list_array(spans, np.searchsorted(rows, np.arange(len(words.bounds))))


def _merge_spans() -> Column:
    """Merge overlapping or adjacent spans, which different benchmark blocks can produce.

    Each span field is a separately sorted array, so there is a gap wherever a start exceeds the previous end.
    """

    def has_gap_before(position: Column) -> Column:
        return coalesce(
            get("first_word", position) > get("end_word", position - 1), lit(True)
        )

    def get_starts(col_name: str) -> Column:
        return F.filter(col_name, lambda _, position: has_gap_before(position))

    def get_ends(col_name: str) -> Column:
        return F.filter(col_name, lambda _, position: has_gap_before(position + 1))

    return arrays_zip(
        get_starts("first_word"),
        get_ends("end_word"),
        get_starts("start"),
        get_ends("end"),
    ).cast(_SPANS_TYPE)
