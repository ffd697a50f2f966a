"""Tests for the FM-index and decontamination against a brute-force scan."""

import hashlib
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_doc_id,
    documents,
    random_text,
)
from towerlake.llm import decontamination, queries
from towerlake.llm.fm_index import FmIndex

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_contamination(
    text: str | None, items: list[tuple]
) -> tuple[int, int, list[str]]:
    def split_words(raw_text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(raw_text))

    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item)
        ngram_size = min(len(item), 10)
        ngrams = {
            tuple(item[start : start + ngram_size])
            for start in range(len(item) - ngram_size + 1)
        }
        for start in range(len(words) - ngram_size + 1) if item else ():
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))


@settings(deadline=None, database=None)
@given(
    text=st.lists(st.integers(1, 3), max_size=300),
    phrase=st.lists(st.integers(1, 4), min_size=1, max_size=5),
    sample_rate=st.integers(1, 9),
)
def test_fm_index_finds_all_occurrences(text, phrase, sample_rate):
    index = FmIndex(np.array(text * 3, int), 5, sample_rate)
    (first_row,), (count,) = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [
        start
        for start in range(3 * len(text))
        if (text * 3)[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(first_row, first_row + count))) == expected


@pytest.mark.parametrize(
    "options", [{}, {"shard_bytes": 500, "benchmark_block_bytes": 400}]
)
def test_find_contamination_matches_brute_force(spark, options):
    rng = random.Random(5)
    passage = random_text(rng, 40).split()
    items = [
        (9, " ".join(passage[:25])),
        (10, ", ".join(passage[12:])),
        (10, "Two words"),
        (2, "la " * 12),
    ]
    items += [
        (3, None),
        (4, "?!"),
        (None, "nameless item"),
        (5, "ÉTÉ"),
        (5, "ÉTÉ"),
        (6, random_text(rng, 50)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{random_text(rng, 5)} {'-'.join(passage[start : start + size])}"
            for start in (0, 7, 14)
            for size in (9, 10, 26)
        ),
        " ".join(passage[:5]),
        " ".join(passage[5:10]),
        "TWO_words two words, a nameless item. two",
        "words " + "la " * 5_000,
        f"{random_text(rng, 20_000)} {' '.join(passage)}",
    ]
    contamination = decontamination.find_contamination(
        documents(spark, texts),
        spark.createDataFrame(items, BENCHMARK_SCHEMA),
        **options,
    )
    expected = {
        doc_id: brute_force_contamination(text, items)
        for doc_id, text in enumerate(texts)
    }
    assert collect_by_doc_id(contamination, "n_words", "n_hit", "item_ids") == expected


def test_removes_spans_by_code_point_or_drops_contaminated_documents(spark):
    texts = [
        "é😀 One two; THREE! ß one two",
        "é😀 One two; THREE! ß one two",
        "one, three",
        None,
    ]
    docs = documents(spark, texts, [1, 1, 2, 3])
    contamination = decontamination.find_contamination(
        docs,
        spark.createDataFrame([(1, "one two"), (2, "two three")], BENCHMARK_SCHEMA),
    )
    cleaned_df = decontamination.remove_contaminated_spans(docs, contamination)
    assert (cleaned_df.columns, cleaned_df.count()) == (docs.columns, 4)
    assert collect_by_doc_id(cleaned_df, "text") == {
        1: "é😀 ! ß ",
        2: "one, three",
        3: None,
    }
    assert collect_by_doc_id(
        decontamination.drop_contaminated(docs, contamination), "spans"
    ) == {2: "theirs", 3: "theirs"}


def test_empty_benchmark_produces_no_matches(spark):
    contamination = decontamination.find_contamination(
        documents(spark, ["a b"]), spark.createDataFrame([], BENCHMARK_SCHEMA)
    )
    assert collect_by_doc_id(
        contamination, "n_words", "n_hit", "item_ids", "spans"
    ) == {0: (2, 0, [], [])}


def test_contamination_query_hashes_matched_item_ids(spark, snapshot):
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{snapshot}/benchmark.parquet").to_pylist()
    ]
    expected = {}
    for row in pq.read_table(f"{snapshot}/documents.parquet").to_pylist():
        n_words, n_hit, matched_ids = brute_force_contamination(row["text"], items)
        digest = hashlib.sha256(",".join(matched_ids).encode()).hexdigest()
        expected[row["doc_id"]] = (n_words, n_hit, len(matched_ids), digest, n_hit > 0)
    result_df = queries.benchmark_contamination(spark, snapshot)
    assert collect_by_doc_id(result_df, *result_df.columns[1:]) == expected
