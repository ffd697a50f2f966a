"""Test the PPM and unigram models against pure-Python reference implementations."""

import random
import zlib
from collections import Counter, defaultdict
from math import log10

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_document_table,
    documents,
    random_text,
    split_on_whitespace,
    write_corpus,
)
from towerlake.llm import language_models, queries

BOUNDARY_BYTE = 0xFF


def steps(text: str | None, order: int):
    padded = (
        bytes([BOUNDARY_BYTE] * order) + (text or "").encode() + bytes([BOUNDARY_BYTE])
    )
    return (
        (padded[pos - order : pos], padded[pos]) for pos in range(order, len(padded))
    )


def build_reference_trie(texts: list[str | None], order: int) -> dict[bytes, Counter]:
    trie = defaultdict(Counter)
    for text in texts:
        for (context, symbol), count in Counter(steps(text, order)).items():
            for start in range(order + 1):
                trie[context[start:]][symbol] += count
    return trie


def probability(trie: dict[bytes, Counter], context: bytes, symbol: int) -> float:
    prob, excluded = 1.0, set()
    for start in range(len(context) + 1):
        counts = {
            byte: count
            for byte, count in trie.get(context[start:], {}).items()
            if byte not in excluded
        }
        if counts:
            prob *= counts.get(symbol, len(counts)) / (
                sum(counts.values()) + len(counts)
            )
            if symbol in counts:
                return prob
            excluded.update(counts)
    return prob / (256 - len(excluded))


def reference_ppm_score(
    trie: dict[bytes, Counter], text: str | None, order: int
) -> float:
    return sum(
        count * log10(probability(trie, *step))
        for step, count in Counter(steps(text, order)).items()
    )


def make_corpus() -> list[str | None]:
    rng = random.Random(6)
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randint(1, 80)) for _ in range(60)),
        "Ωmega only here",
    ]


def test_reference_probabilities_sum_to_one():
    trie = build_reference_trie(["abracadabra", "abba"], 2)
    for context in (b"ab", b"ra", b"zz", b"za"):
        assert sum(
            probability(trie, context, symbol) for symbol in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize("order, shared_keys", [(0, 5), (2, 0), (6, 300)])
def test_ppm_scores_match_reference_regardless_of_shared_keys(
    spark, order, shared_keys
):
    texts = make_corpus()
    trie = build_reference_trie(texts[1::2], order)
    scores = language_models.ppm_scores(
        documents(spark, texts), col("doc_id") % 2 == 1, order, shared_keys
    )
    assert collect_by_doc_id(scores, "score") == pytest.approx(
        dict(enumerate(reference_ppm_score(trie, text, order) for text in texts))
    )


def test_untrained_models_are_uniform_and_score_duplicate_rows_once(spark):
    docs = documents(spark, ["a b", "a b", None], [1, 1, 2])
    is_training = lit(None).cast("boolean")
    assert collect_by_doc_id(
        language_models.ppm_scores(docs, is_training), "bits_per_byte"
    ) == pytest.approx({1: 8, 2: 8})
    unigrams = language_models.unigram_scores(docs, is_training, shared_keys=1)
    assert collect_by_doc_id(
        unigrams, "n_tokens", "n_known", "train_tokens", "score"
    ) == {1: (3, 0, 0, 0), 2: (1, 0, 0, 0)}


def test_query_trains_on_90_percent_split_and_scores_all_documents(spark, tmp_path):
    texts = make_corpus()
    held_out = [zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in range(len(texts))]
    train_texts = [
        text for text, is_held_out in zip(texts, held_out) if not is_held_out
    ]
    trie = build_reference_trie(train_texts, 4)
    counts = Counter(
        token for text in train_texts for token in [*split_on_whitespace(text), None]
    )

    result = queries.language_model_scores(
        spark, write_corpus(tmp_path, documents=make_document_table(texts))
    )

    rows = collect_by_doc_id(
        result, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
    assert len(rows) == len(texts)
    for doc_id, text in enumerate(texts):
        frequencies = [counts[token] for token in [*split_on_whitespace(text), None]]
        base_score = sum(
            log10((count + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for count in frequencies
        )
        assert rows[doc_id][:4] == (
            held_out[doc_id],
            len(frequencies),
            sum(map(bool, frequencies)),
            counts.total(),
        )
        assert rows[doc_id][4:] == pytest.approx(
            (base_score, reference_ppm_score(trie, text, 4))
        )
