"""Test the token ledger's incremental totals against a full recount after each batch."""

import random
from collections import Counter

import pytest

from tests.builders import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents
from towerlake.llm import bpe
from towerlake.llm.token_ledger import TokenLedger, count_tokens
from towerlake.sources import files

CHANGES_SCHEMA = (
    "doc_id long, source string, lang string, tokenizer string, n_tokens long"
)


@pytest.fixture
def ledger(spark, tmp_path) -> TokenLedger:
    return TokenLedger(spark, str(tmp_path / "ledger"))


def test_totals_match_full_recount_as_of_each_batch(spark, ledger):
    rng = random.Random(12)
    current_state = {}
    expected_totals = []
    for batch_id in range(4):
        keys = rng.sample(
            [(doc_id, version) for doc_id in range(25) for version in ("v1", "v2")], 30
        )
        changes = {
            key: tuple(map(rng.choice, (["web", None], "ab", [None, 0, 5, 2**40])))
            for key in keys
        }
        rows = [
            (doc_id, source, lang, version, count)
            for (doc_id, version), (source, lang, count) in changes.items()
        ]
        assert ledger.commit(
            spark.createDataFrame(rows + rows[:5], CHANGES_SCHEMA), batch_id
        )

        current_state |= changes
        doc_counts, token_counts = Counter(), Counter()
        for (_, version), (source, lang, count) in current_state.items():
            if count is not None:
                doc_counts[source, lang, version] += 1
                token_counts[source, lang, version] += count
        expected_totals.append(
            {(*group, doc_counts[group], token_counts[group]) for group in doc_counts}
        )

    assert [
        set(collect_sorted_rows(ledger.totals(as_of))) for as_of in range(4)
    ] == expected_totals


def test_commit_is_idempotent_across_retries(spark, ledger, monkeypatch):
    def make_batch(*rows: tuple):
        return spark.createDataFrame(list(rows), CHANGES_SCHEMA)

    def fail_write(*_):
        raise OSError("made to fail before the marker")

    conflicting_rows = [
        (2, "web", "en", "v1", 9),
        (2, None, None, "v1", None),
        (None, "web", "en", "v1", 1),
    ]
    assert ledger.totals().isEmpty()
    ledger.commit(
        make_batch(
            (1, "web", "en", "v1", 3), (1, "web", "en", "v1", 4), *conflicting_rows
        ),
        0,
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "write_text", fail_write)
        ledger.commit(make_batch((1, "books", "en", "v1", 6)), 2)
    assert collect_sorted_rows(ledger.totals()) == [("web", "en", "v1", 1, 4)]

    assert [
        ledger.commit(make_batch((1, "books", "en", "v1", 6)), 2) for _ in range(2)
    ] == [True, False]
    assert ledger.commit(make_batch(), 3)
    assert collect_sorted_rows(ledger.totals()) == [("books", "en", "v1", 1, 6)]
    with pytest.raises(ValueError, match="batch 1"):
        ledger.commit(make_batch(), 1)


def test_token_counts_match_encoded_lengths(spark):
    docs = documents(spark, [*EDGE_CASE_TEXTS, "\n" * 1_200_000])
    vocabulary = bpe.Vocabulary.load()
    lengths = {
        doc_id: len(ids)
        for doc_id, ids in collect_by_doc_id(
            bpe.encode(docs, vocabulary), "ids"
        ).items()
    }
    assert collect_by_doc_id(count_tokens(docs, vocabulary), "n_tokens") == lengths
