"""Test secret scanning. All credentials in this file are fake and grant no access."""

import hashlib
import random
import string

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORDS,
    collect_by_doc_id,
    make_document_table,
    documents,
    write_corpus,
)
from towerlake.llm import queries, secret_scan
from towerlake.llm.automata import Automaton


def likelihood(automaton: Automaton, text: bytes) -> float:
    return (
        2
        ** automaton.log2_likelihoods(
            np.frombuffer(text, np.uint8), np.array([0]), np.array([len(text)])
        )[0]
    )


def make_fake_key(rng: random.Random) -> str:
    return f"acme-{rng.randrange(10_000):04d}-{''.join(rng.choices(string.ascii_uppercase, k=14))}"


def test_state_merging_recovers_generating_automaton():
    rng = np.random.default_rng(9)
    automaton = Automaton.infer(
        b"x" + b"ab" * (repeats - 1) for repeats in rng.geometric(0.3, 5_000)
    )
    assert len(automaton.targets) == 3 + 1
    assert likelihood(automaton, b"xabab") == pytest.approx(0.7 * 0.7 * 0.3, rel=0.05)
    assert likelihood(automaton, b"x" + b"ab" * 60) == pytest.approx(
        0.7**60 * 0.3, rel=0.9
    )
    assert likelihood(automaton, b"xba") < 1e-9


def test_batch_scores_match_individual_scores():
    automaton = Automaton.infer([b"ab", b"abab", b"b"] * 100)
    data = np.frombuffer(b"abab" * 15, np.uint8)
    lengths = np.arange(60)
    batch_scores = automaton.log2_likelihoods(data, np.zeros_like(lengths), lengths)
    assert batch_scores == pytest.approx(
        [np.log2(likelihood(automaton, data[:length].tobytes())) for length in lengths]
    )


def test_learned_format_detects_unseen_keys_and_ignores_ordinary_tokens(spark):
    rng = random.Random(10)

    def make_random_path() -> str:
        return "/".join(rng.choices([word for word in WORDS if word.isascii()], k=6))

    labelled = [("acme", make_fake_key(rng)) for _ in range(300)] + [
        (secret_scan.ORDINARY, make_random_path()) for _ in range(300)
    ]
    examples = spark.createDataFrame(
        [*labelled, ("acme", None), (None, "x")], "kind string, value string"
    )
    keys = [make_fake_key(rng) for _ in range(100)] + [
        "ghp_" + "".join(rng.choices(string.ascii_letters, k=36))
    ]
    non_secrets = [
        *(make_random_path() for _ in range(100)),
        "".join(rng.choices(string.ascii_letters, k=40)),
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, [*(f"é😀 {key}." for key in keys), *non_secrets])

    spans_by_doc = collect_by_doc_id(
        secret_scan.find_secrets(docs, secret_scan.infer_formats(examples)), "spans"
    )

    spans = [
        [(span["format"], span["start"], span["end"]) for span in spans_by_doc[doc_id]]
        for doc_id in sorted(spans_by_doc)
    ]
    assert spans == [[("acme", 3, 27)]] * 100 + [[("github_token", 3, 43)]] + [
        []
    ] * len(non_secrets)


def test_rule_matches_respect_length_limits_order_and_code_point_offsets(
    spark, tmp_path
):
    hex_token = "0123456789abcdef" * 2
    access_key = "AKIA" + "Q" * 12
    expected = {
        f'😀 TOKEN" = "{hex_token}" {access_key}': "assign:2:44,hex:12:44,access:46:62",
        f"api_key:{access_key}, ApiKey=12345678 passwd=1234567": "assign:0:24,access:8:24,assign:26:41",
        f"{hex_token[1:]} {access_key[:-1]} {hex_token.upper()} secret\t= 12345678 ſecret=12345678": "",
        "secret=token: abcdefgh": "",
        "é" * 200_000 + hex_token: "hex:200000:200032",
        **dict.fromkeys(EDGE_CASE_TEXTS, ""),
    }
    result = queries.secret_spans(
        spark, write_corpus(tmp_path, documents=make_document_table(list(expected)))
    )
    rows = collect_by_doc_id(
        result, "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    )
    for doc_id, expected_spans in enumerate(expected.values()):
        *counts, digest, spans = rows[doc_id]
        assert (
            ",".join(
                span
                for span in spans.split(",")
                if not span.startswith(secret_scan.LEARNED_FORMAT_KIND)
            )
            == expected_spans
        )
        assert counts == [
            expected_spans.count(kind) for kind in ("assign", "access", "hex")
        ]
        assert digest == hashlib.sha256(expected_spans.encode()).hexdigest()


def test_assignment_span_includes_keyword_and_reports_secret_start(spark):
    formats = secret_scan.SecretFormats({}, Automaton.infer([]))
    [span] = collect_by_doc_id(
        secret_scan.find_secrets(documents(spark, ["é passwd = 'abcdefgh'"]), formats),
        "spans",
    )[0]
    assert (span["kind"], span["start"], span["secret_start"], span["end"]) == (
        "assign",
        2,
        12,
        20,
    )
