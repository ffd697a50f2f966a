"""Tests for BPE encoding against tiktoken, and for the encode/decode round trip."""

import hashlib
import random

import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.errors import PythonException

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents, random_text
from towerlake.llm import bpe, queries

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


def make_tiktoken_encoder(vocabulary: bpe.Vocabulary):
    pattern = vocabulary.pattern
    ranks = vocabulary.ranks()
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_encode_matches_tiktoken_and_round_trips(spark, name):
    vocabulary = bpe.Vocabulary.load(name)
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        "I'm sure they'll say WE'RE   done,\n\n  isn't it? <|endoftext|> 3.14159 ",
        "".join(
            f"a{space}{space}b {space}" for space in "\x0b\x0c\x1c\x1f\x85\xa0᠎ ​　﻿"
        ),
        *("a" * length + " " + "=" * length + "0" * length for length in range(1, 40)),
        *("".join(rng.choices("ab \n'sé1日😀́", k=200)) for _ in range(50)),
        b" ".join(vocabulary.tokens[::7]).decode(errors="ignore"),
        random_text(rng, 30_000),
    ]
    encode = make_tiktoken_encoder(vocabulary)
    encoded_df = bpe.encode(
        documents(spark, texts), vocabulary, shard_bytes=100_000, decoded=True
    )
    expected = {
        doc_id: (encode(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    }
    assert collect_by_doc_id(encoded_df, "ids", "decoded") == expected


def test_decode_returns_null_for_invalid_token_ids(spark):
    id_lists = [[104, 256], [], None, [257], [-1], [104, None], [195]]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, ids array<int>"
    )
    decoded_df = bpe.decode(encoded_df, bpe.Vocabulary("tiny", [*SINGLE_BYTES, b"i!"]))
    assert collect_by_doc_id(decoded_df, "decoded") == dict(
        enumerate([b"hi!", b"", None, None, None, None, b"\xc3"])
    )


def test_encode_rejects_invalid_merge_order(spark):
    invalid_vocabulary = bpe.Vocabulary("backwards", [*SINGLE_BYTES, b"abc", b"ab"])
    with pytest.raises(PythonException, match="merge order"):
        bpe.encode(documents(spark, ["abc"]), invalid_vocabulary).collect()


def test_round_trip_query_hashes_ids_and_decoded_bytes(spark, snapshot):
    encode = make_tiktoken_encoder(bpe.Vocabulary.load())
    expected = {}
    for row in pq.read_table(f"{snapshot}/documents.parquet").to_pylist():
        ids = encode(row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), row["text"])
        )
        expected[row["doc_id"]] = (len(ids), *digests)
    assert (
        collect_by_doc_id(
            queries.bpe_round_trip(spark, snapshot),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )
