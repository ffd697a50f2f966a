"""Test the corpus pipeline with one injected case per stage, and the queries on an empty corpus.

The toxic examples are synthetic.
"""

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    collect_by_doc_id,
    make_document_table,
    documents,
    replace_random_words,
    random_text,
    write_corpus,
)
from towerlake.llm import queries
from towerlake.llm.frames import read_table, materialise

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def test_each_stage_drops_its_target_documents_and_keeps_clean_ones(spark, tmp_path):
    rng = random.Random(13)
    clean_texts = [random_text(rng, 120) for _ in range(120)]
    benchmark_text = random_text(rng, 30)
    footer = "Sign up for our newsletter"
    edited_words = replace_random_words(rng, clean_texts[1], 1).split()
    dropped_by_stage = {
        "toxicity": [
            f"{random_text(rng, 40)} dunce nitwit {random_text(rng, 5)}"
            for _ in range(40)
        ],
        "line_dedup": [clean_texts[0]],
        "near_dedup": [
            "\n".join(
                " ".join(edited_words[start : start + 10])
                for start in range(0, 120, 10)
            )
        ],
        "decontamination": [f"{random_text(rng, 50)} {benchmark_text}"],
    }
    unique_line = random_text(rng, 30)
    retained_texts = [
        *clean_texts,
        None,
        "",
        f"{random_text(rng, 30)}\n{footer}",
        f"{footer}\n{unique_line}",
    ]
    cases = [(text, None) for text in retained_texts] + [
        (text, stage) for stage, texts in dropped_by_stage.items() for text in texts
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=make_document_table([text for text, _ in cases]),
        labels=pa.table(
            [range(len(cases)), [int(stage == "toxicity") for _, stage in cases]],
            LABELS_SCHEMA,
        ),
        benchmark=pa.table([[1], [benchmark_text]], BENCHMARK_SCHEMA),
    )

    docs, remaining = read_table(spark, corpus_dir, "documents"), dict(enumerate(cases))
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filters:
        input_dtypes = docs.dtypes
        docs = materialise(stage(spark, docs, corpus_dir))
        remaining = {
            doc_id: case for doc_id, case in remaining.items() if case[1] != name
        }
        assert (docs.dtypes, collect_by_doc_id(docs, "text").keys()) == (
            input_dtypes,
            remaining.keys(),
        ), name

    assert collect_by_doc_id(docs, "n_chars")[len(retained_texts) - 1] == len(
        unique_line
    )
    assert collect_by_doc_id(tokenize(spark, docs, corpus_dir), "text") == dict(
        enumerate(text or "" for text in [*retained_texts[:-1], unique_line])
    )


def test_fully_removes_near_duplicates_with_edits_in_every_long_line(spark, tmp_path):
    rng = random.Random(16)
    originals = [
        [random_text(rng, n_words) for n_words in (4, 40, 60, 8, 90, 150)]
        for _ in range(5)
    ]
    copies = [
        [replace_random_words(rng, line, len(line.split()) // 15) for line in lines]
        for lines in originals
    ]
    texts = ["\n".join(lines) for lines in originals + copies]

    docs = documents(spark, texts)
    stages = dict(corpus_pipeline.STAGES)
    for name in ("line_dedup", "near_dedup"):
        docs = materialise(stages[name](spark, docs, str(tmp_path)))

    assert collect_by_doc_id(docs, "text") == dict(enumerate(texts[: len(originals)]))


@pytest.mark.parametrize(
    "query",
    [
        queries.secret_spans,
        queries.language_model_scores,
        queries.licence_notices,
        queries.nearest_vectors,
        corpus_pipeline.run,
    ],
)
def test_empty_corpus_returns_empty_result(spark, tmp_path, query):
    embeddings_schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    )
    schemas = {
        "labels": LABELS_SCHEMA,
        "benchmark": BENCHMARK_SCHEMA,
        "embeddings": embeddings_schema,
        "documents": make_document_table([]).schema,
    }
    corpus_dir = write_corpus(
        tmp_path, **{name: schema.empty_table() for name, schema in schemas.items()}
    )
    assert query(spark, corpus_dir).collect() == []
