"""Test the toxicity classifier on held-out rows. The toxic examples are synthetic."""

import random
import zlib

import pandas as pd
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents, random_text
from towerlake.llm import queries, toxicity

LABELS_SCHEMA = "doc_id long, toxic int"


def test_counterfactual_training_reduces_identity_term_bias(spark):
    """One identity term is concentrated in the toxic examples, mirroring the bias in real labelled data."""
    rng, examples = random.Random(11), []
    for _ in range(150):
        insult = rng.choice(
            ["dunces", "nitwits", "dunces", "nitwits", random_text(rng, 1)]
        )
        examples += [
            (
                f"{random_text(rng, 8)}. Those {rng.choice(['deaf', 'deaf', 'tall'])} folk are {insult}",
                1,
            )
        ]
        examples += [
            (
                f"{random_text(rng, 8)}. Those {rng.choice(['young', 'tall'])} folk are here",
                0,
            )
            for _ in range(3)
        ]
    docs = documents(spark, [text for text, _ in examples])
    labels = spark.createDataFrame(
        list(enumerate(label for _, label in examples)), LABELS_SCHEMA
    )
    eval_docs = documents(
        spark,
        [
            "My neighbour is deaf.",
            "My neighbour is young.",
            "Deaf nitwits!",
            "Young nitwits!",
        ],
    )

    models = toxicity.fit(
        docs, labels, toxicity.TrainingConfig(fairness=0)
    ), toxicity.fit(docs, labels)
    baseline, debiased = (
        collect_by_doc_id(model.score(eval_docs), "score") for model in models
    )

    assert baseline[0] > 0.5 > baseline[1]
    assert max(debiased[0], debiased[1]) < 0.15 and min(debiased[2], debiased[3]) > 0.8
    assert debiased[0] == pytest.approx(debiased[1], abs=0.02)


@pytest.mark.parametrize(
    "labelled", [[], [(0, 0), (0, 0), (3, None), (None, 1), (4, 7), (999, 1)]]
)
def test_drops_no_documents_without_usable_labels(spark, labelled):
    docs = documents(spark, EDGE_CASE_TEXTS)
    model = toxicity.fit(docs, spark.createDataFrame(labelled, LABELS_SCHEMA))
    (score,) = set(collect_by_doc_id(model.score(docs), "score").values())
    assert 0 < score < queries.TOXICITY_THRESHOLD
    assert collect_by_doc_id(
        model.drop_toxic(docs, queries.TOXICITY_THRESHOLD), "score"
    ) == dict.fromkeys(range(len(EDGE_CASE_TEXTS)), "theirs")


def test_held_out_precision_and_recall_meet_thresholds(spark, data_folder):
    corpus_dir = f"{data_folder}/sf0.1"
    scored = queries.toxicity_scores(spark, corpus_dir).toPandas()
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.3)).all()
    )
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in scored.doc_id
    ]

    held_out = scored[scored.held_out].merge(
        pd.read_parquet(f"{corpus_dir}/labels.parquet")
    )
    true_positives = (held_out.predicted & held_out.toxic).sum()
    assert (
        true_positives > 0.9 * held_out.toxic.sum()
        and true_positives > 0.95 * held_out.predicted.sum()
    )
