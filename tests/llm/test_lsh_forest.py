"""Test near-duplicate components against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    random_text,
    reference_components,
    split_on_whitespace,
)
from towerlake.llm import queries
from towerlake.llm.components import connected_components
from towerlake.llm.lsh_forest import (
    LshForestConfig,
    drop_near_duplicates,
    near_duplicate_components,
)
from towerlake.operators import skew

RESULT_COLUMNS = ("n_shingles", "component_id", "kept")


def brute_force_near_duplicates(texts: dict[int, str | None]) -> dict[int, tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_on_whitespace(text)
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, min(len(words), 1)))
        }

    def meets_jaccard_threshold(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= 75 * (len(left) + len(right) - overlap)

    roots = reference_components(
        shingles,
        (
            pair
            for pair in combinations(shingles, 2)
            if meets_jaccard_threshold(*map(shingles.get, pair))
        ),
    )
    return {
        doc_id: (len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    }


def make_adversarial_corpus() -> list[str | None]:
    """Build a corpus with near-threshold copies, a chain of edits, variants of an omitted original, and a shared passage."""
    rng = random.Random(1)
    original = random_text(rng, 120)
    omitted_original = random_text(rng, 100)
    passage = random_text(rng, 60)
    chain = [random_text(rng, 80)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = [
        *[
            original,
            original.upper().replace("É", "é").replace("SS", "ß"),
            original.replace(" ", "\n"),
        ]
        * 5,
        *(replace_random_words(rng, original, rng.randint(1, 5)) for _ in range(120)),
        *(
            replace_random_words(rng, omitted_original, rng.randint(1, 3))
            for _ in range(60)
        ),
        *(f"{passage} {random_text(rng, rng.randint(3, 60))}" for _ in range(120)),
        *chain,
        *(random_text(rng, rng.randint(1, 40)) for _ in range(40)),
        *EDGE_CASE_TEXTS,
        long_text := random_text(rng, 30_000),
        replace_random_words(rng, long_text, 300),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "broadcast_bytes, forest",
    [(2**25, LshForestConfig()), (0, LshForestConfig(neighbours=1, tile_documents=16))],
)
def test_components_match_brute_force(spark, monkeypatch, broadcast_bytes, forest):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    texts = make_adversarial_corpus()
    result = near_duplicate_components(documents(spark, texts), forest)
    assert collect_by_doc_id(result, *RESULT_COLUMNS) == brute_force_near_duplicates(
        dict(enumerate(texts))
    )


def test_deduplicates_at_exact_jaccard_threshold_and_preserves_columns(spark):
    words = [f"w{i}" for i in range(12)]
    six_shingles, eight_shingles, five_shingles, seven_shingles = map(
        " ".join, (words[:10], words, "abcdefghi", "abcdefghijk")
    )
    texts = [
        *[eight_shingles, six_shingles] * 2,
        five_shingles,
        seven_shingles,
        None,
        "",
    ]
    docs = documents(spark, texts, [-3, 1, -3, 1, 2, 3, 4, 5])
    deduplicated = drop_near_duplicates(docs)
    assert (deduplicated.columns, deduplicated.count()) == (docs.columns, 5)
    assert collect_by_doc_id(deduplicated, "node") == dict.fromkeys(
        [-3, 2, 3, 4, 5], "theirs"
    )


def test_query_matches_brute_force_on_snapshot(spark, snapshot):
    corpus = pq.read_table(f"{snapshot}/documents.parquet").to_pydict()
    expected = brute_force_near_duplicates(dict(zip(corpus["doc_id"], corpus["text"])))
    assert (
        collect_by_doc_id(queries.near_duplicates(spark, snapshot), *RESULT_COLUMNS)
        == expected
    )


def test_connected_components_labels_paths_and_stars_with_min_node(spark):
    rng = random.Random(2)
    edges = [
        *zip(range(40), range(1, 41)),
        *((500, leaf) for leaf in range(450, 520)),
        (7, 7),
        (900, 900),
    ]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(150)]
    roots = reference_components({node for edge in edges for node in edge}, edges)
    result = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert sorted(map(tuple, result)) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
