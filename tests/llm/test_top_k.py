"""Test top-k inner product search against brute-force scoring of all pairs."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from towerlake.llm import queries
from towerlake.llm.top_k import SortedLists, top_inner_products

VECTORS_SCHEMA = "vec_id long, embedding array<double>, score string"


def brute_force_top_k(vectors: dict, query_ids: list[int], k: int) -> list[tuple]:
    quantised = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in vectors.items()
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    results = []
    for query_id in quantised.keys() & query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(quantised[query_id], quantised[vec_id]))
            for vec_id in quantised
            if vec_id != query_id
        }
        scores = {
            vec_id: max(-(2**63), min(score, 2**63 - 1))
            for vec_id, score in scores.items()
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return sorted(results)


def search(spark, vectors: dict, query_ids: list[int], **options) -> list[tuple]:
    rows = [(vec_id, vector, "theirs") for vec_id, vector in vectors.items()]
    df = spark.createDataFrame(rows + rows[:3], VECTORS_SCHEMA)
    return sorted(
        map(
            tuple,
            top_inner_products(
                df.filter(df.vec_id.isin(query_ids)), df, **options
            ).collect(),
        )
    )


@pytest.mark.parametrize("block_rows", [4096, 16])
def test_top_k_matches_brute_force(spark, block_rows):
    vectors = dict(
        enumerate(np.random.default_rng(7).normal(0, 0.2, (300, 12)).tolist())
    )
    vectors |= dict.fromkeys(range(300, 400), vectors[0])
    edge_cases = [
        None,
        [],
        [0.0] * 12,
        [None] * 12,
        [math.nan] * 12,
        [math.inf, 1.0],
        [5.0],
        [-1e-9] * 20,
    ]
    vectors |= dict(enumerate(edge_cases, 400)) | {None: [9.0] * 12}
    query_ids = [*range(0, 400, 13), *range(400, 408)]
    assert search(
        spark, vectors, query_ids, block_rows=block_rows
    ) == brute_force_top_k(vectors, query_ids, 10)


def test_scores_large_values_exactly_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    vectors = {
        0: [1e6, 1.0],
        1: [1e6, 0.001],
        2: [1e6, 0.002],
        3: [1e30, 0.0],
        4: [-1e30, 0.0],
    }
    assert search(spark, vectors, [0]) == brute_force_top_k(vectors, [0], 10)
    assert search(spark, {0: [1.0]}, [0]) == []


def test_scan_stops_early_when_unseen_vectors_cannot_reach_top_k(monkeypatch):
    vectors = np.floor(np.random.default_rng(8).pareto(1.5, (2_000, 6)) * 100)
    index = SortedLists(vectors)
    original_remainder = SortedLists._remainder
    depths = []
    monkeypatch.setattr(
        index,
        "_remainder",
        lambda depth, rows: depths.append(depth)
        or original_remainder(index, depth, rows),
    )

    ((_, rows, scores),) = index.contenders(np.ones((1, 6)), 5)

    assert depths == [1_000] and len(rows) <= 20
    assert sorted(scores)[-5:] == sorted(vectors.sum(axis=1))[-5:]


def test_nearest_vectors_uses_every_hundredth_vector_as_query(spark, larger_snapshot):
    embeddings = pq.read_table(f"{larger_snapshot}/embeddings.parquet").to_pydict()
    vectors = dict(zip(embeddings["vec_id"], embeddings["embedding"]))
    result = queries.nearest_vectors(spark, larger_snapshot)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted(map(tuple, result.collect())) == brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
    )
