"""Exact top-k search by inner product, with the no-random-access algorithm (Fagin, Lotem and Naor, 2003).

Queries and candidates are hash-partitioned into blocks, and each task searches one candidate block for one query
block. It sorts each dimension's entries by descending magnitude and scans all lists in lockstep. The partial scores
and the magnitudes at the current scan depth give a lower and an upper bound for every score. A query stops early once
only a few candidates can still reach its k-th best lower bound, and exact scores are computed only for those.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from towerlake.llm.shards import concat_ranges
from towerlake.operators.skew import top_per_group

_QUERY_BATCH_SIZE = 256
_CANDIDATES_PER_RESULT = 4
_INT64_LIMITS = np.iinfo(np.int64)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: int = 1024,
    block_rows: int = 4096,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Each component x is quantised to floor(scale * x).
    Ties are broken by the smaller ``vec_id``, and self-matches are excluded. Rows are dropped if the id, the vector
    or a component is null, or a component is not finite. Shorter vectors are zero-padded, rows are deduplicated,
    and scores are clamped to the int64 range. Other columns are ignored. The result is empty if either input is
    empty.
    """
    queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
        candidates
    )
    num_query_blocks, num_candidate_blocks = (
        max(1, -(-df.count() // block_rows)) for df in (queries, candidates)
    )

    def hash_block_id(num_blocks: int):
        return pmod(xxhash64("vec_id"), lit(num_blocks))

    def explode_block_ids(num_blocks: int):
        return explode(sequence(lit(0), lit(num_blocks - 1).cast("long")))

    query_df = queries.select(
        "*",
        lit(True),
        hash_block_id(num_query_blocks),
        explode_block_ids(num_candidate_blocks),
    )
    candidate_df = candidates.select(
        "*",
        lit(False),
        explode_block_ids(num_query_blocks),
        hash_block_id(num_candidate_blocks),
    )
    tiles = (
        query_df.union(candidate_df)
        .toDF("vec_id", "embedding", "is_query", "row", "column")
        .groupBy("row", "column")
    )
    matches = tiles.applyInArrow(
        lambda tile: _search_tile(tile, k, scale),
        "query_id long, vec_id long, score long",
    )
    top_matches = top_per_group(
        matches, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


class SortedLists:
    """Per-dimension lists of (row, value), sorted by descending magnitude and only accessed sequentially."""

    def __init__(self, vectors: np.ndarray):
        self.rows = np.argsort(-np.abs(vectors), axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.rows, axis=0)

    def contenders(
        self, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (query index, row index, exact score) arrays for a superset of each query's top ``k``, with ties."""
        num_rows, num_dims = self.values.shape
        seen_values = np.zeros_like(self.values)
        unseen_mask = np.ones((num_rows, num_dims), bool)
        active = np.arange(len(queries))
        depth = 0
        kth = max(0, num_rows - k)
        while len(active):
            step = slice(depth, depth := depth + -(-(num_rows - depth) // 2))
            np.put_along_axis(seen_values, self.rows[step], self.values[step], axis=0)
            np.put_along_axis(unseen_mask, self.rows[step], False, axis=0)
            frontier = np.abs(self.values[min(depth, num_rows - 1)])

            partial_scores = queries[active] @ seen_values.T
            slack = np.abs(queries[active]) @ (unseen_mask * frontier).T
            threshold = np.partition(partial_scores - slack, kth, axis=1)[:, kth, None]
            is_candidate = partial_scores + slack >= threshold
            done = (is_candidate.sum(axis=1) <= _CANDIDATES_PER_RESULT * k) | (
                depth == num_rows
            )

            rows = np.flatnonzero(is_candidate[done].any(axis=0))
            scores = (
                partial_scores[np.ix_(done, rows)]
                + queries[active[done]] @ self._remainder(depth, rows).T
            )
            query_idx, row_idx = np.nonzero(is_candidate[np.ix_(done, rows)])
            yield active[done][query_idx], rows[row_idx], scores[query_idx, row_idx]
            active = active[~done]

    def _remainder(self, depth: int, rows: np.ndarray) -> np.ndarray:
        """Return the unread values of ``rows``, using a single scan of the lists from ``depth`` onwards."""
        remainder = np.zeros_like(self.values)
        offsets, dims = np.nonzero(np.isin(self.rows[depth:], rows))
        remainder[self.rows[depth + offsets, dims], dims] = self.values[
            depth + offsets, dims
        ]
        return remainder[rows]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(col("vec_id").cast("long"), "embedding")
    is_finite = forall(
        "embedding", lambda component: F.abs(component.cast("double")) < float("inf")
    )
    return typed_df.filter(col("vec_id").isNotNull() & is_finite)


def _search_tile(tile: pa.Table, k: int, scale: int) -> pa.Table:
    ids = tile["vec_id"].to_numpy()
    vectors = _quantise(tile["embedding"].combine_chunks(), scale)
    is_query = tile["is_query"].to_numpy()
    split_rows = np.flatnonzero(is_query), np.flatnonzero(~is_query)
    query_rows, candidate_rows = (
        rows[np.unique(ids[rows], return_index=True)[1]] for rows in split_rows
    )
    sorted_lists = SortedLists(vectors[candidate_rows])
    matches = [np.empty((3, 0), np.int64)]
    for start in range(
        0, len(query_rows) if len(candidate_rows) else 0, _QUERY_BATCH_SIZE
    ):
        batch = query_rows[start : start + _QUERY_BATCH_SIZE]
        # Request k + 1 results, since one of them may be a self-match.
        for query_idx, row_idx, scores in sorted_lists.contenders(
            vectors[batch], k + 1
        ):
            scores = np.clip(scores, _INT64_LIMITS.min, _INT64_LIMITS.max).astype(
                np.int64
            )
            matches.append(
                _select_top_k(
                    np.array(
                        [ids[batch[query_idx]], ids[candidate_rows[row_idx]], scores]
                    ),
                    k,
                )
            )
    return pa.table(
        list(np.concatenate(matches, axis=1)), ["query_id", "vec_id", "score"]
    )


def _quantise(embeddings: pa.Array, scale: int) -> np.ndarray:
    """Quantise embeddings to integers, stored as doubles if inner products stay exact and as Python ints otherwise."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    vectors = np.zeros((len(lengths), max(1, lengths.max())))
    max_magnitude = np.finfo(float).max / scale
    components = np.clip(
        embeddings.flatten().to_numpy().astype(float), -max_magnitude, max_magnitude
    )
    vectors.flat[concat_ranges(np.arange(len(lengths)) * vectors.shape[1], lengths)] = (
        np.floor(scale * components)
    )
    fits_in_double = np.abs(vectors).max() < (2**52 / vectors.shape[1]) ** 0.5
    return vectors if fits_in_double else np.frompyfunc(int, 1, 1)(vectors)


def _select_top_k(matches: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` (query id, candidate id, score) columns per query, excluding self-matches."""
    matches = matches[:, matches[0] != matches[1]]
    matches = matches[:, np.lexsort((matches[1], ~matches[2], matches[0]))]
    return matches[
        :, np.arange(matches.shape[1]) - matches[0].searchsorted(matches[0]) < k
    ]
