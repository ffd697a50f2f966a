"""Count integer keys across a corpus and sum per-key weights for each document.

Language models are stored as tables of such keys, which grow with the corpus. The most frequent keys, up to a fixed
limit, are broadcast to every task and cover nearly all occurrences. Only occurrences of the remaining keys are
shuffled and joined with the rest of the table. Those keys are rare, so the join is not skewed.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from towerlake.llm.frames import map_batches, materialise
from towerlake.llm.shards import lengths_to_offsets, find_run_starts, iter_shards

MAX_BROADCAST_KEYS = 2**20
_MAX_PENDING_KEYS = 1_500_000

# Maps texts to a flat, ordered array of their keys and the key count per text, which is at least one.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def count_keys(docs: DataFrame, extract: KeyExtractor) -> DataFrame:
    """Count each ``key`` in all documents (``uses``) and in those where ``training`` is true (``count``)."""
    partial_counts = map_batches(
        docs, partial(_count_batch_keys, extract), "key long, uses long, count long"
    )
    return materialise(
        partial_counts.groupBy("key").agg(
            F.sum("uses").alias("uses"), F.sum("count").alias("count")
        )
    )


def sum_weights(
    docs: DataFrame,
    extract: KeyExtractor,
    table: DataFrame,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return ``n_keys``, ``n_known`` (keys with a count above 0) and the total ``weight`` per ``doc_id``.

    ``table`` is the result of ``count_keys`` for the same documents, with a ``weight`` column added.
    """
    is_broadcast = col("uses") >= _find_broadcast_threshold(table, max_broadcast_keys)
    entries = table.select("key", "weight", (col("count") > 0).alias("known"), "uses")
    head = entries.where(is_broadcast).drop("uses").toArrow()
    schema = (
        "doc_id long, rows long, key long, n_keys long, n_known long, weight double"
    )
    partial_sums = materialise(
        map_batches(
            docs.select("doc_id", "text"),
            partial(_sum_broadcast_weights, extract, head),
            schema,
        )
    )

    rare_keys = partial_sums.select("doc_id", "key", "n_keys").join(
        entries.where(~is_broadcast), "key"
    )
    n_keys = col("n_keys")
    rare_sums = rare_keys.select(
        "doc_id",
        lit(0),
        n_keys,
        n_keys * col("known").cast("long"),
        n_keys * col("weight"),
    )
    by_doc = (
        partial_sums.where(col("key").isNull())
        .drop("key")
        .union(rare_sums)
        .groupBy("doc_id")
    )
    # Duplicate rows contribute equally to every sum, so dividing by the row count gives the values for a single row.
    per_row = {
        name: F.sum(name) / F.sum("rows") for name in ("n_keys", "n_known", "weight")
    }
    return by_doc.agg(
        *(
            value.cast(partial_sums.schema[name].dataType).alias(name)
            for name, value in per_row.items()
        )
    )


def _find_broadcast_threshold(table: DataFrame, key_budget: int) -> int:
    """Return the lowest power-of-two threshold on ``uses`` that selects at most ``key_budget`` keys."""
    histogram = table.groupBy(length(F.bin("uses")).alias("bits")).count().collect()
    for bit_length, n_keys in sorted(histogram, reverse=True):
        key_budget -= n_keys
        if key_budget < 0:
            return 2**bit_length
    return 1


def _count_batch_keys(extract: KeyExtractor, batches) -> Iterator[pa.RecordBatch]:
    pending = []
    for shard in iter_shards(batches):
        keys, lengths = extract(shard["text"])
        training_mask = np.repeat(
            shard["training"].to_numpy(zero_copy_only=False), lengths
        )
        for is_training in (True, False):
            unique_keys, key_counts = np.unique(
                keys[training_mask == is_training], return_counts=True
            )
            pending.append(
                np.array([unique_keys, key_counts, key_counts * is_training])
            )
        if sum(counts.shape[1] for counts in pending) > _MAX_PENDING_KEYS:
            yield _merge_counts(pending)
            pending = []
    if pending:
        yield _merge_counts(pending)


def _merge_counts(partial_counts: list[np.ndarray]) -> pa.RecordBatch:
    keys, total_counts, train_counts = np.concatenate(partial_counts, axis=1)
    order = keys.argsort(kind="stable")
    starts = find_run_starts(keys[order])
    sums = {
        "uses": np.add.reduceat(total_counts[order], starts),
        "count": np.add.reduceat(train_counts[order], starts),
    }
    return pa.record_batch({"key": keys[order[starts]]} | sums)


def _sum_broadcast_weights(
    extract: KeyExtractor, head: pa.Table, batches
) -> Iterator[pa.RecordBatch]:
    """For each document, yield a null-key row of totals for the broadcast keys in ``head``, and a row per other key."""
    broadcast_index = pd.Index(head["key"].to_numpy())
    weights = np.append(head["weight"].to_numpy(), 0.0)
    is_known = np.append(head["known"].to_numpy(), False)
    columns = ["doc_id", "rows", "key", "n_keys", "n_known", "weight"]
    for shard in iter_shards(batches):
        keys, lengths = extract(shard["text"])
        doc_ids = shard["doc_id"].to_numpy()
        starts = lengths_to_offsets(lengths)[:-1]
        indexer = broadcast_index.get_indexer(keys)
        rare_positions = np.flatnonzero(indexer < 0)
        doc_indices = starts.searchsorted(rare_positions, "right") - 1
        hit_counts = lengths - np.bincount(doc_indices, minlength=len(doc_ids))
        sums = np.add.reduceat(
            is_known[indexer], starts, dtype=np.int64
        ), np.add.reduceat(weights[indexer], starts)
        yield pa.record_batch(
            [
                doc_ids,
                np.ones_like(doc_ids),
                pa.nulls(len(doc_ids), pa.int64()),
                hit_counts,
                *sums,
            ],
            columns,
        )

        key_codes, rare_keys = pd.factorize(keys[rare_positions])
        key_doc_pairs, counts = np.unique(
            key_codes * len(doc_ids) + doc_indices, return_counts=True
        )
        key_codes, doc_indices = np.divmod(key_doc_pairs, len(doc_ids))
        zeros = np.zeros_like(counts)
        yield pa.record_batch(
            [
                doc_ids[doc_indices],
                zeros,
                rare_keys[key_codes],
                counts,
                zeros,
                zeros.astype(float),
            ],
            columns,
        )
