"""Score text likelihood with prediction by partial matching (PPM) and a word unigram baseline.

Both models are trained on all training documents, with no size limit. ``training`` is a predicate on the columns of
``docs``; where it is null, the document is scored but not used for training. Duplicate rows each count in training but
are scored once. A null or empty text consists of just the end-of-text symbol, and long texts are not truncated. Other
columns are ignored, and empty input produces empty output.
"""

from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
)

from towerlake.llm import frames
from towerlake.llm.key_tables import MAX_BROADCAST_KEYS, count_keys, sum_weights
from towerlake.llm.shards import (
    WHITESPACE_SPLIT_TABLE,
    Words,
    flatten_strings,
    concat_ranges,
)

# This byte never occurs in UTF-8. It pads the context at the start of a text and is the end-of-text symbol.
_BOUNDARY_BYTE = 0xFF
_ALPHABET_SIZE = 256
_END_OF_TEXT = 0


@frames.keeping_only_result
def ppm_scores(
    docs: DataFrame,
    training: Column,
    order: int = 4,
    shared_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return ``n_bytes``, the log10 probability ``score`` (including end-of-text) and ``bits_per_byte`` per ``doc_id``.

    Uses a static PPM model with escape method C and full exclusion (Cleary and Witten, 1984; Moffat, 1990).
    Each byte is coded in the longest context, of up to ``order`` bytes, that it followed in training. Each longer
    known context incurs an escape, whose count is the number of distinct bytes it predicts, and those bytes are
    excluded from the shorter contexts. Unseen bytes share the remaining probability mass uniformly.
    """
    if not 0 <= order <= 6:
        raise ValueError(
            "order must be from 0 to 6, so that a context and its byte fit one 64-bit key"
        )
    docs = _with_training_flag(docs, training)
    extract = partial(_extract_byte_ngrams, order)
    table = frames.materialise(_add_log_probabilities(count_keys(docs, extract), order))
    return sum_weights(docs, extract, table, shared_keys).select(
        "doc_id",
        (col("n_keys") - 1).alias("n_bytes"),
        col("weight").alias("score"),
        (-col("weight") / log10(2) / col("n_keys")).alias("bits_per_byte"),
    )


@frames.keeping_only_result
def unigram_scores(
    docs: DataFrame,
    training: Column,
    smoothing: float = 0.1,
    shared_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return ``n_tokens``, ``n_known`` (seen in training), ``train_tokens`` and the log10 ``score`` per ``doc_id``.

    Tokens are words split on ASCII whitespace, with A-Z lower-cased and identified by 64-bit hashes, plus one
    end-of-text token. Additive ``smoothing`` applies to the training vocabulary and one out-of-vocabulary token.
    """
    docs = _with_training_flag(docs, training)
    counts = count_keys(docs, _extract_word_tokens)
    train_tokens, vocab_size = counts.agg(
        coalesce(F.sum("count"), lit(0)), count_if(col("count") > 0)
    ).first()
    log_prob = F.log10(
        (col("count") + smoothing) / (train_tokens + smoothing * (vocab_size + 1))
    )
    return sum_weights(
        docs, _extract_word_tokens, counts.withColumn("weight", log_prob), shared_keys
    ).select(
        "doc_id",
        col("n_keys").alias("n_tokens"),
        "n_known",
        lit(train_tokens).cast("long").alias("train_tokens"),
        col("weight").alias("score"),
    )


def _with_training_flag(docs: DataFrame, training: Column) -> DataFrame:
    return frames.select_texts(docs, coalesce(training, lit(False)).alias("training"))


# The trie is stored as a table. A byte path is encoded as an integer: a leading 1, then the bytes as base-256 digits.
# An edge is the path of a context plus one byte, so dropping its last digit gives its parent node.


def _suffix(path: Column, length: Column) -> Column:
    """Return the encoded path of the last ``length`` bytes."""
    leading_one = call_function("shiftleft", lit(1).cast("long"), length * 8)
    return path.bitwiseAND(leading_one - 1) + leading_one


def _expand_to_all_orders(ngrams: DataFrame, order: int) -> DataFrame:
    by_order = ngrams.withColumn("order", explode(sequence(lit(0), lit(order))))
    edges = by_order.withColumn("edge", _suffix(col("key"), col("order") + 1))
    return edges.withColumn("node", shiftright("edge", 8))


def _build_trie(ngrams: DataFrame, order: int) -> tuple[DataFrame, DataFrame]:
    """Return the trie's edges with their counts, and its nodes.

    Each node has a ``total`` count, a number of distinct ``symbols``, and ``excluded``: the count of those symbols in
    the next shorter context, which is subtracted there after an escape.
    """
    train_edges = _expand_to_all_orders(ngrams.filter(col("count") > 0), order)
    edges = frames.materialise(
        train_edges.groupBy("edge", "order").agg(F.sum("count").alias("seen"))
    )
    lower_order = edges.filter(col("order") < order).select(
        col("edge").alias("shorter"), col("seen").alias("below")
    )
    joined = edges.withColumn("shorter", _suffix(col("edge"), col("order"))).join(
        lower_order, "shorter", "left"
    )
    nodes = joined.groupBy(shiftright("edge", 8).alias("node")).agg(
        F.sum("seen").alias("total"),
        count("*").alias("symbols"),
        F.sum("below").alias("excluded"),
    )
    return edges.drop("order"), frames.materialise(nodes)


def _add_log_probabilities(ngrams: DataFrame, order: int) -> DataFrame:
    """Add each n-gram's ``weight``: the log10 probability of its last byte given the preceding bytes."""
    edges, nodes = _build_trie(ngrams, order)
    longest_context = shiftright(_suffix(col("key"), lit(order + 1)), 8)
    seen_ngrams = (
        ngrams.filter(col("count") > 0)
        .withColumn("node", longest_context)
        .join(nodes, "node")
    )
    seen_log_prob = F.log10(col("count") / (col("total") + col("symbols")))

    backoff_contexts = _expand_to_all_orders(
        ngrams.filter(col("count") == 0), order
    ).join(nodes, "node", "left")
    context_stats = when(
        col("total").isNotNull(),
        struct("order", "total", "symbols", "excluded", "seen"),
    )
    by_ngram = backoff_contexts.join(edges, "edge", "left").groupBy(*ngrams.columns)
    unseen_ngrams = by_ngram.agg(
        _backoff_log_probability(sort_array(collect_list(context_stats), asc=False))
    )
    return seen_ngrams.select(*ngrams.columns, seen_log_prob.alias("weight")).union(
        unseen_ngrams
    )


def _backoff_log_probability(contexts: Column) -> Column:
    """Compute a byte's log10 probability, accumulating escapes from its longest known context until one predicts it."""

    def make_state(
        log_prob: Column, excluded: Column, symbols: Column, is_coded: Column
    ) -> Column:
        fields = struct(log_prob, excluded, symbols, is_coded)
        return fields.cast(
            "struct<weight:double,excluded:long,symbols:long,coded:boolean>"
        )

    def apply_context(acc: Column, context: Column) -> Column:
        escape_count = context.symbols - acc.symbols
        probability = coalesce(context.seen, escape_count) / (
            context.total - acc.excluded + escape_count
        )
        log_prob = acc.weight + when(escape_count > 0, F.log10(probability)).otherwise(
            0
        )
        next_state = make_state(
            log_prob, context.excluded, context.symbols, context.seen.isNotNull()
        )
        return when(acc.coded, acc).otherwise(next_state)

    def finish(acc: Column) -> Column:
        return when(acc.coded, acc.weight).otherwise(
            acc.weight - F.log10(_ALPHABET_SIZE - acc.symbols)
        )

    return aggregate(
        contexts, make_state(lit(0), lit(0), lit(0), lit(False)), apply_context, finish
    )


def _extract_byte_ngrams(order: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a key for each byte and end-of-text symbol with its ``order`` preceding bytes, and key counts per text."""
    data, offsets = flatten_strings(texts)
    padded = np.insert(data, np.repeat(offsets, 8), _BOUNDARY_BYTE)
    byte_windows = np.ndarray(len(padded) - 7, ">i8", padded, strides=1)
    lengths = np.diff(offsets) + 1
    ngrams = byte_windows & (256 ** (order + 1) - 1)
    return (
        ngrams[concat_ranges(offsets[:-1] + 8 * np.arange(len(texts)) + 1, lengths)],
        lengths,
    )


def _extract_word_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.split(texts, WHITESPACE_SPLIT_TABLE)
    return (
        np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_OF_TEXT),
        words.counts + 1,
    )
