"""A toxicity classifier regularised to reduce identity-term bias.

The model is a sparse logistic regression on words and their stems. Counterfactuals are generated by swapping the
identity terms in labelled sentences, and training penalises any resulting change in score
(counterfactual logit pairing; Garg et al., 2019). Scoring does not require a shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    from_json,
    lit,
    log,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from towerlake.llm import frames
from towerlake.llm.shards import (
    PUNCTUATION_SPLIT_TABLE,
    Words,
    distinct,
    hash_slices,
    list_array,
    iter_shards,
)

# Sets of interchangeable identity terms. Each set ends with a neutral term, so that the model
# learns to score a mention of any group the same as no mention.
IDENTITY_TERMS = (
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
        "local",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
        "people",
    ),
    (
        "gay",
        "lesbian",
        "bisexual",
        "transgender",
        "queer",
        "straight",
        "heterosexual",
        "local",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "latino",
        "hispanic",
        "indian",
        "chinese",
        "mexican",
        "local",
    ),
    ("woman", "man", "girl", "boy", "immigrant", "refugee", "foreigner", "person"),
    ("women", "men", "girls", "boys", "immigrants", "refugees", "foreigners", "people"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young", "local"),
)
_STEM_BYTES = 6
_MAX_TERM_COUNT = 3
_EXAMPLES_PER_TASK = 50_000
# Split sentences longer than 60 words into chunks to bound the size of their counterfactuals.
_SENTENCE_PATTERN = re.compile(r"(?:\w+[^\w.!?\n]*){1,60}")


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    At most ``max_labelled`` labelled documents are sampled by a hash of their id. Feature selection keeps up to
    ``max_features`` words and stems most strongly associated with toxic documents, with a G statistic of at least
    ``min_evidence``. ``sparsity`` is the L1 penalty in units of one document's loss. ``fairness`` is the weight of
    a sentence's counterfactuals relative to a labelled document; 0 disables them.
    """

    max_labelled: int = 200_000
    max_features: int = 4096
    min_evidence: float = 12.0
    sparsity: float = 0.5
    fairness: float = 20.0
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: hashes of the selected words and stems, their weights, and the bias term."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` in [0, 1] for each row. Null and empty texts use only the bias term.

        Each row is scored independently, including duplicates and texts of any length. Empty input returns no rows.
        """
        score_fn = partial(_score_batches, self.features, self.weights, self.bias)
        return frames.map_batches(
            frames.select_texts(docs), score_fn, "doc_id long, score double"
        )

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the documents that score below ``threshold``, preserving all columns."""
        return frames.exclude_docs(
            docs, self.score(docs).where(col("score") >= threshold)
        )


def fit(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` value in ``labels`` (``doc_id``, ``toxic``) is 0 or 1.

    Other labels, including nulls, are ignored, and conflicting labels resolve to toxic. If a class is missing or
    no features are selected, the model predicts the smoothed toxic class prior for every text.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("int")
    ).where(col("toxic").isin(0, 1))
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = frames.materialise(
        deduped_labels.orderBy(xxhash64("doc_id")).limit(training.max_labelled)
    )
    labelled = frames.select_texts(docs).join(
        frames.broadcast_if_small(sample), "doc_id"
    )

    num_docs, num_toxic = labelled.agg(count("*"), count_if(col("toxic") == 1)).first()
    features = (
        _select_features(labelled, num_docs, num_toxic, training)
        if 0 < num_toxic < num_docs
        else np.empty(0, np.int64)
    )
    prior_logit = float(np.log((num_toxic + 0.1) / (num_docs - num_toxic + 0.9)))
    if not len(features):
        return ToxicityModel(features, np.empty(0), prior_logit)

    schema = "columns array<int>, values array<double>, label double, weight double"
    examples = frames.map_batches(
        labelled, partial(_build_training_examples, features, training), schema
    )
    merged_examples = frames.materialise(
        examples.groupBy("columns", "values", "label").agg(
            F.sum("weight").alias("weight")
        )
    )
    *weights, bias = _fit_logistic_regression(
        merged_examples, len(features) + 1, training.sparsity
    )
    nonzero_idx = np.flatnonzero(weights)
    return ToxicityModel(
        features[nonzero_idx], np.array(weights)[nonzero_idx], float(bias)
    )


def _select_features(
    labelled: DataFrame, num_docs: int, num_toxic: int, training: TrainingConfig
) -> np.ndarray:
    """Select the features that are over-represented in toxic documents, ranked by G statistic."""
    counts = frames.map_batches(
        labelled, _count_document_frequencies, "feature long, total long, toxic long"
    ).groupBy("feature")
    counts = counts.agg(F.sum("total").alias("total"), F.sum("toxic").alias("toxic"))

    def log_likelihood(positives: Column, total: Column) -> Column:
        return sum(
            when(n > 0, n * log(n / total)).otherwise(0)
            for n in (positives, total - positives)
        )

    toxic_freq = col("toxic")
    doc_freq = col("total")
    alt_log_likelihood = log_likelihood(toxic_freq, doc_freq) + log_likelihood(
        num_toxic - toxic_freq, num_docs - doc_freq
    )
    g_statistic = 2 * (
        alt_log_likelihood - log_likelihood(lit(num_toxic), lit(num_docs))
    )
    significant = counts.where(
        (toxic_freq / doc_freq > num_toxic / num_docs)
        & (g_statistic >= training.min_evidence)
    )
    top_features = significant.orderBy(g_statistic.desc(), "feature").limit(
        training.max_features
    )
    return np.array([row.feature for row in top_features.collect()], np.int64)


def _fit_logistic_regression(
    examples: DataFrame, num_features: int, sparsity: float
) -> np.ndarray:
    """Fit the coefficients. The bias is an explicit feature, as counterfactual differences must have no intercept."""
    num_rows, total_weight = examples.agg(count("*"), F.sum("weight")).first()
    # Spark zeroes the weights of constant features. An all-zero example makes the bias vary but adds no gradient.
    zero_example = examples.sparkSession.range(0, 1, 1, 1).select(
        array(), array(), lit(0), lit(total_weight / 10)
    )
    sparse = struct(
        lit(0).alias("type"),
        lit(num_features).alias("size"),
        col("columns").alias("indices"),
        "values",
    )
    # No built-in function creates a sparse vector, so round-trip through JSON to stay in the JVM.
    parsed = from_json(
        to_json(struct(sparse.alias("features"))),
        StructType().add("features", VectorUDT()),
    )
    train_df = examples.union(zero_example).select(
        parsed["features"].alias("features"), "label", "weight"
    )
    estimator = LogisticRegression(
        weightCol="weight",
        fitIntercept=False,
        standardization=False,
        regParam=sparsity / (total_weight + total_weight / 10),
        elasticNetParam=0.9,
        maxIter=60,
        tol=1e-6,
    )
    return estimator.fit(
        train_df.coalesce(-(-num_rows // _EXAMPLES_PER_TASK))
    ).coefficients.toArray()


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and hashes for all words, and for the stems of words longer than ``_STEM_BYTES``."""
    words = Words.split(texts, PUNCTUATION_SPLIT_TABLE)
    rows = words.owners()
    lengths = words.ends - words.starts
    long_word_idx = np.flatnonzero(lengths > _STEM_BYTES)
    stems = hash_slices(
        words.data,
        words.starts[long_word_idx],
        np.full(len(long_word_idx), _STEM_BYTES),
    )
    return np.concatenate([rows, rows[long_word_idx]]), np.concatenate(
        [words.hashes(), stems]
    ).view(np.int64)


def _build_feature_matrix(
    texts: pa.Array, vocabulary: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse term-count matrix as (rows, columns, values), with counts capped at ``_MAX_TERM_COUNT``."""
    rows, features = _extract_features(texts)
    columns = vocabulary.get_indexer(features)
    num_features = max(1, len(vocabulary))
    flat_indices, term_counts = np.unique(
        (rows * num_features + columns)[columns >= 0], return_counts=True
    )
    return *np.divmod(flat_indices, num_features), np.minimum(
        term_counts, _MAX_TERM_COUNT
    ).astype(float)


def _score_batches(
    features: np.ndarray, weights: np.ndarray, bias: float, batches
) -> Iterator[pa.RecordBatch]:
    vocabulary = pd.Index(features)
    for shard in iter_shards(batches):
        rows, columns, values = _build_feature_matrix(shard["text"], vocabulary)
        logits = bias + np.bincount(rows, values * weights[columns], shard.num_rows)
        yield pa.record_batch(
            {"doc_id": shard["doc_id"], "score": (1 + np.tanh(logits / 2)) / 2}
        )


def _count_document_frequencies(batches) -> Iterator[pa.RecordBatch]:
    """Yield each feature's total and toxic document frequencies per shard."""
    for shard in iter_shards(batches, 4 * 2**20):
        rows, features = _extract_features(shard["text"])
        codes, features = pd.factorize(features)
        codes, rows = np.divmod(distinct(codes * shard.num_rows + rows), shard.num_rows)
        toxic_counts = np.bincount(
            codes[shard["toxic"].to_numpy()[rows] == 1], minlength=len(features)
        )
        yield pa.record_batch(
            {"feature": features, "total": np.bincount(codes), "toxic": toxic_counts}
        )


def _build_training_examples(
    features: np.ndarray, training: TrainingConfig, batches
) -> Iterator[pa.RecordBatch]:
    """Yield each document with its label, and each counterfactual's feature difference with both labels.

    The combined loss of the two labels is log(2 + 2 cosh d) for a logit difference d, which is minimised at d = 0.
    """
    vocabulary = pd.Index(features)
    num_features = len(features) + 1
    for shard in iter_shards(batches):
        rows, columns, values = _build_feature_matrix(shard["text"], vocabulary)
        ones = np.ones(shard.num_rows)
        flat_indices = np.concatenate(
            [
                rows * num_features + columns,
                np.arange(1, shard.num_rows + 1) * num_features - 1,
            ]
        )
        yield _build_sparse_rows(
            flat_indices,
            np.concatenate([values, ones]),
            num_features,
            shard["toxic"].to_numpy(),
            ones,
        )

        pairs = (
            list(_generate_counterfactuals(shard["text"], training.identity_terms))
            if training.fairness
            else []
        )
        if pairs:
            originals, counterfactuals, pair_weights = zip(*pairs)
            before, after = (
                _build_feature_matrix(pa.array(sentences), vocabulary)
                for sentences in (originals, counterfactuals)
            )
            flat_indices = np.concatenate(
                [rows * num_features + columns for rows, columns, _ in (before, after)]
            )
            deltas = np.concatenate([before[2], -after[2]])
            weights = np.array(pair_weights) * training.fairness / 2
            for label in (0, 1):
                yield _build_sparse_rows(
                    flat_indices,
                    deltas,
                    num_features,
                    np.full(len(pairs), label),
                    weights,
                )


def _generate_counterfactuals(
    texts: pa.Array, identity_terms
) -> Iterator[tuple[str, str, float]]:
    """Yield (sentence, counterfactual, weight) for each identity-term substitution. Weights sum to 1 per mention."""
    replacements_by_term = {}
    for terms in identity_terms:
        for term in terms[:-1]:
            replacements_by_term[term] = [other for other in terms if other != term]
    pattern = rf"(?i)\b({'|'.join(map(re.escape, replacements_by_term))})\b"
    for text in (
        texts.filter(pc.match_substring_regex(texts, pattern)).to_pylist()
        if replacements_by_term
        else ()
    ):
        for sentence in _SENTENCE_PATTERN.findall(text):
            for match in re.finditer(pattern, sentence, re.ASCII):
                replacements = replacements_by_term[match[0].lower()]
                for other in replacements:
                    yield sentence, sentence[: match.start()] + other + sentence[
                        match.end() :
                    ], 1 / len(replacements)


def _build_sparse_rows(
    flat_indices, values, num_features: int, labels: np.ndarray, weights: np.ndarray
) -> pa.RecordBatch:
    """Sum the values at each flat index (row * num_features + column) and group the non-zero entries by row."""
    flat_indices, inverse = np.unique(flat_indices, return_inverse=True)
    sums = np.bincount(inverse, values, len(flat_indices)).astype(float)
    rows, columns = np.divmod(flat_indices[sums != 0], num_features)
    offsets = rows.searchsorted(np.arange(len(labels) + 1))
    arrays = {
        "columns": list_array(columns.astype(np.int32), offsets),
        "values": list_array(sums[sums != 0], offsets),
    }
    return pa.record_batch(arrays | {"label": labels.astype(float), "weight": weights})
