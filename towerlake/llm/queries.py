"""Queries that run each operator on a corpus folder with production parameters and return easily compared results.

The folder contains ``documents``, ``labels``, ``benchmark`` and ``embeddings``, each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from towerlake.llm import (
    bpe,
    decontamination,
    fuzzy_lines,
    language_models,
    licences,
    lsh_forest,
    secret_scan,
    top_k,
    toxicity,
)
from towerlake.llm.frames import read_table

TOXICITY_THRESHOLD = 0.3


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find credential spans in each document, using the regex rules and formats learned from their matches."""
    docs = read_table(spark, folder, "documents")
    detections = secret_scan.find_secrets(
        docs, secret_scan.infer_formats(secret_scan.label_tokens(docs))
    )
    rule_kinds = [kind for kind, *_ in secret_scan.RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        _sha256(format_spans(filter_spans(*rule_kinds))).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def fuzzy_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", length("text").alias("chars_before")
    )
    return fuzzy_lines.dedup_lines(docs)


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the folder's labels, holding out a quarter of them."""
    labels = read_table(spark, folder, "labels").filter(~_in_fold(2, of=4))
    return toxicity.fit(read_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out of training."""
    scored = toxicity_model(spark, folder).score(read_table(spark, folder, "documents"))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _in_fold(2, of=4).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return lsh_forest.near_duplicate_components(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's log10 probability under PPM and word unigram models, both trained on 90% of the corpus."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(0, of=10)
    baseline = language_models.unigram_scores(docs, ~held_out).withColumnRenamed(
        "score", "base_score"
    )
    return baseline.join(language_models.ppm_scores(docs, ~held_out), "doc_id").select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences declared in each document and their most restrictive usage category."""
    return licences.find_licences(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(array_join(name, ",").alias(name) for name in ("sentences", "licences")),
        "usage",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that overlap a benchmark passage, and summarise the matching items."""
    docs = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return bpe.encode(
        read_table(spark, folder, "documents"), bpe.Vocabulary.load(), decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _sha256(col("decoded")).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every hundredth vector, excluding the vector itself."""
    vectors = read_table(spark, folder, "embeddings")
    return top_k.top_inner_products(vectors.filter(col("vec_id") % 100 == 0), vectors)


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership by the CRC32 of ``doc_id``, so other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string")) % of == fold


def _sha256(value: Column) -> Column:
    return sha2(value, 256)
