"""Five-stage pipeline from raw documents to token ids. Each stage consumes the previous stage's output.

A stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory with the labels and the benchmark.
All stages but the last preserve the columns of ``docs``, including extra columns with arbitrary names and values.

Texts are never truncated, ties are broken by the smallest ``doc_id``, and empty input produces empty output.
Near-deduplication keeps one copy of duplicate rows. Rows with a null ``doc_id`` bypass the filters and are not encoded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from towerlake.llm import bpe, decontamination, fuzzy_lines, lsh_forest, queries
from towerlake.llm.frames import qualified_columns, read_table, materialise


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are scored like any other text."""
    return queries.toxicity_model(spark, sf_dir).drop_toxic(
        docs, queries.TOXICITY_THRESHOLD
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one line from each group of similar lines and recompute ``n_chars``.

    Documents emptied by deduplication are dropped. Texts that were already null or blank are kept.
    """
    deduplicated_df = fuzzy_lines.remove_lines(
        docs, fuzzy_lines.repeated_lines(docs), drop_emptied=True
    )
    return deduplicated_df.select(
        qualified_columns(deduplicated_df, n_chars=length("text").cast("long"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. All texts without words are kept."""
    return lsh_forest.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote the benchmark, since the text around a quoted item often leaks its answer."""
    contamination = decontamination.find_contamination(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, contamination)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count and decoded ``text``. Null text is encoded as empty."""
    return bpe.encode(docs, bpe.Vocabulary.load(), decoded=True).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        col("decoded").cast("string").alias("text"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", dedup_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result as Parquet to the checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
