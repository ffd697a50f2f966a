"""Incrementally maintain token totals by source, language and tokenizer version from batches of changes.

Each batch is committed as signed entries (deltas): a change retracts the current count for its document and
tokenizer, then adds the new count unless it is a delete. The new totals are the previous totals plus those entries,
so no text is counted twice and unchanged documents are never re-aggregated.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from towerlake.llm import frames
from towerlake.llm.bpe import Encoder, Vocabulary
from towerlake.sources import files
from towerlake.sources.scratch import create_scratch_folder, spill

_KEY_COLUMNS = ["doc_id", "tokenizer"]
_GROUP_COLUMNS = ["source", "lang", "tokenizer"]
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs long, n_tokens long"
)
_ENTRIES_SCHEMA = f"doc_id long, {_TOTALS_SCHEMA}"
_COMMITTED = "_COMMITTED"
# tiktoken overflows its stack on a million consecutive whitespace characters. Our fallback encoder gives the same ids.
_MAX_TIKTOKEN_LENGTH = 500_000


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return a ledger change record per row: ``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``n_tokens``.

    A null or empty text has zero tokens. Texts are never truncated.
    """
    fallback_encoder = Encoder(vocabulary)

    def add_token_counts(batches) -> Iterator[pa.RecordBatch]:
        ranks = vocabulary.ranks()
        encoding = tiktoken.Encoding(
            "own", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
        )

        def encode(text: str):
            return (
                encoding.encode_ordinary(text)
                if len(text) < _MAX_TIKTOKEN_LENGTH
                else fallback_encoder.ids(pa.array([text]))[0]
            )

        for batch in batches:
            counts = pa.array(
                (len(encode(text.as_py())) for text in batch["text"]), pa.int64()
            )
            yield batch.drop_columns("text").append_column("n_tokens", counts)

    texts = frames.select_texts(
        docs, col("source").cast("string"), col("lang").cast("string")
    )
    token_counts = frames.map_batches(
        texts,
        add_token_counts,
        "doc_id long, source string, lang string, n_tokens long",
    )
    return token_counts.select(
        "doc_id", "source", "lang", lit(vocabulary.name).alias("tokenizer"), "n_tokens"
    )


@dataclass(frozen=True)
class TokenLedger:
    """A ledger stored as one subfolder per batch, containing the batch's signed entries and the resulting totals.

    Each commit attempt writes to a new folder, which becomes visible only once the batch's commit marker points to
    it. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str

    def commit(self, changes: DataFrame, batch_id: int) -> bool:
        """Commit a batch, or return False if already committed. Works with ``foreachBatch``; ids must increase.

        ``changes`` has ``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``n_tokens``. Each row upserts the count
        for its (``doc_id``, ``tokenizer``) key, or deletes it if ``n_tokens`` is null. For duplicate keys in a batch,
        a delete takes precedence, then the largest count. Rows with a null key column are ignored, as are deletes
        of unknown keys. A null source or language forms its own group. Other columns are ignored, and an empty
        batch is committed without changing any total.
        """
        committed_ids = self.batches()
        if batch_id in committed_ids:
            return False
        if batch_id < max(committed_ids, default=0):
            raise ValueError(
                f"batch {batch_id} comes after batch {max(committed_ids, default=0)}"
            )
        attempt_path = create_scratch_folder(
            self.spark, "attempt", self._folder(batch_id)
        )
        entries = spill(
            self._signed_entries(changes, committed_ids), f"{attempt_path}/entries"
        )
        _sum_signed_entries(
            self.totals().union(entries.drop("doc_id")), _GROUP_COLUMNS
        ).write.parquet(f"{attempt_path}/totals")
        files.write_text(
            self.spark, f"{attempt_path}/{_COMMITTED}", attempt_path.rpartition("/")[2]
        )
        files.move_path(
            self.spark,
            f"{attempt_path}/{_COMMITTED}",
            f"{self._folder(batch_id)}/{_COMMITTED}",
        )
        return True

    def totals(self, as_of: int | None = None) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` for each non-empty group, after the latest batch up to ``as_of``."""
        batch_ids = [
            batch_id
            for batch_id in self.batches()
            if as_of is None or batch_id <= as_of
        ]
        return self._read(_TOTALS_SCHEMA, "totals", batch_ids[-1:])

    def batches(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        names = (
            name
            for name in files.names(self.spark, self.path)
            if name.startswith("batch-")
        )
        batch_ids = sorted(int(name.removeprefix("batch-")) for name in names)
        return [
            batch_id
            for batch_id in batch_ids
            if files.exists(self.spark, f"{self._folder(batch_id)}/{_COMMITTED}")
        ]

    def _signed_entries(
        self, changes: DataFrame, committed_ids: list[int]
    ) -> DataFrame:
        group_cols = (col(name).cast("string") for name in _GROUP_COLUMNS)
        valid_changes = changes.select(
            col("doc_id").cast("long"), *group_cols, col("n_tokens").cast("long")
        ).dropna(subset=_KEY_COLUMNS)
        top_change = F.max(
            struct(
                col("n_tokens").isNull().alias("deleted"), "n_tokens", "source", "lang"
            )
        )
        deduplicated = frames.materialise(
            valid_changes.groupBy(*_KEY_COLUMNS)
            .agg(top_change.alias("change"))
            .select(*_KEY_COLUMNS, "change.*")
        )

        # The id range is pushed down to the scan, so Parquet statistics let a batch of new documents skip old entries.
        in_range = col("doc_id").between(
            *deduplicated.agg(F.min("doc_id"), F.max("doc_id")).first()
        )
        existing_entries = self._read(_ENTRIES_SCHEMA, "entries", committed_ids).filter(
            in_range
        )
        history = existing_entries.join(
            frames.broadcast_if_small(deduplicated.select(*_KEY_COLUMNS)), _KEY_COLUMNS
        )
        retractions = history.select(
            "doc_id", *_GROUP_COLUMNS, -col("n_docs"), -col("n_tokens")
        )
        upserts = deduplicated.filter(~col("deleted")).select(
            "doc_id", *_GROUP_COLUMNS, lit(1).alias("n_docs"), "n_tokens"
        )
        return _sum_signed_entries(
            upserts.union(retractions), ["doc_id", *_GROUP_COLUMNS]
        )

    def _read(self, schema: str, subfolder: str, batch_ids: list[int]) -> DataFrame:
        if not batch_ids:
            return self.spark.createDataFrame([], schema).limit(0)
        folders = map(self._folder, batch_ids)
        attempt_paths = (
            f"{folder}/{files.first_line(self.spark, f'{folder}/{_COMMITTED}')}"
            for folder in folders
        )
        return self.spark.read.schema(schema).parquet(
            *(f"{path}/{subfolder}" for path in attempt_paths)
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch-{batch_id}"


def _sum_signed_entries(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Sum signed entries by ``keys`` and drop groups that net to zero."""
    sums = entries.groupBy(*keys).agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
    return sums.filter((col("n_docs") != 0) | (col("n_tokens") != 0))
