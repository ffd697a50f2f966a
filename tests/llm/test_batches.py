"""Tests for the batch and shard size limits that bound how much text a task holds in memory."""

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit, repeat

from towerlake.llm import frames
from towerlake.llm.shards import iter_shards

TEXT_BYTES = 100_000


def collect_batch_sizes(spark: SparkSession, n_texts: int) -> list[int]:
    def count_rows(batches):
        return (pa.record_batch({"rows": [batch.num_rows]}) for batch in batches)

    docs = spark.range(0, n_texts, 1, 1).select(
        repeat(lit("x"), TEXT_BYTES).alias("text")
    )
    return [
        row.rows for row in frames.map_batches(docs, count_rows, "rows long").collect()
    ]


def test_batch_size_is_bounded_for_long_texts(spark):
    sizes = collect_batch_sizes(spark.newSession(), 300)
    assert sum(sizes) == 300
    assert (max(sizes) - 1) * TEXT_BYTES <= frames.BATCH_BYTES


def test_respects_session_batch_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 5 * TEXT_BYTES)
    assert collect_batch_sizes(session, 12) == [5, 5, 2]


def test_shards_contain_each_text_once_and_last_row_overflow_adds_no_shard():
    def get_lengths_by_shard(*lengths: int) -> list[list[int]]:
        batch = pa.record_batch(
            {"text": pa.array(["x" * length for length in lengths], pa.string())}
        )
        return [
            list(map(len, shard["text"].to_pylist()))
            for shard in iter_shards([batch], 100)
        ]

    assert get_lengths_by_shard() == []
    assert get_lengths_by_shard(1000) == [[1000]]
    assert get_lengths_by_shard(40, 40, 40) == [[40, 40, 40]]
    assert get_lengths_by_shard(40, 40, 40, 40) == [[40, 40], [40, 40]]
