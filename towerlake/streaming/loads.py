"""Streaming jobs that trigger batch loads as their input arrives."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from towerlake.plans import daily, notices, repairs
from towerlake.sources.lake import Lake
from towerlake.streaming.runner import start, create_heartbeat_stream


def ingest_on_arrival(lake: Lake, interval: str | None = None) -> StreamingQuery:
    """Poll the landing directory and load each new or redelivered upload through to gold, including late rows.

    Each batch compares the directory with the journal. Spark's file source is unsuitable because it reports each
    file name only once and ignores directory completion markers. Empty, misnamed and rejected uploads are recorded
    as notices without stopping the stream. An unexpected error fails the stream so that the batch is retried.
    """
    lake = Lake(lake.spark, replace(lake.settings, late_rows_in_gold=True))

    def ingest_pending(_heartbeat_df: DataFrame, _batch_id: int) -> None:
        notices.record_misnamed_files(lake)
        daily.require_no_error(lake, daily.catch_up(lake))

    return start(
        create_heartbeat_stream(lake.spark).writeStream.foreachBatch(ingest_pending),
        lake,
        "landing",
        interval,
    )


def upsert_corrections(
    corrections: DataFrame,
    lake: Lake,
    interval: str | None = None,
    refresh_gold: bool = False,
) -> StreamingQuery:
    """Upsert each batch of corrections into silver, and also update gold if ``refresh_gold`` is set."""
    merge_fn = repairs.apply_corrections if refresh_gold else repairs.merge_corrections

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_fn(lake, batch_df, delivery=f"stream-{batch_id}")

    return start(
        corrections.writeStream.foreachBatch(merge_batch), lake, "corrections", interval
    )
