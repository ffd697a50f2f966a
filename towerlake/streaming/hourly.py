"""Incrementally aggregate hourly regional metrics from a stream of silver rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date, when
from pyspark.sql.streaming import StreamingQuery

from towerlake.operators.metrics import metrics_from_subtotals, subtotal_aggregates
from towerlake.schemas import HOURLY, HOURLY_GRAIN
from towerlake.sources.lake import Lake
from towerlake.sources.tables import Table
from towerlake.sources.task_sizes import enough_tasks
from towerlake.streaming.runner import start, get_stream_table

BATCHES_PER_FOLD = 32

_TOWER_HOUR_GRAIN = [*HOURLY_GRAIN, "tower_id"]
_SUBTOTALS_SCHEMA = (
    "event_date date, batch long, event_hour int, region string, tower_id long, "
    "volume double, signal_millionths double, measurements long, anomalies long"
)


def get_hourly_metrics_table(lake: Lake) -> Table:
    """Return the table maintained by ``track_hourly_metrics``."""
    return get_stream_table(lake, "hourly_metrics", HOURLY, "event_date", summary=True)


def track_hourly_metrics(
    silver: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Update metrics for the hours in each batch, including late-arriving data, with exact distinct tower counts."""
    writer = silver.writeStream.foreachBatch(
        lambda batch_df, batch_id: update_hourly_metrics(lake, batch_df, batch_id)
    )
    return start(writer, lake, "hourly_metrics", interval)


def update_hourly_metrics(lake: Lake, batch_df: DataFrame, batch_id: int) -> None:
    """Append the batch's subtotals per hour and tower, then recompute the affected hours from all stored subtotals.

    Subtotals are tagged with the batch ID, so a retried batch appends only the missing ones. Earlier batches are
    compacted periodically to keep each date partition at a few files and about one row per hour and tower.
    """
    metrics_table = get_hourly_metrics_table(lake)
    subtotals_table = get_stream_table(
        lake, "tower_hours", _SUBTOTALS_SCHEMA, "event_date"
    )
    epoch_hour = unix_date("event_date") * 24 + col("event_hour")
    counts_df = batch_df.groupBy("event_date", "event_hour").count()
    hour_counts = counts_df.select(
        col("event_date").cast("string"), epoch_hour, "count"
    ).collect()
    event_dates = {date for date, _, _ in hour_counts}
    is_affected = epoch_hour.isin([hour for _, hour, _ in hour_counts])

    written_df = subtotals_table.read(event_dates).filter(col("batch") == batch_id)
    new_df = (
        batch_df.groupBy(*_TOWER_HOUR_GRAIN)
        .agg(*subtotal_aggregates())
        .join(written_df, _TOWER_HOUR_GRAIN, "left_anti")
    )
    with enough_tasks(
        batch_df.sparkSession, sum(row_count for _, _, row_count in hour_counts)
    ):
        subtotals_table.append(new_df.withColumn("batch", lit(batch_id)))

    with enough_tasks(lake.spark, subtotals_table.read(event_dates).count()):
        if (batch_id + 1) % BATCHES_PER_FOLD == 0:
            subtotals_table.rewrite(
                event_dates, lambda df: _compact_subtotals(df, batch_id)
            )
        metrics_df = (
            subtotals_table.read(event_dates)
            .filter(is_affected)
            .groupBy(*HOURLY_GRAIN)
            .agg(*metrics_from_subtotals())
        )
        metrics_table.rewrite(
            event_dates,
            lambda df: df.filter(~is_affected).unionByName(
                metrics_df.select(HOURLY.names)
            ),
        )


def _compact_subtotals(subtotals_df: DataFrame, batch_id: int) -> DataFrame:
    """Sum the subtotals of earlier batches. The current batch stays separate because only it can still be retried."""
    current_batch = when(col("batch") == batch_id, col("batch")).alias("batch")
    sums = (
        F.sum(name).alias(name)
        for name in subtotals_df.columns
        if name not in (*_TOWER_HOUR_GRAIN, "batch")
    )
    return subtotals_df.groupBy(*_TOWER_HOUR_GRAIN, current_batch).agg(*sums)
