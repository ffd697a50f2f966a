"""Incrementally sessionize a stream of silver rows into periods of continuous reporting per tower."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    greatest,
    lit,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from towerlake.functions.dates import MIN_EPOCH_SECONDS, utc_date
from towerlake.operators.skew import fits_broadcast, prefilter_rows
from towerlake.sources.lake import Lake
from towerlake.sources.scratch import checkpoint
from towerlake.sources.tables import Table, collect_distinct_dates
from towerlake.sources.task_sizes import enough_tasks
from towerlake.streaming.runner import start, get_stream_table

SESSION_GAP = timedelta(hours=6)

_SESSION_KEY = ["tower_id", "started_at"]
_SESSIONS_SCHEMA = (
    "tower_id long, started_at timestamp_ltz, last_seen_at timestamp_ltz, "
    "measurement_count long, volume_mb double, batch long, last_seen_date date"
)


def track_sessions(
    silver: DataFrame,
    lake: Lake,
    interval: str | None = None,
    silence: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Open, extend and merge sessions as rows arrive in any order. A gap longer than ``silence`` ends a session."""
    writer = silver.writeStream.foreachBatch(
        lambda df, batch_id: update_sessions(lake, df, batch_id, silence)
    )
    return start(writer, lake, "tower_sessions", interval)


def read_sessions(lake: Lake, silence: timedelta = SESSION_GAP) -> DataFrame:
    """Read the sessions. ``is_open`` flags those last seen within ``silence`` of the latest event from any tower."""
    sessions_df = _get_session_table(lake).read().drop("batch", "last_seen_date")
    max_event_time = sessions_df.agg(F.max("last_seen_at")).scalar()
    idle_seconds = unix_seconds(max_event_time) - unix_seconds("last_seen_at")
    return sessions_df.withColumn("is_open", idle_seconds <= silence.total_seconds())


def update_sessions(
    lake: Lake, batch_df: DataFrame, batch_id: int, silence: timedelta = SESSION_GAP
) -> None:
    """Merge a batch into the sessions within ``silence`` of its rows, rewriting only the affected date partitions.

    Each session stores the ID of the last batch that wrote it, so a retried batch is not double-counted.
    """
    table = _get_session_table(lake)
    gap_seconds = silence.total_seconds()
    with enough_tasks(batch_df.sparkSession, batch_df.count()):
        incoming_df = checkpoint(
            _merge_sessions(_build_partial_sessions(batch_df, gap_seconds), gap_seconds)
        )
    bounds_df = incoming_df.select(
        "tower_id",
        greatest(
            unix_seconds("started_at") - gap_seconds, lit(MIN_EPOCH_SECONDS)
        ).alias("earliest"),
        (unix_seconds("last_seen_at") + gap_seconds).alias("latest"),
    )
    min_date = bounds_df.agg(utc_date(F.min("earliest")).cast("string")).first()[0]
    if min_date is None:
        return
    table.recover()
    candidates_df = table.read(date for date in table.partitions() if date >= min_date)
    if not candidates_df.filter(col("batch") == batch_id).isEmpty():
        return

    overlaps = (unix_seconds("last_seen_at") >= col("earliest")) & (
        unix_seconds("started_at") <= col("latest")
    )
    matched_df = (
        prefilter_rows(candidates_df, bounds_df, col("tower_id"))
        .join(bounds_df, "tower_id")
        .filter(overlaps)
    )
    affected_df = checkpoint(matched_df.select(incoming_df.columns).distinct())
    merged_df = checkpoint(
        _merge_sessions(affected_df.union(incoming_df), gap_seconds).withColumn(
            "batch", lit(batch_id)
        )
    )

    def upsert_sessions(existing_df: DataFrame) -> DataFrame:
        stale_keys_df = affected_df.select(*_SESSION_KEY)
        stale_keys_df = (
            broadcast(stale_keys_df) if fits_broadcast(stale_keys_df) else stale_keys_df
        )
        return existing_df.join(stale_keys_df, _SESSION_KEY, "left_anti").unionByName(
            merged_df
        )

    table.rewrite(
        collect_distinct_dates(
            affected_df.unionByName(merged_df.drop("batch")), "last_seen_date"
        ),
        upsert_sessions,
    )


def _get_session_table(lake: Lake) -> Table:
    return get_stream_table(lake, "tower_sessions", _SESSIONS_SCHEMA, "last_seen_date")


def _build_partial_sessions(df: DataFrame, gap_seconds: float) -> DataFrame:
    """Pre-aggregate by tower and ``gap_seconds`` time bucket to reduce skew. Rows in a bucket always share a session."""
    time_bucket = floor(unix_seconds("event_ts") / gap_seconds).alias("slot")
    partial_sessions_df = df.groupBy("tower_id", time_bucket).agg(
        F.min("event_ts").alias("started_at"),
        F.max("event_ts").alias("last_seen_at"),
        count("*").alias("measurement_count"),
        F.sum("data_volume_mb").alias("volume_mb"),
    )
    return partial_sessions_df.drop("slot")


def _merge_sessions(sessions_df: DataFrame, gap_seconds: float) -> DataFrame:
    tower_window = Window.partitionBy("tower_id").orderBy("started_at", "last_seen_at")
    previous_end = F.max("last_seen_at").over(
        tower_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = (
        unix_seconds("started_at") - unix_seconds(previous_end) <= gap_seconds
    )
    return (
        sessions_df.withColumn(
            "opens", when(is_continuation, None).otherwise(col("started_at"))
        )
        .withColumn("started_at", F.max("opens").over(tower_window))
        .groupBy("tower_id", "started_at")
        .agg(
            F.max("last_seen_at").alias("last_seen_at"),
            F.sum("measurement_count").alias("measurement_count"),
            F.sum("volume_mb").alias("volume_mb"),
        )
        .withColumn("last_seen_date", utc_date(unix_seconds("last_seen_at")))
    )
