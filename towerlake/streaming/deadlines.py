"""Maintain alerts for expected uploads that miss their deadline. Notifications are left to downstream consumers."""

from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    isnotnull,
    lit,
    trunc,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from towerlake.functions.dates import timestamp_at_hour, delay_seconds
from towerlake.functions.uploads import parse_file_date
from towerlake.monitoring.timeliness import GRACE_HOURS, START_HOUR
from towerlake.sources.lake import Lake
from towerlake.sources.tables import Table
from towerlake.streaming.runner import start, get_stream_table, create_heartbeat_stream

Clock = Callable[[], datetime]

_ARRIVALS_SCHEMA = (
    "run_date date, arrived_at timestamp_ltz, has_bytes boolean, run_month date"
)
_ALERTS_SCHEMA = (
    "run_date date, deadline_at timestamp_ltz, status string, resolved_at timestamp_ltz, "
    "overdue_seconds long, run_month date"
)


def wall_clock() -> datetime:
    return datetime.now(UTC)


def get_overdue_table(lake: Lake) -> Table:
    """Return the table with one alert per overdue run date. ``status`` is ``missing``, ``zero_bytes`` or ``resolved``."""
    return get_stream_table(
        lake, "overdue_uploads", _ALERTS_SCHEMA, "run_month", summary=True
    )


def track_deadlines(
    arrivals: DataFrame,
    lake: Lake,
    first_date: date,
    clock: Clock = wall_clock,
    interval: str | None = None,
) -> StreamingQuery:
    """Track overdue uploads from an unordered stream of ``file_name``, ``arrived_at`` and ``header_line``.

    An upload is expected every day from ``first_date`` on. A heartbeat raises alerts even when no files arrive.
    """
    stream_df = arrivals.unionByName(
        create_heartbeat_stream(lake.spark), allowMissingColumns=True
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda df, _: update_overdue_alerts(lake, df, first_date, clock())
    )
    return start(writer, lake, "overdue_uploads", interval)


def watch_deadlines(
    lake: Lake, first_date: date, interval: str | None = None
) -> StreamingQuery:
    """Maintain the same alerts as ``track_deadlines`` by listing the lake's landing directory on every trigger."""

    def process_batch(_heartbeat_df: DataFrame, _batch_id: int) -> None:
        update_overdue_alerts(lake, lake.landing.listing(), first_date, wall_clock())

    return start(
        create_heartbeat_stream(lake.spark).writeStream.foreachBatch(process_batch),
        lake,
        "landing_deadlines",
        interval,
    )


def update_overdue_alerts(
    lake: Lake, arrivals: DataFrame, first_date: date, now: datetime
) -> None:
    """Record new arrivals and recompute the alerts as of ``now``. Both tables hold roughly one row per day."""
    run_date = col("run_date")
    arrived_at = col("arrived_at")
    month = trunc("run_date", "month")
    history_table = get_stream_table(
        lake, "upload_arrivals", _ARRIVALS_SCHEMA, "run_month", summary=True
    )
    dated_df = arrivals.withColumn(
        "run_date", parse_file_date(col("file_name"), lake.settings.feed)
    )
    daily_df = (
        dated_df.select(run_date, arrived_at, isnotnull("header_line"), month)
        .toDF(*history_table.schema.names)
        .dropna()
    )
    history_table.append(daily_df.subtract(history_table.read()))

    by_date = history_table.read().filter(arrived_at <= now).groupBy("run_date")
    uploads_df = by_date.agg(
        F.min(when(col("has_bytes"), arrived_at)).alias("resolved_at"),
        count("*").alias("files"),
    )
    day_offsets_df = lake.spark.range(
        0, (now.astimezone(UTC).date() - first_date).days, numPartitions=1
    )
    expected_df = day_offsets_df.select(
        date_add(lit(first_date), col("id").cast("int")).alias("run_date")
    )

    deadline = timestamp_at_hour(run_date, START_HOUR + GRACE_HOURS)
    end_time = coalesce("resolved_at", lit(now))
    status = (
        when(isnotnull("resolved_at"), "resolved")
        .when(col("files") > 0, "zero_bytes")
        .otherwise("missing")
    )
    overdue_df = expected_df.join(uploads_df, "run_date", "left").filter(
        end_time > deadline
    )
    alert_columns = {
        "deadline_at": deadline,
        "status": status,
        "overdue_seconds": delay_seconds(end_time, deadline),
    }
    alert_table = get_overdue_table(lake)
    alert_table.replace(
        overdue_df.withColumns(alert_columns | {"run_month": month}),
        alert_table.partitions(),
    )
