"""Replay a snapshot through each streaming job in several batches, restarting the job between them."""

from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, get, isnotnull, lit

from towerlake.functions.uploads import parse_file_date
from towerlake.plans import repairs
from towerlake.schemas import DAILY_GRAIN, MEASUREMENT_KEY
from towerlake.sources import files
from towerlake.sources.lake import Lake
from towerlake.sources.scratch import checkpoint, temporary_folder
from towerlake.sources.snapshot import (
    create_empty_lake,
    create_lake_with_silver,
    read_table,
    restore_uploads,
)
from towerlake.streaming import alerts, deadlines, hourly, loads, rows, sessions
from towerlake.streaming.runner import replay


def stream_ingest_on_arrival(spark: SparkSession, snapshot: str) -> DataFrame:
    """Ingest uploads from the landing directory in two batches and return the daily gold table."""
    lake = create_empty_lake(spark)
    _deliver_in_waves(lake, snapshot)
    return lake.daily.read()


def stream_redelivery_to_gold(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build gold from bronze, ingest uploads that replace some days, and return gold with its previous counts."""
    lake = create_empty_lake(spark)
    lake.bronze.append(read_table(spark, snapshot, "bronze_rows"))
    repairs.rebuild(lake)
    previous_df = checkpoint(
        lake.daily.read().select(
            *DAILY_GRAIN, col("measurement_count").alias("previous_count")
        )
    )
    _deliver_in_waves(lake, snapshot)
    return (
        lake.daily.read()
        .join(previous_df, list(DAILY_GRAIN), "left")
        .fillna({"previous_count": 0})
    )


def stream_overdue_upload_alerts(
    spark: SparkSession,
    snapshot: str,
    first_date: date = date(2024, 4, 5),
    now: datetime = datetime(2024, 4, 28, 12, tzinfo=UTC),
) -> DataFrame:
    """Replay upload arrivals and return an alert for each day since ``first_date`` that was overdue by ``now``."""
    lake = create_empty_lake(spark)
    job = partial(deadlines.track_deadlines, first_date=first_date, clock=lambda: now)
    replay(read_table(spark, snapshot, "upload_files"), col("arrived_at"), lake, [job])
    return deadlines.get_overdue_table(lake).read().drop("run_month")


def stream_row_routing(spark: SparkSession, snapshot: str) -> DataFrame:
    """Route raw rows to the clean or quarantine sink and return row counts by upload, reason and destination."""
    lake = create_empty_lake(spark)
    raw_df = read_table(spark, snapshot, "bronze_rows")
    replay(raw_df, col("_ingested_at"), lake, [rows.route_clean, rows.route_rejected])
    clean_df, rejected_df = rows.read_routed_rows(lake)
    routed_df = clean_df.select(
        "_run_date", lit("").alias("_dq_reason"), lit("clean").alias("destination")
    ).union(rejected_df.select("_run_date", "_dq_reason", lit("quarantine")))
    return routed_df.groupBy(routed_df.columns).agg(count("*").alias("row_count"))


def stream_dedup_measurements(spark: SparkSession, snapshot: str) -> DataFrame:
    """Deduplicate a stream containing duplicate and redelivered rows, returning one valid row per measurement key."""
    lake = create_empty_lake(spark)
    replay(
        read_table(spark, snapshot, "bronze_rows"),
        col("_ingested_at"),
        lake,
        [rows.deduplicate],
    )
    df = (
        rows.unique_measurements(lake)
        .read()
        .withColumn("tower_id", col("tower_id").cast("int"))
    )
    return df.select(
        *MEASUREMENT_KEY,
        "event_date",
        "event_hour",
        "signal_strength",
        "data_volume_mb",
        "_run_date",
    )


def stream_hourly_metrics(spark: SparkSession, snapshot: str) -> DataFrame:
    """Update the hourly metrics incrementally as measurements arrive and return their final state."""
    lake = create_empty_lake(spark)
    replay(
        read_table(spark, snapshot, "silver_rows"),
        col("_ingested_at"),
        lake,
        [hourly.track_hourly_metrics],
    )
    return hourly.get_hourly_metrics_table(lake).read()


def stream_corrections_upsert(spark: SparkSession, snapshot: str) -> DataFrame:
    """Upsert corrections into silver as they arrive and return the corrected rows with their original volumes."""
    lake = create_lake_with_silver(spark, snapshot)
    replay(
        read_table(spark, snapshot, "late_corrections"),
        col("received_at"),
        lake,
        [loads.upsert_corrections],
    )
    corrected_df = lake.silver.read().filter(isnotnull("_correction_id"))
    return corrected_df.select(
        *MEASUREMENT_KEY,
        col("_correction_id").alias("correction_id"),
        col("_ingested_at").alias("received_at"),
        "signal_strength",
        "data_volume_mb",
        get("_superseded", 0)["data_volume_mb"].alias("original_volume_mb"),
    )


def stream_fail_alerts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Replay the validation log and return one alert per failed check and run, with its resolution time."""
    lake = create_empty_lake(spark)
    replay(
        read_table(spark, snapshot, "validation_log"),
        col("line_id"),
        lake,
        [alerts.track_alerts],
    )
    return alerts.get_alert_table(lake).read().drop("run_month")


def stream_tower_sessions(
    spark: SparkSession, snapshot: str, silence: timedelta = sessions.SESSION_GAP
) -> DataFrame:
    """Sessionize each tower's measurements and flag whether each session is open or has timed out."""
    lake = create_empty_lake(spark)
    job = partial(sessions.track_sessions, silence=silence)
    replay(read_table(spark, snapshot, "silver_rows"), col("_ingested_at"), lake, [job])
    return sessions.read_sessions(lake, silence)


def _deliver_in_waves(lake: Lake, snapshot: str) -> None:
    """Move uploads into the landing directory in two batches, restarting the ingestion stream between them.

    The first batch also sees the next day's upload as a zero-byte file, simulating an upload in progress.
    """
    spark = lake.spark
    is_daily = parse_file_date(col("file_name"), lake.settings.feed).isNotNull()
    uploads_df = read_table(spark, snapshot, "upload_files").orderBy(
        "arrived_at", "file_name"
    )
    arrivals = uploads_df.select("file_name", is_daily).collect()
    first_batch = arrivals[: len(arrivals) // 2]
    second_batch = arrivals[len(arrivals) // 2 :]
    with temporary_folder(spark, "outbox") as staging_dir:
        restore_uploads(spark, snapshot, staging_dir)
        single_files = {
            entry.name
            for entry in files.entries(spark, staging_dir)
            if entry.holds_data
        }
        if in_progress_file := next(
            (name for name, daily in second_batch if daily and name in single_files),
            None,
        ):
            files.write_text(spark, f"{lake.landing.path}/{in_progress_file}")
        for batch in (first_batch, second_batch):
            for name, _ in batch:
                files.move_path(
                    spark, f"{staging_dir}/{name}", f"{lake.landing.path}/{name}"
                )
            loads.ingest_on_arrival(lake).awaitTermination()
