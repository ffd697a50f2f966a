"""Timeliness and SLA checks for upload arrival and gold publication."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    trunc,
    unix_seconds,
    when,
)

from towerlake.functions.dates import timestamp_at_hour, delay_seconds, utc_date
from towerlake.functions.uploads import parse_file_date, is_blank
from towerlake.operators.series import fill_calendar
from towerlake.settings import Feed

# A run starts at 06:00 UTC on the day after its run date and has a four-hour grace period.
START_HOUR = 24 + 6
GRACE_HOURS = 4


def audit_arrivals(
    upload_files: DataFrame,
    upload_lines: DataFrame,
    feed: Feed = Feed(),
    grace_hours: int = GRACE_HOURS,
    through: date | None = None,
) -> DataFrame:
    """Classify each day from the first upload to the last as missing, empty, on time, delayed or overdue.

    If ``through`` is set, uploads are expected up to that date, so a feed that has stopped is reported as missing.
    """
    line_counts = (
        upload_lines.filter(~is_blank(col("line_text")))
        .groupBy("file_name")
        .agg(count("*").alias("data_lines"))
    )
    uploads = (
        upload_files.withColumn("run_date", parse_file_date(col("file_name"), feed))
        .filter(isnotnull("run_date"))
        .join(line_counts, "file_name", "left")
        .fillna({"data_lines": 0})
    )
    run_date = col("run_date")
    arrived_at = col("arrived_at")
    scheduled_start = timestamp_at_hour(run_date, START_HOUR)
    status = (
        when(isnull("file_name"), "missing")
        .when(isnull("header_line") | (col("data_lines") == 0), "empty")
        .when(arrived_at <= scheduled_start, "on_time")
        .when(
            arrived_at <= timestamp_at_hour(run_date, START_HOUR + grace_hours),
            "delayed",
        )
        .otherwise("overdue")
    )
    wait_seconds = delay_seconds(arrived_at, scheduled_start).alias("wait_seconds")
    expected_uploads = fill_calendar(uploads, "run_date", through=lit(through))
    return expected_uploads.select(
        run_date, status.alias("status"), arrived_at, wait_seconds, "data_lines"
    )


def audit_publication_times(
    task_runs: DataFrame, grace_hours: int = GRACE_HOURS
) -> DataFrame:
    """Return the first gold publication time, SLA status and task failures for each run date."""
    is_failed = col("outcome") == "failed"
    is_published = (col("task_name") == "build_gold") & (col("outcome") == "success")
    first_failure = F.min(
        when(is_failed, struct("started_at", "task_run_id", "task_name"))
    )
    runs = task_runs.groupBy("run_date").agg(
        F.min(when(is_published, col("ended_at"))).alias("published_at"),
        count_if(is_failed).alias("failed_tries"),
        first_failure["task_name"].alias("first_failed_task"),
    )
    published_at = col("published_at")
    deadline = timestamp_at_hour(col("run_date"), START_HOUR + grace_hours)
    status = (
        when(published_at <= deadline, "met")
        .when(published_at > deadline, "late")
        .otherwise("unpublished")
    )
    return fill_calendar(runs, "run_date").select(
        "run_date",
        published_at,
        status.alias("status"),
        delay_seconds(published_at, deadline).alias("seconds_late"),
        coalesce("failed_tries", lit(0)).alias("failed_tries"),
        "first_failed_task",
    )


def summarize_retry_outcomes(task_runs: DataFrame) -> DataFrame:
    """Count the runs per month and task that succeeded on the first try, after a retry or not at all."""
    is_success = col("outcome") == "success"
    runs = task_runs.groupBy("run_date", "task_name").agg(
        count_if(col("outcome") == "failed").alias("failures"),
        min_by(is_success, struct("try_number", "task_run_id")).alias("at_once"),
        bool_or(is_success).alias("at_all"),
    )
    return runs.groupBy(trunc("run_date", "month").alias("run_month"), "task_name").agg(
        count("*").alias("runs"),
        count_if("at_once").alias("first_try_runs"),
        count_if(col("at_all") & ~col("at_once")).alias("rescued_runs"),
        count_if(~col("at_all")).alias("lost_runs"),
        F.sum("failures").alias("failed_tries"),
    )


def compute_completeness_by_lag(silver: DataFrame) -> DataFrame:
    """Return the row count, volume and cumulative fraction of rows per event date and ingestion lag in days."""
    lag_days = datediff(utc_date(unix_seconds("_ingested_at")), "event_date").alias(
        "days_after"
    )
    arrivals = silver.groupBy("event_date", lag_days).agg(
        count("*").alias("row_count"), F.sum("data_volume_mb").alias("volume_mb")
    )
    window = Window.partitionBy("event_date")
    row_sum = F.sum("row_count")
    return arrivals.withColumn(
        "known_share", row_sum.over(window.orderBy("days_after")) / row_sum.over(window)
    )
