"""Monitoring reports that run against a snapshot or a live lake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from towerlake.monitoring import timeliness, trends
from towerlake.monitoring.event_table import load_events
from towerlake.sources.event_log import extract_events
from towerlake.sources.snapshot import (
    Source,
    create_empty_lake,
    get_feed,
    read_table,
    restore_logs,
)


def upload_arrival_audit(
    spark: SparkSession, source: Source, through: date | None = None
) -> DataFrame:
    """Report each expected upload as missing, empty, on time or late, up to the last upload or ``through``."""
    upload_files, upload_lines = (
        read_table(spark, source, name) for name in ("upload_files", "upload_lines")
    )
    return timeliness.audit_arrivals(
        upload_files, upload_lines, get_feed(source), through=through
    )


def gold_publish_sla(
    spark: SparkSession, source: Source, grace_hours: int = timeliness.GRACE_HOURS
) -> DataFrame:
    """Report whether gold was published within the SLA for each run date."""
    return timeliness.audit_publication_times(
        read_table(spark, source, "task_runs"), grace_hours
    )


def task_reliability(spark: SparkSession, source: Source) -> DataFrame:
    """Count the runs per month and task that succeeded on the first try, after a retry or not at all."""
    return timeliness.summarize_retry_outcomes(read_table(spark, source, "task_runs"))


def late_row_settling(spark: SparkSession, source: Source) -> DataFrame:
    """Report each date's completeness by ingestion lag, to show when its metrics can be considered final."""
    return timeliness.compute_completeness_by_lag(
        read_table(spark, source, "silver_rows")
    )


def validation_log_load(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load the log files into the typed event table, quarantining malformed lines, and return that table."""
    lake = create_empty_lake(spark)
    restore_logs(spark, snapshot, lake.log_folder)
    events, _ = load_events(lake)
    return events.drop("attempt")


def rejected_fraction_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the daily fraction of rejected rows with its trailing 7-day and 28-day values."""
    return trends.compute_rejected_fractions(
        extract_events(read_table(spark, source, "validation_log"))
    )


def warn_rate_spikes(spark: SparkSession, source: Source) -> DataFrame:
    """Flag run dates whose warning rate spikes relative to the previous 7 days."""
    return trends.compute_warning_rates(
        extract_events(read_table(spark, source, "validation_log"))
    )
