"""Maintain an alert table from the validation log. Notifications are left to downstream consumers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, trunc, when
from pyspark.sql.streaming import StreamingQuery

from towerlake.sources.event_log import extract_events
from towerlake.sources.lake import Lake
from towerlake.sources.scratch import checkpoint
from towerlake.sources.tables import Table, collect_distinct_dates
from towerlake.streaming.runner import start, get_stream_table

# The last check of a run. It is logged only after every quality gate has passed.
FINAL_CHECK = "volume_anomaly_zscore"

_MILESTONES_SCHEMA = "run_date date, check_name string, failed boolean, logged_at timestamp_ltz, run_month date"
_ALERTS_SCHEMA = (
    "run_date date, check_name string, failures long, first_failed_at timestamp_ltz, "
    "last_failed_at timestamp_ltz, resolved_at timestamp_ltz, run_month date"
)


def get_alert_table(lake: Lake) -> Table:
    """Return the table maintained by ``track_alerts``."""
    return get_stream_table(lake, "alerts", _ALERTS_SCHEMA, "run_month", summary=True)


def track_alerts(
    lines: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Maintain one alert per failed check and run, and resolve it when a later attempt succeeds.

    Malformed lines are skipped and duplicate lines count once. Only failures and run completions are stored,
    which amounts to a few rows per day.
    """
    is_failed = (col("status") == "FAIL").alias("failed")
    events_df = extract_events(lines).select(
        "run_date", "check_name", is_failed, "logged_at"
    )
    milestones_df = events_df.filter(col("failed") | (col("check_name") == FINAL_CHECK))
    writer = milestones_df.writeStream.foreachBatch(
        lambda batch_df, _: update_alerts(lake, batch_df)
    )
    return start(writer, lake, "alerts", interval)


def update_alerts(lake: Lake, batch_df: DataFrame) -> None:
    """Merge a batch's failures and completions into the history table and recompute alerts for the affected months."""
    history_table = get_stream_table(
        lake, "run_milestones", _MILESTONES_SCHEMA, "run_month", summary=True
    )
    batch_df = checkpoint(batch_df.withColumn("run_month", trunc("run_date", "month")))
    months = collect_distinct_dates(batch_df, "run_month")
    history_table.rewrite(
        months, lambda existing_df: existing_df.unionByName(batch_df).distinct()
    )
    milestones_df = history_table.read(months)

    grouped_failures = milestones_df.filter("failed").groupBy(
        "run_month", "run_date", "check_name"
    )
    failures_df = grouped_failures.agg(
        count_distinct("logged_at").alias("failures"),
        F.min("logged_at").alias("first_failed_at"),
        F.max("logged_at").alias("last_failed_at"),
    )
    completions_df = milestones_df.filter(col("check_name") == FINAL_CHECK).select(
        "run_date", "logged_at"
    )
    resolved_at = F.min(
        when(col("logged_at") > col("last_failed_at"), col("logged_at"))
    )
    grouped_alerts = failures_df.join(completions_df, "run_date", "left").groupBy(
        failures_df.columns
    )
    get_alert_table(lake).replace(grouped_alerts.agg(resolved_at.alias("resolved_at")))
