"""Publish the hourly and daily gold tables and their CSV reports.

Each event date has one aggregation scope. By default its metrics cover only that day's upload, so they are stable
once published. A repair or refresh permanently widens the scope to all silver rows for that date. The scope is
recorded in the journal and respected by reruns, withdrawals and the staleness audit.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull

from towerlake.operators.metrics import (
    aggregate_daily_metrics,
    aggregate_hourly_and_daily,
)
from towerlake.operators.versions import get_original_upload_rows
from towerlake.plans.concurrency import run_concurrently
from towerlake.run_dates import to_event_date
from towerlake.schemas import DAILY_GRAIN
from towerlake.sources.journal import JournalEntry, State, Task
from towerlake.sources.lake import Lake
from towerlake.sources.reports import list_report_dates, write_reports
from towerlake.sources.scratch import checkpoint
from towerlake.sources.task_sizes import enough_tasks

# Published metrics are rounded to two decimals, and summation order can change the last digit.
_ROUNDING_TOLERANCE = 0.015


def publish(lake: Lake, run_dates: Collection[str]) -> dict[str, State]:
    """Publish the hourly and daily tables and reports for runs accepted into silver. Other runs are skipped.

    If ``late_rows_in_gold`` is enabled, the scope of every event date affected by the uploads is widened first.
    """
    states = dict.fromkeys(run_dates, State.MISSING) | lake.journal.states(run_dates)
    ready_dates = [
        run_date
        for run_date, state in states.items()
        if state in (State.ACCEPTED, State.PUBLISHED)
    ]
    if lake.settings.late_rows_in_gold:
        lake.journal.widen(lake.journal.event_dates(ready_dates))
    refresh_for_uploads(
        lake, ready_dates, report=[to_event_date(run_date) for run_date in ready_dates]
    )
    return states | lake.journal.record(
        Task.GOLD, [JournalEntry(run_date, State.PUBLISHED) for run_date in ready_dates]
    )


def refresh_for_uploads(
    lake: Lake, run_dates: Collection[str], report: Collection[str] = ()
) -> None:
    """Recompute event dates whose scope includes rows from these uploads: the upload dates and widened dates."""
    widened_dates = lake.journal.widened_dates()
    dates_in_scope = widened_dates.union(map(to_event_date, run_dates))
    _recompute(
        lake,
        dates_in_scope.intersection(lake.journal.event_dates(run_dates)),
        widened_dates,
        report,
    )


def refresh(
    lake: Lake, event_dates: Collection[str], report: Collection[str] = ()
) -> None:
    """Widen the scope of these dates and recompute them in both gold tables, dropping dates with no rows.

    Reports are exported for the dates in ``report``, and existing reports for recomputed dates are regenerated.
    """
    lake.journal.widen(event_dates)
    _recompute(lake, set(event_dates), set(event_dates), report)


def export_reports(lake: Lake, event_dates: Collection[str]) -> None:
    """Write or overwrite the hourly and daily CSV reports for these dates from the gold tables."""
    if event_dates:
        run_concurrently(
            lake.spark,
            lambda: write_reports(lake.hourly, event_dates, lake.reports_folder),
            lambda: write_reports(lake.daily, event_dates, lake.reports_folder),
        )


def find_stale_metrics(
    lake: Lake, event_dates: Collection[str] | None = None, *, all_rows: bool = False
) -> DataFrame:
    """Return daily metrics whose ``published`` value differs from the ``current`` value computed from silver.

    Gold becomes stale when replayed rows or streamed corrections update only silver. Each of ``event_dates``
    (default: all) is checked within its scope. With ``all_rows``, it is compared with what a refresh would
    publish, including late-arriving rows.
    """
    dates = (
        {*lake.silver.partitions(), *lake.daily.partitions()}
        if event_dates is None
        else set(event_dates)
    )
    rows_in_scope = _read_rows_in_scope(
        lake, dates, dates if all_rows else lake.journal.widened_dates()
    )

    def unpivot_metrics(summary: DataFrame, value_column: str) -> DataFrame:
        return summary.unpivot(list(DAILY_GRAIN), None, "figure", value_column)

    published = unpivot_metrics(lake.daily.read(event_dates), "published")
    with enough_tasks(lake.spark, lake.silver.read(dates).count()):
        current = unpivot_metrics(
            checkpoint(aggregate_daily_metrics(rows_in_scope)), "current"
        )
    difference = F.abs(col("published") - col("current"))
    comparison = published.join(current, [*DAILY_GRAIN, "figure"], "full")
    return comparison.filter(difference.isNull() | (difference > _ROUNDING_TOLERANCE))


def _read_rows_in_scope(
    lake: Lake, event_dates: set[str], widened_dates: set[str]
) -> DataFrame:
    original_rows = get_original_upload_rows(
        lake.silver.read(event_dates - widened_dates)
    )
    return lake.silver.read(event_dates & widened_dates).unionByName(original_rows)


def _recompute(
    lake: Lake, event_dates: set[str], widened_dates: set[str], report: Collection[str]
) -> None:
    metrics = checkpoint(
        aggregate_hourly_and_daily(
            _read_rows_in_scope(lake, event_dates, widened_dates)
        )
    )
    run_concurrently(
        lake.spark,
        lambda: lake.hourly.replace(
            metrics.filter(isnotnull("event_hour")), event_dates
        ),
        lambda: lake.daily.replace(metrics.filter(isnull("event_hour")), event_dates),
    )
    stale_report_dates = event_dates.intersection(
        list_report_dates(lake.spark, lake.reports_folder)
    )
    export_reports(lake, sorted(stale_report_dates.union(report)))
