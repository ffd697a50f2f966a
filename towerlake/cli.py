"""Command-line interface with one subcommand per scheduled or manual job.

Exits with status 1 if a run did not succeed or a check failed, so that the scheduler can raise an alert.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame

from towerlake import run_dates
from towerlake.analytics import queries as analytics
from towerlake.analytics.dashboard import preview_reports
from towerlake.models import queries as models
from towerlake.monitoring import queries as monitoring
from towerlake.monitoring.event_table import load_events
from towerlake.plans import compaction, daily, gold, history, repairs, silver
from towerlake.quality import queries as quality
from towerlake.session import start_session
from towerlake.settings import Paths, Settings
from towerlake.sources import catalog, event_log
from towerlake.sources.journal import State
from towerlake.sources.lake import Lake
from towerlake.sources.scratch import checkpoint
from towerlake.sources.tables import collect_distinct_dates
from towerlake.streaming import alerts, deadlines, loads
from towerlake.streaming.runner import await_all

log = logging.getLogger(__name__)

# All analyses that accept a live lake as their source.
ANALYSES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (quality, monitoring, analytics, models)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__
    and name[0] != "_"
    and "source" in inspect.signature(query).parameters
}
PREVIEW_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s [%(levelname)s] %(message)s")
    logging.getLogger("towerlake").setLevel(logging.INFO)
    settings = (
        Settings.from_toml(options.settings)
        if options.settings
        else Settings(Paths.under(options.root))
    )
    if options.landing:
        settings = replace(
            settings, paths=replace(settings.paths, landing=options.landing)
        )
    try:
        return options.action(Lake(start_session(), settings), options) or 0
    except daily.RunFailed as error:
        log.error("Not every run got through: %s", error)
    except repairs.BronzeUnavailable as error:
        log.error("Nothing was changed: %s", error)
    return 1


def _run(lake: Lake, options: argparse.Namespace) -> None:
    """Run the pipeline from raw upload to reports for a date or date range."""
    dates = _get_run_dates(options)
    states = (
        daily.run_layer(lake, options.layer, dates)
        if options.layer
        else daily.run_days(lake, dates)
    )
    _report_run_results(lake, states)


def _resume(lake: Lake, options: argparse.Namespace) -> None:
    """Resume runs from where they stopped."""
    _report_run_results(lake, daily.resume(lake, _get_run_dates(options)))


def _check(lake: Lake, options: argparse.Namespace) -> int:
    """Run the quality checks on landed uploads without loading them, and fail if any check fails."""
    events = checkpoint(silver.dry_run(lake, _get_run_dates(options)))
    _show(events.orderBy("_run_date", "position").drop("position"))
    return 0 if events.filter(events.status == "FAIL").isEmpty() else 1


def _status(lake: Lake, options: argparse.Namespace) -> None:
    """Show the outcome of each run."""
    _show(daily.outcomes(lake, _get_run_dates(options)).orderBy("run_date"))


def _rebuild(lake: Lake, _options: argparse.Namespace) -> None:
    """Discard silver and gold, and recompute them from bronze and the recorded repairs."""
    _show(daily.outcomes(lake, repairs.rebuild(lake)).orderBy("run_date"))


def _reprocess(lake: Lake, _options: argparse.Namespace) -> None:
    """Reprocess all bronze data through the quality gate, preserving repairs and earlier loads."""
    _show(daily.outcomes(lake, repairs.reprocess(lake)).orderBy("run_date"))


def _notices(lake: Lake, _options: argparse.Namespace) -> None:
    """Show why uploads were rejected."""
    _show(lake.notices.read().orderBy("file_name").select("cause", "message"))


def _history(lake: Lake, options: argparse.Namespace) -> None:
    """Add new loads to the daily report history, or show a day's report as of an earlier time."""
    if options.as_of:
        report_date, timestamp = options.as_of
        report = history.report_as_of(lake, datetime.fromisoformat(timestamp))
        _show(
            report.filter(report.event_date == run_dates.to_date(report_date)).orderBy(
                "region"
            )
        )
    else:
        _print_summary("Recorded", history.record_new_loads(lake))


def _withdraw(lake: Lake, options: argparse.Namespace) -> None:
    """Remove an upload from silver and gold."""
    _print_summary("Republished", repairs.withdraw(lake, options.date))


def _correct(lake: Lake, options: argparse.Namespace) -> None:
    """Apply a Parquet file of late corrections to silver and gold."""
    _print_summary(
        "Republished",
        repairs.apply_corrections(
            lake, lake.spark.read.parquet(options.path), options.delivery
        ),
    )


def _replay(lake: Lake, options: argparse.Namespace) -> None:
    """Revalidate repaired quarantine folders and publish the recovered rows."""
    summary, event_dates = repairs.replay_quarantine(lake, _get_run_dates(options))
    gold.refresh(lake, event_dates)
    _show(summary.orderBy("_run_date"))


def _refresh(lake: Lake, options: argparse.Namespace) -> None:
    """Republish any of the given dates whose gold metrics are stale relative to silver, including late rows."""
    event_dates = [run_dates.to_event_date(day) for day in _get_run_dates(options)]
    stale_dates = collect_distinct_dates(
        gold.find_stale_metrics(lake, event_dates, all_rows=True), "event_date"
    )
    gold.refresh(lake, stale_dates)
    _print_summary("Republished", stale_dates)


def _compact(lake: Lake, options: argparse.Namespace) -> None:
    """Compact small files in silver."""
    _print_summary(
        "Compacted", compaction.compact_silver(lake, options.target_mb * 2**20)
    )


def _register(lake: Lake, options: argparse.Namespace) -> None:
    """Register the layers as tables in the Spark catalog."""
    _print_summary("Registered", catalog.register_tables(lake, options.database))


def _load_events(lake: Lake, _options: argparse.Namespace) -> None:
    """Load the validation logs into the typed event table."""
    events, malformed_lines = load_events(lake)
    print(
        f"Loaded {events.count()} events and set {malformed_lines.count()} lines aside"
    )


def _watch(lake: Lake, options: argparse.Namespace) -> None:
    """Process uploads as they arrive, and update the alerts for failed checks and overdue uploads."""
    ingest_query = loads.ingest_on_arrival(lake, options.interval)
    if not options.interval:
        ingest_query.awaitTermination()
    first_run_date = options.expect_from or min(
        [*lake.journal.deliveries(), *lake.landing.run_dates()], default=None
    )
    first_date = (
        run_dates.to_date(first_run_date)
        if first_run_date
        else datetime.now(UTC).date()
    )
    alert_query = alerts.track_alerts(
        event_log.stream_lines(lake.spark, lake.log_folder), lake, options.interval
    )
    await_all(
        [
            ingest_query,
            alert_query,
            deadlines.watch_deadlines(lake, first_date, options.interval),
        ]
    )
    for table in (alerts.get_alert_table(lake), deadlines.get_overdue_table(lake)):
        _show(
            table.read()
            .filter("resolved_at IS NULL")
            .drop("resolved_at", "run_month")
            .orderBy("run_date")
        )


def _analyse(lake: Lake, options: argparse.Namespace) -> None:
    """Run a quality, monitoring, traffic or signal analysis on the lake."""
    query = ANALYSES[options.name]
    # The models hold out the last week.
    date_args = {
        "today": options.today,
        "first_date": options.today - timedelta(days=7),
        "through": options.through,
    }
    query_params = inspect.signature(query).parameters
    result = query(
        lake.spark,
        lake,
        **{name: value for name, value in date_args.items() if name in query_params},
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(PREVIEW_ROWS, truncate=60)
        print(f"At most {PREVIEW_ROWS} rows are shown; --output writes them all.")


def _get_run_dates(options: argparse.Namespace) -> list[str]:
    return run_dates.between(options.date, options.until or options.date)


def _report_run_results(lake: Lake, states: dict[str, State]) -> None:
    """Show the run outcomes and a preview of the latest reports, then raise if any run failed."""
    _show(daily.outcomes(lake, states).orderBy("run_date"))
    if published := [day for day, state in states.items() if state == State.PUBLISHED]:
        latest = [run_dates.to_event_date(max(published))]
        _show(
            preview_reports(lake.hourly.read(latest), lake.daily.read(latest)).orderBy(
                "report", "line_number"
            )
        )
    daily.require_success(lake, states)


def _show(df: DataFrame) -> None:
    """Print a DataFrame without truncation. Intended for results with a few rows per run date."""
    checkpointed = checkpoint(df)
    checkpointed.show(checkpointed.count(), truncate=False)


def _print_summary(label: str, items: Sequence[str]) -> None:
    print(f"{label}: {', '.join(items) or 'nothing'}")


def _run_date(text: str) -> str:
    if not run_dates.is_run_date(text):
        raise argparse.ArgumentTypeError(f"{text!r} is not a date written as YYYYMMDD")
    return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="towerlake", description="Load, check and analyse the daily tower feed."
    )
    config_group = parser.add_mutually_exclusive_group(required=True)
    config_group.add_argument("--settings", metavar="FILE", help="settings in TOML")
    config_group.add_argument(
        "--root", metavar="FOLDER", help="folder of a lake with default settings"
    )
    parser.add_argument(
        "--landing", metavar="FOLDER", help="take uploads from here instead"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *, with_dates: bool = False
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        if with_dates:
            subparser.add_argument("date", type=_run_date, help="run date as YYYYMMDD")
            subparser.add_argument(
                "--until", type=_run_date, help="last run date of a range"
            )
        return subparser

    add_command("run", _run, with_dates=True).add_argument(
        "--layer", choices=daily.LAYERS, help="run this layer alone"
    )
    add_command("resume", _resume, with_dates=True)
    add_command("check", _check, with_dates=True)
    add_command("status", _status, with_dates=True)
    add_command("replay", _replay, with_dates=True)
    add_command("refresh", _refresh, with_dates=True)
    add_command("rebuild", _rebuild)
    add_command("reprocess", _reprocess)
    add_command("notices", _notices)
    history_parser = add_command("history", _history)
    history_parser.add_argument(
        "--as-of", nargs=2, metavar=("DATE", "TIME"), help="YYYYMMDD and ISO time"
    )
    add_command("withdraw", _withdraw).add_argument(
        "date", type=_run_date, help="run date as YYYYMMDD"
    )
    correct_parser = add_command("correct", _correct)
    correct_parser.add_argument("path")
    correct_parser.add_argument(
        "--delivery",
        required=True,
        help="name under which unusable corrections are quarantined",
    )
    add_command("compact", _compact).add_argument(
        "--target-mb", type=int, default=compaction.TARGET_FILE_BYTES // 2**20
    )
    add_command("register", _register).add_argument("database")
    add_command("load-events", _load_events)
    watch_parser = add_command("watch", _watch)
    watch_parser.add_argument(
        "--interval", help='such as "5 minutes"; without it, stop when caught up'
    )
    watch_parser.add_argument(
        "--expect-from",
        type=_run_date,
        help="first day that needs an upload; else the first with one",
    )
    analyse_parser = add_command("analyse", _analyse)
    analyse_parser.add_argument(
        "name", choices=ANALYSES, metavar="name", help=", ".join(ANALYSES)
    )
    analyse_parser.add_argument(
        "--today", type=date.fromisoformat, default=datetime.now(UTC).date()
    )
    analyse_parser.add_argument(
        "--through",
        type=date.fromisoformat,
        help="last day for which an upload is expected",
    )
    analyse_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder",
    )
    return parser
