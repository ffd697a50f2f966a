"""Orchestrate the daily pipeline from raw file to report, for one or more run dates.

Layers exchange data only through persisted tables, so each can run independently and interrupted runs can resume.
Multiple dates are batched into the same Spark jobs, but their outcomes are independent.
"""

import logging
import time
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, max_by, when

from towerlake.functions.dates import parse_run_date
from towerlake.plans import bronze, gold, silver
from towerlake.run_dates import between, to_date
from towerlake.sources.journal import SUCCESS_STATES, JournalEntry, State, Task
from towerlake.sources.lake import Lake

log = logging.getLogger(__name__)

Layer = Callable[[Lake, Collection[str]], dict[str, State]]

LAYERS: dict[str, Layer] = {
    "bronze": bronze.land,
    "silver": silver.build,
    "gold": gold.publish,
}

# The next layer to run for each state. All other states are terminal.
_NEXT_LAYER = {
    None: "bronze",
    State.MISSING: "bronze",
    State.EMPTY: "bronze",
    State.LANDED: "silver",
    State.MERGING: "silver",
    State.ACCEPTED: "gold",
}


class RunFailed(Exception):
    """One or more runs failed. ``states`` holds their final states, and the message lists the reasons."""

    def __init__(self, states: dict[str, State], reasons: dict[str, str]) -> None:
        messages = (
            f"{day}: {state} ({reasons.get(day, 'see the log')})"
            for day, state in sorted(states.items())
        )
        super().__init__("; ".join(messages))
        self.states = states


def run_day(lake: Lake, run_date: str) -> None:
    """Process one upload end to end, replacing any earlier run for that date.

    Raises ``RunFailed`` if the upload is missing, empty or fails the quality gate, or a layer exhausts its retries.
    """
    require_success(lake, run_days(lake, [run_date]))


def run_days(
    lake: Lake, run_dates: Collection[str], stop_after: str = "gold"
) -> dict[str, State]:
    """Process the given dates from their raw files, continuing past failures, and return each run's final state."""
    return _run_remaining_layers(lake, dict.fromkeys(run_dates), stop_after)


def resume(
    lake: Lake, run_dates: Collection[str], stop_after: str = "gold"
) -> dict[str, State]:
    """Resume each run after the last completed layer recorded in the journal."""
    return _run_remaining_layers(
        lake, dict.fromkeys(run_dates) | lake.journal.states(run_dates), stop_after
    )


def catch_up(lake: Lake) -> dict[str, State]:
    """Process uploads that are new or have changed since their last run, and resume interrupted runs.

    Unchanged uploads that were already processed are skipped, so withdrawn uploads are not reloaded.
    """
    known_deliveries = lake.journal.deliveries()
    states = lake.journal.states(known_deliveries)
    interrupted = {
        day: state
        for day, state in states.items()
        if _NEXT_LAYER.get(state) in ("silver", "gold")
    }
    return _run_remaining_layers(
        lake,
        interrupted | dict.fromkeys(lake.landing.new_or_changed(known_deliveries)),
        "gold",
    )


def backfill(lake: Lake, start_date: str, end_date: str) -> dict[str, State]:
    """Run every calendar date from ``start_date`` to ``end_date``, whether or not it has an upload."""
    return run_days(lake, between(start_date, end_date))


def run_layer(lake: Lake, layer: str, run_dates: Collection[str]) -> dict[str, State]:
    """Run a single layer (``bronze``, ``silver`` or ``gold``) with retries.

    If a batch exhausts its retries, each date is retried once on its own so that one unreadable upload
    does not block the others. A quality gate failure is an outcome, not an error, and is not retried.
    """
    for run_date in run_dates:
        to_date(run_date)
    states = _run_with_retries(lake, layer, run_dates, lake.settings.retries)
    if len(run_dates) > 1 and State.ERROR in states.values():
        for run_date in run_dates:
            states |= _run_with_retries(lake, layer, [run_date], retries=0)
    return states


def require_success(lake: Lake, states: dict[str, State]) -> None:
    """Raise ``RunFailed`` if any run did not complete its requested layers."""
    if failed := {
        run_date: state
        for run_date, state in states.items()
        if state not in SUCCESS_STATES
    }:
        raise RunFailed(failed, lake.journal.errors(failed))


def require_no_error(lake: Lake, states: dict[str, State]) -> None:
    """Raise ``RunFailed`` if any run is in the ``ERROR`` state. Rejected uploads do not count as errors."""
    require_success(
        lake,
        {run_date: state for run_date, state in states.items() if state == State.ERROR},
    )


def outcomes(lake: Lake, run_dates: Collection[str]) -> DataFrame:
    """Return the outcome of each date's latest attempt, with its landed, rejected and kept row counts."""

    def latest_non_null(name: str) -> Column:
        return max_by(name, when(isnotnull(name), col("recorded_at")))

    is_loaded = latest_non_null("state").isin(
        State.ACCEPTED.value, State.PUBLISHED.value
    )
    has_gate_result = is_loaded | (latest_non_null("state") == State.GATE_FAILED.value)
    return (
        lake.journal.read(run_dates)
        .groupBy(parse_run_date(col("run_date")).alias("run_date"))
        .agg(
            latest_non_null("state").alias("outcome"),
            latest_non_null("landed_rows").alias("landed_rows"),
            when(has_gate_result, latest_non_null("rejected_rows")).alias(
                "rejected_rows"
            ),
            when(is_loaded, latest_non_null("kept_rows")).alias("kept_rows"),
        )
    )


def _run_remaining_layers(
    lake: Lake, states: dict[str, State | None], stop_after: str
) -> dict[str, State]:
    layers = list(LAYERS)
    for layer in layers[: layers.index(stop_after) + 1]:
        if pending_dates := [
            run_date
            for run_date, state in states.items()
            if _NEXT_LAYER.get(state) == layer
        ]:
            states |= run_layer(lake, layer, pending_dates)
    return states


def _run_with_retries(
    lake: Lake, layer: str, run_dates: Collection[str], retries: int
) -> dict[str, State]:
    layer_fn = LAYERS[layer]
    task = Task[layer.upper()]
    for retries_left in range(retries, -1, -1):
        log.info("Starting the %s layer for %s", layer, ", ".join(run_dates))
        try:
            return layer_fn(lake, run_dates)
        except Exception as error:
            log.exception(
                "The %s layer failed for %s; retries left: %d",
                layer,
                ", ".join(run_dates),
                retries_left,
            )
            _record_failure(lake, task, run_dates, error)
        if retries_left:
            time.sleep(lake.settings.retry_delay_seconds)
    return dict.fromkeys(run_dates, State.ERROR)


def _record_failure(
    lake: Lake, task: Task, run_dates: Collection[str], error: Exception
) -> None:
    """Record the failure on a best-effort basis: the same outage may affect the journal and must not prevent retries."""
    try:
        lake.journal.record(
            task,
            [JournalEntry(day, State.ERROR, error=str(error)) for day in run_dates],
        )
    except Exception:
        log.exception("The failure could not be written to the journal")
