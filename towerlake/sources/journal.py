"""The run journal: an append-only log of state transitions for each run date.

It allows interrupted runs to resume. It also tracks which event dates each upload has affected, and the dates
for which gold covers all silver rows rather than only that date's upload.
"""

from collections.abc import Iterable
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from enum import StrEnum

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    max_by,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from towerlake.functions.dates import parse_run_date
from towerlake.sources import files
from towerlake.sources.tables import collect_distinct_dates

_SCHEMA = pa.schema(
    {
        "run_date": pa.string(),
        "task": pa.string(),
        "state": pa.string(),
        "recorded_at": pa.timestamp("us", "UTC"),
        "delivered_at": pa.timestamp("us", "UTC"),
        "landed_rows": pa.int64(),
        "rejected_rows": pa.int64(),
        "kept_rows": pa.int64(),
        "event_dates": pa.list_(pa.string()),
        "error": pa.string(),
    }
)


class State(StrEnum):
    """The state of a run. A successful run passes through the first four in order."""

    LANDED = "landed"
    MERGING = "merging"
    ACCEPTED = "accepted"
    PUBLISHED = "published"
    MISSING = "missing"
    EMPTY = "empty"
    NAME_FAILED = "name_failed"
    SCHEMA_FAILED = "schema_failed"
    GATE_FAILED = "gate_failed"
    ERROR = "error"
    WITHDRAWN = "withdrawn"


# States that indicate a layer completed successfully.
SUCCESS_STATES = (State.LANDED, State.ACCEPTED, State.PUBLISHED)


class Task(StrEnum):
    """Pipeline tasks that write to the journal. Values are the task names used by a scheduler."""

    BRONZE = "ingest_bronze"
    SILVER = "build_silver"
    GOLD = "build_gold"
    REPLAY = "replay_quarantine"
    WITHDRAWAL = "withdraw"
    WIDENING = "widen_gold"


@dataclass(frozen=True)
class JournalEntry:
    """A journal entry with the details available to its task. Without a ``state``, the run's state is unchanged."""

    run_date: str | None
    state: State | None = None
    landed_rows: int | None = None
    rejected_rows: int | None = None
    kept_rows: int | None = None
    event_dates: list[str] | None = None
    delivered_at: datetime | None = None
    error: str | None = None


@dataclass(frozen=True)
class Journal:
    """A Parquet-backed journal with a few rows per run attempt."""

    spark: SparkSession
    path: str

    def record(self, task: Task, entries: Iterable[JournalEntry]) -> dict[str, State]:
        """Append entries as a single file so the write is atomic, and return the new states by run date."""
        now = datetime.now(UTC)
        rows = [asdict(entry) | {"task": task, "recorded_at": now} for entry in entries]
        if rows:
            self._frame(rows).coalesce(1).write.mode("append").parquet(self.path)
        return {row["run_date"]: row["state"] for row in rows}

    def read(self, run_dates: Iterable[str] | None = None) -> DataFrame:
        """Read the journal entries, optionally filtered by run date."""
        if not files.exists(self.spark, self.path):
            return self._frame([])
        entries_df = self.spark.read.schema(from_arrow_schema(_SCHEMA)).parquet(
            self.path
        )
        return (
            entries_df
            if run_dates is None
            else entries_df.where(col("run_date").isin(list(run_dates)))
        )

    def task_runs(self) -> DataFrame:
        """Return scheduler-style history with one row per task attempt. Only the end time is recorded."""
        attempts_df = self.read().where(
            ~col("state").isin(State.MERGING.value, State.WITHDRAWN.value)
        )
        succeeded = col("state").isin([state.value for state in SUCCESS_STATES])
        return attempts_df.select(
            xxhash64("run_date", "task", "recorded_at").alias("task_run_id"),
            parse_run_date(col("run_date")).alias("run_date"),
            col("task").alias("task_name"),
            row_number()
            .over(Window.partitionBy("run_date", "task").orderBy("recorded_at"))
            .alias("try_number"),
            when(succeeded, "success").otherwise("failed").alias("outcome"),
            col("recorded_at").alias("started_at"),
            col("recorded_at").alias("ended_at"),
        )

    def states(self, run_dates: Iterable[str] | None = None) -> dict[str, State]:
        """Return the latest state of each run date, ignoring ``ERROR`` entries.

        A run stays withdrawn until its upload is landed or merged again, regardless of failed attempts in between.
        """
        state = col("state")
        withdrawn = State.WITHDRAWN.value
        affects_withdrawal = state.isin(
            withdrawn, State.LANDED.value, State.MERGING.value
        )
        is_withdrawn = (
            max_by(state, when(affects_withdrawal, col("recorded_at"))) == withdrawn
        )
        by_run_date = (
            self.read(run_dates).where(state != State.ERROR.value).groupBy("run_date")
        )
        latest_df = by_run_date.agg(
            when(is_withdrawn, withdrawn).otherwise(max_by(state, "recorded_at"))
        )
        return {run_date: State(state) for run_date, state in latest_df.collect()}

    def ever_withdrawn(self, run_dates: Iterable[str]) -> list[str]:
        """Return the given run dates that were ever withdrawn, including those reloaded since."""
        return collect_distinct_dates(
            self.read(run_dates).where(col("state") == State.WITHDRAWN.value),
            "run_date",
        )

    def errors(self, run_dates: Iterable[str]) -> dict[str, str]:
        """Return the error message for each given run date whose latest task failed."""
        latest_df = (
            self.read(run_dates).groupBy("run_date").agg(max_by("error", "recorded_at"))
        )
        return {run_date: error for run_date, error in latest_df.collect() if error}

    def widened_dates(self) -> set[str]:
        """Return the event dates whose gold metrics cover all silver rows."""
        entries_df = self.read().where(col("task") == Task.WIDENING.value)
        return {
            date
            for (dates,) in entries_df.select("event_dates").collect()
            for date in dates
        }

    def widen(self, event_dates: Iterable[str]) -> None:
        """Record that gold should cover all silver rows for these event dates from now on."""
        if new_dates := sorted(set(event_dates) - self.widened_dates()):
            self.record(Task.WIDENING, [JournalEntry(None, event_dates=new_dates)])

    def deliveries(self) -> dict[str, datetime]:
        """Return the modification time of the most recently processed upload for each run date."""
        deliveries_df = self.read().where(isnotnull("delivered_at"))
        latest_df = deliveries_df.groupBy("run_date").agg(
            max_by("delivered_at", "recorded_at").alias("delivered_at")
        )
        return {
            entry["run_date"]: entry["delivered_at"]
            for entry in latest_df.toArrow().to_pylist()
        }

    def event_dates(self, run_dates: Iterable[str]) -> list[str]:
        """Return the event dates affected by any current or previous upload for these run dates."""
        return collect_distinct_dates(
            self.read(run_dates).select(explode("event_dates").alias("date")), "date"
        )

    def _frame(self, rows: list[dict]) -> DataFrame:
        return self.spark.createDataFrame(pa.Table.from_pylist(rows, _SCHEMA))
