"""Repair published data through corrections, quarantine replays, withdrawals, reprocessing and full rebuilds.

Corrections and replayed rows are not in bronze, so they are persisted to the repairs table before being merged into
silver. Withdrawals are recorded in the journal. All three are preserved across later loads and rebuilds.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    lit,
    when,
    xxhash64,
)

from towerlake.operators.gate import deduplicate_rows
from towerlake.operators.row_rules import (
    validate_rows,
    is_valid,
    rejected_rows,
    trim_regions,
    filter_valid_rows,
)
from towerlake.operators.skew import prefilter_rows
from towerlake.operators.versions import (
    Retraction,
    to_silver,
    to_versions,
    validate_corrections,
    get_latest_corrections,
)
from towerlake.plans import gold, silver
from towerlake.plans.concurrency import run_concurrently
from towerlake.schemas import MEASUREMENT_KEY
from towerlake.sources import files
from towerlake.sources.journal import JournalEntry, State, Task
from towerlake.sources.lake import Lake
from towerlake.sources.scratch import checkpoint
from towerlake.sources.tables import collect_distinct_dates
from towerlake.sources.task_sizes import enough_tasks


class BronzeUnavailable(Exception):
    """No bronze data was found at the configured path. Nothing has been written."""


def merge_corrections(lake: Lake, corrections: DataFrame, delivery: str) -> list[str]:
    """Upsert corrections into silver and return the affected event dates.

    An older correction never overwrites a newer one, regardless of merge order. Invalid corrections are
    quarantined in the partition named by ``delivery``, so merging a delivery is idempotent.
    """
    validated = validate_corrections(corrections, lake.settings.thresholds)
    rejected = validated.filter(~is_valid()).withColumn("delivery", lit(delivery))
    # A streaming micro-batch has its own session, whose config applies to the DataFrames derived from it.
    with enough_tasks(corrections.sparkSession, corrections.count()):
        latest_corrections = checkpoint(get_latest_corrections(validated))
        event_dates = collect_distinct_dates(latest_corrections, "event_date")
        run_concurrently(
            lake.spark,
            lambda: lake.rejected_corrections.replace(rejected, [delivery]),
            lambda: _record_repairs(lake, latest_corrections, event_dates),
        )
        silver.merge(lake, to_silver(latest_corrections), event_dates)
    return event_dates


def apply_corrections(lake: Lake, corrections: DataFrame, delivery: str) -> list[str]:
    """Merge corrections, refresh gold for the affected event dates, and return those dates.

    The dates are derived from the corrections rather than from the rows that changed, so a run interrupted
    between silver and gold can be completed by rerunning it.
    """
    event_dates = merge_corrections(lake, corrections, delivery)
    gold.refresh(lake, event_dates)
    return event_dates


def replay_quarantine(
    lake: Lake, run_dates: Collection[str]
) -> tuple[DataFrame, list[str]]:
    """Revalidate quarantined rows after repair, and merge the recovered rows into silver.

    A recovered row never overwrites an existing row, but becomes current if that row is withdrawn. Only invalid rows
    remain in quarantine. Returns row counts by outcome for each run date, and the event dates of the valid rows,
    which need a gold refresh.
    """
    validated = checkpoint(
        validate_rows(
            lake.quarantine.read(run_dates).drop("_dq_reason"), lake.settings.thresholds
        )
    )
    silver_columns = {
        "tower_id": col("tower_id").cast("long"),
        "is_volume_anomaly": lit(False),
    }
    valid_rows = trim_regions(filter_valid_rows(validated)).withColumns(silver_columns)
    date_pairs = (
        to_versions(valid_rows)
        .select("_run_date", col("event_date").cast("string"))
        .distinct()
    )
    event_dates_by_run = dict(
        date_pairs.groupBy("_run_date").agg(collect_list("event_date")).collect()
    )
    lake.journal.record(
        Task.REPLAY,
        [
            JournalEntry(day, event_dates=dates)
            for day, dates in event_dates_by_run.items()
        ],
    )
    event_dates = sorted(set().union(*event_dates_by_run.values()))

    existing = lake.silver.read(event_dates)
    existing_keys = prefilter_rows(
        existing, valid_rows, xxhash64(*MEASUREMENT_KEY)
    ).select(*MEASUREMENT_KEY, lit(True).alias("is_stored"))
    is_latest = col("_run_date") == F.max("_run_date").over(
        Window.partitionBy(*MEASUREMENT_KEY)
    )
    with enough_tasks(lake.spark, existing.count() + validated.count()):
        recovered = checkpoint(
            deduplicate_rows(valid_rows, lake.settings.tie_break)
            .join(existing_keys, list(MEASUREMENT_KEY), "left")
            .fillna({"is_stored": False})
            .withColumn("is_new", ~col("is_stored") & is_latest)
        )
    versions = to_versions(recovered.withColumn("_replayed", lit(True)))
    _record_repairs(lake, versions, event_dates)
    silver.merge_repairs(lake, versions)
    lake.quarantine.rewrite(run_dates, lambda _: rejected_rows(validated))
    return _summarize_replay(validated, recovered), event_dates


def withdraw(lake: Lake, run_date: str) -> list[str]:
    """Roll back an upload from silver and gold, and return the rewritten event dates.

    Rows it superseded are restored. The upload remains in bronze, so rerunning its silver layer reloads it.
    """
    event_dates = lake.journal.event_dates([run_date])
    if event_dates:
        lake.journal.record(Task.WITHDRAWAL, [JournalEntry(run_date, State.WITHDRAWN)])
        silver.merge(
            lake,
            lake.silver.empty(),
            event_dates,
            Retraction([run_date], with_replayed=True),
        )
        gold.refresh_for_uploads(lake, [run_date])
    return event_dates


def reprocess(lake: Lake) -> dict[str, State]:
    """Rerun all bronze uploads through the quality gate, and republish their event dates from all silver rows.

    Withdrawn uploads are excluded. Repairs are preserved, as are earlier loads whose uploads are not in bronze.
    Raises ``BronzeUnavailable`` if bronze is missing.
    """
    states = silver.build(lake, _get_landed_dates(lake) - _get_withdrawn_dates(lake))
    gold.refresh(lake, lake.journal.event_dates(states))
    return _mark_published(lake, states)


def rebuild(lake: Lake) -> dict[str, State]:
    """Rebuild silver and gold from scratch using bronze and the repairs table, leaving no stale partitions.

    Withdrawn uploads are excluded. Raises ``BronzeUnavailable`` if bronze is missing, or empty while silver is not.
    """
    landed_dates = _get_landed_dates(lake)
    withdrawn_dates = _get_withdrawn_dates(lake)
    if not landed_dates and lake.silver.partitions():
        raise BronzeUnavailable(
            f"{lake.bronze.path} holds no upload, so a rebuild would erase silver"
        )
    states = silver.build(lake, landed_dates - withdrawn_dates, from_scratch=True)
    repairs = lake.repairs.read()
    silver.merge_repairs(
        lake,
        repairs.filter(
            ~Retraction(withdrawn_dates, with_replayed=True).covers(repairs)
        ),
    )
    gold.refresh(
        lake,
        {
            *lake.silver.partitions(),
            *lake.hourly.partitions(),
            *lake.daily.partitions(),
        },
    )
    return _mark_published(lake, states)


def _record_repairs(lake: Lake, versions: DataFrame, event_dates: list[str]) -> None:
    """Append repairs that are not already recorded, and widen the gold scope of their dates to all silver rows.

    The repairs table grows with every delivery, so even a small delivery may need many tasks. The merge hint prevents
    a broadcast join: Spark estimates the table's size from its files, which are far smaller than a hash table of full rows.
    """
    lake.journal.widen(event_dates)
    existing = lake.repairs.read(event_dates)
    join_conditions = [
        versions[name].eqNullSafe(existing[name]) for name in existing.columns
    ]
    with enough_tasks(versions.sparkSession, versions.count() + existing.count()):
        lake.repairs.append(
            versions.join(
                existing.hint("merge"), join_conditions, "left_anti"
            ).distinct()
        )


def _get_landed_dates(lake: Lake) -> set[str]:
    if not files.exists(lake.spark, lake.bronze.path):
        raise BronzeUnavailable(f"there is no bronze table at {lake.bronze.path}")
    return set(lake.bronze.partitions())


def _get_withdrawn_dates(lake: Lake) -> set[str]:
    return {
        day for day, state in lake.journal.states().items() if state == State.WITHDRAWN
    }


def _mark_published(lake: Lake, states: dict[str, State]) -> dict[str, State]:
    accepted_dates = (day for day, state in states.items() if state == State.ACCEPTED)
    return states | lake.journal.record(
        Task.GOLD, [JournalEntry(day, State.PUBLISHED) for day in accepted_dates]
    )


def _summarize_replay(validated: DataFrame, recovered: DataFrame) -> DataFrame:
    is_stored = col("is_stored")
    is_new = col("is_new")
    copies = col("copies")
    totals = validated.groupBy("_run_date").agg(
        count("*").alias("replayed_rows"), count_if(~is_valid()).alias("still_rejected")
    )
    outcomes = recovered.groupBy("_run_date").agg(
        F.sum(when(is_stored, copies)).alias("already_present"),
        count_if(is_new).alias("inserted"),
        F.sum(when(~is_stored, copies - is_new.cast("int"))).alias("superseded"),
        F.sum(when(is_new, col("data_volume_mb"))).alias("inserted_volume_mb"),
    )
    return totals.join(outcomes, "_run_date", "left").fillna(0)
