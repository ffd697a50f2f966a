"""Validate bronze uploads against the quality gate and load them into silver."""

import logging
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, isnotnull, lit, xxhash64

from towerlake.operators import skew
from towerlake.operators.events import check_events
from towerlake.operators.gate import (
    ValidationResult,
    count_rows_per_key,
    compute_warning_metrics,
    validate_uploads,
    split_duplicates,
)
from towerlake.operators.versions import (
    Retraction,
    to_silver,
    to_versions,
    repartition_by_clustering_columns,
    resolve_versions,
    upsert,
)
from towerlake.plans import notices
from towerlake.plans.concurrency import run_concurrently
from towerlake.run_dates import to_date
from towerlake.schemas import MEASUREMENT_KEY
from towerlake.sources.event_log import append_events
from towerlake.sources.journal import JournalEntry, State, Task
from towerlake.sources.lake import Lake
from towerlake.sources.scratch import checkpoint, spill, temporary_folder
from towerlake.sources.tables import Table, collect_distinct_dates
from towerlake.sources.task_sizes import enough_tasks

log = logging.getLogger(__name__)

_BYTES_PER_KEY = 32


def build(
    lake: Lake, run_dates: Collection[str], *, from_scratch: bool = False
) -> dict[str, State]:
    """Validate the uploads, log the results, quarantine invalid rows and merge valid rows into silver.

    An accepted upload replaces the data previously loaded for its run date, preserving all other rows and all
    repairs. A rejected upload produces only log events and a notice. ``from_scratch`` discards all existing
    silver rows.
    """
    validation = validate_bronze_uploads(lake, run_dates)
    verdicts = validation.verdicts.collect()
    rejections = {
        row["_run_date"]: _build_rejection(lake, row)
        for row in verdicts
        if row.verdict != State.ACCEPTED
    }
    with temporary_folder(lake.spark, "silver") as temp_dir:
        (unique_df, duplicates_df), *_ = run_concurrently(
            lake.spark,
            lambda: split_duplicates(
                spill(validation.admitted(), f"{temp_dir}/rows"),
                lake.settings.tie_break,
            ),
            lambda: quarantine_rejects(lake, validation),
            lambda: notices.update_notices(
                lake, rejections.values(), validation.accepted
            ),
        )
        key_counts, _ = run_concurrently(
            lake.spark,
            lambda: _load_versions(
                lake,
                to_versions(unique_df),
                to_versions(duplicates_df),
                validation.accepted,
                from_scratch,
            ),
            lambda: append_events(
                check_events(
                    validation, compute_warning_metrics(unique_df.union(duplicates_df))
                ),
                lake.log_folder,
            ),
        )

    entries = {
        run_date: JournalEntry(
            run_date, State.MISSING, 0, error=f"bronze has no rows for {run_date}"
        )
        for run_date in run_dates
    }
    for row in verdicts:
        run_date = row["_run_date"]
        key_count, error = (
            (None, rejections[run_date].message)
            if run_date in rejections
            else (key_counts.get(run_date, 0), None)
        )
        entries[run_date] = JournalEntry(
            run_date,
            State(row.verdict),
            row.landed_rows,
            row.rejected_rows,
            key_count,
            error=error,
        )
    for run_date in sorted(entries.keys() - validation.accepted):
        log.error(
            "The upload for %s stays out of silver: %s",
            run_date,
            entries[run_date].error,
        )
    return lake.journal.record(Task.SILVER, entries.values())


def validate_bronze_uploads(
    lake: Lake, run_dates: Collection[str] | None = None
) -> ValidationResult:
    """Run the quality gate on the given bronze uploads (all by default) without writing anything."""
    return validate_uploads(
        lake.bronze.read(run_dates), lake.settings.feed, lake.settings.thresholds
    )


def dry_run(lake: Lake, run_dates: Collection[str] | None = None) -> DataFrame:
    """Return the events that loading these uploads would log, without loading or logging anything."""
    validation = validate_bronze_uploads(lake, run_dates)
    return check_events(
        validation,
        checkpoint(compute_warning_metrics(count_rows_per_key(validation.admitted()))),
    )


def quarantine_rejects(lake: Lake, validation: ValidationResult) -> None:
    """Overwrite each accepted upload's quarantine partition, clearing it if the upload has no invalid rows."""
    lake.quarantine.replace(validation.rejected(), validation.accepted)


def merge(
    lake: Lake,
    incoming_df: DataFrame,
    event_dates: Collection[str],
    retraction: Retraction = Retraction(),
) -> None:
    """Upsert ``incoming_df`` into silver after removing the retracted versions.

    ``event_dates`` must cover all incoming and retracted rows. A partition is rewritten only if its existing rows
    may change. All other rows are written once, appended as new files.
    """
    lake.silver.recover()
    if existing_dates := set(event_dates).intersection(lake.silver.partitions()):
        incoming_df = _rewrite_affected_partitions(
            lake, existing_dates, incoming_df, retraction
        )
    lake.silver.append(repartition_by_clustering_columns(incoming_df), clustered=True)


def merge_repairs(lake: Lake, versions_df: DataFrame) -> None:
    """Merge recorded corrections or replayed rows into silver. Versions already in silver are a no-op."""
    if event_dates := collect_distinct_dates(versions_df, "event_date"):
        merge(
            lake,
            checkpoint(resolve_versions(versions_df, lake.settings.tie_break)),
            event_dates,
        )


def _load_versions(
    lake: Lake,
    unique_df: DataFrame,
    duplicates_df: DataFrame,
    run_dates: list[str],
    from_scratch: bool,
) -> dict[str, int]:
    """Write the row versions of accepted uploads to silver and return the distinct key count per upload."""
    date_cols = ["_run_date", "event_date"]
    key_dates_df = unique_df.select(date_cols).union(
        duplicates_df.select(*date_cols, *MEASUREMENT_KEY).distinct().select(date_cols)
    )
    counts_by_upload = key_dates_df.groupBy(date_cols).count().groupBy("_run_date")
    upload_stats = counts_by_upload.agg(
        collect_list(col("event_date").cast("string")), F.sum("count")
    ).collect()
    # Record the event dates before modifying silver, so later attempts know which partitions this one may have written to.
    lake.journal.record(
        Task.SILVER,
        [
            JournalEntry(run_date, State.MERGING, event_dates=dates)
            for run_date, dates, _ in upload_stats
        ],
    )

    incoming_df = to_silver(unique_df).unionByName(
        checkpoint(resolve_versions(duplicates_df, lake.settings.tie_break))
    )
    if from_scratch:
        lake.silver.replace(
            repartition_by_clustering_columns(incoming_df),
            lake.silver.partitions(),
            clustered=True,
        )
    else:
        event_dates = lake.journal.event_dates(run_dates)
        merge(lake, incoming_df, event_dates, Retraction(run_dates))
        if lake.repairs.partitions() and (
            reinstated_dates := lake.journal.ever_withdrawn(run_dates)
        ):
            merge_repairs(
                lake,
                lake.repairs.read(event_dates).filter(
                    col("_run_date").isin(reinstated_dates)
                ),
            )
    return {run_date: key_count for run_date, _, key_count in upload_stats}


def _rewrite_affected_partitions(
    lake: Lake, dates: set[str], incoming_df: DataFrame, retraction: Retraction
) -> DataFrame:
    """Rewrite the existing partitions whose rows may change, and return the incoming rows not yet written.

    A rewrite includes all of the partition's incoming rows unless their volume is high, as on an upload's own date.
    If the conflicting keys are small enough to broadcast, unaffected existing rows are not shuffled.
    """
    table = lake.silver
    date_counts_df = (
        incoming_df.filter(table.within(dates)).groupBy("event_date").count()
    )
    incoming_counts = dict(
        date_counts_df.select(col("event_date").cast("string"), "count").collect()
    )
    high_volume_dates = {
        date
        for date, count in incoming_counts.items()
        if count * _BYTES_PER_KEY > skew.BROADCAST_BYTES / len(dates)
    }
    conflicts_df = _find_conflicting_keys(
        table, dates, high_volume_dates, incoming_df, retraction
    )
    retracted_df = table.read(dates).filter(retraction.touches_row())
    affected_dates = set(
        collect_distinct_dates(
            conflicts_df.select("event_date").union(retracted_df.select("event_date")),
            "event_date",
        )
    )
    if not affected_dates:
        return incoming_df
    can_broadcast = skew.fits_broadcast(conflicts_df)
    if can_broadcast and high_volume_dates:
        # Checkpoint the keys because they are reused after their source files have been overwritten.
        conflicts_df = checkpoint(conflicts_df.distinct())

    def split_for_upsert(
        df: DataFrame, force_upsert: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose versions must be re-ranked and all remaining rows."""
        if can_broadcast:
            flags_df = broadcast(conflicts_df.withColumn("contested", lit(True)))
            flagged_df = df.withColumn("key_hash", xxhash64(*MEASUREMENT_KEY)).join(
                flags_df, conflicts_df.columns, "left"
            )
            needs_upsert = isnotnull("contested") | force_upsert
        else:
            flagged_df = df
            needs_upsert = table.within(affected_dates)
        return flagged_df.filter(needs_upsert).select(df.columns), flagged_df.filter(
            ~needs_upsert
        ).select(df.columns)

    updates_df, remaining_df = split_for_upsert(
        incoming_df, table.within(affected_dates - high_volume_dates)
    )

    def apply_upsert(existing_df: DataFrame) -> DataFrame:
        affected_df, unaffected_df = split_for_upsert(
            existing_df, retraction.touches_row()
        )
        return unaffected_df.unionByName(
            upsert(affected_df, updates_df, retraction, lake.settings.tie_break)
        )

    with enough_tasks(
        lake.spark, table.read(affected_dates).count() + sum(incoming_counts.values())
    ):
        table.rewrite(affected_dates, apply_upsert, clustered=True)
    return remaining_df


def _find_conflicting_keys(
    table: Table,
    dates: set[str],
    high_volume_dates: set[str],
    incoming_df: DataFrame,
    retraction: Retraction,
) -> DataFrame:
    """Return ``event_date`` and ``key_hash`` of existing rows that remain after the retraction and may match an incoming row.

    Incoming keys are matched with a broadcast join. High-volume dates have too many to broadcast, so all their existing
    rows count as conflicts. Those rows may be most of the table, so they are neither materialised nor deduplicated.
    """
    key_cols = [col("event_date"), xxhash64(*MEASUREMENT_KEY).alias("key_hash")]

    def read_existing_keys(partitions: set[str]) -> DataFrame:
        return table.read(partitions).filter(retraction.leaves_row()).select(key_cols)

    incoming_keys_df = broadcast(
        incoming_df.filter(table.within(dates - high_volume_dates)).select(key_cols)
    )
    return checkpoint(
        read_existing_keys(dates - high_volume_dates)
        .join(incoming_keys_df, incoming_keys_df.columns, "left_semi")
        .distinct()
    ).union(read_existing_keys(high_volume_dates))


def _build_rejection(lake: Lake, verdict: Row) -> notices.FileRejection:
    if verdict.verdict == State.NAME_FAILED:
        return notices.FileRejection(verdict.file, notices.MISNAMED)
    common_args = verdict.file, verdict.verdict, to_date(verdict["_run_date"])
    if verdict.verdict == State.SCHEMA_FAILED:
        return notices.FileRejection(
            *common_args, missing_columns=",".join(verdict.missing)
        )
    threshold = lake.settings.thresholds.max_rejected_fraction
    return notices.FileRejection(
        *common_args,
        total_rows=verdict.total_rows,
        rejected_rows=verdict.rejected_rows,
        threshold=threshold,
    )
