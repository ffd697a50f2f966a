"""Ingest uploads into bronze as raw, unvalidated text, so that all downstream tables can be rebuilt."""

import logging
from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql.functions import col, lit

from towerlake.plans import notices
from towerlake.run_dates import to_date
from towerlake.sources.journal import JournalEntry, State, Task
from towerlake.sources.lake import Lake
from towerlake.sources.landing import Upload

log = logging.getLogger(__name__)


def land(lake: Lake, run_dates: Collection[str]) -> dict[str, State]:
    """Overwrite each run date's bronze partition with its upload.

    If an upload is missing or empty, that state is reported and the existing partition is left unchanged.
    """
    uploads = lake.landing.uploads(run_dates)
    row_counts = _write(
        lake, [upload for upload in uploads if upload.header is not None]
    )
    file_name = lake.settings.feed.file_name
    entries = {
        day: JournalEntry(
            day, State.MISSING, 0, error=f"{file_name(day)} has not arrived"
        )
        for day in run_dates
    }
    rejections = []
    for upload in uploads:
        day, modified_at = upload.run_date, upload.entry.modified_at
        if day in row_counts:
            entries[day] = JournalEntry(
                day, State.LANDED, row_counts[day], delivered_at=modified_at
            )
        else:
            rejections.append(
                notices.FileRejection(file_name(day), State.EMPTY, to_date(day))
            )
            entries[day] = JournalEntry(
                day,
                State.EMPTY,
                0,
                delivered_at=modified_at,
                error=rejections[-1].message,
            )
    for day in sorted(entries.keys() - row_counts.keys()):
        log.error("Nothing was landed: %s", entries[day].error)
    notices.update_notices(lake, rejections)
    return lake.journal.record(Task.BRONZE, entries.values())


def _write(lake: Lake, uploads: list[Upload]) -> dict[str, int]:
    """Write the uploads to bronze and return the row count per run date, omitting empty uploads."""
    if not uploads:
        return {}
    ingested_at = lit(datetime.now(UTC))
    # Each input split belongs to a single upload, so no shuffle is needed.
    lake.bronze.replace(
        lake.landing.read(uploads).withColumn("_ingested_at", ingested_at),
        clustered=True,
    )
    written_df = lake.bronze.read([upload.run_date for upload in uploads]).filter(
        col("_ingested_at") == ingested_at
    )
    return dict(written_df.groupBy("_run_date").count().collect())
