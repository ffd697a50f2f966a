"""Compact the small files left in silver by loads, late-arriving rows and replays."""

import math
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    lit,
    regexp_extract,
    xxhash64,
)

from towerlake.operators.versions import CLUSTERING_COLUMNS
from towerlake.plans.concurrency import run_concurrently
from towerlake.sources import files
from towerlake.sources.lake import Lake
from towerlake.sources.tables import Table

TARGET_FILE_BYTES = 128 * 2**20


class CompactionError(Exception):
    """The compacted copy failed verification. The original silver partitions are unchanged."""


def get_file_stats(table: Table) -> DataFrame:
    """Return the data file count (``files``) and size (``bytes``) per event date, using only the file listing."""
    paths = [table.path] if files.exists(table.spark, table.path) else []
    listing = table.spark.read.load(
        paths, "binaryFile", files.LISTING_SCHEMA, recursiveFileLookup=True
    )
    event_date = (
        regexp_extract("path", r"/event_date=([^/]+)/[^/]+\z", 1)
        .try_cast("date")
        .alias("event_date")
    )
    return (
        listing.groupBy(event_date)
        .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
        .dropna()
    )


def compact_silver(lake: Lake, target_bytes: int = TARGET_FILE_BYTES) -> list[str]:
    """Compact partitions that have too many files for their size, and return their dates.

    Rows are first written to a staging copy and verified by row count and checksum. The copy is retained until
    silver has been overwritten from it, so an interruption cannot lose data. Merged files compress better,
    so compaction repeats until a rerun would be a no-op.
    """
    lake.silver.recover()
    compacted: dict[str, int] = {}
    while True:
        fragmented = _get_target_file_counts(lake.silver, target_bytes)
        target_counts = {
            date: count
            for date, count in fragmented.items()
            if count < compacted.get(date, math.inf)
        }
        if not target_counts:
            return sorted(compacted)
        # One row group per file keeps staged files from being split when copied to silver, avoiding a second shuffle.
        _rewrite_partitions(
            replace(
                lake.silver,
                row_group_bytes=max(2 * target_bytes, lake.silver.row_group_bytes),
            ),
            target_counts,
        )
        compacted |= target_counts


def _rewrite_partitions(table: Table, target_counts: dict[str, int]) -> None:
    table.rewrite(
        target_counts,
        lambda rows: _lay_out(rows, target_counts),
        clustered=True,
        confirm=partial(_verify_copy, table.read(target_counts)),
    )


def _get_target_file_counts(table: Table, target_bytes: int) -> dict[str, int]:
    """Return the target file count for each partition that has at least twice that many files."""
    target_count = ceil(col("bytes") / target_bytes)
    fragmented = get_file_stats(table).filter(col("files") >= 2 * target_count)
    return dict(
        fragmented.select(col("event_date").cast("string"), target_count).collect()
    )


def _lay_out(rows: DataFrame, target_counts: dict[str, int]) -> DataFrame:
    """Sort by the clustering columns, with one task per single-file date and range partitioning for the rest."""
    single_file_dates = [date for date, count in target_counts.items() if count == 1]
    position = array_position(
        lit(single_file_dates).cast("array<date>"), col("event_date")
    )
    single_file_rows = rows.filter(position > 0).repartitionById(
        len(single_file_dates) or 1, (position - 1).cast("int")
    )
    multi_file_rows = rows.filter(position == 0).repartitionByRange(
        sum(target_counts.values()) - len(single_file_dates) or 1, *CLUSTERING_COLUMNS
    )
    return single_file_rows.union(multi_file_rows).sortWithinPartitions(
        *CLUSTERING_COLUMNS
    )


def _verify_copy(rows: DataFrame, copy: DataFrame) -> None:
    expected, actual = run_concurrently(
        rows.sparkSession,
        lambda: _compute_checksums(rows),
        lambda: _compute_checksums(copy),
    )
    if expected != actual:
        mismatched_dates = sorted({event_date for event_date, *_ in expected ^ actual})
        raise CompactionError(
            f"the compacted rows differ on {', '.join(mismatched_dates)}"
        )


def _compute_checksums(rows: DataFrame) -> set[tuple]:
    checksum = F.sum(xxhash64(*rows.columns).cast("decimal(38,0)"))
    return set(
        rows.groupBy(col("event_date").cast("string"))
        .agg(F.count("*"), checksum)
        .collect()
    )
