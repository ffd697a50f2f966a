"""Resolve the current version of each measurement in silver.

A key can arrive in several uploads, be replayed from quarantine and be corrected later. The order of precedence is:
the latest correction; uploads, newest first; rows migrated from a legacy table, which have no run date; and finally
replayed rows. Silver exposes the top-ranked version and keeps the top-ranked version of every other origin in
``_superseded``. Loads and repairs therefore produce the same table in any order, and an upload can be retracted
without reprocessing bronze.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc_nulls_last,
    exists,
    forall,
    get,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from towerlake.functions.dates import format_run_date, event_time_columns, utc_date
from towerlake.operators.projection import evaluate_once
from towerlake.operators.row_rules import violated_rules, is_valid, trim_regions
from towerlake.schemas import MEASUREMENT_KEY, SILVER, VERSION
from towerlake.settings import Thresholds

CORRECTION_SOURCE = "late_corrections"
# Sort order of silver's files. Co-locating a tower's daily rows lets per-tower aggregates shrink before the shuffle.
CLUSTERING_COLUMNS = ("event_date", "region", "tower_id", "unix_timestamp")


def to_versions(df: DataFrame) -> DataFrame:
    """Convert typed rows to version records, filling missing version fields with nulls."""
    fields = [
        field.name if field.name in df.columns else _typed_null(field)
        for field in VERSION
    ]
    return trim_regions(df).select(
        col("tower_id").cast("long"),
        "region",
        "unix_timestamp",
        utc_date(col("unix_timestamp")).alias("event_date"),
        *fields,
    )


def explode_versions(silver: DataFrame) -> DataFrame:
    """Explode silver into one row per version, current or superseded."""
    return silver.select(*MEASUREMENT_KEY, "event_date", inline(_all_versions()))


def get_original_upload_rows(silver: DataFrame) -> DataFrame:
    """Return the measurements as delivered in their event date's upload, even if they were later superseded."""

    def is_original(version) -> Column:
        return (version["_run_date"] == format_run_date(col("event_date"))) & version[
            "_replayed"
        ].isNull()

    superseded = get(F.filter("_superseded", is_original), 0)
    measures = ("signal_strength", "data_volume_mb", "is_volume_anomaly")
    original_values = {
        name: when(is_original(silver), col(name)).otherwise(superseded[name])
        for name in measures
    }
    return evaluate_once(silver, **original_values).filter(isnotnull("data_volume_mb"))


def to_silver(versions: DataFrame) -> DataFrame:
    """Convert the current version of each key to a silver row, keeping any ``_superseded`` versions."""
    if "_superseded" not in versions.columns:
        versions = versions.withColumn(
            "_superseded", array().cast(SILVER["_superseded"].dataType)
        )
    # A correction has no upload baseline to be scored against, so it inherits the flag of the row it corrects.
    inherited_flag = coalesce(get("_superseded", 0)["is_volume_anomaly"], lit(False))
    anomaly_flag = when(isnotnull("_correction_id"), inherited_flag).otherwise(
        col("is_volume_anomaly")
    )
    time_cols = {
        name: column
        for name, column in event_time_columns().items()
        if name != "event_date"
    }
    return versions.withColumns(
        {"is_volume_anomaly": anomaly_flag, **time_cols}
    ).select(SILVER.names)


def resolve_versions(versions: DataFrame, tie_break: Sequence[str]) -> DataFrame:
    """Resolve versions into one silver row per key. Duplicates must already be reduced to a few per origin."""
    is_correction = isnotnull("_correction_id")
    correction_order = [when(is_correction, col("_ingested_at")), "_correction_id"]
    precedence = [*correction_order, isnull("_replayed"), "_run_date", *tie_break]
    window = Window.partitionBy(*CLUSTERING_COLUMNS).orderBy(
        *map(desc_nulls_last, precedence)
    )
    upload_origin = concat_ws(
        " ", when(col("_replayed"), "replayed"), coalesce("_run_date", lit("adopted"))
    )
    origin = when(is_correction, "correction").otherwise(upload_origin)

    ranked_df = versions.withColumn("outranked_by", lag(origin).over(window))
    top_per_origin = ranked_df.filter(~col("outranked_by").eqNullSafe(origin))
    superseded = collect_list(struct(*VERSION.names)).over(
        window.rowsBetween(1, Window.unboundedFollowing)
    )
    return to_silver(
        top_per_origin.withColumn("_superseded", superseded).filter(
            isnull("outranked_by")
        )
    )


def repartition_by_clustering_columns(df: DataFrame) -> DataFrame:
    """Range-partition and sort by ``CLUSTERING_COLUMNS``, keeping partitions balanced despite date or tower skew."""
    return df.repartitionByRange(*CLUSTERING_COLUMNS).sortWithinPartitions(
        *CLUSTERING_COLUMNS
    )


@dataclass(frozen=True)
class Retraction:
    """The stored versions to remove: those loaded for ``run_dates``, optionally including replayed versions."""

    run_dates: Collection[str] = ()
    with_replayed: bool = False

    def covers(self, version: Column | DataFrame) -> Column:
        """Return whether the version is being retracted; never null."""
        in_run_dates = coalesce(
            version["_run_date"].isin(list(self.run_dates)), lit(False)
        )
        return (
            in_run_dates
            if self.with_replayed
            else in_run_dates & version["_replayed"].isNull()
        )

    def touches_row(self) -> Column:
        """Return whether any current or superseded version of a silver row is being retracted."""
        return exists(_all_versions(), self.covers) if self.run_dates else lit(False)

    def leaves_row(self) -> Column:
        """Return whether a silver row has at least one version left after the retraction."""
        return ~forall(_all_versions(), self.covers) if self.run_dates else lit(True)


def upsert(
    silver: DataFrame,
    incoming: DataFrame,
    retraction: Retraction,
    tie_break: Sequence[str],
) -> DataFrame:
    """Remove retracted versions from silver and merge in the ``incoming`` rows, using a single range shuffle."""
    existing = explode_versions(silver)
    versions = existing.filter(~retraction.covers(existing)).unionByName(
        explode_versions(incoming)
    )
    return resolve_versions(versions.repartitionByRange(*CLUSTERING_COLUMNS), tie_break)


def is_replayed() -> Column:
    """Return whether a silver row was replayed from quarantine, even if it was later corrected; never null."""
    replayed_before_correction = when(
        isnotnull("_correction_id"), get("_superseded", 0)["_replayed"]
    )
    return coalesce("_replayed", replayed_before_correction, lit(False))


def validate_corrections(corrections: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Apply the row rules to corrections, which are already typed, and list violations in ``_dq_reason``."""
    return corrections.withColumn(
        "_dq_reason", violated_rules(thresholds, delivered_tower="tower_id")
    )


def get_latest_corrections(checked_df: DataFrame) -> DataFrame:
    """Return the most recently received valid correction for each key as a version, breaking ties by highest ID."""
    correction = struct(
        col("received_at").alias("_ingested_at"),
        col("correction_id").alias("_correction_id"),
        "data_volume_mb",
        "signal_strength",
    )
    latest_df = (
        trim_regions(checked_df.filter(is_valid()))
        .groupBy(*MEASUREMENT_KEY)
        .agg(F.max(correction).alias("newest"))
    )
    return to_versions(
        latest_df.select(
            *MEASUREMENT_KEY, "newest.*", lit(CORRECTION_SOURCE).alias("_source_file")
        )
    )


def _all_versions() -> Column:
    current_version = struct(*VERSION.names)
    return coalesce(
        array_prepend("_superseded", current_version), array(current_version)
    )


def _typed_null(field) -> Column:
    return lit(None).cast(field.dataType).alias(field.name)
