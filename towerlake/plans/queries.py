"""Batch jobs that each run against a snapshot in a new lake and read their results back from storage."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    isnull,
    length,
    lit,
    size,
    unix_micros,
    when,
)

from towerlake.functions.dates import format_run_date
from towerlake.operators.metrics import (
    aggregate_daily_metrics,
    hourly_metrics,
    subtotal_aggregates,
)
from towerlake.operators.versions import is_replayed
from towerlake.plans import bronze, daily, gold, history, notices, repairs, silver
from towerlake.plans.compaction import compact_silver, get_file_stats
from towerlake.plans.concurrency import run_concurrently
from towerlake.quality.landing import profile_drifted_columns
from towerlake.schemas import DAILY_GRAIN, FEED_COLUMNS, MEASUREMENT_KEY
from towerlake.sources import catalog, event_log
from towerlake.sources.journal import State
from towerlake.sources.lake import Lake
from towerlake.sources.reports import read_reports
from towerlake.sources.scratch import checkpoint
from towerlake.sources.snapshot import (
    create_empty_lake,
    create_lake_over_snapshot,
    create_lake_with_silver,
    create_lake_with_uploads,
    read_table,
    write_silver_per_upload,
)
from towerlake.sources.tables import collect_distinct_dates

_MEASURES = ("signal_strength", "data_volume_mb")


def bronze_ingest(spark: SparkSession, snapshot: str) -> DataFrame:
    """Ingest every daily CSV upload as strings with lineage columns, and return the bronze table."""
    lake = create_lake_with_uploads(spark, snapshot)
    bronze.land(lake, lake.landing.run_dates())
    return lake.bronze.read().select(*FEED_COLUMNS, "_source_file", "_run_date")


def bronze_redelivery_overwrite(spark: SparkSession, snapshot: str) -> DataFrame:
    """Ingest new and redelivered uploads into existing bronze, and label each run date as kept, replaced or added."""
    lake = create_lake_with_uploads(spark, snapshot)
    existing = read_table(spark, snapshot, "bronze_rows")
    lake.bronze.append(existing)
    states = bronze.land(lake, lake.landing.run_dates())

    is_delivered = col("_run_date").isin(
        [day for day, state in states.items() if state == State.LANDED]
    )
    text_length = sum(
        coalesce(length(name), lit(0)).cast("long") for name in FEED_COLUMNS
    )
    before = existing.groupBy("_run_date").agg(count("*").alias("previous_rows"))
    distinct_rows = (
        lake.bronze.read()
        .groupBy("_run_date", *FEED_COLUMNS)
        .agg(count("*").alias("copies"))
    )
    after = distinct_rows.groupBy("_run_date").agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("distinct_rows"),
        F.sum(text_length * col("copies")).alias("text_length"),
    )
    return (
        checkpoint(after)
        .join(before, "_run_date", "left")
        .select(
            "_run_date",
            when(~is_delivered, "kept")
            .when(isnull("previous_rows"), "added")
            .otherwise("replaced")
            .alias("origin"),
            "row_count",
            coalesce("previous_rows", lit(0)).alias("previous_rows"),
            "distinct_rows",
            "text_length",
        )
    )


def bronze_schema_evolution(spark: SparkSession, snapshot: str) -> DataFrame:
    """Ingest uploads with schema drift and profile each unexpected column."""
    lake = create_lake_with_uploads(spark, snapshot)
    bronze.land(lake, lake.landing.run_dates())
    return profile_drifted_columns(lake.bronze.read())


def quarantine_rejected_rows(spark: SparkSession, snapshot: str) -> DataFrame:
    """Quarantine invalid rows from accepted uploads in one CSV folder per run, and return them."""
    lake = create_lake_over_snapshot(spark, snapshot, "bronze")
    silver.quarantine_rejects(lake, silver.validate_bronze_uploads(lake))
    return lake.quarantine.read().drop("_ingested_at")


def validation_event_log(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run all checks on every upload, log the results as JSON lines, and return this attempt's events."""
    lake = create_lake_over_snapshot(spark, snapshot, "bronze")
    attempt = event_log.append_events(silver.dry_run(lake), lake.log_folder)
    events = event_log.extract_events(
        event_log.read_lines(spark, lake.log_folder)
    ).filter(col("attempt") == attempt)
    count_columns = (
        "reason_rows",
        "rejected_rows",
        "duplicate_rows",
        "towers_in_multiple_regions",
        "anomalous_rows",
    )
    return events.select(
        format_run_date(col("run_date")).alias("run_date"),
        "check_name",
        "status",
        coalesce("reason", lit("")).alias("reason"),
        coalesce(*count_columns).alias("found"),
        "total_rows",
    )


def silver_build(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run all bronze uploads through the quality gate, and return the typed, flagged and deduplicated silver table."""
    lake = create_lake_over_snapshot(spark, snapshot, "bronze")
    silver.build(lake, lake.bronze.partitions())
    rows = lake.silver.read().drop(
        "_run_date", "_correction_id", "_replayed", "_superseded"
    )
    return rows.withColumn("tower_id", col("tower_id").cast("int"))


def silver_incremental_merge(spark: SparkSession, snapshot: str) -> DataFrame:
    """Merge the bronze backlog into existing silver, and label each row as kept, replaced or inserted."""
    tie_break_columns = (
        "data_volume_mb",
        "signal_strength",
        "_source_file",
        "is_volume_anomaly",
        "_ingested_at",
    )
    lake = create_lake_over_snapshot(
        spark, snapshot, "bronze", tie_break=tie_break_columns
    )
    lake.silver.append(read_table(spark, snapshot, "silver_rows"))
    silver.build(lake, lake.bronze.partitions())

    supersedes_existing = exists(
        "_superseded", lambda version: version["_run_date"].isNull()
    )
    action = (
        when(isnull("_run_date"), "kept")
        .when(supersedes_existing, "replaced")
        .otherwise("inserted")
    )
    return lake.silver.read().select(
        *MEASUREMENT_KEY,
        *_MEASURES,
        "event_date",
        "_source_file",
        action.alias("merge_action"),
    )


def gold_region_hourly_metrics(spark: SparkSession, snapshot: str) -> DataFrame:
    """Publish traffic, mean signal and active towers per region and hour."""
    lake = create_lake_over_snapshot(spark, snapshot, "silver")
    event_dates = lake.silver.partitions()
    lake.hourly.replace(hourly_metrics(lake.silver.read(event_dates)), event_dates)
    return lake.hourly.read()


def gold_region_daily_summary(spark: SparkSession, snapshot: str) -> DataFrame:
    """Publish traffic, mean signal, active towers and anomalies per region and day."""
    lake = create_lake_over_snapshot(spark, snapshot, "silver")
    event_dates = lake.silver.partitions()
    lake.daily.replace(
        aggregate_daily_metrics(lake.silver.read(event_dates)), event_dates
    )
    return lake.daily.read()


def report_export(spark: SparkSession, snapshot: str) -> DataFrame:
    """Export each gold table as one sorted CSV file per day, and return the rows from all files."""
    lake = create_lake_over_snapshot(spark, snapshot, "silver")
    event_dates = lake.silver.partitions()
    gold.refresh(lake, event_dates, report=event_dates)
    hourly_rows, daily_rows = (
        read_reports(table, lake.reports_folder) for table in (lake.hourly, lake.daily)
    )
    return hourly_rows.unionByName(daily_rows, allowMissingColumns=True).drop(
        "event_date"
    )


def raw_to_gold_daily_run(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run the daily pipeline end to end for every upload, and return all daily reports."""
    lake = create_lake_with_uploads(spark, snapshot)
    daily.require_no_error(lake, daily.run_days(lake, lake.landing.run_dates()))
    return read_reports(lake.daily, lake.reports_folder).select(lake.daily.schema.names)


def backfill_run_outcomes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Backfill every date from the first upload to the last, and return each run's outcome."""
    lake = create_lake_with_uploads(spark, snapshot)
    run_dates = lake.landing.run_dates()
    states = daily.backfill(lake, run_dates[0], run_dates[-1]) if run_dates else {}
    daily.require_no_error(lake, states)
    return daily.outcomes(lake, states)


def resume_stopped_run(spark: SparkSession, snapshot: str) -> DataFrame:
    """Simulate recovery by stopping and resuming after bronze and after silver, and return the hourly gold table.

    Each restart reopens the lake and resumes from the state recorded in the journal.
    """
    settings = create_lake_with_uploads(spark, snapshot).settings
    for stop_after in daily.LAYERS:
        lake = Lake(spark, settings)
        daily.require_no_error(
            lake, daily.resume(lake, lake.landing.run_dates(), stop_after)
        )
    return lake.hourly.read()


def rebuild_from_bronze(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rebuild silver and gold using only bronze, and return the daily table."""
    lake = create_lake_over_snapshot(spark, snapshot, "bronze")
    repairs.rebuild(lake)
    return lake.daily.read()


def withdraw_bad_upload(
    spark: SparkSession, snapshot: str, run_date: str = "20240320"
) -> DataFrame:
    """Publish all uploads, withdraw one, and compare the daily metrics before and after."""
    lake = create_lake_over_snapshot(spark, snapshot, "bronze")

    def read_daily_metrics(label: str) -> DataFrame:
        return lake.daily.read().select(
            *DAILY_GRAIN,
            col("measurement_count").alias(f"rows_{label}"),
            col("total_data_volume_mb").alias(f"volume_{label}_mb"),
        )

    repairs.rebuild(lake)
    before = checkpoint(read_daily_metrics("before"))
    repairs.withdraw(lake, run_date)
    comparison = before.join(
        read_daily_metrics("after"), list(DAILY_GRAIN), "left"
    ).fillna(0)
    return comparison.select(
        *DAILY_GRAIN, "rows_before", "rows_after", "volume_before_mb", "volume_after_mb"
    )


def late_corrections_merge(spark: SparkSession, snapshot: str) -> DataFrame:
    """Upsert corrections into silver, and label each row as kept, updated or inserted."""
    lake = create_lake_with_silver(spark, snapshot)
    repairs.merge_corrections(
        lake, read_table(spark, snapshot, "late_corrections"), delivery="backlog"
    )
    action = when(isnull("_correction_id"), "kept").when(
        size("_superseded") > 0, "updated"
    )
    return lake.silver.read().select(
        *MEASUREMENT_KEY,
        *_MEASURES,
        "is_volume_anomaly",
        "event_date",
        col("_correction_id").alias("correction_id"),
        action.otherwise("inserted").alias("merge_action"),
    )


def gold_refresh_after_corrections(spark: SparkSession, snapshot: str) -> DataFrame:
    """Publish gold, apply corrections, refresh only the affected dates, and return the daily table."""
    lake = create_lake_with_silver(spark, snapshot)
    gold.refresh(lake, lake.silver.partitions())
    corrected_dates = repairs.apply_corrections(
        lake, read_table(spark, snapshot, "late_corrections"), "backlog"
    )
    return lake.daily.read().withColumn(
        "refreshed", col("event_date").cast("string").isin(corrected_dates)
    )


def stale_gold_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Publish gold, merge corrections into silver without refreshing gold, and return the stale metrics."""
    lake = create_lake_with_silver(spark, snapshot)
    gold.refresh(lake, lake.silver.partitions())
    repairs.merge_corrections(
        lake, read_table(spark, snapshot, "late_corrections"), delivery="backlog"
    )
    return gold.find_stale_metrics(lake)


def quarantine_replay(spark: SparkSession, snapshot: str) -> DataFrame:
    """Replay repaired rows from quarantine into silver, and return row counts by outcome for each run date."""
    lake = create_lake_with_silver(spark, snapshot)
    lake.quarantine.append(read_table(spark, snapshot, "repaired_rows"))
    summary, _ = repairs.replay_quarantine(lake, lake.quarantine.partitions())
    return summary


def reprocess_keeping_repairs(
    spark: SparkSession, snapshot: str, withdrawn_date: str = "20240305"
) -> DataFrame:
    """Load, replay, correct and withdraw, then reprocess bronze and return the daily table with repaired row counts."""
    lake = create_lake_over_snapshot(spark, snapshot, "bronze", late_rows_in_gold=True)
    lake.silver.append(read_table(spark, snapshot, "silver_rows"))
    gold.refresh(lake, lake.silver.partitions())
    gold.publish(lake, silver.build(lake, lake.bronze.partitions()))
    repaired = read_table(spark, snapshot, "repaired_rows")
    lake.quarantine.replace(repaired)
    _, replayed_dates = repairs.replay_quarantine(
        lake, collect_distinct_dates(repaired, "_run_date")
    )
    gold.refresh(lake, replayed_dates)
    repairs.apply_corrections(
        lake, read_table(spark, snapshot, "late_corrections"), "backlog"
    )
    repairs.withdraw(lake, withdrawn_date)

    reopened_lake = Lake(spark, lake.settings)
    repairs.reprocess(reopened_lake)
    counts = count_if(is_replayed()).alias("replayed_rows"), count(
        "_correction_id"
    ).alias("corrected_rows")
    return reopened_lake.daily.read().join(
        reopened_lake.silver.read().groupBy(*DAILY_GRAIN).agg(*counts),
        list(DAILY_GRAIN),
    )


def daily_report_time_travel(spark: SparkSession, snapshot: str) -> DataFrame:
    """Record daily report versions for all but the latest load, add that load incrementally, and return the history."""
    lake = create_lake_over_snapshot(spark, snapshot, "silver")
    latest_load_micros = (
        lake.silver.read().agg(unix_micros(F.max("_ingested_at"))).first()[0]
    )
    history.record_loads(lake, unix_micros("_ingested_at") < lit(latest_load_micros))
    history.record_new_loads(lake)
    return lake.daily_history.read()


def refused_upload_notices(spark: SparkSession, snapshot: str) -> DataFrame:
    """Validate every file in the landing folder, and return the stored notice for each rejected file."""
    lake = create_lake_with_uploads(spark, snapshot)
    notices.record_misnamed_files(lake, hidden_too=True)
    daily.require_no_error(
        lake, daily.run_days(lake, lake.landing.run_dates(), stop_after="silver")
    )
    return lake.notices.read().drop("notice_id")


def silver_compaction(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write silver with separate files per upload, compact it, and return file and row statistics per event date."""
    lake = create_empty_lake(spark)
    write_silver_per_upload(read_table(spark, snapshot, "silver_rows"), lake.silver)
    before = checkpoint(
        get_file_stats(lake.silver).select(
            "event_date", col("files").alias("files_before")
        )
    )
    compact_silver(lake)
    after = get_file_stats(lake.silver).select(
        "event_date", col("files").alias("files_after")
    )
    tower_subtotals = (
        lake.silver.read()
        .groupBy("event_date", "_source_file", "tower_id")
        .agg(*subtotal_aggregates())
    )
    partition_stats = tower_subtotals.groupBy("event_date").agg(
        F.sum("measurements").alias("row_count"),
        count_distinct("_source_file").alias("source_files"),
        count_distinct("tower_id").alias("towers"),
        F.sum("volume").alias("volume_mb"),
    )
    return partition_stats.join(before, "event_date").join(after, "event_date")


def layer_tables_setup(spark: SparkSession, snapshot: str) -> DataFrame:
    """Register the four layer tables in a new database, load them by name, and describe their columns."""
    database = f"towerlake_{uuid.uuid4().hex}"
    table_names = catalog.register_tables(create_empty_lake(spark), database)
    run_concurrently(
        spark,
        lambda: catalog.load_table(
            read_table(spark, snapshot, "bronze_rows"), database, "bronze"
        ),
        lambda: catalog.load_table(
            read_table(spark, snapshot, "silver_rows"), database, "silver"
        ),
    )
    measurements = spark.table(f"{database}.silver")
    run_concurrently(
        spark,
        lambda: catalog.load_table(
            hourly_metrics(measurements), database, "region_hourly_metrics"
        ),
        lambda: catalog.load_table(
            aggregate_daily_metrics(measurements), database, "region_daily_summary"
        ),
    )
    return catalog.describe_tables(spark, database, table_names)
