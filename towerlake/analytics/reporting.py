"""Reporting gaps, completeness and region history per tower.

The data can be heavily skewed towards one tower ID, so no window here spans all of a tower's measurements.
Rows are processed by day or shorter time slot, and per-tower windows run only over the slot aggregates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lag,
    last,
    lead,
    lit,
    max_by,
    pmod,
    row_number,
    shiftright,
    timestamp_seconds,
    when,
)

from towerlake.functions.dates import DAY_SECONDS, HOUR_SECONDS
from towerlake.operators.skew import join_summary
from towerlake.sources.scratch import checkpoint

DEFAULT_INTERVAL_SECONDS = 900
# Tower IDs with this share of all rows are hot keys and use hourly slots. At most 100 IDs can reach it.
HOT_KEY_SHARE = 0.01


def find_reporting_gaps(silver: DataFrame, tower_master: DataFrame) -> DataFrame:
    """Find gaps between a tower's consecutive reports that are at least twice its expected interval."""
    counts = silver.groupBy("tower_id").agg(count("*").alias("row_count"))
    towers = counts.join(tower_master, "tower_id", "left").select(
        *counts.columns, _expected_interval().alias("interval_s")
    )
    # No gap fits inside a slot of twice the tower's interval, so only a slot's first and last report matter.
    slot = floor(col("unix_timestamp") / (2.0 * col("interval_s")))
    slot_groups = join_summary(silver, towers, ["tower_id"]).groupBy(
        "tower_id", "interval_s", slot
    )
    bounds = slot_groups.agg(
        F.min("unix_timestamp").alias("first"), F.max("unix_timestamp").alias("last")
    )
    previous_ts = lag("last").over(Window.partitionBy("tower_id").orderBy("first"))
    gaps = bounds.withColumn("previous", previous_ts).withColumn(
        "gap_seconds", col("first") - col("previous")
    )
    return gaps.select(
        "tower_id",
        timestamp_seconds("previous").alias("last_seen_at"),
        timestamp_seconds("first").alias("next_seen_at"),
        "interval_s",
        "gap_seconds",
        (floor(col("gap_seconds") / col("interval_s")) - 1).alias("missed_reports"),
    ).filter(col("missed_reports") > 0)


def compute_daily_completeness(silver: DataFrame, tower_master: DataFrame) -> DataFrame:
    """Compute the fraction of reporting slots filled by each registered tower for every date in silver.

    Filled slots are tracked in a bitmap of 64-bit words, so only a row or two is shuffled per tower and day.
    """
    towers = tower_master.select("tower_id", _expected_interval().alias("interval"))
    active_towers = towers.join(
        silver.groupBy("tower_id").agg(count("*").alias("row_count")), "tower_id"
    )
    group_keys = ["tower_id", "event_date", "interval"]
    slot = (pmod("unix_timestamp", lit(DAY_SECONDS)) / col("interval")).cast("int")
    slot_mask = call_function("shiftleft", lit(1).cast("long"), slot % 64)
    slot_counts = (
        join_summary(silver, active_towers, ["tower_id"])
        .groupBy(*group_keys, shiftright(slot, 6).alias("word"))
        .agg(bit_count(bit_or(slot_mask)).alias("slots"), count("*").alias("rows"))
    )

    dates = (
        silver.select("event_date").distinct().agg(collect_list("event_date")).scalar()
    )
    expected = towers.withColumn("dates", dates).select(
        "tower_id", "interval", explode("dates").alias("event_date")
    )
    expected_slots = ceil(DAY_SECONDS / col("interval"))
    reported_slots = F.sum("slots")
    return (
        slot_counts.unionByName(expected, allowMissingColumns=True)
        .fillna({"slots": 0, "rows": 0})
        .groupBy(*group_keys)
        .agg(
            expected_slots.cast("int").alias("expected_slots"),
            reported_slots.cast("int").alias("reported_slots"),
            (reported_slots / expected_slots).alias("completeness"),
            F.sum("rows").alias("measurement_count"),
        )
        .drop("interval")
    )


def build_region_history(silver: DataFrame) -> DataFrame:
    """Build each tower's region history as validity periods. A relocation gives one long period; flapping gives many.

    Runs of the same region are found within time slots: daily, or hourly for hot keys. Per-slot summaries then
    give the number of preceding periods and whether a slot's first run continues the previous slot's last run.
    """
    (hot_keys,) = silver.freqItems(["tower_id"], HOT_KEY_SHARE).first()
    slot_seconds = when(col("tower_id").isin(hot_keys), HOUR_SECONDS).otherwise(
        DAY_SECONDS
    )
    runs = checkpoint(
        _find_region_runs_per_slot(
            silver.withColumn("slot", floor(col("unix_timestamp") / slot_seconds))
        )
    )
    first_runs = runs.filter(col("piece") == 1)
    tower_window = Window.partitionBy("tower_id").orderBy("slot")
    continues_previous = (
        lag("last_region").over(tower_window).eqNullSafe(col("region")).cast("int")
    )
    slot_summaries = first_runs.select(
        "tower_id",
        "slot",
        lead("valid_from").over(tower_window).alias("next_slot_from"),
        (col("pieces") - continues_previous).alias("new_stays"),
    ).withColumn("stays_so_far", F.sum("new_stays").over(tower_window))

    stay_number = (col("stays_so_far") - col("pieces") + col("piece")).alias(
        "stay_number"
    )
    return (
        runs.join(slot_summaries, ["tower_id", "slot"])
        .groupBy("tower_id", stay_number, "region")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by(coalesce("valid_to", "next_slot_from"), "slot").alias("valid_to"),
            F.sum("rows").alias("measurement_count"),
        )
    )


def _find_region_runs_per_slot(measurements: DataFrame) -> DataFrame:
    """Return one row per same-region run in each tower's slot, with run number ``piece`` and run count ``pieces``."""
    slot_window = Window.partitionBy("tower_id", "slot").orderBy(
        "unix_timestamp", "region"
    )
    full_slot_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = measurements.select(
        "tower_id",
        "slot",
        "unix_timestamp",
        "region",
        lag("region").over(slot_window).alias("previous_region"),
        row_number().over(slot_window).alias("position"),
        count("*").over(full_slot_window).alias("slot_rows"),
    )
    next_position = coalesce(lead("position").over(slot_window), col("slot_rows") + 1)
    return numbered.filter(~col("previous_region").eqNullSafe(col("region"))).select(
        "tower_id",
        "slot",
        "region",
        timestamp_seconds("unix_timestamp").alias("valid_from"),
        timestamp_seconds(lead("unix_timestamp").over(slot_window)).alias("valid_to"),
        (next_position - col("position")).alias("rows"),
        row_number().over(slot_window).alias("piece"),
        count("*").over(full_slot_window).alias("pieces"),
        last("region").over(full_slot_window).alias("last_region"),
    )


def _expected_interval() -> Column:
    configured_interval = col("report_interval_s")
    return when(configured_interval > 0, configured_interval).otherwise(
        DEFAULT_INTERVAL_SECONDS
    )
