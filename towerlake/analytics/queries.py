"""Traffic and signal queries that run on a snapshot or a live lake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from towerlake.analytics import briefing, changes, dashboard, reporting, signal, traffic
from towerlake.operators.metrics import aggregate_daily_metrics, hourly_metrics
from towerlake.plans import gold
from towerlake.sources.lake import Lake
from towerlake.sources.snapshot import (
    Source,
    create_empty_lake,
    create_lake_over_snapshot,
    read_table,
)


def busiest_regions_7d(
    spark: SparkSession, source: Source, today: date = date(2024, 3, 3)
) -> DataFrame:
    """Rank regions by traffic volume from seven days before ``today`` onwards."""
    return traffic.rank_busiest_regions(_load_daily(spark, source), today)


def gold_operations_briefing(
    spark: SparkSession,
    source: Source,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Return the busiest regions and degraded hours per published day. Snapshots lack gold, so it is built first."""
    lake = source
    if not isinstance(lake, Lake):
        lake = create_lake_over_snapshot(spark, source, "silver")
        gold.refresh(lake, lake.silver.partitions())
    return briefing.build_briefing(lake.hourly.read(), lake.daily.read(), first, last)


def busiest_towers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top ten towers by traffic volume per region and week."""
    return traffic.rank_busiest_towers(_read_silver(spark, source))


def daily_volume_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return the time series for the daily volume chart."""
    return traffic.compute_volume_trend(_read_silver(spark, source))


def region_peak_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Return the peak traffic hour per region and day."""
    return traffic.find_peak_hours(_read_silver(spark, source))


def anomaly_volume_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Return the outliers' share of each region's daily traffic and the tower with the largest outlier."""
    return traffic.compute_anomaly_impact(_read_silver(spark, source))


def degraded_signal_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Return the hours in which a region's mean signal was below -85 dBm, weakest first."""
    return signal.degraded_hours(_load_hourly(spark, source))


def signal_heatmap(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean signal by hour of day for each region and date."""
    return signal.build_heatmap(_load_hourly(spark, source))


def degraded_signal_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Group consecutive degraded hours into episodes."""
    return signal.find_degraded_episodes(_read_silver(spark, source))


def degraded_hour_weakest_towers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the three towers with the largest signal shortfall in each degraded hour."""
    return signal.rank_weakest_towers(_read_silver(spark, source))


def signal_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return exact daily signal percentiles, which reveal weak coverage that the mean hides."""
    return signal.compute_percentiles(_read_silver(spark, source))


def report_preview(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first lines of each date's hourly and daily reports."""
    return dashboard.preview_reports(
        _load_hourly(spark, source), _load_daily(spark, source)
    )


def dashboard_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Return exact metrics by day, week, month and all time, per region and network-wide."""
    return dashboard.rollup(_read_silver(spark, source))


def approx_active_towers(spark: SparkSession, source: Source) -> DataFrame:
    """Store tower sketches per region and hour, then use them to estimate active towers per period."""
    sketch_table = dashboard.get_sketch_table(create_empty_lake(spark))
    sketch_table.replace(dashboard.build_tower_sketches(_read_silver(spark, source)))
    return dashboard.estimate_active_towers(sketch_table.read())


def approx_volume_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate weekly volume percentiles, per region and network-wide."""
    return dashboard.estimate_weekly_volume_quantiles(_read_silver(spark, source))


def tower_reporting_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return the intervals in which a tower missed reports."""
    return reporting.find_reporting_gaps(
        _read_silver(spark, source), read_table(spark, source, "tower_master")
    )


def tower_daily_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fraction of expected reports received per registered tower and day."""
    return reporting.compute_daily_completeness(
        _read_silver(spark, source), read_table(spark, source, "tower_master")
    )


def tower_region_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each tower's region history as validity periods."""
    return reporting.build_region_history(_read_silver(spark, source))


def tower_baseline_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Return volume outliers relative to each tower's previous seven days."""
    return changes.detect_baseline_anomalies(_read_silver(spark, source))


def tower_signal_shift(spark: SparkSession, source: Source) -> DataFrame:
    """Return the strongest change point in each tower's daily mean signal."""
    return changes.detect_signal_shifts(_read_silver(spark, source))


def _read_silver(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "silver_rows")


def _load_hourly(spark: SparkSession, source: Source) -> DataFrame:
    """Read a lake's hourly gold table. Snapshots lack gold, so their metrics are computed from silver."""
    return (
        source.hourly.read()
        if isinstance(source, Lake)
        else hourly_metrics(_read_silver(spark, source))
    )


def _load_daily(spark: SparkSession, source: Source) -> DataFrame:
    return (
        source.daily.read()
        if isinstance(source, Lake)
        else aggregate_daily_metrics(_read_silver(spark, source))
    )
