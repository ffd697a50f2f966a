"""Exact and approximate metrics for multi-day periods, per region and network-wide."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
)
from pyspark.sql.types import StructType

from towerlake.functions.dates import period_start
from towerlake.operators.metrics import metrics_from_subtotals, subtotal_aggregates
from towerlake.operators.skew import top_per_group
from towerlake.schemas import DAILY_GRAIN, HOURLY_GRAIN
from towerlake.sources.lake import BY_EVENT_DATE, Lake
from towerlake.sources.tables import Table

# Silver has no blank regions, so the empty string is a safe sentinel for network-wide rows.
ALL_REGIONS = ""
GRAINS = ("day", "week", "month")
# 2**14 registers give a standard error of 0.8% in at most 16 KiB.
SKETCH_BITS = 14
# The relative rank error of a quantile estimate is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def preview_reports(
    hourly: DataFrame, daily: DataFrame, hourly_lines: int = 12, daily_lines: int = 20
) -> DataFrame:
    """Return the first lines of each date's hourly and daily reports, in export order."""

    def build_preview(
        df: DataFrame, report: str, order_by: list[str], limit: int
    ) -> DataFrame:
        numbered = top_per_group(df, ["event_date"], order_by, limit, "line_number")
        report_columns = [name for name in df.columns if name != "event_date"]
        return numbered.select(
            "event_date", lit(report).alias("report"), "line_number", *report_columns
        )

    return build_preview(
        hourly, "hourly", ["event_hour", "region"], hourly_lines
    ).unionByName(
        build_preview(daily, "daily", ["region"], daily_lines), allowMissingColumns=True
    )


def rollup(silver: DataFrame) -> DataFrame:
    """Compute exact metrics by day, week, month and all time, counting each tower once per period.

    Measurements are pre-aggregated by tower, day and region before being exploded into periods.
    Repartitioning by tower lets the distinct counts run without another shuffle of that size.
    """
    first_date = silver.agg(F.min("event_date")).scalar()
    per_tower = (
        silver.groupBy("tower_id", *DAILY_GRAIN)
        .agg(*subtotal_aggregates())
        .repartition("tower_id")
    )
    exploded = _add_network_rows(
        _explode_periods(
            per_tower.withColumn("first_date", first_date), all=col("first_date")
        )
    )
    return exploded.groupBy("grain", "period_start", "region").agg(
        *metrics_from_subtotals()
    )


def get_sketch_table(lake: Lake) -> Table:
    """Return the lake's table of hourly tower sketches."""
    schema = StructType.fromDDL(
        "event_date date, event_hour int, region string, measurements long, towers binary"
    )
    return Table(
        lake.spark,
        f"{lake.settings.paths.gold}/tower_sketches",
        schema,
        BY_EVENT_DATE,
        summary=True,
    )


def build_tower_sketches(silver: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of tower IDs per region and hour. Unlike distinct counts, sketches can be merged."""
    return silver.groupBy(*HOURLY_GRAIN).agg(
        count("*").alias("measurements"),
        hll_sketch_agg("tower_id", SKETCH_BITS).alias("towers"),
    )


def estimate_active_towers(sketches: DataFrame) -> DataFrame:
    """Estimate active tower counts by day, week and month by merging the hourly sketches."""
    merge_aggs = [
        F.sum("measurements").alias("measurements"),
        hll_union_agg("towers").alias("towers"),
    ]
    daily = sketches.groupBy(*DAILY_GRAIN).agg(*merge_aggs)
    per_period = (
        _add_network_rows(_explode_periods(daily))
        .groupBy("grain", "period_start", "region")
        .agg(*merge_aggs)
    )
    return per_period.select(
        "grain",
        "period_start",
        "region",
        col("measurements").alias("measurement_count"),
        hll_sketch_estimate("towers").alias("active_towers_estimate"),
    )


def estimate_weekly_volume_quantiles(silver: DataFrame) -> DataFrame:
    """Estimate the weekly median, 95th and 99th percentiles of volume per measurement."""
    weekly = _add_network_rows(silver).withColumn(
        "week_start", period_start(col("event_date"), "week")
    )
    quantiles = percentile_approx(
        "data_volume_mb", [0.5, 0.95, 0.99], QUANTILE_ACCURACY
    )
    return weekly.groupBy("week_start", "region").agg(
        count("*").alias("measurement_count"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(("p50", "p95", "p99"))
        ),
    )


def _explode_periods(df: DataFrame, **extra_starts: Column) -> DataFrame:
    """Explode each row into one row per period containing its date, adding ``grain`` and ``period_start``."""
    starts = {
        grain: period_start(col("event_date"), grain) for grain in GRAINS
    } | extra_starts
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    return df.select("*", inline(array(periods)))


def _add_network_rows(df: DataFrame) -> DataFrame:
    """Add a copy of each row with its region set to ``ALL_REGIONS``, for network-wide aggregation."""
    return df.withColumn("region", explode(array("region", lit(ALL_REGIONS))))
