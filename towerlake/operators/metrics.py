"""Metric aggregations for the gold layer. Flagged outliers and late-arriving rows are included."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bit_get,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    sequence,
    when,
)

from towerlake.functions.numbers import (
    to_millionths,
    rounded_mean,
    rounded_quotient,
    rounded_total,
)
from towerlake.schemas import DAILY_GRAIN, HOURLY_GRAIN

WEAK_SIGNAL_DBM = -85.0


def hourly_metrics(silver: DataFrame) -> DataFrame:
    """Compute traffic, mean signal, measurement count and active towers for each region and hour with data.

    A plain distinct count would shuffle one row per tower and hour, or about half as many rows as the input.
    Encoding the active hours as a bitmask reduces this to one row per tower and day.
    """
    tower_days = silver.groupBy(*DAILY_GRAIN, "tower_id").agg(
        bit_or(_hour_bit()).alias("hours")
    )
    active_towers = (
        tower_days.withColumn("event_hour", explode(sequence(lit(0), lit(23))))
        .groupBy(*HOURLY_GRAIN)
        .agg(F.sum(bit_get("hours", "event_hour")).alias("active_towers"))
    )
    return (
        silver.groupBy(*HOURLY_GRAIN)
        .agg(*_metric_aggregates())
        .join(active_towers, list(HOURLY_GRAIN), "left")
    )


def aggregate_daily_metrics(silver: DataFrame) -> DataFrame:
    """Compute metrics and outlier counts per region and day. Hourly means and distinct counts cannot be rolled up."""
    return silver.groupBy(*DAILY_GRAIN).agg(
        *_metric_aggregates(),
        count_distinct("tower_id").alias("active_towers"),
        count_if("is_volume_anomaly").alias("anomalous_measurements"),
    )


def aggregate_hourly_and_daily(silver: DataFrame) -> DataFrame:
    """Compute hourly and daily metrics in a single scan. Daily rows have a null ``event_hour``.

    Grouping sets produce a subtotal per hour and a bitmask of active hours per tower. Each partial aggregate then
    contributes to every hour it covers and to the daily total.
    """
    grains = [list(HOURLY_GRAIN), [*DAILY_GRAIN, "tower_id"]]
    grouped = silver.withColumn("hours", _hour_bit()).groupingSets(
        grains, *HOURLY_GRAIN, "tower_id"
    )
    subtotals = grouped.agg(*subtotal_aggregates(), bit_or("hours").alias("hours"))

    active_hours = F.filter(
        sequence(lit(0), lit(23)), lambda hour: bit_get("hours", hour) == 1
    )
    exploded = subtotals.withColumn(
        "event_hour", explode(array_append(active_hours, lit(None).cast("int")))
    )
    is_tower_row = isnotnull("tower_id")
    metrics = build_metric_columns(
        lambda name: F.sum(when(~is_tower_row, col(name))), count_if(is_tower_row)
    )
    return exploded.groupBy(*HOURLY_GRAIN).agg(*metrics)


def subtotal_aggregates() -> list[Column]:
    """Return additive aggregates over measurements that can be rolled up later."""
    return [
        F.sum("data_volume_mb").alias("volume"),
        F.sum(to_millionths(col("signal_strength"))).alias("signal_millionths"),
        count("*").alias("measurements"),
        count_if("is_volume_anomaly").alias("anomalies"),
    ]


def metrics_from_subtotals() -> list[Column]:
    """Return the gold metric columns, rolled up from ``subtotal_aggregates`` computed per ``tower_id``."""
    return build_metric_columns(F.sum, count_distinct("tower_id"))


def build_metric_columns(
    sum_fn: Callable[[str], Column], tower_count: Column
) -> list[Column]:
    """Build the gold metric columns from a tower count and a function that sums each of the ``subtotal_aggregates``."""
    return [
        rounded_total(sum_fn("volume")).alias("total_data_volume_mb"),
        rounded_quotient(sum_fn("signal_millionths"), sum_fn("measurements")).alias(
            "avg_signal_strength"
        ),
        sum_fn("measurements").alias("measurement_count"),
        tower_count.alias("active_towers"),
        sum_fn("anomalies").alias("anomalous_measurements"),
    ]


def _hour_bit() -> Column:
    return call_function("shiftleft", lit(1), col("event_hour"))


def _metric_aggregates() -> list[Column]:
    return [
        rounded_total(F.sum("data_volume_mb")).alias("total_data_volume_mb"),
        rounded_mean("signal_strength").alias("avg_signal_strength"),
        count("*").alias("measurement_count"),
    ]
