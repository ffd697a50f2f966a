"""Signal degradation analyses for the radio team."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    row_number,
    timestamp_seconds,
    unix_date,
    when,
)

from towerlake.functions.dates import HOUR_SECONDS
from towerlake.functions.numbers import to_millionths, rounded_mean, rounded_quotient
from towerlake.operators.metrics import WEAK_SIGNAL_DBM
from towerlake.operators.skew import join_summary, add_cumulative_counts, top_per_group
from towerlake.schemas import DAILY_GRAIN, HOURLY_GRAIN
from towerlake.sources.scratch import checkpoint

PERCENTILES = (5, 50, 95)


def degraded_hours(hourly: DataFrame, threshold: float = WEAK_SIGNAL_DBM) -> DataFrame:
    """Return the hours whose published mean signal is strictly below the threshold, weakest first."""
    hourly_signal = hourly.select(*HOURLY_GRAIN, "avg_signal_strength")
    return hourly_signal.filter(col("avg_signal_strength") < threshold).orderBy(
        "avg_signal_strength"
    )


def build_heatmap(hourly: DataFrame) -> DataFrame:
    """Pivot the published mean signal into hourly columns ``h00`` to ``h23``. Hours without data are null."""
    hour_columns = [
        F.max(when(col("event_hour") == hour, col("avg_signal_strength"))).alias(
            f"h{hour:02d}"
        )
        for hour in range(24)
    ]
    return hourly.groupBy(*DAILY_GRAIN).agg(*hour_columns)


def find_degraded_episodes(
    silver: DataFrame, threshold: float = WEAK_SIGNAL_DBM
) -> DataFrame:
    """Group each region's consecutive degraded hours, even across midnight, into episodes with severity and impact."""
    epoch_hour = unix_date("event_date").cast("long") * 24 + col("event_hour")
    # Gaps and islands: the hour minus its row number is constant within a run of consecutive hours.
    island_id = epoch_hour - row_number().over(
        Window.partitionBy("region").orderBy(epoch_hour)
    )
    episode_window = Window.partitionBy("region", "run")
    episode_columns = {
        "started_at": timestamp_seconds(
            F.min(epoch_hour).over(episode_window) * HOUR_SECONDS
        ),
        "ended_at": timestamp_seconds(
            (F.max(epoch_hour).over(episode_window) + 1) * HOUR_SECONDS
        ),
        "degraded_hours": count("*").over(episode_window).cast("int"),
        "worst_signal_strength": F.min("mean_signal").over(episode_window),
    }
    episode_hours = (
        _find_degraded_hours(silver, threshold)
        .withColumn("run", island_id)
        .withColumns(episode_columns)
    )
    return (
        join_summary(silver, episode_hours, HOURLY_GRAIN)
        .groupBy("region", *episode_columns)
        .agg(
            count("*").alias("measurement_count"),
            count_distinct("tower_id").alias("affected_towers"),
            F.sum("data_volume_mb").alias("volume_mb"),
        )
    )


def rank_weakest_towers(
    silver: DataFrame, top_n: int = 3, threshold: float = WEAK_SIGNAL_DBM
) -> DataFrame:
    """Return the top towers in each degraded hour, ranked by total signal shortfall below the threshold."""
    is_weak = col("signal_strength") < threshold
    shortfall = F.sum(when(is_weak, to_millionths(threshold - col("signal_strength"))))
    per_tower = (
        join_summary(silver, _find_degraded_hours(silver, threshold), HOURLY_GRAIN)
        .groupBy(*HOURLY_GRAIN, "tower_id")
        .agg(
            rounded_quotient(shortfall, lit(1)).alias("shortfall_db"),
            count_if(is_weak).alias("weak_rows"),
            count("*").alias("tower_rows"),
        )
        .filter(col("weak_rows") > 0)
    )
    ranked = top_per_group(
        per_tower, HOURLY_GRAIN, [desc("shortfall_db"), "tower_id"], top_n, "tower_rank"
    )
    return ranked.select(
        *HOURLY_GRAIN,
        "tower_rank",
        "tower_id",
        "shortfall_db",
        "weak_rows",
        "tower_rows",
    )


def compute_percentiles(
    silver: DataFrame, threshold: float = WEAK_SIGNAL_DBM
) -> DataFrame:
    """Compute exact nearest-rank signal percentiles and the share of weak readings per region and day.

    Percentiles come from a cumulative histogram of signal strength, which avoids sorting the measurements.
    """
    signal = col("signal_strength")
    histogram = checkpoint(
        silver.groupBy(*DAILY_GRAIN, signal).agg(count("*").alias("rows"))
    )
    reaches_rank = {
        percent: col("at_or_below") * 100 >= col("total") * percent
        for percent in PERCENTILES
    }
    return (
        add_cumulative_counts(histogram, DAILY_GRAIN, "signal_strength", "rows")
        .groupBy(*DAILY_GRAIN)
        .agg(
            F.sum("rows").alias("measurement_count"),
            *(
                F.min(when(reaches_rank[percent], signal)).alias(f"p{percent:02d}")
                for percent in PERCENTILES
            ),
            (
                F.sum(when(signal < threshold, col("rows")).otherwise(0))
                / F.sum("rows")
            ).alias("weak_share"),
        )
    )


def _find_degraded_hours(silver: DataFrame, threshold: float) -> DataFrame:
    hourly_signal = silver.groupBy(*HOURLY_GRAIN).agg(
        count("*").alias("row_count"),
        avg("signal_strength").alias("mean_signal"),
        rounded_mean("signal_strength").alias("published_signal"),
    )
    return hourly_signal.filter(col("published_signal") < threshold)
