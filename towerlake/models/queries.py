"""Query entry points that run the models on a snapshot or a working lake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from towerlake.models import (
    anomaly_scores,
    attribution,
    clipping,
    degradation,
    forecast,
    load_clusters,
)
from towerlake.operators.row_rules import validate_rows, trim_regions, filter_valid_rows
from towerlake.sources.snapshot import Source, read_table, get_thresholds

HOLDOUT_START_DATE = date(2024, 2, 26)


def iterative_outlier_clipping(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a volume baseline per region and day after iteratively removing outliers."""
    return clipping.clip_volumes(read_table(spark, source, "silver_rows"))


def signal_fault_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each tower's signal offset from the regional level."""
    return attribution.estimate_tower_offsets(read_table(spark, source, "silver_rows"))


def hourly_volume_forecast(
    spark: SparkSession, source: Source, first_date: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Backtest a one-week forecast of hourly traffic per region, returning forecasts and actuals."""
    return forecast.backtest(read_table(spark, source, "silver_rows"), first_date)


def degraded_tower_prediction(
    spark: SparkSession, source: Source, first_date: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return each tower's day-ahead degradation probability with the actual outcome."""
    return degradation.predict_degradation(
        read_table(spark, source, "silver_rows"), first_date
    )


def tower_load_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Assign towers to four clusters by time-of-day load profile."""
    return load_clusters.cluster_towers(read_table(spark, source, "silver_rows"))


def learned_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each valid bronze row against a baseline for its tower and hour, fitted on silver."""
    model = anomaly_scores.fit_baseline_model(read_table(spark, source, "silver_rows"))
    valid_df = filter_valid_rows(
        validate_rows(read_table(spark, source, "bronze_rows"), get_thresholds(source))
    )
    return anomaly_scores.score(trim_regions(valid_df), model)
