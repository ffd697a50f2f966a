"""Anomaly scoring of new measurements against a baseline for each tower and time of day.

Signal and log volume are modelled as jointly normal around the network's hourly mean, shifted and scaled for
each tower and quarter of the day. Estimates for towers with little history are shrunk towards the network
prior, and unseen towers use the prior alone. This detects anomalies that range checks and regional z-scores
miss: weak signal at a normally strong tower, low traffic at a normally busy one, or daytime traffic at night.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    floor,
    get,
    hypot,
    lit,
    log1p,
    sqrt,
    struct,
    var_pop,
    when,
)

from towerlake.functions.dates import event_time_columns
from towerlake.operators.skew import join_summary
from towerlake.schemas import MEASUREMENT_KEY

# Weight of the network prior, as an equivalent number of rows of tower history.
PRIOR_ROWS = 1.0
# Variance floor that prevents infinite scores for towers with a constant history.
MIN_VARIANCE = 0.01
# A normal measurement exceeds this Mahalanobis distance with probability 1 in 10,000.
ANOMALY_DISTANCE_THRESHOLD = 4.29

_FEATURES = ("signal", "volume")
_PROFILE_KEYS = ("tower_id", "quarter")


@dataclass(frozen=True)
class BaselineModel:
    """Network-wide hourly means and overall variance for each feature, plus per-tower sums of deviations."""

    hourly_means: dict[str, list[float]]
    variances: dict[str, float]
    towers: DataFrame


def fit_baseline_model(silver: DataFrame) -> BaselineModel:
    """Fit the baseline to silver rows not flagged as volume anomalies. If there are none, all scores will be null."""
    features_df = _with_features(silver.filter(~col("is_volume_anomaly")))
    moments = [
        struct(avg(name).alias("mean"), var_pop(name).alias("variance")).alias(name)
        for name in _FEATURES
    ]
    hourly_stats = {
        row.event_hour: row
        for row in features_df.rollup("event_hour").agg(*moments).collect()
    }
    global_stats = hourly_stats.get(None) or dict.fromkeys(
        _FEATURES, Row(mean=None, variance=0.0)
    )
    means = {
        name: [hourly_stats.get(hour, global_stats)[name].mean for hour in range(24)]
        for name in _FEATURES
    }

    signal_deviation, volume_deviation = (
        col(name) - _lookup_hourly_mean(means[name]) for name in _FEATURES
    )
    tower_stats = features_df.groupBy(*_PROFILE_KEYS).agg(
        count("*").alias("history_rows"),
        F.sum(signal_deviation).alias("signal_sum"),
        F.sum(volume_deviation).alias("volume_sum"),
        F.sum(signal_deviation * signal_deviation).alias("signal_squares"),
        F.sum(volume_deviation * volume_deviation).alias("volume_squares"),
        F.sum(signal_deviation * volume_deviation).alias("products"),
    )
    return BaselineModel(
        means, {name: global_stats[name].variance for name in _FEATURES}, tower_stats
    )


def score(valid_df: DataFrame, model: BaselineModel) -> DataFrame:
    """Compute the expected values, Mahalanobis ``anomaly_score`` and ``main_cause`` for each typed row."""
    features_df = _with_features(valid_df.withColumns(event_time_columns()))
    row_counts = features_df.groupBy(*_PROFILE_KEYS).agg(count("*").alias("row_count"))
    profiles = _build_profiles(
        row_counts.join(model.towers, list(_PROFILE_KEYS), "left").fillna(0),
        model.variances,
    )

    expected = {
        name: _lookup_hourly_mean(model.hourly_means[name]) + col(f"{name}_shift")
        for name in _FEATURES
    }
    signal_z, volume_z = (
        (col(name) - expected[name]) / col(f"{name}_spread") for name in _FEATURES
    )
    correlation = col("correlation")
    distance = hypot(
        signal_z,
        (volume_z - correlation * signal_z) / sqrt(1 - correlation * correlation),
    )
    signal_dominates = F.abs(signal_z) > F.abs(volume_z)
    return join_summary(features_df, profiles, _PROFILE_KEYS).select(
        "_run_date",
        *MEASUREMENT_KEY,
        "signal_strength",
        "data_volume_mb",
        expected["signal"].alias("expected_signal_strength"),
        when(expected["volume"] < 0, 0.0)
        .otherwise(expm1(expected["volume"]))
        .alias("expected_volume_mb"),
        "history_rows",
        distance.alias("anomaly_score"),
        (distance > ANOMALY_DISTANCE_THRESHOLD).alias("is_suspect"),
        when(signal_dominates, "signal")
        .when(~signal_dominates, "volume")
        .alias("main_cause"),
    )


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "tower_id": col("tower_id").cast("long"),
            "quarter": floor(col("event_hour") / 6),
            "signal": col("signal_strength"),
            "volume": log1p("data_volume_mb"),
        }
    )


def _lookup_hourly_mean(means: list[float]) -> Column:
    return get(lit(means), col("event_hour")).cast("double")


def _build_profiles(
    tower_stats: DataFrame, network_variances: dict[str, float]
) -> DataFrame:
    """Estimate each tower's mean shifts, standard deviations and correlation, shrunk towards the network prior."""
    weight = col("history_rows") + PRIOR_ROWS
    shifts, stddevs = {}, {}
    for name in _FEATURES:
        shifts[name] = col(f"{name}_sum") / weight
        mean_square = (
            col(f"{name}_squares") + PRIOR_ROWS * network_variances[name]
        ) / weight
        stddevs[name] = sqrt(mean_square - shifts[name] ** 2 + MIN_VARIANCE)
    covariance = col("products") / weight - shifts["signal"] * shifts["volume"]
    return tower_stats.select(
        *_PROFILE_KEYS,
        "row_count",
        "history_rows",
        *(shifts[name].alias(f"{name}_shift") for name in _FEATURES),
        *(stddevs[name].alias(f"{name}_spread") for name in _FEATURES),
        (covariance / (stddevs["signal"] * stddevs["volume"])).alias("correlation"),
    )
