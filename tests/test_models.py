"""Check the models against brute-force solutions and evaluate them on holdout dates."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tests.builders import (
    DAY,
    HOUR,
    MAY_1,
    RAW_SCHEMA,
    SILVER,
    make_dataframe,
    make_measurement,
    make_raw_row,
    collect_sorted_rows,
)
from tests.comparison import run_sql
from towerlake.definitions import load_definition
from towerlake.models import anomaly_scores, clipping, degradation, forecast, queries
from towerlake.models.load_clusters import SHARE_COLUMNS, cluster_towers
from towerlake.models.queries import HOLDOUT_START_DATE
from towerlake.operators.row_rules import validate_rows, filter_valid_rows
from towerlake.sources.snapshot import read_table


def read_silver(snapshot: str) -> pd.DataFrame:
    return pd.read_parquet(f"{snapshot}/silver_rows.parquet")


def overwrite_from_date(
    silver_df: DataFrame, first_date: date, column: str, value: float
) -> DataFrame:
    return silver_df.withColumn(
        column, when(col("event_date") >= first_date, value).otherwise(col(column))
    )


def test_clipping_matches_iterative_outlier_removal(spark, hostile_snapshot):
    expected = {}
    for group_key, volumes in (
        read_silver(hostile_snapshot).groupby(["event_date", "region"]).data_volume_mb
    ):
        inliers, iterations = volumes, 0
        while (
            inliers.nunique() > 1
            and (
                is_outlier := (inliers - inliers.mean()).abs() > 3 * inliers.std()
            ).any()
        ):
            inliers, iterations = inliers[~is_outlier], iterations + 1
        stddev = inliers.std() if len(inliers) > 1 else None
        expected[group_key] = (
            len(volumes),
            len(volumes) - len(inliers),
            iterations,
            inliers.mean(),
            stddev,
        )

    clipped_rows = collect_sorted_rows(
        clipping.clip_volumes(read_table(spark, hostile_snapshot, "silver_rows"))
    )

    assert max(iterations for _, _, iterations, _, _ in expected.values()) > 3
    assert [row[:2] for row in clipped_rows] == sorted(expected)
    for row in clipped_rows:
        assert row[2:] == pytest.approx(expected[row[:2]])


def test_clipping_keeps_volumes_at_exactly_three_standard_deviations(spark):
    groups = {
        f"{mean}/{delta}": [mean] * 17 + [mean - delta, mean + delta]
        for mean in (101, 7_777)
        for delta in range(1, 40)
    }
    groups["beyond"] = [101] * 18 + [98, 104]
    rows = [
        make_measurement(n, region, volume=tenths / 10)
        for region in groups
        for n, tenths in enumerate(groups[region])
    ]
    clipped_df = clipping.clip_volumes(make_dataframe(spark, rows, SILVER))
    assert collect_sorted_rows(
        clipped_df.where("removed_rows > 0"), "region", "removed_rows", "rounds"
    ) == [("beyond", 2, 1)]


def test_forecast_training_includes_sparse_days(spark):
    dense_rows = [
        make_measurement(tower, time=MAY_1 + day * DAY)
        for day in range(7)
        for tower in range(20)
    ]
    sparse_rows = [
        make_measurement(region="Birch", time=MAY_1 + day * DAY, volume=500.0)
        for day in (7, 8, 9)
    ]
    forecast_df = forecast.backtest(
        make_dataframe(spark, dense_rows + sparse_rows, SILVER), date(2024, 5, 11)
    )
    midnight_df = forecast_df.where("event_hour = 0").select(
        "region", "forecast_volume_mb"
    )
    assert collect_sorted_rows(midnight_df.distinct()) == [
        ("Alder", 200.0),
        ("Birch", 500.0),
    ]


def test_tower_offsets_match_least_squares_solution(spark, either_snapshot):
    silver_pdf = read_silver(either_snapshot)
    region_day_keys = [silver_pdf.event_date, silver_pdf.region]
    counts = pd.crosstab(silver_pdf.tower_id, region_day_keys).to_numpy()
    by_tower = silver_pdf.groupby("tower_id").signal_strength
    by_region_day = silver_pdf.groupby(region_day_keys).signal_strength
    normal_matrix = np.block(
        [
            [np.diag(counts.sum(axis=1) + 1), counts],
            [counts.T, np.diag(counts.sum(axis=0))],
        ]
    )
    expected_offsets = np.linalg.solve(
        normal_matrix, np.concatenate([by_tower.sum(), by_region_day.sum()])
    )[: len(counts)]

    towers, row_counts, means, offsets = zip(
        *collect_sorted_rows(queries.signal_fault_attribution(spark, either_snapshot)),
        strict=True,
    )

    assert dict(zip(towers, row_counts, strict=True)) == by_tower.size().to_dict()
    np.testing.assert_allclose(means, by_tower.mean())
    np.testing.assert_allclose(offsets, expected_offsets, rtol=0, atol=0.04)


def test_forecast_beats_mean_baseline_without_data_leakage(spark, larger_snapshot):
    silver_df = read_table(spark, larger_snapshot, "silver_rows")
    silver_pdf = read_silver(larger_snapshot)
    key_columns = ["region", "event_date", "event_hour"]
    result_pdf = (
        queries.hourly_volume_forecast(spark, larger_snapshot)
        .toPandas()
        .set_index(key_columns)
        .sort_index()
    )
    masked_forecast_df = forecast.backtest(
        overwrite_from_date(silver_df, HOLDOUT_START_DATE, "data_volume_mb", 1.0),
        HOLDOUT_START_DATE,
    )

    training_pdf = silver_pdf[silver_pdf.event_date < HOLDOUT_START_DATE]
    baseline = (
        training_pdf.groupby("region").data_volume_mb.sum()
        / 24
        / training_pdf.event_date.nunique()
    )
    actual = (
        silver_pdf.groupby(key_columns)
        .data_volume_mb.sum()
        .reindex(result_pdf.index, fill_value=0)
    )
    assert (
        len(result_pdf) == len(baseline) * 7 * 24
        and (result_pdf.forecast_volume_mb >= 0).all()
    )
    np.testing.assert_allclose(result_pdf.actual_volume_mb, actual)
    np.testing.assert_allclose(
        result_pdf.baseline_volume_mb,
        baseline.reindex(result_pdf.index, level="region"),
    )
    np.testing.assert_allclose(
        result_pdf.forecast_volume_mb,
        masked_forecast_df.toPandas().sort_values(key_columns).forecast_volume_mb,
    )
    assert (result_pdf.forecast_volume_mb - actual).abs().sum() < 0.85 * (
        result_pdf.baseline_volume_mb - actual
    ).abs().sum()


def test_degradation_model_meets_auc_and_brier_targets_on_holdout(
    spark, larger_snapshot
):
    degraded_expr = f"{load_definition('rounded_mean_signal')} < -85 AS degraded"
    tower_days = run_sql(
        larger_snapshot,
        f"SELECT tower_id, event_date, {degraded_expr} FROM silver_rows GROUP BY 1, 2",
    )
    labels = {
        (row["tower_id"], row["event_date"]): row["degraded"]
        for row in tower_days.to_pylist()
    }
    examples = {
        (tower, day): label
        for (tower, day), label in labels.items()
        if (tower, day - timedelta(1)) in labels
    }
    holdout_labels = {
        key: label for key, label in examples.items() if key[1] >= HOLDOUT_START_DATE
    }
    base_rate = np.mean(
        [label for key, label in examples.items() if key not in holdout_labels]
    )

    result_pdf = queries.degraded_tower_prediction(spark, larger_snapshot).toPandas()

    assert (
        result_pdf.set_index(["tower_id", "event_date"]).is_degraded.to_dict()
        == holdout_labels
    )
    degraded_probs, healthy_probs = (
        result_pdf.probability[result_pdf.is_degraded == label].to_numpy()
        for label in (True, False)
    )
    assert np.mean(degraded_probs[:, None] > healthy_probs) >= 0.85
    assert np.mean((result_pdf.probability - result_pdf.is_degraded) ** 2) < np.mean(
        (base_rate - result_pdf.is_degraded) ** 2
    )


def test_degradation_prediction_ignores_same_day_and_future_data(
    spark, hostile_snapshot
):
    def predict_first_holdout_day(df: DataFrame) -> dict[int, float]:
        predictions_df = degradation.predict_degradation(df, HOLDOUT_START_DATE)
        return dict(
            collect_sorted_rows(
                predictions_df.where(col("event_date") == HOLDOUT_START_DATE),
                "tower_id",
                "probability",
            )
        )

    silver_df = read_table(spark, hostile_snapshot, "silver_rows")
    original_predictions = predict_first_holdout_day(silver_df)
    assert len(original_predictions) == 7
    assert predict_first_holdout_day(
        overwrite_from_date(silver_df, HOLDOUT_START_DATE, "signal_strength", -119.0)
    ) == pytest.approx(original_predictions)


def test_towers_are_assigned_to_nearest_centroid(spark, larger_snapshot):
    inliers_pdf = read_silver(larger_snapshot).query("not is_volume_anomaly")
    volumes = (
        inliers_pdf.groupby(["tower_id", inliers_pdf.event_hour // 6])
        .data_volume_mb.sum()
        .unstack(fill_value=0)
    )

    result_pdf = (
        queries.tower_load_clusters(spark, larger_snapshot)
        .toPandas()
        .sort_values("tower_id")
    )

    shares = result_pdf[list(SHARE_COLUMNS)]
    np.testing.assert_allclose(
        shares, volumes.div(volumes.sum(axis=1), axis=0).dropna()
    )
    centroids = shares.groupby(result_pdf.cluster_id).mean()
    squared_distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index[squared_distances.argmin(axis=1)]) == list(
        result_pdf.cluster_id
    )
    assert (
        squared_distances.min(axis=1).sum()
        <= ((shares - shares.mean()) ** 2).to_numpy().sum() / 2
    )


def test_clustering_handles_fewer_profiles_than_clusters_and_skips_towers_without_usable_volume(
    spark,
):
    rows = [
        make_measurement(1),
        make_measurement(2),
        make_measurement(3, volume=0.0),
        make_measurement(4, flagged=True),
    ]
    assert collect_sorted_rows(
        cluster_towers(make_dataframe(spark, rows, SILVER)), "tower_id", "cluster_id"
    ) == [(1, 0), (2, 0)]


def test_anomaly_scores_detect_faults_that_pass_row_validation(spark):
    rng = random.Random(0)
    baselines = {1: (-55, 400), 2: (-100, 20)}

    def sample_normal_reading(tower: int, time: int) -> dict:
        signal = rng.gauss(baselines[tower][0], 1.5)
        volume = baselines[tower][1] * rng.lognormvariate(0, 0.2)
        return {"tower": tower, "time": time, "signal": signal, "volume": volume}

    training_rows = [
        make_measurement(**sample_normal_reading(tower, MAY_1 - hour * HOUR))
        for tower in baselines
        for hour in range(1, 600)
    ]
    normal_rows = [
        make_raw_row(**sample_normal_reading(tower, MAY_1 + hour * HOUR))
        for tower in baselines
        for hour in range(100)
    ]
    atypical_rows = [
        make_raw_row(1, "faded", MAY_1 + DAY, -100, 400),
        make_raw_row(2, "flooded", MAY_1 + DAY, -100, 400),
        make_raw_row(3, "unknown"),
    ]

    model = anomaly_scores.fit_baseline_model(
        make_dataframe(spark, training_rows, SILVER)
    )
    scored_df = anomaly_scores.score(
        filter_valid_rows(
            validate_rows(
                make_dataframe(spark, normal_rows + atypical_rows, RAW_SCHEMA)
            )
        ),
        model,
    )

    assert scored_df.where("anomaly_score >= 0").count() == len(
        normal_rows + atypical_rows
    )
    assert collect_sorted_rows(
        scored_df.where("is_suspect"), "region", "main_cause"
    ) == [("faded", "signal"), ("flooded", "volume")]


def test_anomaly_scores_are_finite_for_every_valid_row(spark, either_snapshot):
    scores = (
        queries.learned_anomaly_scores(spark, either_snapshot)
        .select("anomaly_score")
        .toPandas()
        .anomaly_score
    )
    assert len(scores) == run_sql(either_snapshot, load_definition("row_checks"))[
        "_dq_reason"
    ].to_pylist().count("")
    assert np.isfinite(scores).all()
