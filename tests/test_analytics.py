"""Test boundary cases of the traffic and signal analyses against hand-computed results."""

from datetime import date

import pytest

from tests.builders import (
    DAY,
    HOUR,
    MAY_1,
    MAY_2,
    SILVER,
    make_dataframe,
    utc_timestamp,
    make_measurement,
    collect_sorted_rows,
)
from towerlake.analytics import changes, dashboard, reporting, signal, traffic
from towerlake.operators.metrics import aggregate_daily_metrics, hourly_metrics


def register(spark, *towers: tuple[int, int | None]):
    return spark.createDataFrame(list(towers), "tower_id long, report_interval_s int")


def test_daily_metrics_aggregate_measurements_not_hourly_metrics(spark):
    rows = [
        make_measurement(1, signal=-60.0),
        make_measurement(2, signal=-60.0),
        make_measurement(1, time=MAY_1 + HOUR, signal=-90.0),
    ]
    assert collect_sorted_rows(
        aggregate_daily_metrics(make_dataframe(spark, rows, SILVER))
    ) == [(date(2024, 5, 1), "Alder", 30.0, -70.0, 3, 2, 0)]


def test_hour_is_degraded_when_rounded_average_is_below_threshold(spark):
    readings = {
        "on": [-85.0],
        "a third below": [-85.0, -85.0, -85.01],
        "half below": [-84.99, -85.02],
    }
    rows = [
        make_measurement(n, name, signal=value)
        for name, values in readings.items()
        for n, value in enumerate(values)
    ]
    degraded = signal.degraded_hours(
        hourly_metrics(make_dataframe(spark, rows, SILVER))
    )
    assert collect_sorted_rows(degraded, "region", "avg_signal_strength") == [
        ("half below", -85.01)
    ]


def test_degraded_episode_spans_midnight_but_splits_at_missing_hour(spark):
    rows = [
        make_measurement(time=MAY_2 + hour * HOUR, signal=-90.0 + hour)
        for hour in (-1, 0, 2)
    ]
    assert collect_sorted_rows(
        signal.find_degraded_episodes(make_dataframe(spark, rows, SILVER))
    ) == [
        (
            "Alder",
            utc_timestamp(MAY_2 - HOUR),
            utc_timestamp(MAY_2 + HOUR),
            2,
            -91.0,
            2,
            1,
            20.0,
        ),
        (
            "Alder",
            utc_timestamp(MAY_2 + 2 * HOUR),
            utc_timestamp(MAY_2 + 3 * HOUR),
            1,
            -88.0,
            1,
            1,
            10.0,
        ),
    ]


def test_percentiles_are_observed_values(spark):
    rows = [make_measurement(n, signal=-100.0 + n) for n in range(1, 22)]
    metrics = collect_sorted_rows(
        signal.compute_percentiles(make_dataframe(spark, rows, SILVER)),
        "p05",
        "p50",
        "p95",
        "weak_share",
    )
    assert metrics == [(-98.0, -89.0, -80.0, 14 / 21)]


def test_trailing_window_includes_seventh_prior_day_and_has_no_upper_bound(spark):
    offsets = {"eight days before": -8, "seven days before": -7, "tomorrow": 1}
    rows = [
        make_measurement(region=name, time=MAY_1 + days * DAY)
        for name, days in offsets.items()
    ]
    daily = aggregate_daily_metrics(
        make_dataframe(
            spark, [*rows, make_measurement(region="small", volume=1.0)], SILVER
        )
    )
    ranks = collect_sorted_rows(
        traffic.rank_busiest_regions(daily, date(2024, 5, 1)), "volume_rank", "region"
    )
    assert ranks == [(1, "seven days before"), (1, "tomorrow"), (3, "small")]


def test_network_rollup_counts_multi_region_tower_once(spark):
    rows = [
        make_measurement(),
        make_measurement(region="Birch"),
        make_measurement(time=MAY_2),
    ]
    network = dashboard.rollup(make_dataframe(spark, rows, SILVER)).filter(
        "region = '' AND grain = 'week'"
    )
    assert collect_sorted_rows(
        network, "period_start", "measurement_count", "active_towers"
    ) == [(date(2024, 4, 29), 3, 1)]


def test_gap_threshold_is_twice_the_reporting_interval(spark):
    rows = [
        make_measurement(tower, time=MAY_1 + second)
        for tower in (1, 2)
        for second in (0, 1_199, 2_399, 5_100)
    ]
    gaps = reporting.find_reporting_gaps(
        make_dataframe(spark, rows, SILVER), register(spark, (1, 600))
    )
    assert collect_sorted_rows(gaps, "tower_id", "gap_seconds", "missed_reports") == [
        (1, 1_200, 1),
        (1, 2_701, 3),
        (2, 2_701, 2),
    ]


def test_completeness_counts_slots_and_includes_non_reporting_towers(spark):
    rows = [
        make_measurement(tower, time=MAY_1 + second)
        for tower in (1, 3)
        for second in (0, 999, 32_000, 64_000, DAY - 1)
    ]
    completeness = reporting.compute_daily_completeness(
        make_dataframe(spark, rows, SILVER), register(spark, (1, 1_000), (2, None))
    )
    assert collect_sorted_rows(completeness.drop("event_date")) == [
        (1, 87, 4, 4 / 87, 5),
        (2, 96, 0, 0.0, 0),
    ]


def test_region_history_spans_midnight_and_handles_timestamp_ties(spark):
    change_time = MAY_1 + 5 * DAY
    rows = [
        make_measurement(),
        make_measurement(time=MAY_2),
        make_measurement(time=change_time),
        make_measurement(region="Birch", time=change_time),
    ]
    assert collect_sorted_rows(
        reporting.build_region_history(make_dataframe(spark, rows, SILVER))
    ) == [
        (1, 1, "Alder", utc_timestamp(MAY_1), utc_timestamp(change_time), 3),
        (1, 2, "Birch", utc_timestamp(change_time), None, 1),
    ]


def test_baseline_uses_previous_seven_days(spark):
    volumes = {-8: 20.0, -7: 10.0, -1: 12.0, 0: 20.0}
    rows = [
        make_measurement(time=MAY_1 + days * DAY, volume=volume)
        for days, volume in volumes.items()
    ]
    anomalies = changes.detect_baseline_anomalies(make_dataframe(spark, rows, SILVER))
    assert collect_sorted_rows(
        anomalies, "baseline_rows", "baseline_mean_mb", "z_score"
    ) == [(2, 11.0, pytest.approx(9 / 2**0.5))]


def test_signal_shift_picks_change_point_and_breaks_ties_by_earliest_date(spark):
    series = {1: [-70.0] * 5 + [-80.0] * 3, 2: [-70.1] * 8, 3: [-70.0] * 5}
    rows = [
        make_measurement(tower, time=MAY_1 + day * DAY, signal=level)
        for tower, levels in series.items()
        for day, level in enumerate(levels)
    ]
    shifts = changes.detect_signal_shifts(make_dataframe(spark, rows, SILVER))
    assert collect_sorted_rows(shifts, "tower_id", "shift_date") == [
        (1, date(2024, 5, 6)),
        (2, date(2024, 5, 4)),
    ]
