"""Tests for ties, nulls and boundary cases in reports, using small inputs with hand-calculated results."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.builders import (
    DAY,
    HOUR,
    MAY_1,
    MAY_2,
    MAY_3,
    RAW_SCHEMA,
    SILVER,
    list_partition_files,
    file_name,
    make_dataframe,
    utc_timestamp,
    make_measurement,
    make_raw_row,
    collect_sorted_rows,
)
from towerlake.analytics import queries as analytics
from towerlake.monitoring import queries as monitoring
from towerlake.plans import gold, history
from towerlake.quality import queries as quality

FIRST = "20240501"
SECOND = "20240502"
THIRD = "20240503"


def may_date(day: int) -> date:
    return date(2024, 5, day)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a query on a snapshot built from the given tables."""
    schemas = {"silver_rows": SILVER, "bronze_rows": RAW_SCHEMA}

    def run_query(query, **tables: list[dict]):
        for name, rows in tables.items():
            pq.write_table(
                pa.Table.from_pylist(rows, schemas.get(name)),
                tmp_path / f"{name}.parquet",
            )
        return query(spark, str(tmp_path))

    return run_query


def test_busiest_towers_tie_after_rounding_and_weeks_begin_on_monday(run):
    sunday, monday = MAY_1 + 4 * DAY, MAY_1 + 5 * DAY
    rows = [make_measurement(tower, time=sunday, volume=10.0) for tower in range(2, 12)]
    rows += [
        make_measurement(1, volume=9.996),
        make_measurement(12, volume=10.004),
        make_measurement(7, time=monday, volume=0.0),
    ]
    busiest_df = run(analytics.busiest_towers, silver_rows=rows)
    ranked_rows = collect_sorted_rows(
        busiest_df, "week_start", "tower_rank", "tower_id", "region_share"
    )
    assert [row[:3] for row in ranked_rows] == [
        *((date(2024, 4, 29), n, n) for n in range(1, 11)),
        (may_date(6), 1, 7),
    ]
    assert (ranked_rows[0][3], ranked_rows[-1][3]) == (pytest.approx(9.996 / 120), None)


def test_volume_trend_fills_date_gaps_and_uses_seven_day_lookback(run):
    rows = [
        make_measurement(volume=30.0),
        make_measurement(time=MAY_1 + 7 * DAY, volume=15.0),
    ]
    trend_df = run(
        analytics.daily_volume_trend,
        silver_rows=[*rows, make_measurement(2, "Birch", MAY_1 + 7 * DAY, volume=5.0)],
    )
    columns = (
        "region",
        "event_date",
        "volume_mb",
        "has_data",
        "network_share",
        "trailing_7d_mb",
        "week_ratio",
    )
    assert trend_df.count() == 16
    assert collect_sorted_rows(
        trend_df.filter(F.day("event_date").isin(1, 7, 8)), *columns
    ) == [
        ("Alder", may_date(1), 30.0, True, 1.0, 30.0, None),
        ("Alder", may_date(7), 0.0, False, None, 30.0, None),
        ("Alder", may_date(8), 15.0, True, 0.75, 15.0, 0.5),
        ("Birch", may_date(1), 0.0, False, 0.0, 0.0, None),
        ("Birch", may_date(7), 0.0, False, None, 0.0, None),
        ("Birch", may_date(8), 5.0, True, 0.25, 5.0, None),
    ]


def test_peak_hours_break_ties_by_earliest_hour(run):
    hour_3_rows = [
        make_measurement(1, time=MAY_1 + 3 * HOUR + n, signal=-70.0 - n, volume=5.0)
        for n in (0, 1)
    ]
    rows = [
        *hour_3_rows,
        make_measurement(time=MAY_1 + 9 * HOUR, volume=10.004),
        make_measurement(region="alder", volume=0.0),
    ]
    assert collect_sorted_rows(run(analytics.region_peak_hours, silver_rows=rows)) == [
        (may_date(1), "Alder", 3, 10.0, 0.5, 1, -70.5),
        (may_date(1), "alder", 0, 0.0, None, 1, -70.0),
    ]


def test_anomaly_impact_breaks_ties_by_lowest_tower_id(run):
    rows = [
        make_measurement(9, volume=40.0, flagged=True),
        make_measurement(4, volume=40.0, flagged=True),
    ]
    rows += [
        make_measurement(1, volume=120.0),
        make_measurement(2, "Birch", volume=0.0, flagged=True),
        make_measurement(3, "Cedar"),
    ]
    assert collect_sorted_rows(
        run(analytics.anomaly_volume_impact, silver_rows=rows)
    ) == [
        (may_date(1), "Alder", 2, 80.0, 120.0, 0.4, 4, 40.0),
        (may_date(1), "Birch", 1, 0.0, 0.0, None, 2, 0.0),
    ]


def test_heatmap_hours_without_data_are_null(run):
    rows = [
        make_measurement(n, signal=value)
        for n, value in enumerate([-70.0, -70.0, -71.0])
    ]
    rows.append(make_measurement(time=MAY_2 - 1, signal=-99.0, flagged=True))
    heatmap_df = run(analytics.signal_heatmap, silver_rows=rows)
    assert collect_sorted_rows(heatmap_df) == [
        (may_date(1), "Alder", -70.33, *[None] * 22, -99.0)
    ]


def test_weakest_towers_are_ranked_by_shortfall_below_signal_threshold(run):
    readings = [
        (1, -85.0),
        (2, -90.0),
        (2, -80.0),
        (3, -88.0),
        (3, -87.0),
        (4, -100.0),
        (5, -86.0),
    ]
    rows = [
        make_measurement(tower, time=MAY_1 + n, signal=value)
        for n, (tower, value) in enumerate(readings)
    ]
    healthy_region_rows = [
        make_measurement(1, "Birch", signal=-100.0),
        make_measurement(2, "Birch", signal=-70.0),
    ]
    weakest_df = run(
        analytics.degraded_hour_weakest_towers, silver_rows=rows + healthy_region_rows
    )
    columns = ("tower_rank", "tower_id", "shortfall_db", "weak_rows", "tower_rows")
    assert collect_sorted_rows(weakest_df, *columns) == [
        (1, 4, 15.0, 1, 1),
        (2, 2, 5.0, 1, 2),
        (3, 3, 5.0, 2, 2),
    ]


def test_preview_sorts_by_code_point_and_limits_rows_per_report(run):
    regions = ["Zed", *(f"a{n:02d}" for n in range(19)), "Ärm"]
    rows = [make_measurement(region=name, time=MAY_1 + HOUR) for name in regions] + [
        make_measurement(region="Ärm")
    ]
    preview_df = run(analytics.report_preview, silver_rows=rows)
    assert collect_sorted_rows(
        preview_df,
        "report",
        "line_number",
        "event_hour",
        "region",
        "anomalous_measurements",
    ) == [
        *(("daily", n, None, name, 0) for n, name in enumerate(regions[:20], 1)),
        ("hourly", 1, 0, "Ärm", None),
        *(("hourly", n, 1, name, None) for n, name in enumerate(regions[:11], 2)),
    ]


def test_duplicate_key_report_distinguishes_exact_duplicates_from_conflicts(run):
    rows = [
        make_raw_row("7"),
        make_raw_row("007", " Alder ", volume="1e1"),
        make_raw_row(7, volume=3, run_date=THIRD),
        make_raw_row(7, volume=-1),
    ]
    report_df = run(
        quality.duplicate_key_report,
        bronze_rows=[
            *rows,
            make_raw_row(7, "alder"),
            make_raw_row(8),
            make_raw_row(8, signal=None),
        ],
    )
    assert collect_sorted_rows(report_df) == [
        (7, "Alder", MAY_1, 3, 2, 2, FIRST, THIRD, 3.0, 10.0)
    ]


def test_multi_region_towers_are_detected_per_upload(run):
    rows = [
        make_raw_row("1", "Birch"),
        make_raw_row("01", "Birch"),
        *[make_raw_row(1, "Alder")] * 2,
        make_raw_row(1, "Alder "),
    ]
    rows += [
        make_raw_row(2, "Alder"),
        make_raw_row(2, "Birch", run_date=SECOND),
        make_raw_row(2, "Cedar", signal=0),
    ]
    assert collect_sorted_rows(run(quality.multi_region_towers, bronze_rows=rows)) == [
        (FIRST, 1, 3, 5, "Alder", 2)
    ]


def test_tower_master_validation_assigns_first_matching_status(run):
    tower_regions = [(1, " Alder"), (2, "Alder"), (3, " "), (4, None), (5, "Birch")]
    master_rows = [
        {"tower_id": tower, "region": region, "report_interval_s": 900}
        for tower, region in tower_regions
    ]
    rows = [
        make_raw_row(1, "Alder "),
        make_raw_row(2),
        make_raw_row(2, "alder"),
        make_raw_row(3),
        make_raw_row(5, volume=None),
        make_raw_row(6),
    ]
    assert collect_sorted_rows(
        run(quality.tower_master_validation, bronze_rows=rows, tower_master=master_rows)
    ) == [
        (1, "Alder", 1, 0, "consistent"),
        (2, "Alder", 2, 1, "mismatch"),
        (3, None, 1, None, "no_master_region"),
        (4, None, 0, None, "silent"),
        (5, "Birch", 0, 0, "silent"),
        (6, None, 1, None, "unregistered"),
    ]


def test_row_is_counted_under_every_failed_rule(run):
    rows = [
        make_raw_row("007", None, volume=-1),
        make_raw_row(7, " ", run_date=SECOND),
        make_raw_row(7, signal=-120),
        make_raw_row(7, run_date=THIRD),
    ]
    assert collect_sorted_rows(
        run(
            quality.rule_failures_by_tower, bronze_rows=[*rows, make_raw_row("x", None)]
        )
    ) == [
        (7, "data_volume_negative", 1, 4, 0.25, 1, FIRST),
        (7, "region_null", 2, 4, 0.5, 2, SECOND),
    ]


def test_column_profile_separates_null_unparseable_and_out_of_range_values(run):
    rows = [
        make_raw_row(" 7", "😀", None, "5", "NaN"),
        make_raw_row("7", " ", None, "-1e3", "1,5"),
        make_raw_row(2**31, None, None, "5", None),
    ]
    columns = (
        "column_name",
        "null_rows",
        "unreadable_rows",
        "distinct_values",
        "max_length",
        "min_value",
        "max_value",
    )
    assert collect_sorted_rows(
        run(quality.bronze_column_profile, bronze_rows=rows).filter("row_count = 3"),
        *columns,
    ) == [
        ("data_volume_mb", 1, 2, 2, 3, None, None),
        ("region", 1, 1, 2, 1, None, None),
        ("signal_strength", 0, 0, 2, 4, -1000.0, 5.0),
        ("timestamp", 3, 0, 0, None, None, None),
        ("tower_id", 0, 1, 3, 10, 7.0, 7.0),
    ]


def test_spelling_variants_are_grouped_ignoring_case_padding_and_unicode_form(run):
    spellings = ["É", "É", "É\t", "É\t", " é", "E", " ", "\t", None]
    variants_df = run(
        quality.region_spelling_variants,
        bronze_rows=[make_raw_row(region=text) for text in spellings],
    )
    counts = {"É\t": 2, "É": 2, " é": 1}
    assert collect_sorted_rows(variants_df) == [
        (text, "é", row_count, 5, "É\t") for text, row_count in sorted(counts.items())
    ]


def test_each_what_if_scenario_applies_its_own_thresholds(run):
    rows = [
        *[make_raw_row()] * 16,
        make_raw_row(volume=1_000),
        make_raw_row(signal=-110),
        make_raw_row(signal=-120),
        make_raw_row(signal=-130),
    ]
    small_upload = [
        *[make_raw_row(run_date=SECOND)] * 8,
        make_raw_row(volume=1_000, run_date=SECOND),
        make_raw_row("x", run_date=SECOND),
    ]
    assert collect_sorted_rows(
        run(quality.threshold_what_if, bronze_rows=rows + small_upload)
    ) == [
        ("current", FIRST, 20, 1, True, 1),
        ("current", SECOND, 10, 1, True, 0),
        ("loose", FIRST, 20, 0, True, 1),
        ("loose", SECOND, 10, 1, True, 0),
        ("strict", FIRST, 20, 2, False, 1),
        ("strict", SECOND, 10, 1, False, 1),
    ]


def test_layer_counts_attribute_each_key_to_latest_accepted_upload(run):
    first_upload = [
        *(make_raw_row(tower) for tower in range(1, 9)),
        make_raw_row("08", " Alder"),
        make_raw_row("x"),
    ]
    second_upload = [
        make_raw_row(1, run_date=SECOND),
        make_raw_row(1, "Birch", MAY_1 + HOUR, run_date=SECOND),
    ]
    rejected_upload = [
        make_raw_row(2, run_date=THIRD),
        make_raw_row("x", run_date=THIRD),
    ]
    assert collect_sorted_rows(
        run(
            quality.layer_row_counts,
            bronze_rows=first_upload + second_upload + rejected_upload,
        )
    ) == [
        (FIRST, 10, 1, 0, 2, 7, 2, 2),
        (SECOND, 2, 0, 0, 0, 2, 0, 0),
        (THIRD, 2, 1, 1, 0, 0, 0, 0),
    ]


def test_lineage_splits_an_upload_at_utc_midnight(run):
    rows = [
        make_raw_row(time=MAY_1 - 1),
        make_raw_row("1"),
        make_raw_row("01", time=MAY_2 - 1),
        make_raw_row(time=MAY_2, volume=2.5),
        make_raw_row(volume=None),
    ]
    assert collect_sorted_rows(
        run(quality.upload_event_date_lineage, bronze_rows=rows)
    ) == [
        (FIRST, file_name(FIRST), date(2024, 4, 30), 1, 1, 1, 10.0, 0.25),
        (FIRST, file_name(FIRST), may_date(1), 0, 2, 1, 20.0, 0.5),
        (FIRST, file_name(FIRST), may_date(2), -1, 1, 1, 2.5, 0.25),
    ]


def test_rejected_row_is_counted_once_under_its_combined_reasons(run):
    rows = [
        *[make_raw_row(region=None)] * 3,
        make_raw_row(None, None),
        *[make_raw_row()] * 4,
        make_raw_row(run_date=SECOND),
    ]
    shares_df = run(quality.rejects_by_reason, bronze_rows=rows)
    assert collect_sorted_rows(
        shares_df, "_dq_reason", "row_count", "upload_share", "reject_share"
    ) == [
        ("region_null", 3, 0.375, 0.75),
        ("tower_id_null,region_null", 1, 0.125, 0.25),
    ]


def test_task_reliability_counts_first_try_successes_retry_successes_and_failures(run):
    outcomes = {
        may_date(1): ["success", "failed"],
        may_date(2): ["failed", "failed", "success"],
        may_date(31): ["failed"],
    }
    outcomes[date(2024, 6, 1)] = ["success"]
    attempts = [
        {
            "task_run_id": -try_number,
            "run_date": day,
            "task_name": "build_gold",
            "try_number": try_number,
            "outcome": outcome,
        }
        for day, day_outcomes in outcomes.items()
        for try_number, outcome in enumerate(day_outcomes, 1)
    ]
    assert collect_sorted_rows(
        run(monitoring.task_reliability, task_runs=attempts)
    ) == [
        (may_date(1), "build_gold", 3, 1, 1, 1, 4),
        (date(2024, 6, 1), "build_gold", 1, 1, 0, 0, 0),
    ]


def landed(ingested_at: int, **overrides) -> dict:
    return make_measurement(**overrides) | {"_ingested_at": utc_timestamp(ingested_at)}


def test_late_row_settling_measures_ingestion_lag_in_utc_calendar_days(run):
    rows = [
        landed(MAY_2 - 1),
        landed(MAY_2, tower=2),
        landed(MAY_3 - 1, tower=3),
        landed(MAY_3 + 4 * DAY, tower=4),
    ]
    ingestion_lag_df = run(monitoring.late_row_settling, silver_rows=rows)
    assert collect_sorted_rows(
        ingestion_lag_df, "days_after", "row_count", "known_share"
    ) == [(0, 1, 0.25), (1, 2, 0.75), (6, 1, 1.0)]


def test_briefing_window_spans_eight_dates_with_or_without_date_filter(
    spark, lake, capsys
):
    may_8 = MAY_1 + 7 * DAY
    weak_readings = [(2, -90.0), (5, -90.0), (6, -85.0)]
    rows = [
        make_measurement(time=MAY_1 - DAY, volume=99.0),
        make_measurement(volume=0.005),
    ]
    rows += [
        make_measurement(2, "Birch", may_8, volume=30.01),
        make_measurement(3, "Cedar", may_8),
    ]
    rows += [
        make_measurement(time=may_8 + hour * HOUR, signal=value)
        for hour, value in weak_readings
    ]
    lake.silver.append(make_dataframe(spark, rows, SILVER))
    gold.refresh(lake, lake.silver.partitions())

    one_day_df = analytics.gold_operations_briefing(
        spark, lake, may_date(8), may_date(8)
    )

    assert (
        collect_sorted_rows(one_day_df)
        == collect_sorted_rows(analytics.gold_operations_briefing(spark, lake))[2:]
    )
    assert collect_sorted_rows(one_day_df.drop("event_date")) == [
        ("Alder", 30.01, 1, 3, 2, 2, -90.0),
        ("Birch", 30.01, 1, 1, 0, None, None),
        ("Cedar", 10.0, 3, 1, 0, None, None),
    ]
    one_day_df.explain("formatted")
    assert ">= 2024-05-01" in next(
        plan_line
        for plan_line in capsys.readouterr().out.splitlines()
        if "PartitionFilters" in plan_line
    )


def test_report_history_supports_point_in_time_reads(spark, lake):
    lake.silver.append(
        make_dataframe(spark, [landed(MAY_2), landed(MAY_2, time=MAY_2)], SILVER)
    )
    history.record_new_loads(lake)
    second_day_files = list_partition_files(lake.daily_history, "2024-05-02")
    lake.silver.append(
        make_dataframe(
            spark, [landed(MAY_3, time=MAY_1 + 1, signal=-70.01, flagged=True)], SILVER
        )
    )

    assert history.record_new_loads(lake) == ["2024-05-01"]
    assert list_partition_files(lake.daily_history, "2024-05-02") == second_day_files
    history.record_loads(lake, lit(True))

    assert collect_sorted_rows(
        lake.daily_history.read(["2024-05-01"]).drop("event_date", "region")
    ) == [
        (1, utc_timestamp(MAY_2), utc_timestamp(MAY_3), 10.0, -70.0, 1, 1, 0),
        (2, utc_timestamp(MAY_3), None, 20.0, -70.01, 2, 1, 1),
    ]
    counts = [
        collect_sorted_rows(
            history.report_as_of(lake, utc_timestamp(as_of)), "measurement_count"
        )
        for as_of in (MAY_1, MAY_3 - 1, MAY_3)
    ]
    assert counts == [[], [(1,), (1,)], [(1,), (2,)]]
