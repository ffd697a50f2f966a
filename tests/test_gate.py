"""Tests for upload-level validation, outlier flags and the resulting check events."""

from tests.builders import (
    MAY_1,
    RAW_SCHEMA,
    make_dataframe,
    make_raw_row,
    collect_sorted_rows,
)
from towerlake import Feed, Thresholds
from towerlake.operators.events import check_events
from towerlake.operators.gate import (
    deduplicate_rows,
    compute_warning_metrics,
    validate_uploads,
)


def upload(run_date: str, good: int, bad: int = 0) -> list[dict]:
    return [
        make_raw_row(tower=n, signal=-70 if n < good else 0, run_date=run_date)
        for n in range(good + bad)
    ]


def test_uploads_are_validated_independently_and_events_stop_at_first_failure(spark):
    rows = [
        *upload("20240501", good=9, bad=1),
        *upload("20240502", good=17, bad=2),
        *upload("20240503", good=3),
        make_raw_row(run_date="20240503", file="network_metrics_20240503.CSV"),
    ]
    validation = validate_uploads(make_dataframe(spark, rows, RAW_SCHEMA))
    events_df = check_events(
        validation, compute_warning_metrics(deduplicate_rows(validation.admitted()))
    )

    assert collect_sorted_rows(
        validation.verdicts, "_run_date", "verdict", "landed_rows"
    ) == [
        ("20240501", "accepted", 10),
        ("20240502", "gate_failed", 19),
        ("20240503", "name_failed", 4),
    ]
    event_rows = collect_sorted_rows(
        events_df,
        "_run_date",
        "position",
        "check",
        "status",
        "fraction",
        "threshold",
        "file",
    )
    assert {run_date: tuple(event) for run_date, _, *event in event_rows} == {
        "20240501": ("volume_anomaly_zscore", "PASS", None, 3.0, None),
        "20240502": ("rejected_fraction", "FAIL", 0.105, 0.1, None),
        "20240503": ("file_naming", "FAIL", None, None, "network_metrics_20240503.CSV"),
    }
    assert (validation.admitted().count(), validation.rejected().count()) == (9, 1)


def test_missing_column_fails_upload_before_row_validation(spark):
    raw_df = make_dataframe(
        spark, upload("20240501", good=2), RAW_SCHEMA
    ).withColumnRenamed("region", "area")
    verdicts_df = validate_uploads(raw_df).verdicts
    assert collect_sorted_rows(
        verdicts_df, "verdict", "missing", "extra", "total_rows"
    ) == [("schema_failed", ["region"], ["area"], None)]


def test_file_pattern_and_rejection_threshold_are_configurable(spark):
    rows = [
        row | {"_source_file": "cells+20240501.txt"}
        for row in upload("20240501", good=1, bad=1)
    ]
    validation = validate_uploads(
        make_dataframe(spark, rows, RAW_SCHEMA),
        Feed("cells+{date}.txt"),
        Thresholds(max_rejected_fraction=0.5),
    )
    assert validation.accepted == ["20240501"]


def test_outliers_are_detected_per_raw_region_value(spark):
    volumes_by_region = {
        "eleven rows": [1] * 10 + [900],
        "eleven rows ": [900],
        "ten rows": [1] * 9 + [900],
        "dropout": [900] * 10 + [0],
        "constant": [0.1] * 50,
        "overflowing": [1.7e308] * 6 + [0] * 6,
    }
    rows = [
        make_raw_row(region=region, volume=volume)
        for region, volumes in volumes_by_region.items()
        for volume in volumes
    ]
    accepted_df = validate_uploads(
        make_dataframe(spark, rows, RAW_SCHEMA).repartition(7)
    ).admitted()
    outliers = collect_sorted_rows(
        accepted_df.filter("is_volume_anomaly"), "region", "data_volume_mb"
    )
    assert outliers == [("dropout", 0.0), ("eleven rows", 900.0)]
    assert accepted_df.filter("NOT is_volume_anomaly").count() == len(rows) - 2


def test_duplicate_count_is_extra_rows_per_key_after_casting(spark):
    rows = [
        make_raw_row("7"),
        make_raw_row("007", volume=30),
        make_raw_row("+7"),
        make_raw_row("7", time=MAY_1 + 1),
        make_raw_row("7", region=" Alder"),
        make_raw_row("8"),
    ]
    deduplicated_df = deduplicate_rows(
        validate_uploads(make_dataframe(spark, rows, RAW_SCHEMA)).admitted()
    )
    assert collect_sorted_rows(compute_warning_metrics(deduplicated_df)) == [
        ("20240501", 2, 1, 0)
    ]
    assert collect_sorted_rows(
        deduplicated_df.filter("copies > 1"), "copies", "data_volume_mb"
    ) == [(3, 30.0)]
