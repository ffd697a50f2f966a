"""Tests for the daily run: outputs, reruns, load order, failures and restarts."""

import json
from pathlib import Path

import pytest

from tests.builders import (
    HOUR,
    MAY_1,
    MAY_2,
    MAY_3,
    collect_lake_contents,
    list_partition_files,
    write_upload,
    make_valid_lines,
    line,
    make_lake,
    collect_sorted_rows,
)
from towerlake import Lake
from towerlake.plans import daily, gold
from towerlake.sources.tables import Table

# Both uploads have a row for tower 1 at midnight on May 2nd, and each has a row dated on the other's run date.
UPLOADS = {
    "20240501": [
        *make_valid_lines(10),
        line(2, '"Birch, Upper"', MAY_1 + 10 * HOUR),
        line(time=MAY_2, volume=11),
        "x",
    ],
    "20240502": [
        *make_valid_lines(3, MAY_2),
        line(time=MAY_2, volume=5),
        line(3, time=MAY_1 + 2 * HOUR, volume=7),
    ],
}


def with_uploads(lake: Lake) -> Lake:
    for run_date, lines in UPLOADS.items():
        write_upload(lake, run_date, lines)
    return lake


def report(lake: Lake, run_date: str, name: str) -> list[str]:
    return Path(lake.reports_folder, run_date, f"{name}.csv").read_text().splitlines()


def read_log_events(lake: Lake, run_date: str) -> list[dict]:
    log_files = sorted(
        Path(lake.log_folder).glob(f"_run_date={run_date}/*.json"),
        key=lambda path: path.stat().st_mtime,
    )
    return [
        json.loads(text) for path in log_files for text in path.read_text().splitlines()
    ]


@pytest.fixture(scope="module")
def uninterrupted(spark, tmp_path_factory) -> Lake:
    lake = with_uploads(make_lake(spark, tmp_path_factory.mktemp("uninterrupted")))
    daily.require_success(lake, daily.run_days(lake, list(UPLOADS)))
    return lake


def test_reports_are_sorted_have_headers_and_use_only_same_day_upload(uninterrupted):
    metric_columns = (
        "total_data_volume_mb,avg_signal_strength,measurement_count,active_towers"
    )
    assert report(uninterrupted, "20240501", "region_hourly_metrics") == [
        f"event_date,event_hour,region,{metric_columns}",
        "2024-05-01,0,Alder,100.00,-70.00,10,10",
        '2024-05-01,10,"Birch, Upper",10.00,-70.00,1,1',
    ]
    assert report(uninterrupted, "20240502", "region_daily_summary") == [
        f"event_date,region,{metric_columns},anomalous_measurements",
        "2024-05-02,Alder,35.00,-70.00,4,4,0",
    ]


def test_log_has_one_json_line_per_check_result_in_order(uninterrupted):
    events = read_log_events(uninterrupted, "20240501")
    assert [(event["check"], event["status"]) for event in events] == [
        ("file_naming", "PASS"),
        ("schema_columns", "PASS"),
        ("row_checks", "REJECTED"),
        ("row_checks", "WARN"),
        ("duplicates", "PASS"),
        ("tower_region_consistency", "PASS"),
        ("volume_anomaly_zscore", "WARN"),
    ]
    assert list(events[1]) == ["ts", "run_date", "check", "status", "attempt"]
    assert (events[3]["total_rows"], events[3]["rejected_rows"]) == (13, 1)
    assert (events[6]["anomalous_rows"], events[6]["threshold"]) == (1, 3.0)


def test_daily_run_is_idempotent_and_independent_of_load_order(lake, uninterrupted):
    with_uploads(lake)
    for run_date in ("20240502", "20240501", "20240501"):
        daily.run_day(lake, run_date)
    assert collect_lake_contents(lake) == collect_lake_contents(uninterrupted)
    assert len(read_log_events(lake, "20240501")) == 2 * len(
        read_log_events(uninterrupted, "20240501")
    )


def test_corrected_upload_fully_replaces_previous_upload(spark, tmp_path):
    lake = with_uploads(make_lake(spark, tmp_path, late_rows_in_gold=True))
    daily.run_day(lake, "20240501")
    assert lake.daily.partitions() == ["2024-05-01", "2024-05-02"]

    write_upload(lake, "20240501", make_valid_lines(2))
    daily.run_day(lake, "20240501")

    assert collect_sorted_rows(lake.silver.read(), "tower_id") == [(100,), (101,)]
    assert lake.hourly.partitions() == lake.daily.partitions() == ["2024-05-01"]
    assert not list_partition_files(lake.quarantine)


def test_rejected_upload_raises_and_preserves_published_data(lake):
    write_upload(lake, "20240501", make_valid_lines(2))
    daily.run_day(lake, "20240501")
    published_files = list_partition_files(lake.silver) | list_partition_files(
        lake.daily
    )

    write_upload(lake, "20240501", [*make_valid_lines(2), "x"])
    with pytest.raises(daily.RunFailed, match="20240501: gate_failed"):
        daily.run_day(lake, "20240501")

    assert (
        list_partition_files(lake.silver) | list_partition_files(lake.daily)
        == published_files
    )
    assert [
        event["check"]
        for event in read_log_events(lake, "20240501")
        if event["status"] == "FAIL"
    ] == ["rejected_fraction"]


def test_gold_only_run_skips_uploads_not_accepted_into_silver(lake):
    write_upload(lake, "20240501", ["x"])
    daily.run_days(lake, ["20240501"])
    assert daily.run_layer(lake, "gold", ["20240501", "20240502"]) == {
        "20240501": "gate_failed",
        "20240502": "missing",
    }
    assert not Path(lake.reports_folder, "20240501").exists()


def test_retry_overwrites_partially_written_layers(lake, uninterrupted, monkeypatch):
    failed_tables = set()

    def fail_once_per_table(write):
        def flaky_write(table, df, *args, **kwargs):
            if table.name in failed_tables:
                return write(table, df, *args, **kwargs)
            failed_tables.add(table.name)
            write(table, df.limit(1), *args, **kwargs)
            raise OSError("made to stop halfway")

        return flaky_write

    for method_name in ("replace", "append"):
        monkeypatch.setattr(
            Table, method_name, fail_once_per_table(getattr(Table, method_name))
        )
    daily.require_success(lake, daily.run_days(with_uploads(lake), list(UPLOADS)))

    assert len(failed_tables) == 5
    assert collect_lake_contents(lake) == collect_lake_contents(uninterrupted)


def test_failing_layer_is_attempted_three_times_and_can_be_resumed(
    spark, lake, uninterrupted, monkeypatch
):
    def failing_layer(_lake, _run_dates):
        raise OSError("made to fail")

    with_uploads(lake)
    with monkeypatch.context() as patch:
        patch.setitem(daily.LAYERS, "silver", failing_layer)
        assert daily.run_days(lake, ["20240501"]) == {"20240501": "error"}
    bronze_files = list_partition_files(lake.bronze)
    assert collect_sorted_rows(
        lake.journal.task_runs(), "task_name", "try_number", "outcome"
    ) == [
        *(("build_silver", attempt, "failed") for attempt in (1, 2, 3)),
        ("ingest_bronze", 1, "success"),
    ]

    daily.require_success(lake, daily.resume(Lake(spark, lake.settings), list(UPLOADS)))

    assert bronze_files < list_partition_files(lake.bronze)
    assert collect_lake_contents(lake) == collect_lake_contents(uninterrupted)


def test_corrupt_partition_does_not_block_other_run_dates(spark, tmp_path):
    lake = with_uploads(make_lake(spark, tmp_path, retries=0))
    daily.run_layer(lake, "bronze", list(UPLOADS))
    # Simulate a corrupt Parquet file.
    Path(lake.bronze.path, "_run_date=20240501", "part-broken.parquet").write_text(
        "not Parquet at all"
    )
    assert daily.resume(lake, list(UPLOADS)) == {
        "20240501": "error",
        "20240502": "published",
    }


def test_rejection_reports_reason_and_keeps_one_notice_until_upload_is_accepted(lake):
    write_upload(lake, "20240501", [*make_valid_lines(9), "\t", "\t"])
    write_upload(
        lake, "20240502", ["1,2,3"], header="tower_id,timestamp,signal_strength"
    )
    write_upload(lake, "20240503", [])
    states = daily.backfill(lake, "20240501", "20240504")
    messages = [
        "network_metrics_20240501.csv has 2 of 11 rows rejected, over the limit of 10%",
        "network_metrics_20240502.csv is missing required columns: region,data_volume_mb",
        "network_metrics_20240503.csv is empty",
    ]

    with pytest.raises(
        daily.RunFailed, match="network_metrics_20240504.csv has not arrived"
    ) as exc_info:
        daily.require_success(lake, states)
    assert all(message in str(exc_info.value) for message in messages)
    assert collect_sorted_rows(lake.notices.read(), "message") == [
        (message,) for message in messages
    ]

    write_upload(lake, "20240501", make_valid_lines(9))
    daily.run_days(lake, states, stop_after="silver")
    assert collect_sorted_rows(lake.notices.read(), "message") == [
        (message,) for message in messages[1:]
    ]


def test_notice_write_failure_does_not_mask_rejection(lake):
    write_upload(lake, "20240501", [])
    Path(lake.notices.path).parent.mkdir(parents=True)
    Path(lake.notices.path).write_text("a file where the folder should be")
    with pytest.raises(daily.RunFailed, match="network_metrics_20240501.csv is empty"):
        daily.run_day(lake, "20240501")


def test_late_rows_rewrite_partition_only_when_updating_existing_rows(
    lake, monkeypatch
):
    daily.run_days(with_uploads(lake), list(UPLOADS), stop_after="silver")
    may_1_files = list_partition_files(lake.silver, "2024-05-01")
    original_rewrite = Table.rewrite
    rewritten_partitions = []

    def spy_rewrite(table, partitions, *args, **kwargs):
        rewritten_partitions.extend(partitions)
        original_rewrite(table, partitions, *args, **kwargs)

    monkeypatch.setattr(Table, "rewrite", spy_rewrite)
    write_upload(
        lake,
        "20240503",
        [line(time=MAY_3), line(9, time=MAY_1), line(time=MAY_2, volume=6)],
    )
    daily.run_days(lake, ["20240503"], stop_after="silver")

    assert rewritten_partitions == ["2024-05-02"]
    assert may_1_files < list_partition_files(lake.silver, "2024-05-01")
    assert collect_sorted_rows(
        lake.silver.read().filter("tower_id IN (1, 9)"),
        "unix_timestamp",
        "data_volume_mb",
    ) == [
        (MAY_1, 10.0),
        (MAY_2, 6.0),
        (MAY_3, 10.0),
    ]


def test_clean_run_has_no_stale_metrics_unless_late_rows_are_included(uninterrupted):
    assert gold.find_stale_metrics(uninterrupted).isEmpty()
    stale_df = gold.find_stale_metrics(uninterrupted, all_rows=True).filter(
        "figure = 'measurement_count'"
    )
    assert collect_sorted_rows(stale_df, "region", "published", "current") == [
        ("Alder", 10, 11)
    ]
