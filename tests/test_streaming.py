"""Tests for stream restarts, replayed batches and out-of-order rows. The malformed log lines are synthetic test data."""

import json
import os
from contextlib import nullcontext
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import (
    DAY,
    HEADER,
    HOUR,
    MAY_1,
    MAY_2,
    RAW_SCHEMA,
    SILVER,
    list_partition_files,
    write_upload,
    write_upload_text,
    file_name,
    make_dataframe,
    make_valid_lines,
    utc_timestamp,
    line,
    make_measurement,
    make_raw_row,
    collect_sorted_rows,
)
from tests.comparison import assert_matches_definition, run_sql
from towerlake.definitions import load_definition
from towerlake.operators import skew
from towerlake.plans import daily
from towerlake.sources.event_log import stream_lines
from towerlake.sources.snapshot import read_table
from towerlake.sources.tables import Table
from towerlake.streaming import (
    alerts,
    deadlines,
    hourly,
    loads,
    queries,
    rows,
    sessions,
)
from towerlake.streaming.runner import replay


def backdate_file(path: Path) -> None:
    month_ago = path.stat().st_mtime - 30 * DAY
    os.utime(path, (month_ago, month_ago))


def test_uploads_of_any_age_are_ingested_once_and_late_rows_update_gold(lake):
    write_upload(lake, "20240501", make_valid_lines(2))
    write_upload_text(lake, file_name("20240502"), "")
    write_upload_text(lake, "notes.csv", f"{HEADER}\n{line()}")
    loads.ingest_on_arrival(lake).awaitTermination()
    first_day_files = list_partition_files(lake.bronze)

    write_upload(lake, "20240502", [line(time=MAY_1), line(time=MAY_2)])
    write_upload(lake, "20240503", ["x"])
    write_upload(lake, "20240401", [line(5, time=MAY_2)])
    backdate_file(Path(lake.landing.path, file_name("20240401")))
    loads.ingest_on_arrival(lake).awaitTermination()

    assert first_day_files < list_partition_files(lake.bronze)
    assert [
        count
        for _, count in collect_sorted_rows(
            lake.daily.read(), "event_date", "measurement_count"
        )
    ] == [3, 2]
    assert collect_sorted_rows(lake.notices.read(), "cause") == [
        ("gate_failed",),
        ("misnamed",),
    ]


def test_multipart_upload_waits_for_success_marker_and_is_validated_as_a_whole(lake):
    for part, lines in enumerate([make_valid_lines(9), ["x"]]):
        write_upload_text(
            lake, f"{file_name('20240501')}/part-{part}", "\n".join([HEADER, *lines])
        )
        loads.ingest_on_arrival(lake).awaitTermination()
        assert lake.bronze.partitions() == []
    write_upload_text(lake, f"{file_name('20240501')}/_SUCCESS", "")
    loads.ingest_on_arrival(lake).awaitTermination()
    assert (lake.silver.read().count(), lake.quarantine.read().count()) == (9, 1)


def test_ingestion_stream_recovers_after_repeated_failures(lake, monkeypatch):
    outcomes = [
        OSError("made to fail"),
        {},
        OSError("made to fail"),
        OSError("made to fail"),
        {},
        {},
    ]
    for outcome in outcomes:
        monkeypatch.setattr(
            daily, "catch_up", mock_catch_up := Mock(side_effect=[outcome, {}])
        )
        with (
            pytest.raises(StreamingQueryException, match="made to fail")
            if outcome
            else nullcontext()
        ):
            loads.ingest_on_arrival(lake).awaitTermination()
        assert mock_catch_up.called


def test_overdue_alert_opens_without_new_input_and_resolves_on_file_arrival(
    spark, lake, tmp_path
):
    source_dir = tmp_path / "inbox"
    listing_schema = "file_name string, arrived_at timestamp, header_line string"
    source_dir.mkdir()

    def check_deadlines_at(
        hour: float, *arrivals: tuple[float, str | None]
    ) -> list[tuple]:
        arrival_rows = [
            (file_name("20240501"), utc_timestamp(MAY_2 + arrival_hour * HOUR), header)
            for arrival_hour, header in arrivals
        ]
        if arrival_rows:
            spark.createDataFrame(arrival_rows, listing_schema).write.parquet(
                str(source_dir), "append"
            )
        stream = spark.readStream.schema(listing_schema).parquet(str(source_dir))
        now = utc_timestamp(MAY_2 + hour * HOUR)
        deadlines.track_deadlines(
            stream, lake, date(2024, 5, 1), lambda: now
        ).awaitTermination()
        return collect_sorted_rows(
            deadlines.get_overdue_table(lake).read(), "status", "overdue_seconds"
        )

    assert check_deadlines_at(10) == []
    assert check_deadlines_at(10.5) == [("missing", HOUR / 2)]
    assert check_deadlines_at(12, (11, None), (13, HEADER)) == [
        ("zero_bytes", 2 * HOUR)
    ]
    assert check_deadlines_at(35) == [("missing", HOUR), ("resolved", 3 * HOUR)]


def test_hourly_metrics_and_sessions_are_independent_of_arrival_order(
    spark, lake, hostile_snapshot
):
    silver_df = read_table(spark, hostile_snapshot, "silver_rows")
    replay(
        silver_df,
        F.hash("tower_id", "unix_timestamp"),
        lake,
        [hourly.track_hourly_metrics, sessions.track_sessions],
    )
    assert_matches_definition(
        hourly.get_hourly_metrics_table(lake).read(),
        "stream_hourly_metrics",
        hostile_snapshot,
    )
    assert_matches_definition(
        sessions.read_sessions(lake), "stream_tower_sessions", hostile_snapshot
    )


@pytest.mark.parametrize("batches_per_fold", [32, 1])
def test_hourly_metrics_update_is_idempotent(
    spark, lake, monkeypatch, batches_per_fold
):
    monkeypatch.setattr(hourly, "BATCHES_PER_FOLD", batches_per_fold)
    first_df, late_df = (
        make_dataframe(spark, [make_measurement(time=MAY_1 + second)], SILVER)
        for second in (0, 1)
    )
    for batch_df, batch_id in [(first_df, 0), (late_df, 1), (late_df, 1)]:
        hourly.update_hourly_metrics(lake, batch_df, batch_id)
    assert collect_sorted_rows(
        hourly.get_hourly_metrics_table(lake).read(),
        "measurement_count",
        "active_towers",
    ) == [(2, 1)]


def test_late_row_merges_two_sessions_and_counts_once_on_replay(spark, lake):
    def make_batch(*hours: int):
        return make_dataframe(
            spark,
            [make_measurement(time=MAY_1 + hour * HOUR) for hour in hours],
            SILVER,
        )

    sessions.update_sessions(lake, make_batch(18, 30), 0)
    assert collect_sorted_rows(
        sessions.read_sessions(lake), "measurement_count", "is_open"
    ) == [(1, False), (1, True)]

    sessions.update_sessions(lake, make_batch(24), 1)
    sessions.update_sessions(lake, make_batch(24), 1)
    merged_session = (
        1,
        utc_timestamp(MAY_1 + 18 * HOUR),
        utc_timestamp(MAY_1 + 30 * HOUR),
        3,
        30.0,
        True,
    )
    assert collect_sorted_rows(sessions.read_sessions(lake)) == [merged_session]


def test_clock_reset_does_not_rewrite_unrelated_session_files(spark, lake):
    sessions.update_sessions(
        lake,
        make_dataframe(
            spark, [make_measurement(), make_measurement(time=MAY_2)], SILVER
        ),
        0,
    )
    files_before = set(
        Path(lake.settings.paths.streams).glob(
            "tower_sessions/last_seen_date=*/*.parquet"
        )
    )
    sessions.update_sessions(
        lake,
        make_dataframe(
            spark, [make_measurement(time=5), make_measurement(2, time=5)], SILVER
        ),
        1,
    )
    assert len(files_before) == 2 and all(path.exists() for path in files_before)
    assert sessions.read_sessions(lake).count() == 4


@pytest.mark.parametrize(
    "broadcast_bytes, expected", [(48, [1]), (32, [1, 1]), (16, [1, 1, 3])]
)
def test_stored_keys_are_pruned_to_batch_candidates_before_join(
    spark, lake, monkeypatch, broadcast_bytes, expected
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    table = rows.unique_measurements(lake)
    existing_rows = [
        make_measurement(1),
        make_measurement(1, time=MAY_1 + 9),
        make_measurement(3),
        make_measurement(1, time=MAY_1 + HOUR),
    ]
    table.append(make_dataframe(spark, existing_rows, SILVER))
    batch_df = make_dataframe(
        spark,
        [make_measurement(1), make_measurement(1, time=MAY_1 + 1), make_measurement(2)],
        SILVER,
    )
    assert [
        tower
        for (tower,) in collect_sorted_rows(
            rows.find_stored_matches(table, batch_df), "tower_id"
        )
    ] == expected


def test_stream_deduplication_emits_one_source_row_per_valid_key(
    spark, hostile_snapshot
):
    valid_rows = run_sql(
        hostile_snapshot,
        f"""WITH raw AS (FROM bronze_rows)
            SELECT tower, trim(region, ' '), seconds, event_date, event_hour, signal, volume, _run_date
            FROM ({load_definition("checked_rows")}) WHERE reason = ''""",
    )
    candidates = {tuple(row.values()) for row in valid_rows.to_pylist()}
    emitted = collect_sorted_rows(
        queries.stream_dedup_measurements(spark, hostile_snapshot)
    )
    assert [row[:3] for row in emitted] == sorted({row[:3] for row in candidates})
    assert set(emitted) <= candidates


def test_restart_after_failure_between_write_and_commit_emits_no_duplicates(
    spark, lake, tmp_path, monkeypatch
):
    source_df = make_dataframe(
        spark, [make_raw_row(7), make_raw_row("007"), make_raw_row(8)], RAW_SCHEMA
    )
    original_append = Table.append
    source_df.write.parquet(str(tmp_path / "inbox"))
    stream = spark.readStream.schema(source_df.schema).parquet(str(tmp_path / "inbox"))

    def append_then_fail(table, df):
        original_append(table, df)
        raise OSError("made to die before the commit")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "append", append_then_fail)
        rows.deduplicate(stream, lake).awaitTermination()
    rows.deduplicate(stream, lake).awaitTermination()

    assert collect_sorted_rows(rows.unique_measurements(lake).read(), "tower_id") == [
        (7,),
        (8,),
    ]


def test_alert_resolves_on_successful_rerun_and_reopens_on_failure(spark, lake):
    def log_event_and_get_alerts(hour: int, check: str, status: str) -> list[tuple]:
        event = {
            "ts": f"2024-05-02T{hour:02d}:00:00+00:00",
            "run_date": "20240501",
            "check": check,
            "status": status,
        }
        log_stream = stream_lines(spark, lake.log_folder)
        Path(lake.log_folder, f"{hour}.jsonl").write_text(
            f'{json.dumps(event)}\n{{"ts": \n{json.dumps(event)}\n'
        )
        if hour == 8:
            backdate_file(Path(lake.log_folder, f"{hour}.jsonl"))
        alerts.track_alerts(log_stream, lake).awaitTermination()
        return collect_sorted_rows(
            alerts.get_alert_table(lake).read(), "failures", "resolved_at"
        )

    assert log_event_and_get_alerts(6, "rejected_fraction", "FAIL") == [(1, None)]
    assert log_event_and_get_alerts(7, alerts.FINAL_CHECK, "WARN") == [
        (1, utc_timestamp(MAY_2 + 7 * HOUR))
    ]
    assert log_event_and_get_alerts(8, "rejected_fraction", "FAIL") == [(2, None)]
