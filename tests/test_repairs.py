"""Tests for corrections, quarantine replays, upload withdrawals and rebuilds."""

from dataclasses import replace
from pathlib import Path

import pytest

from tests.builders import (
    CORRECTIONS_SCHEMA,
    MAY_1,
    MAY_2,
    MAY_3,
    RAW_SCHEMA,
    SILVER,
    collect_lake_contents,
    correction,
    list_partition_files,
    write_upload,
    make_dataframe,
    make_valid_lines,
    line,
    make_measurement,
    make_lake,
    make_raw_row,
    count_rows_in_files,
    collect_sorted_rows,
    stopping_halfway,
)
from towerlake import Lake
from towerlake.plans import daily, gold, repairs, silver


@pytest.fixture
def stocked(spark, lake) -> Lake:
    lake.silver.append(
        make_dataframe(
            spark,
            [make_measurement(flagged=True), make_measurement(time=MAY_2)],
            SILVER,
        )
    )
    return lake


def test_older_correction_does_not_overwrite_newer_one(spark, stocked):
    newer_df = make_dataframe(
        spark,
        [correction(1, region=" Alder ", volume=2.0), correction(2, signal=0.0)],
        CORRECTIONS_SCHEMA,
    )
    older_df = make_dataframe(
        spark,
        [correction(9, volume=1.0, received=MAY_2), correction(3, tower=5)],
        CORRECTIONS_SCHEMA,
    )
    may_2_files = list_partition_files(stocked.silver, "2024-05-02")

    for delivery_id, corrections_df in [
        ("a/1", newer_df),
        ("b", older_df),
        ("a/1", newer_df),
        ("b", older_df),
    ]:
        assert repairs.merge_corrections(stocked, corrections_df, delivery_id) == [
            "2024-05-01"
        ]

    may_1_df = stocked.silver.read(["2024-05-01"])
    assert collect_sorted_rows(
        may_1_df, "tower_id", "data_volume_mb", "is_volume_anomaly"
    ) == [(1, 2.0, True), (5, 99.0, False)]
    assert collect_sorted_rows(
        stocked.rejected_corrections.read(["a/1"]), "_dq_reason"
    ) == [("signal_strength_out_of_range",)]
    assert list_partition_files(stocked.silver, "2024-05-02") == may_2_files


def test_merge_interrupted_during_file_swap_loses_no_rows(spark, stocked):
    corrections = [
        correction(time + tower, tower=tower, time=time)
        for tower in (1, 2)
        for time in (MAY_1, MAY_2)
    ]
    corrections_df = make_dataframe(spark, corrections, CORRECTIONS_SCHEMA)
    with stopping_halfway(stocked.silver):
        repairs.merge_corrections(stocked, corrections_df, "a")
    assert (count_rows_in_files(stocked.silver), stocked.silver.read().count()) == (
        1,
        4,
    )

    for tower in (3, 4):
        repairs.merge_corrections(
            stocked,
            make_dataframe(spark, [correction(tower, tower=tower)], CORRECTIONS_SCHEMA),
            "b",
        )

    assert collect_sorted_rows(stocked.silver.read(), "tower_id") == [
        (1,),
        (1,),
        (2,),
        (2,),
        (3,),
        (4,),
    ]


def test_silver_build_writes_only_affected_partitions_and_preserves_corrections(
    spark, stocked
):
    repairs.merge_corrections(
        stocked, make_dataframe(spark, [correction(1)], CORRECTIONS_SCHEMA), "a"
    )
    may_2_files = list_partition_files(stocked.silver, "2024-05-02")
    stocked.bronze.append(
        make_dataframe(
            spark, [make_raw_row(volume=5), make_raw_row(tower=2, volume=6)], RAW_SCHEMA
        )
    )

    silver.build(stocked, ["20240501"])

    assert collect_sorted_rows(
        stocked.silver.read(["2024-05-01"]), "tower_id", "data_volume_mb"
    ) == [(1, 99.0), (2, 6.0)]
    assert list_partition_files(stocked.silver, "2024-05-02") == may_2_files


def test_rerun_completes_refresh_interrupted_after_silver(spark, stocked):
    gold.refresh(stocked, stocked.silver.partitions(), report=["2024-05-01"])
    may_2_files = list_partition_files(
        stocked.daily, "2024-05-02"
    ) | list_partition_files(stocked.hourly, "2024-05-02")
    corrections_df = make_dataframe(
        spark, [correction(1, signal=-70.0)], CORRECTIONS_SCHEMA
    )

    repairs.merge_corrections(stocked, corrections_df, "a")
    assert collect_sorted_rows(
        gold.find_stale_metrics(stocked), "figure", "published", "current"
    ) == [("total_data_volume_mb", 10, 99)]
    repairs.apply_corrections(stocked, corrections_df, "a")

    assert gold.find_stale_metrics(stocked).isEmpty()
    assert (
        ",99.00,"
        in Path(
            stocked.reports_folder, "20240501", "region_hourly_metrics.csv"
        ).read_text()
    )
    assert may_2_files < list_partition_files(stocked.daily) | list_partition_files(
        stocked.hourly
    )


def test_replay_accounts_for_every_row_and_is_idempotent(spark, stocked):
    quarantined_rows = [
        make_raw_row(volume=1),
        make_raw_row(2, volume=3),
        make_raw_row("02", volume=4),
        make_raw_row(3, volume=-1),
    ]
    stocked.quarantine.append(make_dataframe(spark, quarantined_rows, RAW_SCHEMA))

    first_summary_df, event_dates = repairs.replay_quarantine(stocked, ["20240501"])
    second_summary_df, _ = repairs.replay_quarantine(stocked, ["20240501"])

    assert (collect_sorted_rows(first_summary_df), event_dates) == (
        [("20240501", 4, 1, 1, 1, 1, 4.0)],
        ["2024-05-01"],
    )
    assert collect_sorted_rows(second_summary_df) == [("20240501", 1, 1, 0, 0, 0, 0.0)]
    assert collect_sorted_rows(
        stocked.silver.read(event_dates), "tower_id", "data_volume_mb"
    ) == [(1, 10.0), (2, 4.0)]
    assert collect_sorted_rows(stocked.quarantine.read(), "tower_id", "_dq_reason") == [
        ("3", "data_volume_negative")
    ]


def test_withdrawal_restores_superseded_rows_and_persists_after_missing_run_and_rebuild(
    spark, lake
):
    rows_to_withdraw = [
        make_raw_row(volume=1, run_date="20240502"),
        make_raw_row(time=MAY_2, run_date="20240502"),
    ]
    lake.bronze.append(
        make_dataframe(
            spark,
            [
                make_raw_row(),
                *rows_to_withdraw,
                make_raw_row(time=MAY_3, run_date="20240503"),
            ],
            RAW_SCHEMA,
        )
    )
    repairs.rebuild(lake)
    unaffected_files = (
        list_partition_files(lake.bronze)
        | list_partition_files(lake.silver, "2024-05-03")
        | list_partition_files(lake.daily, "2024-05-03")
    )

    assert repairs.withdraw(lake, "20240509") == []
    assert repairs.withdraw(lake, "20240502") == ["2024-05-01", "2024-05-02"]

    assert collect_sorted_rows(
        lake.silver.read(), "unix_timestamp", "data_volume_mb"
    ) == [(MAY_1, 10.0), (MAY_3, 10.0)]
    for table in (lake.silver, lake.hourly, lake.daily):
        assert table.partitions() == ["2024-05-01", "2024-05-03"]
    assert all(path.exists() for path in unaffected_files)

    contents_after_withdrawal = collect_lake_contents(lake)
    assert daily.run_days(lake, ["20240502"]) == {"20240502": "missing"}
    repairs.rebuild(lake)
    assert collect_lake_contents(lake) == contents_after_withdrawal


def test_withdrawing_upload_removes_its_replayed_rows(spark, lake):
    lake.quarantine.append(
        make_dataframe(spark, [make_raw_row(time=MAY_3)], RAW_SCHEMA)
    )
    repairs.replay_quarantine(lake, ["20240501"])
    assert repairs.withdraw(lake, "20240501") == ["2024-05-03"]
    assert lake.silver.partitions() == []


def test_rebuild_removes_stale_partitions(spark, stocked):
    gold.refresh(stocked, stocked.silver.partitions())
    stocked.bronze.append(make_dataframe(spark, [make_raw_row(tower=4)], RAW_SCHEMA))
    assert repairs.rebuild(stocked) == {"20240501": "published"}
    assert collect_sorted_rows(stocked.silver.read(), "tower_id") == [(4,)]
    assert stocked.hourly.partitions() == stocked.daily.partitions() == ["2024-05-01"]


def test_repairs_persist_in_silver_and_gold_after_rerun_and_rebuild(spark, lake):
    write_upload(lake, "20240501", [*make_valid_lines(10), line(7, volume="seven")])
    daily.run_day(lake, "20240501")
    lake.quarantine.replace(
        make_dataframe(spark, [make_raw_row(7, volume=7)], RAW_SCHEMA)
    )
    repairs.replay_quarantine(lake, ["20240501"])
    repairs.apply_corrections(
        lake, make_dataframe(spark, [correction(1, tower=100)], CORRECTIONS_SCHEMA), "a"
    )

    for job in (lambda: daily.run_day(lake, "20240501"), lambda: repairs.rebuild(lake)):
        job()
        assert collect_sorted_rows(
            lake.daily.read(), "measurement_count", "total_data_volume_mb"
        ) == [(11, 90 + 99 + 7)]
        assert gold.find_stale_metrics(lake).isEmpty()


def test_replayed_rows_replace_withdrawn_rows_and_are_restored_with_their_upload(
    spark, lake
):
    lake.bronze.append(
        make_dataframe(spark, [make_raw_row(volume=5, run_date="20240502")], RAW_SCHEMA)
    )
    silver.build(lake, ["20240502"])
    lake.quarantine.append(
        make_dataframe(
            spark,
            [make_raw_row(volume=6), make_raw_row(2, volume=7, run_date="20240502")],
            RAW_SCHEMA,
        )
    )
    repairs.replay_quarantine(lake, ["20240501", "20240502"])

    repairs.withdraw(lake, "20240502")
    assert collect_sorted_rows(lake.silver.read(), "tower_id", "data_volume_mb") == [
        (1, 6.0)
    ]
    silver.build(lake, ["20240502"])
    assert collect_sorted_rows(lake.silver.read(), "tower_id", "data_volume_mb") == [
        (1, 5.0),
        (2, 7.0),
    ]


def test_nothing_is_written_when_bronze_is_missing_or_empty(spark, stocked, tmp_path):
    def make_lake_with_bronze_path(folder: str) -> Lake:
        paths = replace(stocked.settings.paths, bronze=f"{tmp_path}/{folder}")
        return Lake(spark, replace(stocked.settings, paths=paths))

    (tmp_path / "hollow").mkdir()
    paths_before = set(tmp_path.rglob("*"))
    for job, folder in [
        (repairs.rebuild, "mistyped"),
        (repairs.reprocess, "mistyped"),
        (repairs.rebuild, "hollow"),
    ]:
        with pytest.raises(repairs.BronzeUnavailable, match=folder):
            job(make_lake_with_bronze_path(folder))
    assert set(tmp_path.rglob("*")) == paths_before


@pytest.mark.parametrize("late_rows_in_gold", [False, True])
def test_withdrawal_restores_gold_to_state_before_upload(
    spark, tmp_path, late_rows_in_gold
):
    lake = make_lake(spark, tmp_path, late_rows_in_gold=late_rows_in_gold)
    rows = [
        make_raw_row(1),
        make_raw_row(2, run_date="20240502"),
        make_raw_row(3, run_date="20240503"),
        make_raw_row(4, time=MAY_3, run_date="20240503"),
    ]
    lake.bronze.append(make_dataframe(spark, rows, RAW_SCHEMA))
    gold.publish(lake, silver.build(lake, ["20240501", "20240502"]))
    contents_before_upload = collect_lake_contents(lake)

    gold.publish(lake, silver.build(lake, ["20240503"]))
    repairs.withdraw(lake, "20240503")

    assert collect_lake_contents(lake) == contents_before_upload
