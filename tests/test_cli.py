"""Test the CLI commands and analyses against a populated lake."""

import re
from pathlib import Path

import pytest

from tests.builders import (
    CORRECTIONS_SCHEMA,
    MAY_2,
    RAW_SCHEMA,
    correction,
    write_upload,
    make_dataframe,
    make_valid_lines,
    make_lake,
    make_raw_row,
    collect_sorted_rows,
)
from towerlake import Lake, cli, run_dates


def command(lake: Lake, *arguments: str) -> int:
    return cli.main(["--root", str(Path(lake.landing.path).parent), *arguments])


@pytest.fixture(autouse=True, scope="module")
def shared_session(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "start_session", lambda: spark)
        yield


@pytest.fixture(scope="module")
def working(spark, tmp_path_factory) -> Lake:
    """Build a lake with one published upload, one rejected upload and a missing day between them."""
    lake = make_lake(spark, tmp_path_factory.mktemp("working"))
    write_upload(lake, "20240501", [*make_valid_lines(10), "7,short"])
    write_upload(lake, "20240503", ["x"])
    tower_register = spark.createDataFrame(
        [(100, "Alder", 900)], "tower_id long, region string, report_interval_s int"
    )
    tower_register.write.parquet(lake.settings.paths.register)
    assert command(lake, "run", "20240501", "--until", "20240503") == 1
    return lake


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ("status 20240501 --until 20240503", ["published", "missing", "gate_failed"]),
        ("resume 20240501", ["published", "hourly", "Alder"]),
        ("check 20240501", ["volume_anomaly_zscore", "PASS"]),
        (
            "notices",
            [
                "network_metrics_20240503.csv has 1 of 1 rows rejected, over the limit of 10%"
            ],
        ),
        ("history", ["Recorded: 2024-05-01"]),
        ("history --as-of 20240501 2024-05-01T00:00Z", ["active_towers"]),
        ("analyse upload_arrival_audit --through 2024-05-05", ["2024-05-05|missing"]),
        ("refresh 20240501", ["Republished: nothing"]),
        ("replay 20240501", ["still_rejected"]),
        ("compact", ["Compacted"]),
        ("register command_line", ["region_daily_summary"]),
        ("load-events", ["Loaded 12 events and set 0 lines aside"]),
        ("analyse malformed_line_audit", ["too_few_fields", "7,short"]),
        ("analyse upload_arrival_audit", ["overdue", "missing"]),
        (
            "analyse gold_publish_sla",
            ["late", "unpublished", "ingest_bronze", "build_silver"],
        ),
        ("analyse busiest_regions_7d --today 2024-05-08", ["Alder", "100.0"]),
    ],
)
def test_commands_print_expected_output(working, capsys, arguments, expected):
    capsys.readouterr()
    assert command(working, *arguments.split()) == 0
    stdout = capsys.readouterr().out
    assert [text for text in expected if text not in stdout] == []


@pytest.mark.thorough
@pytest.mark.parametrize("name", cli.ANALYSES)
def test_every_analysis_runs_on_populated_lake(
    spark, working, empty_snapshot, tmp_path, name
):
    output_path = str(tmp_path / "result")
    assert command(working, "analyse", name, "--output", output_path) == 0
    assert (
        spark.read.parquet(output_path).dtypes
        == cli.ANALYSES[name](spark, empty_snapshot).dtypes
    )


def test_check_prints_all_events_and_exits_nonzero_on_failure(spark, lake, capsys):
    days = run_dates.between("20240501", "20240520")
    lake.bronze.append(
        make_dataframe(
            spark,
            [
                *(make_raw_row(run_date=day) for day in days),
                make_raw_row("x", run_date=days[-1]),
            ],
            RAW_SCHEMA,
        )
    )
    assert command(lake, "check", days[0], "--until", days[-1]) == 1
    stdout = capsys.readouterr().out
    assert stdout.count("|PASS") > 100 and "|FAIL" in stdout


@pytest.mark.parametrize(
    "name",
    [
        "busiest_regions_7d",
        "degraded_signal_hours",
        "signal_heatmap",
        "report_preview",
        "gold_operations_briefing",
    ],
)
def test_operational_queries_read_only_gold_tables(spark, working, name):
    input_files = cli.ANALYSES[name](spark, working).inputFiles()
    assert input_files and all("/gold/" in path for path in input_files)


def test_watch_correct_and_withdraw_commands(spark, lake, tmp_path, capsys):
    write_upload(lake, "20240502", make_valid_lines(2, MAY_2))
    write_upload(lake, "20240503", ["x"])
    make_dataframe(spark, [correction(1)], CORRECTIONS_SCHEMA).write.parquet(
        str(tmp_path / "corrections")
    )

    assert command(lake, "watch") == 0
    alerts = capsys.readouterr().out
    assert "rejected_fraction" in alerts and re.search(
        r"\|2024-05-04\|.*missing", alerts
    )
    assert (
        command(lake, "correct", str(tmp_path / "corrections"), "--delivery", "first")
        == 0
    )
    assert collect_sorted_rows(lake.daily.read(), "total_data_volume_mb") == [
        (20.0,),
        (99.0,),
    ]
    assert command(lake, "withdraw", "20240502") == 0
    assert collect_sorted_rows(lake.daily.read(), "total_data_volume_mb") == [(99.0,)]


def test_invalid_date_is_a_usage_error(lake, capsys):
    with pytest.raises(SystemExit, match="2"):
        command(lake, "run", "20240431")
    assert "YYYYMMDD" in capsys.readouterr().err
