"""Hand-computed boundary cases for the monitoring and quality reports. The malformed lines are synthetic."""

import json
from datetime import date

import pytest

from tests.builders import (
    DAY,
    HEADER,
    HOUR,
    MAY_2,
    RAW_SCHEMA,
    SILVER,
    file_name,
    make_dataframe,
    utc_timestamp,
    make_measurement,
    make_raw_row,
    collect_sorted_rows,
)
from towerlake.monitoring import timeliness, trends
from towerlake.monitoring.event_table import load_events
from towerlake.operators.row_rules import validate_rows, filter_valid_rows
from towerlake.quality import landing, values
from towerlake.sources import files
from towerlake.sources.event_log import extract_events

UPLOAD_FILES_SCHEMA = "file_name string, arrived_at timestamp, header_line string"
UPLOAD_LINES_SCHEMA = "line_id long, file_name string, line_text string"


def make_event_json(
    day: int = 1, status: str = "PASS", ts: str = "2024-05-02T08:00:00+02:00", **details
) -> str:
    return json.dumps(
        {
            "ts": ts,
            "run_date": f"202405{day:02d}",
            "check": "row_checks",
            "status": status,
        }
        | details
    )


def events(spark, log_lines: list[str]):
    return extract_events(
        spark.createDataFrame(
            list(enumerate(log_lines)), "line_id long, line_text string"
        )
    )


def test_load_events_counts_duplicates_quarantines_malformed_lines_and_is_idempotent(
    spark, lake
):
    valid_line = make_event_json(
        total_rows="5", rejected_rows=2, missing=[], extra=["a", "b"], Fraction=0.5
    )
    malformed_lines = [
        valid_line[:-1],
        f"{valid_line} trailing",
        f"[{valid_line}]",
        make_event_json(day=32),
        make_event_json(ts="2024-05-02T08:00:00"),
    ]
    files.write_text(
        spark,
        f"{lake.log_folder}/one.jsonl",
        "\n".join([valid_line, "", *malformed_lines, valid_line]),
    )

    load_events(lake)
    events_df, malformed_df = load_events(lake)

    columns = (
        "logged_at",
        "total_rows",
        "rejected_rows",
        "missing_columns",
        "extra_columns",
        "fraction",
        "copies",
    )
    assert collect_sorted_rows(events_df, *columns) == [
        (utc_timestamp(MAY_2 + 6 * HOUR), None, 2, "", "a,b", None, 2)
    ]
    assert [
        text
        for path, text in collect_sorted_rows(malformed_df)
        if path.endswith("one.jsonl")
    ] == sorted(malformed_lines)


def test_rejection_trend_uses_only_latest_attempt_per_run(spark):
    log_lines = [
        make_event_json(1, ts="2024-05-02T07:00:00Z", total_rows=100, rejected_rows=1),
        make_event_json(1, total_rows=100, rejected_rows=50),
        make_event_json(8, total_rows=300, rejected_rows=9),
    ]
    assert collect_sorted_rows(
        trends.compute_rejected_fractions(events(spark, log_lines))
    ) == [
        (date(2024, 5, 1), 100, 1, 0.01, 0.01, 0.01, False),
        (date(2024, 5, 8), 300, 9, 0.03, 0.03, 0.025, True),
    ]


def test_warning_rate_at_exactly_twice_baseline_is_not_a_spike(spark):
    warnings_by_day = {1: 1, 2: 2, 10: 1, 11: 3}
    log_lines = [
        make_event_json(day, "WARN" if n < count else "PASS", rows=n)
        for day, count in warnings_by_day.items()
        for n in range(3)
    ]
    spike_flags = collect_sorted_rows(
        trends.compute_warning_rates(events(spark, log_lines)), "run_date", "is_spike"
    )
    assert [is_spike for _, is_spike in spike_flags] == [False, False, False, True]


def test_arrival_deadlines_are_inclusive(spark):
    delays_by_day = {1: 0, 2: 0.5, 3: 4 * HOUR, 5: 4 * HOUR + 1}
    listing = [
        (
            file_name(f"2024050{day}"),
            utc_timestamp(MAY_2 + (day - 1) * DAY + 6 * HOUR + delay),
            HEADER,
        )
        for day, delay in delays_by_day.items()
    ]
    lines_df = spark.createDataFrame(
        [(1, name, "x") for name, *_ in listing], UPLOAD_LINES_SCHEMA
    )
    audit_rows = collect_sorted_rows(
        timeliness.audit_arrivals(
            spark.createDataFrame(listing, UPLOAD_FILES_SCHEMA), lines_df
        )
    )
    assert [(status, delay) for _, status, _, delay, _ in audit_rows] == [
        ("on_time", 0),
        ("delayed", 0),
        ("delayed", 4 * HOUR),
        ("missing", None),
        ("overdue", 4 * HOUR + 1),
    ]


def test_commas_count_as_separators_only_outside_quotes(spark):
    lines = ['"1,5",2', '"open,2', "1,2,", "a,b", " "]
    lines_df = spark.createDataFrame(
        [(n, "any", text) for n, text in enumerate(lines)], UPLOAD_LINES_SCHEMA
    )
    malformed_df = landing.find_malformed_lines(
        spark.createDataFrame([("any", None, "a,b")], UPLOAD_FILES_SCHEMA), lines_df
    )
    expected = [(1, "too_few_fields"), (2, "too_many_fields"), (3, "repeated_header")]
    assert collect_sorted_rows(malformed_df, "line_id", "problem") == expected


def test_signal_drift_equals_ks_statistic(spark):
    history_df = make_dataframe(
        spark, [make_measurement(n, signal=-90.0 + n / 2) for n in range(5)], SILVER
    )
    upload_df = make_dataframe(
        spark,
        [
            make_raw_row(region=" Alder", signal=-88.5),
            make_raw_row(signal=-60),
            make_raw_row(region="Birch"),
        ],
        RAW_SCHEMA,
    )
    drift_df = values.compute_signal_drift(
        filter_valid_rows(validate_rows(upload_df)), history_df
    )
    assert collect_sorted_rows(drift_df.drop("_run_date")) == [
        ("Alder", 2, 5, pytest.approx(0.6)),
        ("Birch", 1, 0, None),
    ]
