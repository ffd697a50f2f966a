"""Tests for reading uploads and ingesting them into bronze. The malformed lines are synthetic."""

from pathlib import Path

import pytest

from tests.builders import (
    HEADER,
    list_partition_files,
    write_upload,
    write_upload_text,
    file_name,
    make_valid_lines,
    make_lake,
    collect_sorted_rows,
)
from towerlake import Feed
from towerlake.plans import bronze
from towerlake.schemas import FEED_COLUMNS
from towerlake.sources.snapshot import restore_files


def test_columns_are_mapped_by_each_file_header(lake):
    write_upload(lake, "20240501", ["1,Alder,2,3,4"])
    write_upload(
        lake,
        "20240502",
        ["4,v1,Alder,v2,1,x"],
        header='"data_volume_mb",fw,region,fw,tower_id,Timestamp',
    )
    bronze.land(lake, lake.landing.run_dates())
    assert collect_sorted_rows(
        lake.bronze.read(), "_run_date", *FEED_COLUMNS, "_extra"
    ) == [
        ("20240501", "1", "Alder", "2", "3", "4", []),
        ("20240502", "1", "Alder", None, None, "4", [("fw", "v1"), ("Timestamp", "x")]),
    ]


def test_ingestion_preserves_raw_values(lake):
    lines = [
        ' 1 ,"Birch, Upper","",back\\,',
        "",
        "  ",
        "2,short",
        "3,a,b,c,d,surplus",
        HEADER,
        ",,,,",
        "#4",
        "#4",
    ]
    write_upload_text(
        lake, file_name("20240501"), "\ufeff" + "\r\n".join([HEADER, *lines])
    )
    bronze.land(lake, ["20240501"])
    assert collect_sorted_rows(lake.bronze.read(), *FEED_COLUMNS) == [
        (None,) * 5,
        (" 1 ", "Birch, Upper", None, "back\\", None),
        *[("#4", None, None, None, None)] * 2,
        ("2", "short", None, None, None),
        ("3", "a", "b", "c", "d"),
        FEED_COLUMNS,
    ]
    assert (
        lake.bronze.read().select("_source_file", "_ingested_at").distinct().count()
        == 1
    )


def test_ingests_control_characters_and_very_wide_lines(lake):
    extra_fields = "," * 1_200_000
    write_upload(
        lake,
        "20240501",
        [
            "\t",
            " \x01",
            f"1,Alder{extra_fields}",
            f'2,"say ""hi"", then"{extra_fields}',
            '3,"open,4',
        ],
    )
    bronze.land(lake, ["20240501"])
    assert collect_sorted_rows(lake.bronze.read(), "tower_id", "region") == [
        ("\t", None),
        (" \x01", None),
        ("1", "Alder"),
        ("2", 'say "hi", then'),
        ("3", '"open'),
    ]
    assert lake.landing.lines().count() == 5


def test_redelivery_overwrites_only_its_partition_and_is_skipped_if_empty(lake):
    run_dates = ["20240501", "20240502", "20240503"]
    for run_date in run_dates:
        write_upload(lake, run_date, make_valid_lines(3))
    bronze.land(lake, run_dates)
    unaffected_files = list_partition_files(lake.bronze) - list_partition_files(
        lake.bronze, "20240501"
    )

    write_upload(lake, "20240501", make_valid_lines(2))
    write_upload(lake, "20240502", [])
    write_upload_text(lake, file_name("20240503"), "")
    states = bronze.land(lake, [*run_dates, "20240504"])

    assert list(states.values()) == ["landed", "empty", "empty", "missing"]
    assert collect_sorted_rows(lake.bronze.read().groupBy("_run_date").count()) == list(
        zip(run_dates, [2, 3, 3], strict=True)
    )
    assert unaffected_files < list_partition_files(lake.bronze)


def test_upload_discovery_requires_exact_file_name_and_valid_date(lake):
    name = file_name("20240501")
    for candidate_name in (
        name.upper(),
        f"{name}.tmp",
        f"old_{name}",
        file_name("20240431"),
        file_name("20240229"),
    ):
        write_upload_text(lake, candidate_name, HEADER)
    assert lake.landing.run_dates() == ["20240229"]


def test_file_pattern_supports_special_characters(spark, tmp_path):
    lake = make_lake(spark, tmp_path / "a lake", feed=Feed("[cells] 100%+{date}.csv"))
    write_upload_text(lake, "[cells] 100%+20240501.csv", f"{HEADER}\n1")
    bronze.land(lake, ["20240501"])
    assert collect_sorted_rows(lake.bronze.read(), "_source_file", "_run_date") == [
        ("[cells] 100%+20240501.csv", "20240501")
    ]


def test_large_upload_is_restored_and_read_as_part_files(spark, lake):
    lines = make_valid_lines(40)
    name = file_name("20240501")
    listing_df = spark.createDataFrame(
        [(name, HEADER), ("notes [1].txt", '"a,b')],
        "file_name string, header_line string",
    )
    numbered_lines = [
        (0, "notes [1].txt", ' "x",\\ '),
        *((n, name, text) for n, text in enumerate(lines)),
    ]
    lines_df = spark.createDataFrame(
        numbered_lines, "line_id long, file_name string, line_text string"
    )
    restore_files(listing_df, lines_df, lake.landing.path, part_bytes=400)
    bronze.land(lake, ["20240501"])

    parts = [
        path.read_text().splitlines()
        for path in sorted(Path(lake.landing.path, name).glob("part-*"))
    ]
    assert (
        len(parts) > 1 and [text for _header, *part in parts for text in part] == lines
    )
    assert [
        ",".join(row) for row in collect_sorted_rows(lake.bronze.read(), *FEED_COLUMNS)
    ] == lines
    assert collect_sorted_rows(
        lake.landing.listing(), "file_name", "header_line"
    ) == collect_sorted_rows(listing_df)
    assert collect_sorted_rows(
        lake.landing.lines(), "file_name", "line_text"
    ) == collect_sorted_rows(lines_df, "file_name", "line_text")


def test_restore_rejects_path_traversal(spark, lake):
    listing_df = spark.createDataFrame(
        [("../escape.csv", HEADER)], "file_name string, header_line string"
    )
    lines_df = spark.createDataFrame(
        [], "line_id long, file_name string, line_text string"
    )
    with pytest.raises(ValueError, match="plain file names"):
        restore_files(listing_df, lines_df, lake.landing.path)
