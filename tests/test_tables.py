"""Tests for table storage, catalog registration and scratch space."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.builders import (
    MAY_1,
    MAY_2,
    MAY_3,
    RAW_SCHEMA,
    SILVER,
    list_partition_files,
    make_dataframe,
    make_measurement,
    make_raw_row,
    collect_sorted_rows,
)
from towerlake.sources import catalog
from towerlake.sources.scratch import checkpoint, get_shared_folder, temporary_folder

THREE_DAY_ROWS = [make_measurement(time=time) for time in (MAY_1, MAY_2, MAY_3)]


def test_replace_overwrites_only_specified_partitions(spark, lake):
    lake.silver.append(make_dataframe(spark, THREE_DAY_ROWS, SILVER))
    third_day_files = list_partition_files(lake.silver, "2024-05-03")
    unrelated_file = Path(lake.silver.path, "handover.txt")
    unrelated_file.write_text("not part of the table")

    lake.silver.replace(
        lake.silver.read(["2024-05-01"]).withColumn("tower_id", lit(2)),
        ["2024-05-01", "2024-05-02"],
    )

    assert lake.silver.partitions() == ["2024-05-01", "2024-05-03"]
    assert collect_sorted_rows(lake.silver.read(), "unix_timestamp", "tower_id") == [
        (MAY_1, 2),
        (MAY_3, 1),
    ]
    assert list_partition_files(lake.silver, "2024-05-03") == third_day_files
    assert unrelated_file.exists()


def test_failed_write_preserves_existing_files(spark, lake):
    lake.silver.append(make_dataframe(spark, THREE_DAY_ROWS, SILVER))
    files_before = list_partition_files(lake.silver)
    failing_expr = when(
        col("unix_timestamp") == MAY_3, raise_error("made to fail")
    ).otherwise(2)
    with pytest.raises(Exception, match="made to fail"):
        lake.silver.replace(
            lake.silver.read().withColumn("tower_id", failing_expr), clustered=True
        )
    assert list_partition_files(lake.silver) == files_before


def test_csv_quarantine_round_trips_arbitrary_text(spark, lake):
    # Synthetic corrupt values.
    raw_values = [
        " padded ",
        'a,"b",\\',
        '"',
        "two\nlines",
        "old\r\nstyle",
        "\r",
        "#",
        "region",
        "\x00",
        "x" * 50_000,
    ]
    raw_df = make_dataframe(
        spark,
        [make_raw_row(tower=text, region=text, volume=text) for text in raw_values],
        RAW_SCHEMA,
    )
    lake.quarantine.append(raw_df)
    assert collect_sorted_rows(
        lake.quarantine.read(), *RAW_SCHEMA.names
    ) == collect_sorted_rows(raw_df)


def test_registered_tables_preserve_data_and_reload_by_date_partition(spark, lake):
    catalog.register_tables(lake, "layers")
    catalog.load_table(
        make_dataframe(spark, THREE_DAY_ROWS[:2], SILVER), "layers", "silver"
    )
    lake.silver.append(make_dataframe(spark, THREE_DAY_ROWS[2:], SILVER))
    table_names = catalog.register_tables(lake, "layers")
    catalog.load_table(
        make_dataframe(spark, [make_measurement(tower=2, time=MAY_2)], SILVER),
        "layers",
        "silver",
    )

    expected = [(date(2024, 5, 1), 1), (date(2024, 5, 2), 2), (date(2024, 5, 3), 1)]
    assert (
        collect_sorted_rows(spark.table("layers.silver"), "event_date", "tower_id")
        == expected
    )
    assert collect_sorted_rows(lake.silver.read(), "event_date", "tower_id") == expected
    for name in table_names:
        assert spark.catalog.getTable(f"layers.{name}").description
        assert all(
            column.description for column in spark.catalog.listColumns(f"layers.{name}")
        )


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    with temporary_folder(spark, "work") as temp_dir:
        assert Path(temp_dir).parent == checkpoint_dir
    assert set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before
    assert checkpointed_df.count() == 3
    assert not Path(temp_dir).exists()


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
