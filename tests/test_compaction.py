"""Test small-file compaction of the silver table."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    MAY_1,
    MAY_2,
    SILVER,
    list_partition_files,
    make_dataframe,
    make_measurement,
    count_rows_in_files,
    collect_sorted_rows,
    stopping_halfway,
)
from tests.comparison import assert_same_table, run_sql
from towerlake import Lake
from towerlake.plans import compaction, queries
from towerlake.sources.snapshot import write_silver_per_upload

ROWS = [
    make_measurement(n, time=MAY_1 + n, volume=n / 7, file=f"{n % 8}.csv")
    for n in range(400)
]


@pytest.fixture
def scattered(spark, lake) -> Lake:
    write_silver_per_upload(
        make_dataframe(spark, [*ROWS, make_measurement(time=MAY_2)], SILVER),
        lake.silver,
    )
    return lake


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(scattered):
    rows_before = collect_sorted_rows(scattered.silver.read())
    unfragmented_files = list_partition_files(scattered.silver, "2024-05-02")
    assert len(list_partition_files(scattered.silver)) == 9

    assert compaction.compact_silver(scattered) == ["2024-05-01"]
    files_after = list_partition_files(scattered.silver)
    assert compaction.compact_silver(scattered) == []

    assert len(
        files_after
    ) == 2 and unfragmented_files < files_after == list_partition_files(
        scattered.silver
    )
    assert collect_sorted_rows(scattered.silver.read()) == rows_before


def test_partition_above_target_size_compacts_to_multiple_files(scattered):
    compaction.compact_silver(scattered, target_bytes=15_000)
    assert 1 < len(list_partition_files(scattered.silver, "2024-05-01")) < 8
    assert compaction.compact_silver(scattered, target_bytes=15_000) == []


def test_compaction_clusters_each_tower_day_into_at_most_two_files(spark, lake):
    rows = [
        make_measurement(n % 50, time=MAY_1 + n, volume=n / 7, file=f"{n % 12}.csv")
        for n in range(2_000)
    ]
    write_silver_per_upload(make_dataframe(spark, rows, SILVER), lake.silver)
    compaction.compact_silver(lake, target_bytes=30_000)

    towers_by_file = [
        set(pq.ParquetFile(path).read()["tower_id"].to_pylist())
        for path in list_partition_files(lake.silver)
    ]
    file_count_histogram = Counter(
        sum(tower in towers for towers in towers_by_file) for tower in range(50)
    )
    assert (
        len(towers_by_file) > 1
        and file_count_histogram.keys() <= {1, 2}
        and file_count_histogram[1] >= 45
    )


def test_failed_verification_leaves_silver_unchanged(scattered, monkeypatch):
    files_before = list_partition_files(scattered.silver)
    monkeypatch.setattr(
        compaction, "_lay_out", lambda df, _target_files: df.filter("tower_id <> 5")
    )
    with pytest.raises(compaction.CompactionError, match="2024-05-01"):
        compaction.compact_silver(scattered)
    assert list_partition_files(scattered.silver) == files_before


def test_interrupted_file_swap_loses_no_rows(scattered):
    rows_before = collect_sorted_rows(scattered.silver.read())
    with stopping_halfway(scattered.silver):
        compaction.compact_silver(scattered)
    assert count_rows_in_files(scattered.silver) == 2
    assert collect_sorted_rows(scattered.silver.read()) == rows_before

    compaction.compact_silver(scattered)

    assert collect_sorted_rows(scattered.silver.read()) == rows_before
    assert len(list_partition_files(scattered.silver)) == 2


def test_snapshot_compaction_preserves_aggregates(spark, hostile_snapshot):
    result = queries.silver_compaction(spark, hostile_snapshot)
    expected = run_sql(
        hostile_snapshot,
        """SELECT event_date, count(*) AS row_count, count(DISTINCT _source_file) AS source_files,
               count(DISTINCT tower_id) AS towers, sum(data_volume_mb) AS volume_mb,
               source_files AS files_before, 1::BIGINT AS files_after
           FROM silver_rows GROUP BY event_date""",
    )
    assert_same_table(result.toArrow(), expected)
