"""Tests for behaviour specific to large or skewed data, and for physical query plans."""

import re
import threading

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, spark_partition_id

from tests.builders import (
    MAY_1,
    MAY_2,
    RAW_SCHEMA,
    SILVER,
    make_dataframe,
    make_measurement,
    make_raw_row,
    collect_sorted_rows,
)
from tests.comparison import assert_matches_definition
from towerlake.analytics import queries as analytics
from towerlake.operators import skew
from towerlake.operators.gate import (
    deduplicate_rows,
    validate_uploads,
    split_duplicates,
)
from towerlake.operators.metrics import hourly_metrics, aggregate_hourly_and_daily
from towerlake.plans import queries as plans
from towerlake.plans import silver
from towerlake.plans.concurrency import run_concurrently
from towerlake.quality import queries as quality
from towerlake.sources.snapshot import read_table
from towerlake.sources.tables import Table


def capture_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "query",
    [
        plans.late_corrections_merge,
        plans.silver_incremental_merge,
        quality.volume_anomalies,
        quality.upload_warning_counts,
        quality.threshold_what_if,
        quality.duplicate_key_report,
        quality.malformed_line_audit,
        analytics.degraded_signal_episodes,
        analytics.tower_baseline_anomalies,
        analytics.tower_daily_completeness,
    ],
)
def test_results_are_correct_when_summaries_exceed_broadcast_threshold(
    spark, hostile_snapshot, monkeypatch, query
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "HOT_GROUPS", 20)
    assert_matches_definition(
        query(spark, hostile_snapshot), query.__name__, hostile_snapshot
    )


def test_hot_key_rows_are_not_shuffled_to_one_partition(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "HOT_GROUPS", 20)
    skewed_df = spark.range(0, 6_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, -1, id) AS key"
    )
    joined_df = skew.join_summary(
        skewed_df, skewed_df.groupBy("key").agg(count("*").alias("row_count")), ["key"]
    )
    key_partitions = collect_sorted_rows(
        joined_df.withColumn("task", spark_partition_id()), "key", "task"
    )
    assert len(key_partitions) == 6_000
    assert len({partition_id for key, partition_id in key_partitions if key == -1}) == 6


def test_deduplication_uses_partial_aggregation_and_one_shuffle(
    spark, snapshot, capsys
):
    plan = capture_plan(
        deduplicate_rows(
            validate_uploads(read_table(spark, snapshot, "bronze_rows")).admitted()
        ),
        capsys,
    )
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert "partial_max" in plan


def test_row_validation_avoids_shuffles_and_python_udfs(spark, snapshot, capsys):
    assert not re.search(
        "Exchange|Python", capture_plan(quality.row_checks(spark, snapshot), capsys)
    )


def test_trailing_week_uses_predicate_pushdown_and_column_pruning(
    spark, snapshot, capsys
):
    plan = capture_plan(analytics.busiest_regions_7d(spark, snapshot), capsys)
    assert "GreaterThanOrEqual(event_date,2024-02-25)" in plan
    assert (
        "ReadSchema: struct<region:string,data_volume_mb:double,event_date:date>"
        in plan
    )


def test_ranking_applies_partial_limit_before_shuffle(spark, snapshot, capsys):
    assert "row_number(), 10, Partial" in capture_plan(
        analytics.busiest_towers(spark, snapshot), capsys
    )


def test_gold_aggregation_prunes_partitions_and_columns(spark, lake, capsys):
    lake.silver.append(
        make_dataframe(
            spark, [make_measurement(), make_measurement(time=MAY_2)], SILVER
        )
    )
    metrics_df = hourly_metrics(lake.silver.read(["2024-05-02"]))
    assert ["event_date=2024-05-02" in path for path in metrics_df.inputFiles()] == [
        True
    ]
    assert "_superseded" not in capture_plan(metrics_df, capsys)


def test_both_gold_tables_come_from_one_scan(spark, snapshot, capsys):
    plan = capture_plan(
        aggregate_hourly_and_daily(read_table(spark, snapshot, "silver_rows")), capsys
    )
    assert len(re.findall(r"^\(\d+\) Scan", plan, re.MULTILINE)) == 1


def test_split_duplicates_does_not_sort_or_shuffle_unique_rows(spark, snapshot, capsys):
    unique_df, _ = split_duplicates(
        validate_uploads(read_table(spark, snapshot, "bronze_rows")).admitted()
    )
    assert not re.search(
        r"^\(\d+\) (Exchange|Sort)", capture_plan(unique_df, capsys), re.MULTILINE
    )


def test_concurrent_steps_have_isolated_local_properties(spark):
    context = spark.sparkContext
    barrier = threading.Barrier(2, timeout=60)

    def set_and_get_property(step_name: str) -> str:
        context.setLocalProperty("step", step_name)
        barrier.wait()
        return context.getLocalProperty("step")

    assert run_concurrently(
        spark,
        lambda: set_and_get_property("first"),
        lambda: set_and_get_property("second"),
    ) == ["first", "second"]


def test_large_upload_into_small_existing_partition_is_written_once(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 320)
    original_rewrite = Table.rewrite
    staged_counts = []

    def count_staged(table, partitions, change, **options):
        original_rewrite(
            table,
            partitions,
            change,
            confirm=lambda df: staged_counts.append(df.count()),
            **options,
        )

    monkeypatch.setattr(Table, "rewrite", count_staged)
    existing_rows = [
        *(make_measurement(tower) for tower in range(50)),
        make_measurement(1, time=MAY_2),
        make_measurement(99, time=MAY_2),
    ]
    lake.silver.append(make_dataframe(spark, existing_rows, SILVER))
    upload_rows = [
        make_raw_row(tower, time=MAY_2, volume=1, run_date="20240502")
        for tower in range(50)
    ]
    lake.bronze.append(
        make_dataframe(
            spark, [*upload_rows, make_raw_row(77, run_date="20240502")], RAW_SCHEMA
        )
    )

    silver.build(lake, ["20240502"])

    assert staged_counts == [2]
    volume_counts_df = (
        lake.silver.read().groupBy("unix_timestamp", "data_volume_mb").count()
    )
    assert collect_sorted_rows(volume_counts_df) == [
        (MAY_1, 10.0, 51),
        (MAY_2, 1.0, 50),
        (MAY_2, 10.0, 1),
    ]
