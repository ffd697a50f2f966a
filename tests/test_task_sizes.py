"""Tests that task sizes stay bounded and writes avoid unnecessary sorts."""

import re
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from tests.builders import (
    CORRECTIONS_SCHEMA,
    MAY_2,
    RAW_SCHEMA,
    SILVER,
    correction,
    make_dataframe,
    make_measurement,
    make_lake,
    make_raw_row,
)
from towerlake.operators import skew
from towerlake.plans import queries as plans
from towerlake.plans import repairs, silver
from towerlake.quality import queries as quality
from towerlake.sources import task_sizes
from towerlake.sources.scratch import checkpoint, spill
from towerlake.streaming import queries as streaming
from towerlake.streaming.runner import replay

MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def session(spark) -> Iterator[SparkSession]:
    """Yield the Spark session after clearing config left over from earlier tests."""
    for conf_key in (
        MAX_PARTITION_BYTES_CONF,
        "spark.sql.maxConcurrentOutputFileWriters",
    ):
        spark.conf.unset(conf_key)
    yield spark
    spark.conf.unset(MAX_PARTITION_BYTES_CONF)


def get_write_sort_flags(spark: SparkSession, target_path: str) -> list[bool]:
    """Return whether each recent write plan that references ``target_path`` contains a sort."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(8)
    )
    physical_plans = (
        executions.apply(index).physicalPlanDescription()
        for index in range(executions.size())
    )
    write_plans = (
        plan for plan in physical_plans if "WriteFiles" in plan and target_path in plan
    )
    return [
        bool(re.search(r"^\(\d+\) Sort\b", plan, re.MULTILINE)) for plan in write_plans
    ]


def test_rewrite_copies_rows_without_sorting(session, tmp_path):
    table = make_lake(session, tmp_path).silver
    table.append(
        make_dataframe(
            session, [make_measurement(), make_measurement(time=MAY_2)], SILVER
        )
    )
    table.rewrite(table.partitions(), lambda df: df, clustered=True)
    assert get_write_sort_flags(session, table.path) == [False] * 3
    assert table.read().count() == 2


def test_checkpoint_and_spill_split_large_file_across_tasks(
    session, tmp_path, monkeypatch
):
    monkeypatch.setattr(task_sizes, "TASK_BYTES", 2**15)
    numbers_df = session.range(0, 50_000, numPartitions=1).select(
        xxhash64("id").alias("number")
    )
    numbers_df.write.option("parquet.block.size", 2**14).parquet(f"{tmp_path}/numbers")
    partition_ids_df = session.read.parquet(f"{tmp_path}/numbers").select(
        spark_partition_id().alias("task")
    )
    assert checkpoint(partition_ids_df).distinct().count() >= 12
    assert spill(partition_ids_df, f"{tmp_path}/tasks").distinct().count() >= 12


@pytest.mark.parametrize(
    ("own", "within"), [(None, "16777216"), ("1GB", "16777216"), ("512k", "512k")]
)
def test_max_partition_bytes_is_capped_then_restored_when_outermost_context_exits(
    session, own, within
):
    if own:
        session.conf.set(MAX_PARTITION_BYTES_CONF, own)
    with task_sizes.limit_scan_size(session):
        with task_sizes.small_tasks(session):
            pass
        assert session.conf.get(MAX_PARTITION_BYTES_CONF) == within
    assert session.conf.get(MAX_PARTITION_BYTES_CONF, None) == own


def test_replay_splits_rows_into_batches_without_sorting(session, lake):
    replay(session.range(9), col("id"), lake, [])
    assert get_write_sort_flags(session, "/outbox")[-1] is False


def test_distinct_bronze_row_counts_are_materialized(spark, hostile_snapshot):
    assert not [
        path
        for path in plans.bronze_redelivery_overwrite(
            spark, hostile_snapshot
        ).inputFiles()
        if "=" in path
    ]


def test_warning_counts_are_materialized(spark, hostile_snapshot):
    assert quality.upload_warning_counts(spark, hostile_snapshot).inputFiles() == []


def test_dry_run_materializes_duplicate_counts(spark, lake):
    lake.bronze.append(
        make_dataframe(spark, [make_raw_row(), make_raw_row()], RAW_SCHEMA)
    )
    assert silver.dry_run(lake).inputFiles() == []


def test_merge_does_not_checkpoint_keys_above_broadcast_threshold(
    spark, lake, monkeypatch
):
    lake.silver.append(
        make_dataframe(spark, [make_measurement(tower) for tower in range(50)], SILVER)
    )
    lake.bronze.append(make_dataframe(spark, [make_raw_row()], RAW_SCHEMA))
    checkpoint_row_counts = []
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(
        silver,
        "checkpoint",
        lambda df: checkpoint_row_counts.append(df.count()) or checkpoint(df),
    )

    silver.build(lake, ["20240501"])

    assert max(checkpoint_row_counts) == 0
    assert lake.silver.read().count() == 50


@pytest.fixture
def widest_shuffle(spark, hostile_snapshot, monkeypatch) -> Callable[..., int]:
    """Provide a function that runs a query at 25 rows per task and returns the max partition count of shuffles matching a pattern."""
    monkeypatch.setattr(task_sizes, "TASK_ROWS", 25)

    def get_plans_by_execution_id() -> dict[int, str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(150)
        )
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in map(executions.apply, range(executions.size()))
        }

    def measure_max_shuffle_partitions(
        query: Callable[[SparkSession, str], DataFrame], pattern: str
    ) -> int:
        last_execution_id = max(get_plans_by_execution_id(), default=-1)
        query(spark, hostile_snapshot).toArrow()
        plan_text = "\n".join(
            plan
            for execution_id, plan in get_plans_by_execution_id().items()
            if execution_id > last_execution_id
        )
        return max(map(int, re.findall(rf"{pattern}.*, (\d+)\), [A-Z]", plan_text)))

    return measure_max_shuffle_partitions


def test_merge_ranks_existing_rows_in_many_tasks(widest_shuffle):
    assert (
        widest_shuffle(
            plans.gold_refresh_after_corrections, r"rangepartitioning\(event_date"
        )
        >= 20
    )


def test_many_corrections_are_compared_in_many_tasks(widest_shuffle):
    assert (
        widest_shuffle(plans.late_corrections_merge, r"hashpartitioning\(tower_id") >= 6
    )


def test_stale_gold_audit_materializes_silver_aggregates(spark, hostile_snapshot):
    assert not [
        path
        for path in plans.stale_gold_audit(spark, hostile_snapshot).inputFiles()
        if "/silver" in path
    ]


def test_streamed_corrections_are_merged_in_many_tasks(widest_shuffle):
    assert (
        widest_shuffle(
            streaming.stream_corrections_upsert, r"rangepartitioning\(event_date"
        )
        >= 20
    )


def test_small_batch_is_compared_with_large_repairs_table_in_many_tasks(
    spark, lake, widest_shuffle
):
    def merge_batch(batch_name: str, towers: range) -> DataFrame:
        repairs.merge_corrections(
            lake,
            make_dataframe(
                spark,
                [correction(tower, tower) for tower in towers],
                CORRECTIONS_SCHEMA,
            ),
            batch_name,
        )
        return lake.repairs.read()

    merge_batch("large", range(1, 501))
    assert (
        widest_shuffle(
            lambda *_: merge_batch("small", range(500, 502)),
            r"hashpartitioning\(.*tower_id",
        )
        >= 20
    )
    assert sorted(row.tower_id for row in lake.repairs.read().collect()) == list(
        range(1, 502)
    )


def test_replayed_rows_are_looked_up_in_many_tasks(widest_shuffle):
    assert widest_shuffle(plans.quarantine_replay, r"hashpartitioning\(tower_id") >= 20


def test_duplicate_keys_are_counted_in_many_tasks(widest_shuffle):
    assert (
        widest_shuffle(quality.duplicate_key_report, r"hashpartitioning\(tower_id")
        >= 20
    )


def test_hourly_partial_aggregates_are_computed_in_many_tasks(widest_shuffle):
    assert (
        widest_shuffle(streaming.stream_hourly_metrics, r"hashpartitioning\(.*tower_id")
        >= 20
    )


def test_sessions_are_merged_in_many_tasks(widest_shuffle):
    assert (
        widest_shuffle(streaming.stream_tower_sessions, r"hashpartitioning\(tower_id")
        >= 20
    )
