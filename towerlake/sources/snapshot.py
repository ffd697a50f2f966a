"""Read and restore snapshots: folders of Parquet tables that capture a deployment at a point in time.

Analyses read a snapshot in place, or the equivalent tables from a live lake. Jobs that write run against a new
lake restored from the snapshot, so the snapshot is never modified. The README lists the tables.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    ceil,
    col,
    count,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    try_divide,
    xxhash64,
)

from towerlake.operators.skew import choose_join_strategy
from towerlake.settings import Feed, Paths, Settings, Thresholds
from towerlake.sources import files
from towerlake.sources.event_log import read_lines
from towerlake.sources.lake import Lake
from towerlake.sources.landing import SUCCESS_MARKER
from towerlake.sources.scratch import (
    checkpoint,
    create_scratch_folder,
    temporary_folder,
)
from towerlake.sources.tables import Table

Source = str | Lake

PART_BYTES = 32 * 2**20
_ROWS_PER_TASK = 5_000_000


def read_table(spark: SparkSession, source: Source, table_name: str) -> DataFrame:
    """Read a table from a snapshot, or its equivalent from a live lake."""
    if not isinstance(source, Lake):
        return spark.read.parquet(f"{source}/{table_name}.parquet")
    readers = {
        "upload_files": source.landing.listing,
        "upload_lines": source.landing.lines,
        "bronze_rows": source.bronze.read,
        "silver_rows": source.silver.read,
        "tower_master": lambda: spark.read.parquet(source.settings.paths.register),
        "validation_log": lambda: read_lines(spark, source.log_folder),
        "task_runs": source.journal.task_runs,
    }
    return readers[table_name]()


def get_feed(source: Source) -> Feed:
    """Return a lake's feed configuration, or the default for a snapshot, which has no settings."""
    return source.settings.feed if isinstance(source, Lake) else Feed()


def get_thresholds(source: Source) -> Thresholds:
    """Return a lake's thresholds, or the defaults for a snapshot."""
    return source.settings.thresholds if isinstance(source, Lake) else Thresholds()


def create_empty_lake(spark: SparkSession, **settings) -> Lake:
    """Create an empty lake in the shared folder."""
    return Lake(
        spark, Settings(Paths.under(create_scratch_folder(spark, "lake")), **settings)
    )


def create_lake_over_snapshot(
    spark: SparkSession, snapshot: str, layer: str, **settings
) -> Lake:
    """Create a lake whose ``bronze`` or ``silver`` layer points to the snapshot's table, for jobs that only read it."""
    base = create_empty_lake(spark, **settings).settings
    return Lake(
        spark,
        replace(
            base,
            paths=replace(base.paths, **{layer: f"{snapshot}/{layer}_rows.parquet"}),
        ),
    )


def create_lake_with_silver(spark: SparkSession, snapshot: str) -> Lake:
    """Create a lake with a copy of the snapshot's silver table."""
    lake = create_empty_lake(spark)
    lake.silver.append(read_table(spark, snapshot, "silver_rows"))
    return lake


def create_lake_with_uploads(spark: SparkSession, snapshot: str) -> Lake:
    """Create a lake with the snapshot's uploads restored to its landing zone."""
    lake = create_empty_lake(spark)
    restore_uploads(spark, snapshot, lake.landing.path)
    return lake


def write_silver_per_upload(df: DataFrame, silver: Table) -> None:
    """Write silver rows with the file layout of append-only loads: separate files per upload in each date partition."""
    counts_df = df.groupBy("_source_file").agg(count("*").alias("row_count"))
    layout_df = checkpoint(
        _allocate_tasks(counts_df, "_source_file", col("row_count") / _ROWS_PER_TASK)
    )
    task_id = col("first_task") + pmod(xxhash64("tower_id", "unix_timestamp"), "tasks")
    joined_df = choose_join_strategy(layout_df, ["_source_file"])(df, layout_df)
    silver.append(
        joined_df.repartitionById(
            layout_df.agg(F.sum("tasks")).first()[0] or 1, task_id.cast("int")
        ),
        clustered=True,
    )


def restore_uploads(spark: SparkSession, snapshot: str, folder: str) -> None:
    """Restore the snapshot's landing zone as CSV files."""
    restore_files(
        read_table(spark, snapshot, "upload_files"),
        read_table(spark, snapshot, "upload_lines"),
        folder,
    )


def restore_logs(spark: SparkSession, snapshot: str, folder: str) -> None:
    """Restore the snapshot's validation log as JSON Lines files. Each run logs a few lines regardless of data size."""
    df = read_table(spark, snapshot, "validation_log").repartition(
        spark.sparkContext.defaultParallelism, "log_file"
    )
    df.sortWithinPartitions("log_file", "line_id").drop("line_id").write.partitionBy(
        "log_file"
    ).text(folder)


def restore_files(
    listing_df: DataFrame,
    lines_df: DataFrame,
    folder: str,
    part_bytes: int = PART_BYTES,
) -> None:
    """Write a text file for each listed ``file_name``: its ``header_line``, then its lines ordered by ``line_id``.

    A file without a header is written empty. A file larger than ``part_bytes`` is written as a multipart upload so
    that tasks can write it in parallel: a folder with a success marker and sequential parts, each with the header.
    """
    spark = listing_df.sparkSession
    stats_df = lines_df.groupBy("file_name").agg(
        count("*").alias("row_count"),
        F.sum(octet_length("line_text") + 1).alias("size"),
        F.min("line_id").cast("double").alias("first_line"),
        F.max("line_id").cast("double").alias("last_line"),
    )
    files_df = (
        listing_df.select("file_name", "header_line")
        .join(stats_df, "file_name", "left")
        .fillna({"size": 1})
    )
    layout = _allocate_tasks(files_df, "file_name", col("size") / part_bytes).toArrow()
    if unsafe_names := [
        name
        for name in layout["file_name"].to_pylist()
        if name in ("", ".", "..") or "/" in name
    ]:
        raise ValueError(f"not plain file names: {unsafe_names}")
    files.make_folder(spark, folder)
    with temporary_folder(spark, "_restore", parent=folder) as staging:
        non_empty_files_df = spark.createDataFrame(layout).filter(
            isnotnull("header_line")
        )
        _write_parts(
            lines_df,
            non_empty_files_df,
            sum(layout["tasks"].to_pylist()) or 1,
            f"{staging}/parts",
        )
        for file in layout.to_pylist():
            source, target = (
                f"{staging}/parts/first_task={file['first_task']}",
                f"{folder}/{file['file_name']}",
            )
            if file["header_line"] is None:
                files.write_text(spark, target)
            elif file["tasks"] == 1:
                files.move_path(
                    spark, files.first_data_file(spark, source).path, target
                )
            else:
                files.move_path(spark, source, target)
                files.write_text(spark, f"{target}/{SUCCESS_MARKER}")


def _allocate_tasks(
    files_df: DataFrame, name_column: str, estimated_tasks: Column
) -> DataFrame:
    """Assign each file its own range of task IDs, starting at ``first_task``. ``tasks`` is the estimate rounded up."""
    tasks_df = files_df.withColumn("tasks", ceil(estimated_tasks))
    return tasks_df.withColumn(
        "first_task", F.sum("tasks").over(Window.orderBy(name_column)) - col("tasks")
    )


def _write_parts(
    df: DataFrame, layout_df: DataFrame, num_partitions: int, folder: str
) -> None:
    relative_position = try_divide(
        col("line_id") - col("first_line"), col("last_line") - col("first_line")
    )
    part_id = least(floor(relative_position * col("tasks")), col("tasks") - 1).alias(
        "part"
    )
    parts_df = choose_join_strategy(layout_df, ["file_name"])(df, layout_df).select(
        "first_task", part_id, "line_id", "line_text"
    )
    all_part_ids = explode(sequence(lit(0), col("tasks") - 1))
    (
        parts_df.union(
            layout_df.select("first_task", all_part_ids, lit(None), "header_line")
        )
        .repartitionById(num_partitions, (col("first_task") + col("part")).cast("int"))
        .sortWithinPartitions("first_task", asc_nulls_first("line_id"))
        .select("first_task", "line_text")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("first_task")
        .text(folder)
    )
