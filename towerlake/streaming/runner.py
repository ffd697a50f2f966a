"""Helpers for starting streaming queries on a lake and replaying stored rows through them."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, least, lit, try_divide
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from towerlake.sources import files
from towerlake.sources.lake import Lake
from towerlake.sources.scratch import temporary_folder
from towerlake.sources.tables import Table
from towerlake.sources.task_sizes import (
    prepare_for_stream,
    limit_scan_size,
    enable_concurrent_writers,
)


def start(
    writer: DataStreamWriter, lake: Lake, name: str, interval: str | None
) -> StreamingQuery:
    """Start the streaming query ``name``, or resume it from its checkpoint.

    With an ``interval`` such as "5 minutes" it runs until stopped; with None it processes the available data and exits.
    """
    prepare_for_stream(lake.spark)
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option(
        "checkpointLocation", f"{lake.settings.paths.state}/checkpoints/{name}"
    ).start()


def create_heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one zero-column row per trigger, for jobs that must run even without new input."""
    return (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
        .select()
    )


def get_stream_table(
    lake: Lake,
    name: str,
    schema: str | StructType,
    *partition_by: str,
    summary: bool = False,
) -> Table:
    """Return a table in the lake's streaming output directory."""
    table_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return Table(
        lake.spark,
        f"{lake.settings.paths.streams}/{name}",
        table_schema,
        partition_by,
        summary=summary,
    )


def replay(
    df: DataFrame,
    arrival_col: Column,
    lake: Lake,
    jobs: Sequence[Callable[[DataFrame, Lake], StreamingQuery]],
    num_batches: int = 3,
) -> None:
    """Replay stored rows through streaming jobs as batches of files, each covering an equal range of ``arrival_col``.

    The jobs start and stop once per batch, so every run after the first resumes from a checkpoint.
    """
    spark = df.sparkSession
    position = arrival_col.cast("double")
    min_pos, max_pos = df.agg(F.min(position), F.max(position)).first()
    fraction = coalesce(
        try_divide(position - lit(min_pos), lit(max_pos) - lit(min_pos)), lit(0)
    )
    batch_index = least(floor(fraction * num_batches), lit(num_batches - 1))
    enable_concurrent_writers(spark)
    with limit_scan_size(spark), temporary_folder(spark, "replay") as temp_dir:
        df.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(
            f"{temp_dir}/outbox"
        )
        files.make_folder(spark, f"{temp_dir}/inbox")
        stream_df = (
            spark.readStream.schema(df.schema)
            .options(**files.ALL_FILES_OPTIONS)
            .parquet(f"{temp_dir}/inbox")
        )
        for index in range(num_batches):
            if files.exists(spark, batch_path := f"{temp_dir}/outbox/delivery={index}"):
                files.move_path(spark, batch_path, f"{temp_dir}/inbox/{index}")
            await_all([job(stream_df, lake) for job in jobs])


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
