"""Scratch storage in the cluster's shared checkpoint folder, where data survives executor loss."""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from towerlake.sources import files
from towerlake.sources.task_sizes import small_tasks


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="towerlake-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, truncating its lineage."""
    spark = frame.sparkSession
    checkpoint_dir = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    with small_tasks(spark):
        return frame.checkpoint()


def create_scratch_folder(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> str:
    """Create a uniquely named folder under ``parent``, which defaults to the shared folder."""
    path = f"{parent or get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    files.make_folder(spark, path)
    return path


@contextmanager
def temporary_folder(
    spark: SparkSession,
    purpose: str,
    parent: str | None = None,
    *,
    keep_if_marked: str | None = None,
) -> Iterator[str]:
    """Yield a new folder and delete it on exit, unless the block fails after writing the ``keep_if_marked`` file."""
    path = create_scratch_folder(spark, purpose, parent)
    completed = False
    try:
        yield path
        completed = True
    finally:
        if completed or not (
            keep_if_marked and files.exists(spark, f"{path}/{keep_if_marked}")
        ):
            fs, hadoop_path = files.locate(spark, path)
            fs.delete(hadoop_path, True)


def spill(frame: DataFrame, path: str) -> DataFrame:
    """Materialize a large DataFrame as Parquet and read it back, so later scans benefit from column pruning."""
    with small_tasks(frame.sparkSession):
        frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
