"""DataFrame steps that the operators share: reading documents, storing steps and applying decisions."""

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
)

from towerlake.operators import skew
from towerlake.sources import scratch

BATCH_BYTES = 8 * 2**20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<name>.parquet`` of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def select_texts(docs: DataFrame, *more) -> DataFrame:
    """``doc_id`` and a ``text`` that is never null, followed by ``more`` columns, for the rows that have an id."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), text.alias("text"), *more
    )


def map_batches(rows: DataFrame, task: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` for wide rows. A session without a batch limit of its own gets one of ``BATCH_BYTES``.

    An executor holds each batch several times outside its heap, and Spark's default lets one grow to 64 MiB.
    """
    settings = rows.sparkSession.conf
    if settings.get(_MAX_BATCH_BYTES_CONF, None) is None:
        settings.set(_MAX_BATCH_BYTES_CONF, BATCH_BYTES)
    return rows.mapInArrow(task, schema)


def materialise(
    frame: DataFrame,
    settings: dict[str, str | int] | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Compute a frame once into the shared checkpoint folder, or a ``folder`` in it, where it outlives any executor.

    Nothing reads the step's shuffle files afterwards, so Spark is told to release them at once. That, and any other
    ``settings``, hold for this step only.
    """
    spark = frame.sparkSession
    settings = {_SHUFFLE_CLEANUP_CONF: "true", **(settings or {})}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return scratch.spill(
            frame,
            f"{scratch.create_scratch_folder(spark, 'step', folder or _workspace.get())}/rows",
        )
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def keeping_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make an operator on documents store its result, and remove the steps that it stored on the way."""

    @wraps(operator)
    def run(docs: DataFrame, *arguments, **options) -> DataFrame:
        with scratch.temporary_folder(docs.sparkSession, operator.__name__) as folder:
            outer = _workspace.set(folder)
            try:
                result = operator(docs, *arguments, **options)
            finally:
                _workspace.reset(outer)
            return materialise(result)

    return run


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Mark a stored frame for broadcast if it measures small enough.

    A larger one is left to a shuffled join. Since it is stored rather than aggregated in the same plan, adaptive
    execution can then split the other side's hot keys over many tasks.
    """
    size = lit(16 * len(stored.columns))
    for name, kind in stored.dtypes:
        if kind in ("string", "binary"):
            size += coalesce(octet_length(name), lit(0))
        elif kind.startswith("array"):
            size += 8 * coalesce(array_size(name), lit(0)) * (2 + kind.count(":"))
    total = stored.agg(F.sum(size)).first()[0] or 0
    return broadcast(stored) if total <= skew.BROADCAST_BYTES else stored


def exclude_docs(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not in ``rejected``, with all their columns in their order."""
    ids = broadcast_if_small(materialise(rejected.select("doc_id")))
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")


def qualified_columns(docs: DataFrame, **replaced: Column) -> list[Column]:
    """The columns of ``docs``, some replaced, in a form that stays unambiguous after a join."""
    own = (docs["`" + name.replace("`", "``") + "`"] for name in docs.columns)
    return [
        replaced[name].alias(name) if name in replaced else column
        for name, column in zip(docs.columns, own)
    ]
