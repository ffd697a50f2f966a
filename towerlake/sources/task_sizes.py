"""Spark config helpers that keep per-task memory independent of table size.

Spark sizes tasks by compressed bytes. A measurement takes about 6 bytes in Parquet but about 200 in a sort or
hash table, so a default-sized task needs gigabytes of memory.
"""

import re
import threading
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

TASK_BYTES = 16 * 2**20
TASK_ROWS = 500_000
MAX_OPEN_FILES = 32

_SCAN_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
_SHUFFLE_BYTES_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

_lock = threading.Lock()
_override_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_values: dict[tuple[SparkSession, str], str | None] = {}


def limit_scan_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit each scan task to ``TASK_BYTES`` of input, or one row group if that is larger."""
    return _cap_size_conf(spark, _SCAN_BYTES_CONF)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Apply ``limit_scan_size`` and cap AQE partition coalescing at the same size. Writes may produce small files."""
    with limit_scan_size(spark), _cap_size_conf(spark, _SHUFFLE_BYTES_CONF):
        yield


@contextmanager
def enough_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Apply ``small_tasks`` and ensure at least one shuffle partition per ``TASK_ROWS`` rows.

    AQE coalesces small partitions for a sort or aggregation, but never splits oversized ones.
    """

    def get_partition_count() -> int:
        return max(int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF)), rows // TASK_ROWS + 1)

    with small_tasks(spark), _override_conf(
        spark, _SHUFFLE_PARTITIONS_CONF, get_partition_count
    ):
        yield


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Allow ``MAX_OPEN_FILES`` concurrent partition writers per task, unless the session already sets a limit.

    Without this, each task sorts all its rows by partition before writing, even if they are already clustered. The
    config is never restored, because that would fail any write another thread has already planned with it.
    """
    _set_default(spark, _MAX_WRITERS_CONF, MAX_OPEN_FILES)


def prepare_for_stream(spark: SparkSession) -> None:
    """Set session defaults for scan size and concurrent writers, since a stream outlives any scoped override."""
    _set_default(spark, _SCAN_BYTES_CONF, TASK_BYTES)
    enable_concurrent_writers(spark)


def _set_default(spark: SparkSession, name: str, value: int) -> None:
    with _lock:
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def _cap_size_conf(spark: SparkSession, name: str) -> AbstractContextManager[None]:
    """Temporarily cap a byte-size config at ``TASK_BYTES``."""

    def get_capped_size() -> int | str:
        current_size = spark.conf.get(name, None)
        return (
            TASK_BYTES
            if current_size is None or _parse_bytes(current_size) > TASK_BYTES
            else current_size
        )

    return _override_conf(spark, name, get_capped_size)


@contextmanager
def _override_conf(
    spark: SparkSession, name: str, choose: Callable[[], int | str]
) -> Iterator[None]:
    """Temporarily set a config to ``choose()``. Overrides may overlap across threads; the last to exit restores it."""
    key = spark, name
    with _lock:
        if not _override_counts[key]:
            _original_values[key] = spark.conf.get(name, None)
        spark.conf.set(name, choose())
        _override_counts[key] += 1
    try:
        yield
    finally:
        with _lock:
            _override_counts[key] -= 1
            if not _override_counts[key]:
                del _override_counts[key]
                if (original_value := _original_values.pop(key)) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original_value)


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)
