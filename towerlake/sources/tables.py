"""Partitioned Parquet or CSV tables with an explicit schema and partition-level overwrites."""

import dataclasses
import json
import logging
from collections.abc import Callable, Iterable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from towerlake.schemas import without_comments
from towerlake.sources import files
from towerlake.sources.scratch import temporary_folder
from towerlake.sources.task_sizes import limit_scan_size, enable_concurrent_writers

log = logging.getLogger(__name__)

Transformation = Callable[[DataFrame], DataFrame]

# These options round-trip arbitrary strings and preserve microsecond timestamp precision.
LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Metadata files of a staged rewrite: the partition manifest, the staging-complete marker and the applied marker.
_PARTITIONS = "_PARTITIONS"
_READY = "_READY"
_APPLIED = "_APPLIED"


def collect_distinct_dates(df: DataFrame, column: str) -> list[str]:
    """Return a column's distinct dates as sorted partition values. Dates have low cardinality, so collecting is safe."""
    dates_df = df.select(column).distinct().select(col(column).cast("string"))
    return sorted(date for (date,) in dates_df.collect() if date is not None)


@dataclasses.dataclass(frozen=True)
class Table:
    """A file-based table with one directory per value of the first ``partition_by`` column.

    Partition values are passed as strings. Columns missing from files or written DataFrames are filled with nulls,
    so columns can be added without rewriting old partitions. An unpartitioned file or directory is read-only.
    A ``summary`` table stores one file per partition, since its partitions do not grow with input volume.
    Parquet files are split only at row group boundaries, so a file smaller than ``row_group_bytes`` is never split.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...]
    file_format: str = "parquet"
    summary: bool = False
    row_group_bytes: int = dataclasses.field(default=128 * 2**20, compare=False)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def partitions(self) -> list[str]:
        """Return the table's partition values in sorted order."""
        values = self._folders().keys()
        for staged in self._stopped_rewrites():
            values = values - set(staged._covered()) | staged._folders().keys()
        return sorted(values) or (
            collect_distinct_dates(self.read(), self.partition_by[0])
            if self._is_flat()
            else []
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others.

        Partitions affected by an interrupted rewrite are read from its staging table instead.
        """
        partition_paths = self._folders()
        pending_rewrites = self._stopped_rewrites()
        partitions = None if partitions is None else list(partitions)
        if not partition_paths and not pending_rewrites:
            df = self._scan([self.path] if self._is_flat() else [])
            return df if partitions is None else df.filter(self.within(partitions))
        selected = (
            partition_paths.keys()
            if partitions is None
            else partition_paths.keys() & partitions
        )
        for staged in pending_rewrites:
            selected -= {*staged._covered(), *staged._folders()}
        df = self._scan([partition_paths[value] for value in sorted(selected)])
        return reduce(
            DataFrame.union,
            (staged.read(partitions) for staged in pending_rewrites),
            df,
        )

    def within(self, partitions: Iterable[str]) -> Column:
        """Return a predicate matching rows in the given partitions."""
        field = self.schema[self.partition_by[0]]
        return col(field.name).isin(
            [lit(value).cast(field.dataType) for value in partitions]
        )

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self._conform(self.spark.range(0).select().limit(0))

    def append(self, rows: DataFrame, *, clustered: bool = False) -> None:
        """Append rows to the table as new files."""
        self.recover()
        self._write(rows, clustered, mode="append")

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[str] = (),
        *,
        clustered: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``rows``, and drop any of ``partitions`` that receive no rows.

        The rest of the table directory is left untouched. Use this only for rows that a retry can recompute from
        another source. Set ``clustered`` to skip the shuffle when the rows are already clustered by partition.
        """
        self.recover()
        self._overwrite(rows, partitions, clustered)

    def rewrite(
        self,
        partitions: Iterable[str],
        transform: Transformation,
        *,
        clustered: bool = False,
        confirm: Callable[[DataFrame], None] = lambda staged_df: None,
    ) -> None:
        """Apply ``transform`` to the given partitions and overwrite them, without losing data if interrupted.

        Spark deletes a partition's old files before moving in the new ones, so the result is staged first and
        retained until the overwrite completes. ``confirm`` validates the staged rows and may raise to reject them.
        """
        self.recover()
        partitions = sorted(partitions)
        with temporary_folder(
            self.spark, "staged", self._rewrites, keep_if_marked=_READY
        ) as staging_dir:
            staged = dataclasses.replace(self, path=staging_dir)
            staged._write(transform(self.read(partitions)), clustered, mode="append")
            staged_df = staged.read()
            confirm(staged_df)
            files.write_text(
                self.spark, f"{staging_dir}/{_PARTITIONS}", json.dumps(partitions)
            )
            files.write_text(self.spark, f"{staging_dir}/{_READY}")
            self._apply(staged, staged_df)

    def recover(self) -> None:
        """Complete any interrupted rewrites. Called before every write."""
        for staged in self._stopped_rewrites():
            self._apply(staged, staged.read())
            log.warning(
                "Completed a stopped rewrite of %s; %s is no longer needed",
                self.name,
                staged.path,
            )

    def _stopped_rewrites(self) -> list["Table"]:
        """Return the staging tables that are fully written but not yet applied."""
        listings = {
            entry.path: files.names(self.spark, entry.path)
            for entry in files.entries(self.spark, self._rewrites)
        }
        pending_paths = (
            path
            for path, names in listings.items()
            if _READY in names and _APPLIED not in names
        )
        return [dataclasses.replace(self, path=path) for path in pending_paths]

    def _covered(self) -> list[str]:
        """Return the partitions this staging table replaces, including those it has no rows for."""
        return json.loads(files.first_line(self.spark, f"{self.path}/{_PARTITIONS}"))

    def _is_flat(self) -> bool:
        return files.first_data_file(self.spark, self.path) is not None

    @property
    def _rewrites(self) -> str:
        return f"{self.path}/_rewrites"

    @property
    def _options(self) -> dict[str, str]:
        return LOSSLESS_CSV_OPTIONS if self.file_format == "csv" else {}

    def _folders(self) -> dict[str, str]:
        prefix = f"{self.partition_by[0]}="
        names = (
            name
            for name in files.names(self.spark, self.path)
            if name.startswith(prefix)
        )
        return {
            unquote(name.removeprefix(prefix)): f"{self.path}/{name}" for name in names
        }

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.empty()
        options = (
            self._options
            if paths == [self.path]
            else self._options | {"basePath": self.path}
        )
        df = self.spark.read.load(
            paths, self.file_format, without_comments(self.schema), **options
        )
        return df.select(self.schema.names)

    def _conform(self, rows: DataFrame) -> DataFrame:
        columns = set(rows.columns)
        return rows.select(
            [
                (col(field.name) if field.name in columns else lit(None))
                .cast(field.dataType)
                .alias(field.name)
                for field in without_comments(self.schema)
            ]
        )

    def _write(self, rows: DataFrame, clustered: bool, **options: str) -> None:
        rows = self._conform(rows)
        if self.summary:
            rows = rows.repartition(
                self.spark.sparkContext.defaultParallelism, self.partition_by[0]
            )
        elif not clustered:
            # Unlike repartition, rebalance splits a skewed partition across multiple tasks.
            rows = rows.hint("rebalance", self.partition_by[0])
        writer = rows.write.format(self.file_format).option(
            "parquet.block.size", self.row_group_bytes
        )
        enable_concurrent_writers(rows.sparkSession)
        with limit_scan_size(self.spark):
            writer.options(**self._options).partitionBy(*self.partition_by).save(
                self.path, **options
            )

    def _apply(self, staged: "Table", rows: DataFrame) -> None:
        self._overwrite(rows, staged._covered(), clustered=True)
        files.write_text(self.spark, f"{staged.path}/{_APPLIED}")

    def _overwrite(
        self, rows: DataFrame, partitions: Iterable[str], clustered: bool
    ) -> None:
        paths = self._folders()
        old_files = {
            value: files.first_data_file(self.spark, paths[value])
            for value in paths.keys() & partitions
        }
        self._write(rows, clustered, mode="overwrite", partitionOverwriteMode="dynamic")
        for value, old_file in old_files.items():
            if old_file and files.exists(self.spark, old_file.path):
                self._overwrite_with_nothing(value)

    def _overwrite_with_nothing(self, value: str) -> None:
        """Drop a partition with a static overwrite, since a dynamic overwrite skips partitions that receive no rows."""
        column = self.partition_by[0]
        target_df = self.spark.read.load(
            self.path, self.file_format, self.schema, partitionOverwriteMode="static"
        )
        self.spark.sql(
            f"INSERT OVERWRITE {{target}} PARTITION ({column} = {{value}}) SELECT * FROM {{nothing}}",
            target=target_df,
            value=value,
            nothing=self.empty().select(target_df.columns).drop(column),
        )
