"""Discover daily uploads in the landing zone and read them as text.

An upload is a CSV file with a header. A large upload may instead be a folder with the same name, containing part
files that all start with the same header. A folder is complete only once the sender has added a ``_SUCCESS`` file.
"""

import csv
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    create_map,
    explode,
    get,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    substring,
    substring_index,
    url_decode,
    when,
)

from towerlake.functions.uploads import unquote_field, is_blank, split_fields
from towerlake.operators.projection import evaluate_once
from towerlake.run_dates import is_run_date
from towerlake.schemas import FEED_COLUMNS
from towerlake.settings import Feed
from towerlake.sources import files

SUCCESS_MARKER = "_SUCCESS"

_LISTING_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "arrived_at": pa.timestamp("us", "UTC"),
        "header_line": pa.string(),
    }
)


@dataclass(frozen=True)
class Upload:
    """The upload for a run date. ``header`` is None for a zero-byte upload."""

    run_date: str
    entry: files.FileEntry
    header: str | None


@dataclass(frozen=True)
class LandingZone:
    """The folder that receives a feed's uploads."""

    spark: SparkSession
    path: str
    feed: Feed

    def run_dates(self) -> list[str]:
        """Return the run dates that have an upload, ignoring files that do not match the feed's name pattern."""
        return sorted(self._daily_entries())

    def misnamed(self, include_hidden: bool = False) -> list[str]:
        """Return the entry names that are not valid upload names. Hidden entries are usually temporary files."""
        entries = (
            entry
            for entry in files.entries(self.spark, self.path)
            if include_hidden or not entry.is_hidden
        )
        return sorted(entry.name for entry in entries if not self._run_date(entry.name))

    def uploads(self, run_dates: Iterable[str]) -> list[Upload]:
        """Return the uploads that exist for the given run dates."""
        entries = self._daily_entries()
        return [
            Upload(date, entries[date], self._header(entries[date]))
            for date in sorted(entries.keys() & run_dates)
        ]

    def new_or_changed(self, deliveries: Mapping[str, datetime]) -> list[str]:
        """Return the run dates whose upload is not in ``deliveries`` or has a different modification time."""
        return sorted(
            date
            for date, entry in self._daily_entries().items()
            if entry.modified_at != deliveries.get(date)
        )

    def read(self, uploads: Iterable[Upload]) -> DataFrame:
        """Read uploads as bronze rows without ``_ingested_at``, skipping uploads that have no header."""
        scans = self._scans((upload.entry, upload.header) for upload in uploads)
        return reduce(
            DataFrame.unionByName,
            (self._parse(lines_df, header) for lines_df, header in scans),
        )

    def listing(self) -> DataFrame:
        """Return ``file_name``, ``arrived_at`` and ``header_line`` for all delivered files, including misnamed ones."""
        entries = self._delivered()
        columns = [
            [entry.name for entry in entries],
            [entry.modified_at for entry in entries],
            [self._header(entry) for entry in entries],
        ]
        return self.spark.createDataFrame(pa.table(columns, schema=_LISTING_SCHEMA))

    def lines(self) -> DataFrame:
        """Return ``line_id``, ``file_name`` and ``line_text`` for the non-blank data lines of all delivered files."""
        scans = self._scans((entry, self._header(entry)) for entry in self._delivered())
        empty_df = self.spark.createDataFrame(
            [], "file_name string, line_text string"
        ).limit(0)
        lines_df = reduce(DataFrame.union, (df for df, _ in scans), empty_df)
        return lines_df.select(monotonically_increasing_id().alias("line_id"), "*")

    def _delivered(self) -> list[files.FileEntry]:
        """List non-hidden files and complete folders. A folder takes its success marker's modification time."""
        delivered = []
        for entry in files.entries(self.spark, self.path):
            if not entry.is_hidden:
                markers = (
                    files.entries(self.spark, f"{entry.path}/{SUCCESS_MARKER}")
                    if entry.is_folder
                    else [entry]
                )
                delivered += [
                    replace(entry, modified_at=marker.modified_at) for marker in markers
                ]
        return delivered

    def _daily_entries(self) -> dict[str, files.FileEntry]:
        return {
            run_date: entry
            for entry in self._delivered()
            if (run_date := self._run_date(entry.name))
        }

    def _run_date(self, file_name: str) -> str | None:
        match = re.fullmatch(self.feed.name_regex, file_name)
        return match[1] if match and is_run_date(match[1]) else None

    def _header(self, entry: files.FileEntry) -> str | None:
        data_file = files.first_data_file(self.spark, entry.path)
        return files.first_line(self.spark, data_file.path) if data_file else None

    def _scans(
        self, entries_with_headers: Iterable[tuple[files.FileEntry, str | None]]
    ) -> list[tuple[DataFrame, str]]:
        """Return (data lines, header) pairs, using one scan per distinct header and entry type (file or folder)."""
        groups = defaultdict(list)
        for entry, header in entries_with_headers:
            if header is not None:
                groups[header, entry.is_folder].append(files.escape_glob(entry.path))
        return [
            (self._data_lines(paths, header, is_folder), header)
            for (header, is_folder), paths in groups.items()
        ]

    def _data_lines(self, paths: list[str], header: str, is_folder: bool) -> DataFrame:
        """Return ``file_name`` and ``line_text`` for all lines except blank lines and each file's first line.

        Spark's CSV reader would also skip lines of tabs or control characters, and fail on very wide rows. A text
        scan has no line numbers, so lines matching the header are counted and all but one per file are added back.
        """
        line = col("line_text")
        lines_df = self.spark.read.text(paths).select(
            _upload_name(is_folder).alias("file_name"),
            make_valid_utf8("value").alias("line_text"),
            "_metadata.file_path",
            "_metadata.file_block_start",
        )
        non_blank_df = lines_df.filter(~is_blank(line))
        repeat_count = (col("count") - (col("file_block_start") == 0).cast("int")).cast(
            "int"
        )
        header_counts_df = (
            non_blank_df.filter(line == header).groupBy(lines_df.columns).count()
        )
        repeated_headers_df = header_counts_df.select(
            "file_name", explode(array_repeat(line, repeat_count))
        )
        return (
            non_blank_df.filter(line != header)
            .select("file_name", line)
            .union(repeated_headers_df)
        )

    def _parse(self, lines_df: DataFrame, header: str) -> DataFrame:
        columns = next(csv.reader([header])) or [""]

        def get_field(name: str) -> Column:
            return (
                unquote_field(get("fields", columns.index(name)))
                if name in columns
                else lit(None).cast("string")
            )

        extra_columns = (
            name for name in dict.fromkeys(columns) if name not in FEED_COLUMNS
        )
        extra_map = create_map(
            [item for name in extra_columns for item in (lit(name), get_field(name))]
        )
        return evaluate_once(
            lines_df, fields=split_fields(col("line_text"), len(columns))
        ).select(
            *(get_field(name).alias(name) for name in FEED_COLUMNS),
            col("file_name").alias("_source_file"),
            substring("file_name", self.feed.file_pattern.index("{date}") + 1, 8).alias(
                "_run_date"
            ),
            lit(header).alias("_header"),
            extra_map.cast("map<string,string>").alias("_extra"),
        )


def _upload_name(is_folder: bool) -> Column:
    """Return the URL-decoded name of the input file or its parent folder. Plus signs are literal in file URIs."""
    name = substring_index(
        substring_index("_metadata.file_path", "/", -2 if is_folder else -1), "/", 1
    )
    return when(
        name.contains("%"), url_decode(F.replace(name, lit("+"), lit("%2B")))
    ).otherwise(name)
