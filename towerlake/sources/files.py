"""File utilities built on the Hadoop FileSystem API, so they work on local disks, HDFS and object stores."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

# Spark's binaryFile source lists files as rows and only opens them if the content column is selected.
LISTING_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length long, content binary"
)
# By default, a file stream ignores files more than a week older than the newest one it has seen.
ALL_FILES_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "365000d"}


@dataclass(frozen=True)
class FileEntry:
    """A file or folder in a listing."""

    name: str
    path: str
    size: int
    is_folder: bool
    modified_at: datetime

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's readers ignore this entry, as they do commit markers and temporary files."""
        return self.name.startswith(("_", "."))

    @property
    def holds_data(self) -> bool:
        """Whether this is a non-empty file that Spark would read."""
        return not self.is_folder and self.size > 0 and not self.is_hidden


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def entries(spark: SparkSession, folder: str) -> Iterator[FileEntry]:
    """Yield the direct children of a folder, or nothing if it does not exist."""
    for status in _list_statuses(spark, folder):
        path = status.getPath().toString()
        modified_at = datetime.fromtimestamp(status.getModificationTime() / 1000, UTC)
        yield FileEntry(
            path.rpartition("/")[2],
            path,
            status.getLen(),
            status.isDirectory(),
            modified_at,
        )


def names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries."""
    return [status.getPath().getName() for status in _list_statuses(spark, folder)]


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def first_data_file(spark: SparkSession, path: str) -> FileEntry | None:
    """Return the first data file listed directly in a folder, or ``path`` itself if it is one, otherwise None."""
    return next((entry for entry in entries(spark, path) if entry.holds_data), None)


def first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of a non-empty UTF-8 file, stripping any byte order mark."""
    fs, hadoop_path = locate(spark, path)
    stream_reader = _get_java_class(spark, "java.io.InputStreamReader")(
        fs.open(hadoop_path), "UTF-8"
    )
    reader = _get_java_class(spark, "java.io.BufferedReader")(stream_reader)
    try:
        return reader.readLine().removeprefix("\ufeff")
    finally:
        reader.close()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, such as a marker or a header-only CSV."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents."""
    fs, hadoop_path = locate(spark, path)
    fs.mkdirs(hadoop_path)


def move_path(spark: SparkSession, source: str, target: str) -> None:
    """Move a staged file or folder to its final path on the same file system, overwriting an existing file."""
    fs, source_path = locate(spark, source)
    _, target_path = locate(spark, target)
    if fs.exists(target_path):
        copy = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").copy
        succeeded = copy(fs, source_path, fs, target_path, False, True, fs.getConf())
    else:
        succeeded = fs.mkdirs(target_path.getParent()) and fs.rename(
            source_path, target_path
        )
    if not succeeded:
        raise OSError(f"could not move {source} to {target}")


def _list_statuses(spark: SparkSession, folder: str):
    fs, hadoop_path = locate(spark, folder)
    return fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()


def _get_java_class(spark: SparkSession, class_name: str):
    """Look up a Java class by its fully qualified name, using one JVM call instead of one per package."""
    return getattr(spark._jvm, class_name)
