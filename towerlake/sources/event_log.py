"""The append-only validation log: one JSON object per check result, partitioned by run date."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    forall,
    from_json,
    json_array_length,
    lit,
    monotonically_increasing_id,
    schema_of_variant,
    transform,
    when,
)

from towerlake.functions.dates import parse_timestamp, parse_run_date
from towerlake.operators.projection import evaluate_once
from towerlake.sources import files


def _parse_string(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def _parse_integer(value: Column) -> Column:
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def _parse_number(value: Column) -> Column:
    return when(
        schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )


def _join_string_array(value: Column) -> Column:
    items = transform(value.try_cast("array<variant>"), _parse_string)
    return when(forall(items, lambda item: item.isNotNull()), array_join(items, ","))


# Maps each event column to its JSON key and parser.
_FIELDS = {
    "logged_at": ("ts", lambda value: parse_timestamp(_parse_string(value))),
    "run_date": ("run_date", lambda value: parse_run_date(_parse_string(value))),
    "check_name": ("check", _parse_string),
    "status": ("status", _parse_string),
    "file_name": ("file", _parse_string),
    "reason": ("reason", _parse_string),
    "missing_columns": ("missing", _join_string_array),
    "extra_columns": ("extra", _join_string_array),
    "reason_rows": ("rows", _parse_integer),
    "total_rows": ("total_rows", _parse_integer),
    "rejected_rows": ("rejected_rows", _parse_integer),
    "duplicate_rows": ("duplicate_rows", _parse_integer),
    "towers_in_multiple_regions": ("towers_in_multiple_regions", _parse_integer),
    "anomalous_rows": ("anomalous_rows", _parse_integer),
    "fraction": ("fraction", _parse_number),
    "threshold": ("threshold", _parse_number),
    "attempt": ("attempt", _parse_string),
}
EVENT_COLUMNS = tuple(_FIELDS)

# Variant columns preserve the JSON type, which distinguishes 5 from "5".
_LINE_SCHEMA = ", ".join(
    [*(f"`{key}` variant" for key, _ in _FIELDS.values()), "_broken string"]
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_broken",
}


def append_events(events_df: DataFrame, folder: str) -> str:
    """Append one attempt's events to the log, ordered by ``position``, and return the attempt ID."""
    attempt_id = uuid.uuid4().hex
    log_df = events_df.select(
        lit(datetime.now(UTC).isoformat(timespec="milliseconds")).alias("ts"),
        col("_run_date").alias("run_date"),
        "*",
        lit(attempt_id).alias("attempt"),
    )
    (
        log_df.repartition(
            events_df.sparkSession.sparkContext.defaultParallelism, "_run_date"
        )
        .sortWithinPartitions("_run_date", "position", "reason")
        .drop("position")
        .write.partitionBy("_run_date")
        .json(folder, mode="append", ignoreNullFields=True)
    )
    return attempt_id


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all log lines under a folder recursively. ``line_id`` follows line order within each ``log_file``."""
    paths = [folder] if files.exists(spark, folder) else []
    lines_df = _select_line_columns(spark.read.text(paths, recursiveFileLookup=True))
    return lines_df.select(monotonically_increasing_id().alias("line_id"), "*")


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the log lines under a folder. Each attempt writes new files, so no line is read twice."""
    files.make_folder(spark, folder)
    return _select_line_columns(
        spark.readStream.options(**files.ALL_FILES_OPTIONS).text(folder)
    )


def _select_line_columns(df: DataFrame) -> DataFrame:
    return df.select(
        col("_metadata.file_path").alias("log_file"), col("value").alias("line_text")
    )


def parse_lines(df: DataFrame) -> DataFrame:
    """Parse log lines into event columns and add ``is_event``, which is false for malformed or unrelated lines.

    An event is exactly one JSON object with a timestamp, a valid run date, a check and a status. Fields that
    are missing or have the wrong type are null. Invalid input never raises an error.
    """
    line = col("line_text")
    # The JSON parser stops after the first value, so wrap the line in an array to detect trailing content.
    is_single_value = json_array_length(concat(lit("["), line, lit(",0]"))) == 2
    parsed_df = evaluate_once(
        df,
        record=when(
            is_single_value, from_json(line, _LINE_SCHEMA, _STRICT_JSON_OPTIONS)
        ),
    )
    typed_df = evaluate_once(
        parsed_df,
        **{name: parse(col("record")[key]) for name, (key, parse) in _FIELDS.items()},
    )
    is_event = col("record._broken").isNull()
    for required_column in ("logged_at", "run_date", "check_name", "status"):
        is_event &= col(required_column).isNotNull()
    return typed_df.withColumn("is_event", is_event).drop("record")


def extract_events(df: DataFrame) -> DataFrame:
    """Parse log lines and return only the valid events."""
    return parse_lines(df).filter("is_event").drop("is_event")
