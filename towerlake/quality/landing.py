"""File-level checks: file names, headers, schema drift and malformed lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    when,
)

from towerlake.functions.uploads import (
    parse_header,
    count_fields,
    parse_file_date,
    extra_columns,
    header_status,
    is_blank,
    is_unexpected_column,
    is_valid_file_name,
    missing_columns,
)
from towerlake.operators.skew import join_summary
from towerlake.settings import Feed


def check_files(files_df: DataFrame, feed: Feed = Feed()) -> DataFrame:
    """Validate each file's name and, if the name is valid and a header is present, its header."""
    file_name = col("file_name")
    header = col("header_line")
    has_valid_name = is_valid_file_name(file_name, feed)
    should_check_header = has_valid_name & header.isNotNull()
    missing = missing_columns(parse_header(header), feed)
    extra = extra_columns(parse_header(header), feed)
    return files_df.select(
        file_name,
        when(has_valid_name, "PASS").otherwise("FAIL").alias("naming_status"),
        parse_file_date(file_name, feed).alias("run_date"),
        when(should_check_header, header_status(missing, extra)).alias("schema_status"),
        when(should_check_header, array_join(missing, ",")).alias("missing_columns"),
        when(should_check_header, array_join(extra, ",")).alias("extra_columns"),
    )


def find_malformed_lines(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return lines that a CSV reader would silently pad or truncate, and lines that repeat their file's header."""
    line_counts_df = lines_df.groupBy("file_name").agg(count("*").alias("row_count"))
    headers_df = files_df.filter(isnotnull("header_line")).select(
        "file_name",
        "header_line",
        count_fields(col("header_line")).alias("expected_fields"),
    )
    text = col("line_text")
    expected = col("expected_fields")
    actual = col("found_fields")
    is_header = text == col("header_line")
    problem = when(is_header, "repeated_header").when(
        actual < expected, "too_few_fields"
    )
    return (
        join_summary(
            lines_df.filter(~is_blank(text)),
            headers_df.join(line_counts_df, "file_name"),
            ["file_name"],
        )
        .withColumn("found_fields", count_fields(text))
        .filter(is_header | (actual != expected))
        .select(
            "line_id",
            "file_name",
            problem.otherwise("too_many_fields").alias("problem"),
            expected,
            actual,
            text,
        )
    )


def profile_drifted_columns(bronze_df: DataFrame, feed: Feed = Feed()) -> DataFrame:
    """Return row, non-null and distinct counts per upload and unexpected column, with the column's first run date."""
    extra_values_df = bronze_df.select(
        "_run_date", explode("_extra").alias("column_name", "value")
    )
    return (
        extra_values_df.filter(is_unexpected_column(col("column_name"), feed))
        .groupBy("_run_date", "column_name")
        .agg(
            count("*").alias("row_count"),
            count("value").alias("filled_rows"),
            count_distinct("value").alias("distinct_values"),
        )
        .withColumn(
            "first_run_date", F.min("_run_date").over(Window.partitionBy("column_name"))
        )
    )
