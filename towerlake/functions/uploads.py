"""Column expressions for parsing and validating the file names, headers and raw lines of uploads."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    trim,
    when,
)

from towerlake.functions.dates import parse_run_date
from towerlake.settings import Feed


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return text.isNull() | (trim(text) == "")


def is_valid_file_name(file_name: Column, feed: Feed) -> Column:
    """Check that the whole file name matches the feed's pattern. The date itself is not validated."""
    return file_name.rlike(rf"^{feed.name_regex}\z")


def parse_file_date(file_name: Column, feed: Feed) -> Column:
    """Parse the date from a daily upload's file name. Return null for any other file."""
    return parse_run_date(regexp_extract(file_name, rf"^{feed.name_regex}\z", 1))


def count_fields(line: Column) -> Column:
    """Count the fields in a CSV line, ignoring commas inside double quotes."""
    unquoted = when(
        line.contains('"'), regexp_replace(line, '"[^"]*+"?', "")
    ).otherwise(line)
    return (
        octet_length(unquoted) - octet_length(replace(unquoted, lit(","), lit(""))) + 1
    )


def split_fields(line: Column, num_fields: int) -> Column:
    """Split a CSV line into fields, preserving quotes. Callers should only rely on the first ``num_fields``."""
    quoted_fields = regexp_extract_all(
        concat(lit(","), line), lit(r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)')
    )
    return when(line.contains('"'), quoted_fields).otherwise(
        split(line, ",", num_fields + 1)
    )


def unquote_field(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes inside them. Return null if the result is empty."""
    is_quoted = field.startswith('"') & field.endswith('"') & (octet_length(field) > 1)
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.isin("", '""'), None).when(is_quoted, unescaped).otherwise(field)


def parse_header(header: Column) -> Column:
    """Split a header line into column names, stripping enclosing quotes but nothing else."""
    fields = regexp_extract_all(
        concat(lit(","), header), lit(r',("[^"]*+"(?=,|\z)|[^,]*+)')
    )
    return transform(
        fields, lambda field: regexp_replace(field, r'(?s)^"(.*)"\z', "$1")
    )


def missing_columns(col_names: Column, feed: Feed) -> Column:
    """Return the required columns that are missing from a header."""
    return array_except(lit(list(feed.required_columns)), col_names)


def extra_columns(col_names: Column, feed: Feed) -> Column:
    """Return the unexpected columns (schema drift) in header order."""
    return F.filter(col_names, lambda col_name: is_unexpected_column(col_name, feed))


def is_unexpected_column(col_name: Column, feed: Feed) -> Column:
    """Check whether a column is neither required nor sender metadata (marked by a leading underscore)."""
    return ~col_name.isin(*feed.required_columns) & ~col_name.startswith("_")


def header_status(missing: Column, extra: Column) -> Column:
    """Return FAIL if columns are missing, WARN if there are only extra columns, and PASS otherwise."""
    return (
        when(size(missing) > 0, "FAIL").when(size(extra) > 0, "WARN").otherwise("PASS")
    )
