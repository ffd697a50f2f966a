"""Strict numeric parsing, and aggregates that do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    lit,
    rint,
    stddev_samp,
    substring,
    try_divide,
    when,
)

# Stricter than Spark's casts, which also accept control characters, hexadecimal floats and suffixes such as "1.5d".
_INTEGER_PATTERN = r"^\s*+[+-]?[0-9]++\s*+\z"
_NUMBER_PATTERN = r"^\s*+[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|Infinity)\s*+\z"


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse optionally signed ASCII digits as ``data_type``. Return null for invalid input or on overflow."""
    return when(
        _is_plain(text) | text.rlike(_INTEGER_PATTERN), text.try_cast(data_type)
    )


def parse_double(text: Column) -> Column:
    """Parse decimal or scientific notation, NaN or Infinity as a double. Return null for invalid input."""
    is_decimal = ~text.contains("x") & ~text.contains("X")
    return when(
        _is_plain(text) & is_decimal | text.rlike(_NUMBER_PATTERN),
        text.try_cast("double"),
    )


def _is_plain(text: Column) -> Column:
    """Check that the text has no padding or suffix. This fast path lets nearly all values skip the regex."""
    last_byte = substring(text.cast("binary"), -1, 1)
    return text.between("+", ":") & last_byte.between(lit(b"0"), lit(b"9"))


def finite_or_null(value: Column) -> Column:
    """Replace infinities and NaN with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < float("inf"), value)


def to_millionths(value: Column) -> Column:
    """Scale a value to whole millionths, which sum exactly as doubles and far faster than decimals."""
    return rint(value * 1e6)


def rounded_quotient(total_millionths: Column, count: Column) -> Column:
    """Divide a total in millionths by a count and round to 2 decimals, with halves rounded away from zero."""
    return F.round(try_divide(total_millionths, count * 1e4)) / 100


def rounded_total(total: Column) -> Column:
    """Round a sum to 2 decimals, removing floating-point error first so that exact halves round up."""
    return F.round(F.round(total, 6), 2)


def rounded_mean(col_name: str) -> Column:
    """Aggregate a column to its mean, to 2 decimals. Exactly -85.005 gives -85.01 regardless of row order."""
    return rounded_quotient(F.sum(to_millionths(col(col_name))), F.count(col_name))


def mean_and_stddev(value: Column) -> tuple[Column, Column]:
    """Return aggregates for the mean and sample standard deviation that are exact when all values are equal.

    Merging partial aggregates can give identical values a standard deviation near 1e-15, which would make the
    rounding error of their mean look like an outlier.
    """
    has_variance = F.min(value) < F.max(value)
    mean = when(has_variance, avg(value)).otherwise(F.min(value))
    stddev = when(has_variance, stddev_samp(value)).when(F.count(value) > 1, 0.0)
    return mean, stddev


def z_score(value: Column, mean: Column, stddev: Column) -> Column:
    """Return the z-score, or null unless the standard deviation is positive and finite."""
    return when(finite_or_null(stddev) > 0, (value - mean) / stddev)


def fraction_exceeds(
    left: tuple[Column, Column], right: tuple[Column, Column]
) -> Column:
    """Check ``left > right`` for two integer (numerator, positive denominator) pairs by cross-multiplying."""
    wide_type = "decimal(19,0)"
    return left[0].cast(wide_type) * right[1].cast(wide_type) > right[0].cast(
        wide_type
    ) * left[1].cast(wide_type)
