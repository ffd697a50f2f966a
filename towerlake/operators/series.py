"""Gap filling and trailing windows for daily time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    explode,
    greatest,
    lit,
    sequence,
    unix_date,
)

from towerlake.sources.scratch import checkpoint


def fill_calendar(
    df: DataFrame, date_col: str, per: Sequence[str] = (), through: Column | None = None
) -> DataFrame:
    """Fill each group's missing dates with null-valued rows across the DataFrame's full date range.

    The range is extended to the literal ``through`` if that date is later.
    """
    df = checkpoint(df)
    end_date = (
        F.max(date_col) if through is None else greatest(F.max(date_col), through)
    )
    calendar = df.agg(
        sequence(unix_date(F.min(date_col)), unix_date(end_date)).alias("days")
    )
    if per:
        calendar = df.select(*per).distinct().withColumn("days", calendar.scalar())
    date_spine = calendar.select(*per, explode("days").alias(date_col)).withColumn(
        date_col, date_from_unix_date(date_col)
    )
    return date_spine.join(df, [date_col, *per], "left")


def explode_trailing_window(df: DataFrame, date_col: str, days: int) -> DataFrame:
    """Replicate each row for its own date and the next ``days`` dates, with the offset in days as ``age``.

    Grouping the result by date gives trailing sums without sorting the whole series in one task.
    """
    exploded = df.withColumn("age", explode(sequence(lit(0), lit(days))))
    return exploded.withColumn(date_col, date_add(date_col, col("age")))
