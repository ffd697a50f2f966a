"""Projections that avoid re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def evaluate_once(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Add or replace columns so that each is computed once per row, regardless of downstream filters.

    Predicate pushdown through a plain projection inlines the expressions at every reference, which doubles
    the scan time for the row rules. Spark does not push such filters below a generator, so the columns are
    wrapped in one that yields exactly one row per input row.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    computed = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(*passthrough_cols, inline(array(computed)))
