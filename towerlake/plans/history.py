"""Maintain an SCD Type 2 history of the daily regional report for point-in-time queries.

A load is the set of silver rows that share an ``_ingested_at`` timestamp.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lead,
    lit,
    row_number,
    timestamp_micros,
    unix_micros,
)

from towerlake.operators.metrics import build_metric_columns, subtotal_aggregates
from towerlake.schemas import DAILY, DAILY_GRAIN
from towerlake.sources.lake import Lake
from towerlake.sources.tables import collect_distinct_dates

_VERSION_KEY = [*DAILY_GRAIN, "valid_from"]


def record_loads(lake: Lake, load_filter: Column) -> list[str]:
    """Add report versions for the matching loads and return the rewritten event dates.

    ``load_filter`` is a predicate on ``_ingested_at``. Existing versions keep their metrics, so recording a load
    is idempotent, even if silver has since been corrected.
    """
    event_dates = collect_distinct_dates(
        lake.silver.read().filter(load_filter), "event_date"
    )
    incoming = (
        _build_versions(lake.silver.read(event_dates))
        .filter(load_filter)
        .withColumnRenamed("_ingested_at", "valid_from")
    )

    def merge_versions(history: DataFrame) -> DataFrame:
        existing = history.select(incoming.columns)
        window = Window.partitionBy(*DAILY_GRAIN).orderBy("valid_from")
        return existing.unionByName(
            incoming.join(existing, _VERSION_KEY, "left_anti")
        ).withColumns(
            {
                "version_number": row_number().over(window),
                "valid_to": lead("valid_from").over(window),
            }
        )

    lake.daily_history.rewrite(event_dates, merge_versions)
    return event_dates


def record_new_loads(lake: Lake) -> list[str]:
    """Record the loads ingested after the latest version in the history table."""
    watermark = (
        lake.daily_history.read().agg(unix_micros(F.max("valid_from"))).first()[0]
    )
    is_new = col("_ingested_at") > timestamp_micros(lit(watermark or 0))
    return record_loads(lake, lit(True) if watermark is None else is_new)


def report_as_of(lake: Lake, as_of: datetime) -> DataFrame:
    """Return the daily table as of the given timestamp, reading only the history table."""
    not_expired = isnull("valid_to") | (col("valid_to") > as_of)
    return (
        lake.daily_history.read()
        .filter((col("valid_from") <= as_of) & not_expired)
        .select(DAILY.names)
    )


def _build_versions(silver: DataFrame) -> DataFrame:
    """Compute cumulative metrics per date and region after each load, counting each tower from its first load."""
    load_key = [*DAILY_GRAIN, "_ingested_at"]
    first_seen = silver.groupBy(*DAILY_GRAIN, "tower_id").agg(
        F.min("_ingested_at").alias("_ingested_at")
    )
    subtotals = (
        silver.groupBy(load_key)
        .agg(*subtotal_aggregates())
        .join(first_seen.groupBy(load_key).count(), load_key, "left")
    )

    def running_total(name: str) -> Column:
        return F.sum(name).over(
            Window.partitionBy(*DAILY_GRAIN).orderBy("_ingested_at")
        )

    return subtotals.select(
        *load_key, *build_metric_columns(running_total, running_total("count"))
    )
