"""Tower-level diagnostics for invalid rows, duplicates and region mismatches."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    split,
    struct,
    trim,
    when,
)

from towerlake.functions.dates import aggregate_run_date
from towerlake.operators.row_rules import is_valid, trim_regions
from towerlake.operators.skew import join_summary
from towerlake.schemas import MEASUREMENT_KEY


def find_duplicate_keys(valid_df: DataFrame) -> DataFrame:
    """Return duplicate keys. A ``versions`` count above 1 means the duplicates have conflicting values.

    Distinct counts require several shuffles, so they are computed only for the few duplicate keys.
    """
    trimmed_df = trim_regions(valid_df)
    duplicate_keys_df = (
        trimmed_df.groupBy(*MEASUREMENT_KEY)
        .agg(count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return (
        join_summary(trimmed_df, duplicate_keys_df, MEASUREMENT_KEY, weight="copies")
        .groupBy(*MEASUREMENT_KEY, "copies")
        .agg(
            count_distinct("signal_strength", "data_volume_mb").alias("versions"),
            count_distinct("_run_date").alias("uploads"),
            aggregate_run_date(F.min).alias("first_run_date"),
            aggregate_run_date(F.max).alias("last_run_date"),
            F.min("data_volume_mb").alias("min_volume_mb"),
            F.max("data_volume_mb").alias("max_volume_mb"),
        )
    )


def find_multi_region_towers(valid_df: DataFrame) -> DataFrame:
    """Return towers that report from multiple regions within an upload, with their most frequent region."""
    region_counts_df = valid_df.groupBy("tower_id", "_run_date", "region").agg(
        count("*").alias("rows")
    )
    towers_df = region_counts_df.groupBy("tower_id", "_run_date").agg(
        count("*").alias("region_count"),
        F.sum("rows").alias("row_count"),
        F.min(struct(-col("rows"), "region"))["region"].alias("main_region"),
        F.max("rows").alias("main_region_rows"),
    )
    return towers_df.filter(col("region_count") > 1).select(
        "_run_date",
        "tower_id",
        "region_count",
        "row_count",
        "main_region",
        "main_region_rows",
    )


def reconcile_with_registry(valid_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Classify each tower against the registry: unregistered, silent (no rows), missing a region, mismatched or consistent."""
    reported_df = (
        trim_regions(valid_df)
        .groupBy(col("tower_id").cast("long").alias("tower_id"), "region")
        .count()
    )
    registered_df = registry_df.select(
        "tower_id",
        nullif(trim("region"), lit("")).alias("master_region"),
        lit(True).alias("is_listed"),
    )
    mismatch_count = when(
        col("region") != col("master_region"), col("count")
    ).otherwise(0)
    towers_df = (
        reported_df.join(registered_df, "tower_id", "full")
        .groupBy("tower_id", "master_region", "is_listed")
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("row_count"),
            when(isnotnull("master_region"), F.sum(mismatch_count)).alias(
                "mismatched_rows"
            ),
        )
    )
    status = (
        when(isnull("is_listed"), "unregistered")
        .when(col("row_count") == 0, "silent")
        .when(isnull("master_region"), "no_master_region")
        .when(col("mismatched_rows") > 0, "mismatch")
        .otherwise("consistent")
    )
    return towers_df.withColumn("status", status).drop("is_listed")


def count_rule_failures(checked_df: DataFrame) -> DataFrame:
    """Count failures per tower and rule, ignoring null tower IDs. A row counts under every rule it violates."""
    failed_run_date = when(~is_valid(), col("_run_date")).alias("failed_in")
    counts_df = (
        checked_df.filter(isnotnull("tower_id"))
        .groupBy("tower_id", "_dq_reason", failed_run_date)
        .count()
    )
    failures_df = (
        counts_df.withColumn(
            "all_rows", F.sum("count").over(Window.partitionBy("tower_id"))
        )
        .filter(~is_valid())
        .withColumn("rule_name", explode(split("_dq_reason", ",")))
    )
    return failures_df.groupBy("tower_id", "rule_name").agg(
        F.sum("count").alias("failed_rows"),
        F.max("all_rows").alias("tower_rows"),
        (F.sum("count") / F.max("all_rows")).alias("failure_rate"),
        count_distinct("failed_in").alias("uploads_affected"),
        aggregate_run_date(F.max, "failed_in").alias("last_run_date"),
    )


def find_heavy_hitters(bronze_df: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return raw tower IDs estimated to account for at least ``min_share`` of an upload's rows.

    A frequent-items sketch per upload avoids shuffling all IDs. Its count error is at most
    3.5 / (items tracked) of the upload's rows, and it is sized to keep that below a tenth of ``min_share``.
    """
    sketch = expr(
        f"approx_top_k(tower_id, {math.ceil(2 / min_share)}, {math.ceil(35 / min_share)})"
    )
    uploads_df = bronze_df.groupBy("_run_date").agg(
        count("*").alias("upload_rows"), sketch.alias("frequent")
    )
    candidates_df = uploads_df.select(
        "_run_date",
        inline("frequent").alias("tower_id", "estimated_rows"),
        "upload_rows",
    )
    return candidates_df.filter(
        isnotnull("tower_id")
        & (col("estimated_rows") >= min_share * col("upload_rows"))
    )
