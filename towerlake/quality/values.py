"""Value-level diagnostics: column profiles, spelling variants, distribution drift and samples of rejected rows."""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    log,
    pandas_udf,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from towerlake.functions.numbers import finite_or_null, parse_integer, parse_double
from towerlake.functions.uploads import is_blank
from towerlake.operators.projection import evaluate_once
from towerlake.operators.row_rules import trim_regions
from towerlake.operators.skew import add_cumulative_counts, top_per_group
from towerlake.schemas import FEED_COLUMNS
from towerlake.sources.scratch import checkpoint


def profile_columns(bronze_df: DataFrame) -> DataFrame:
    """Compute null and unparseable counts, exact cardinality, maximum length and range per upload and raw column.

    Rows are grouped by raw value first, so each distinct value is parsed only once.
    """
    column_name = col("column_name")
    raw_value = col("text")
    row_count = col("count")
    unpivoted_df = bronze_df.unpivot(
        "_run_date", list(FEED_COLUMNS), "column_name", "text"
    )
    parsed_value = (
        when(column_name == "tower_id", parse_integer(raw_value, "int").cast("double"))
        .when(
            column_name == "timestamp",
            parse_integer(raw_value, "bigint").cast("double"),
        )
        .when(column_name != "region", finite_or_null(parse_double(raw_value)))
    )
    is_unparseable = raw_value.isNotNull() & when(
        column_name == "region", is_blank(raw_value)
    ).otherwise(isnull("value"))
    value_counts_df = evaluate_once(
        unpivoted_df.groupBy("_run_date", "column_name", "text").count(),
        value=parsed_value,
    )
    return value_counts_df.groupBy("_run_date", "column_name").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(raw_value.isNull(), row_count).otherwise(0)).alias("null_rows"),
        F.sum(when(is_unparseable, row_count).otherwise(0)).alias("unreadable_rows"),
        count(raw_value).alias("distinct_values"),
        F.max(length(raw_value)).alias("max_length"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def find_spelling_variants(bronze_df: DataFrame) -> DataFrame:
    """Return region names that differ only in case, padding or Unicode form, with each group's most frequent spelling."""

    # Spark has no built-in Unicode normalisation. The UDF runs on the distinct spellings, not on every row.
    @pandas_udf("string")
    def normalise_region(regions: pd.Series) -> pd.Series:
        return (
            regions.str.normalize("NFC").str.lower().str.strip(" \t\N{NO-BREAK SPACE}")
        )

    region_counts_df = (
        bronze_df.where(isnotnull("region"))
        .groupBy("region")
        .agg(count("*").alias("row_count"))
    )
    spellings_df = checkpoint(
        region_counts_df.withColumn("region_family", normalise_region("region"))
    )
    groups_df = spellings_df.groupBy("region_family").agg(
        count("*").alias("spellings"),
        F.sum("row_count").alias("family_rows"),
        F.min(struct(-col("row_count"), "region"))["region"].alias(
            "preferred_spelling"
        ),
    )
    inconsistent_df = groups_df.where(
        (col("spellings") > 1) & (col("region_family") != "")
    )
    return spellings_df.join(inconsistent_df, "region_family").select(
        "region", "region_family", "row_count", "family_rows", "preferred_spelling"
    )


def compute_signal_drift(valid_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each upload's signal and its region's history.

    Between consecutive upload values only the historical CDF changes, so the maximum difference occurs at or
    just below an upload value. The historical CDF is therefore computed once, not once per upload.
    """
    signal_keys = ["region", "signal_strength"]
    upload_counts_df = checkpoint(
        trim_regions(valid_df)
        .groupBy("_run_date", *signal_keys)
        .agg(count("*").alias("rows"))
    )
    all_signals_df = silver_df.select(*signal_keys, lit(1).alias("rows")).unionByName(
        upload_counts_df.select(*signal_keys, lit(0).alias("rows"))
    )
    baseline_counts_df = checkpoint(
        all_signals_df.groupBy(*signal_keys).agg(F.sum("rows").alias("rows"))
    )

    def compute_cdf(counts_df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
        return add_cumulative_counts(counts_df, keys, "signal_strength", "rows").select(
            *keys,
            "signal_strength",
            col("total").alias(f"{prefix}_rows"),
            try_divide("at_or_below", "total").alias(f"{prefix}_at"),
            try_divide(col("at_or_below") - col("rows"), "total").alias(
                f"{prefix}_below"
            ),
        )

    cdf_diff = greatest(
        *(
            F.abs(col(f"upload_{suffix}") - col(f"baseline_{suffix}"))
            for suffix in ("at", "below")
        )
    )
    return (
        compute_cdf(upload_counts_df, ["_run_date", "region"], "upload")
        .join(compute_cdf(baseline_counts_df, ["region"], "baseline"), signal_keys)
        .groupBy("_run_date", "region", "upload_rows", "baseline_rows")
        .agg(F.max(cdf_diff).alias("drift"))
    )


def sample_rejects(rejected_df: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` rows per reason, uniformly and without replacement, regardless of input partitioning.

    Each row gets an exponentially distributed arrival time derived from a hash, and the earliest are selected.
    Identical rows get distinct times from exponential order statistics: for n duplicates, successive intervals
    are scaled by 1/n, 1/(n-1), and so on, so only the first ``size`` have to be generated.
    """
    row_cols = ["_dq_reason", *FEED_COLUMNS, "_run_date"]
    distinct_df = checkpoint(
        rejected_df.groupBy(*row_cols).agg(count("*").alias("copies"))
    )
    reason_counts_df = distinct_df.groupBy("_dq_reason").agg(
        F.sum("copies").alias("group_rows")
    )

    # Spark's hash functions skip nulls, so include a null indicator for each feed column.
    row_hash = xxhash64(
        lit(seed), "copy", *row_cols, *(isnull(name) for name in FEED_COLUMNS)
    )
    uniform = (shiftrightunsigned(row_hash, 12) + 0.5) / 2**52
    interarrival_time = -log(uniform) / (col("copies") - col("copy") + 1)
    exploded_df = distinct_df.withColumn(
        "copy", explode(sequence(lit(1), least("copies", lit(size))))
    )
    arrivals_df = exploded_df.withColumn(
        "drawn_at",
        F.sum(interarrival_time).over(Window.partitionBy(*row_cols).orderBy("copy")),
    )
    sample_df = top_per_group(
        arrivals_df, ["_dq_reason"], ["drawn_at"], size, "sample_number"
    )
    return sample_df.join(reason_counts_df, "_dq_reason").select(
        "_dq_reason", "sample_number", "group_rows", *row_cols[1:]
    )
