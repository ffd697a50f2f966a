"""The data quality gate between bronze and silver.

Each upload passes or fails as a whole, based on its file name, then its header, then its fraction of rejected rows.
The run date is only a grouping key, so a year of uploads takes the same few Spark jobs as a single day.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    trim,
    try_divide,
    when,
    xxhash64,
)

from towerlake.functions.uploads import (
    parse_header,
    extra_columns,
    is_valid_file_name,
    missing_columns,
)
from towerlake.operators.outliers import flag_volume_outliers, compute_volume_baselines
from towerlake.operators.row_rules import (
    validate_rows,
    is_valid,
    rejected_rows,
    filter_valid_rows,
)
from towerlake.operators.skew import split_by_groups
from towerlake.schemas import FEED_COLUMNS, MEASUREMENT_KEY
from towerlake.settings import Feed, Settings, Thresholds
from towerlake.sources.journal import State
from towerlake.sources.scratch import checkpoint


@dataclass(frozen=True)
class ValidationResult:
    """The outcome of the quality gate.

    ``verdicts`` has one row per upload. ``tally`` has one row per upload and rejection reason or, for valid rows,
    per upload and region. ``checked`` holds the rows of the ``accepted`` uploads and is evaluated lazily.
    """

    thresholds: Thresholds
    verdicts: DataFrame
    tally: DataFrame
    accepted: list[str]
    checked: DataFrame

    def rejected(self) -> DataFrame:
        """Return the rows of accepted uploads that should be quarantined."""
        return rejected_rows(self.checked)

    def admitted(self) -> DataFrame:
        """Return the valid rows of accepted uploads, with volume outliers flagged."""
        baselines = self.tally.filter(is_valid())
        valid_df = filter_valid_rows(self.checked).drop("_header", "_extra")
        return flag_volume_outliers(
            valid_df, baselines, self.thresholds.anomaly_zscore_threshold
        )


def validate_uploads(
    bronze: DataFrame, feed: Feed = Feed(), thresholds: Thresholds = Thresholds()
) -> ValidationResult:
    """Determine which uploads can be published. Rows are validated only if the file name and header checks pass."""
    file_checks = materialize_as_literal(_check_files(bronze, feed))
    missing_cols = {
        name: lit(None).cast("string")
        for name in FEED_COLUMNS
        if name not in bronze.columns
    }
    checked_df = validate_rows(bronze.withColumns(missing_cols), thresholds)

    readable_dates = _collect_run_dates(file_checks.filter(isnull("verdict")))
    row_stats = checkpoint(
        _aggregate_row_stats(checked_df.filter(col("_run_date").isin(readable_dates)))
    )
    threshold_verdict = when(
        exceeds_rejection_limit(thresholds.max_rejected_fraction),
        State.GATE_FAILED.value,
    )
    verdict = coalesce("verdict", threshold_verdict, lit(State.ACCEPTED.value))
    verdicts = materialize_as_literal(
        file_checks.join(
            compute_upload_totals(row_stats), "_run_date", "left"
        ).withColumn("verdict", verdict)
    )

    accepted_dates = _collect_run_dates(
        verdicts.filter(col("verdict") == State.ACCEPTED.value)
    )
    return ValidationResult(
        thresholds,
        verdicts,
        row_stats,
        accepted_dates,
        checked_df.filter(col("_run_date").isin(accepted_dates)),
    )


def materialize_as_literal(df: DataFrame) -> DataFrame:
    """Collect a DataFrame with one row per run date into a literal table that can be read without a Spark job."""
    return df.sparkSession.createDataFrame(df.toArrow())


def compute_upload_totals(row_stats: DataFrame) -> DataFrame:
    """Aggregate each upload's row counts by reason into ``total_rows``, ``rejected_rows`` and ``top_reason``."""
    most_frequent = F.min(when(~is_valid(), struct(-col("row_count"), "_dq_reason")))
    return row_stats.groupBy("_run_date").agg(
        F.sum("row_count").alias("total_rows"),
        F.sum(when(is_valid(), 0).otherwise(col("row_count"))).alias("rejected_rows"),
        most_frequent["_dq_reason"].alias("top_reason"),
    )


def rejected_fraction() -> Column:
    """Return ``rejected_rows`` as a fraction of ``total_rows``."""
    return try_divide("rejected_rows", "total_rows")


def exceeds_rejection_limit(limit: float) -> Column:
    """Return whether the rejected fraction is strictly above the limit."""
    return rejected_fraction() > limit


def count_rows_per_key(valid_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per upload and untrimmed key, with ``copies``, ``flagged_copies`` and any ``extra_aggs``.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    counts = count("*").alias("copies"), count_if("is_volume_anomaly").alias(
        "flagged_copies"
    )
    return valid_df.groupBy(*MEASUREMENT_KEY, "_run_date").agg(*counts, *extra_aggs)


def deduplicate_rows(
    valid_df: DataFrame, tie_break: Sequence[str] = Settings.tie_break
) -> DataFrame:
    """Keep the highest row by ``tie_break`` per upload and key, with the counts from ``count_rows_per_key``."""
    aggregated = count_rows_per_key(valid_df, F.max(struct(*tie_break)).alias("best"))
    return aggregated.select(
        *MEASUREMENT_KEY, "_run_date", "best.*", "copies", "flagged_copies"
    )


def split_duplicates(
    valid_df: DataFrame, tie_break: Sequence[str] = Settings.tie_break
) -> tuple[DataFrame, DataFrame]:
    """Split into rows with a unique trimmed key and the deduplicated rest, both shaped as in ``deduplicate_rows``.

    Duplicate keys are rare. They are found by counting key hashes, so only their rows are sorted and shuffled.
    """
    hashed_df = valid_df.withColumn(
        "key_hash", xxhash64("tower_id", trim("region"), "unix_timestamp")
    )
    duplicate_hashes = checkpoint(
        hashed_df.groupBy("key_hash").count().filter(col("count") > 1)
    )
    duplicates_df, unique_df = split_by_groups(
        hashed_df, duplicate_hashes, ["key_hash"], "count"
    )
    deduplicated_df = checkpoint(deduplicate_rows(duplicates_df, tie_break))
    unique_with_counts = unique_df.withColumns(
        {"copies": lit(1), "flagged_copies": col("is_volume_anomaly").cast("long")}
    )
    return unique_with_counts.select(deduplicated_df.columns), deduplicated_df


def compute_warning_metrics(deduplicated_df: DataFrame) -> DataFrame:
    """Count duplicate rows, towers in multiple regions and outliers per upload."""
    per_tower_region = deduplicated_df.groupBy("_run_date", "tower_id", "region").agg(
        F.sum(col("copies") - 1).alias("surplus"),
        F.sum("flagged_copies").alias("flagged"),
    )
    per_tower = per_tower_region.groupBy("_run_date", "tower_id").agg(
        count("*").alias("regions"),
        F.sum("surplus").alias("surplus"),
        F.sum("flagged").alias("flagged"),
    )
    return per_tower.groupBy("_run_date").agg(
        F.sum("surplus").alias("duplicate_rows"),
        count_if(col("regions") > 1).alias("towers_in_multiple_regions"),
        F.sum("flagged").alias("anomalous_rows"),
    )


def _check_files(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Return each upload's row count, first offending ``file``, header mismatches and, on failure, a ``verdict``."""
    # Rows that were not ingested from a file have no recorded header; fall back to the DataFrame's column names.
    header = lit(",".join(bronze.columns))
    if "_header" in bronze.columns:
        header = coalesce("_header", header)
    source_files = bronze.groupBy(
        "_run_date", "_source_file", header.alias("header")
    ).count()
    column_names = parse_header(col("header"))
    has_valid_name = is_valid_file_name(col("_source_file"), feed)

    def collect_distinct_elements(array_col: Column) -> Column:
        return array_distinct(flatten(sort_array(collect_set(array_col))))

    uploads = source_files.groupBy("_run_date").agg(
        F.sum("count").alias("landed_rows"),
        bool_and(has_valid_name).alias("well_named"),
        F.min(struct(has_valid_name, "_source_file"))["_source_file"].alias("file"),
        collect_distinct_elements(missing_columns(column_names, feed)).alias("missing"),
        collect_distinct_elements(extra_columns(column_names, feed)).alias("extra"),
    )
    verdict = when(~col("well_named"), State.NAME_FAILED.value)
    return uploads.withColumn(
        "verdict", verdict.when(size("missing") > 0, State.SCHEMA_FAILED.value)
    )


def _aggregate_row_stats(checked_df: DataFrame) -> DataFrame:
    """Count rejected rows by reason and compute regional baselines for valid rows in a single scan."""
    df = checked_df.withColumn("region", when(is_valid(), col("region")))
    return compute_volume_baselines(df, ("_run_date", "_dq_reason", "region"))


def _collect_run_dates(uploads: DataFrame) -> list[str]:
    return sorted(run_date for (run_date,) in uploads.select("_run_date").collect())
