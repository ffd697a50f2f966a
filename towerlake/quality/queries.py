"""Data quality queries that run against a snapshot or a live lake."""

from pyspark.sql import DataFrame, SparkSession

from towerlake.operators.gate import (
    count_rows_per_key,
    compute_warning_metrics,
    validate_uploads,
)
from towerlake.operators.row_rules import (
    validate_rows,
    rejected_rows,
    filter_valid_rows,
)
from towerlake.quality import landing, towers, uploads, values
from towerlake.schemas import MEASUREMENT_KEY
from towerlake.sources.scratch import checkpoint
from towerlake.sources.snapshot import Source, get_feed, read_table, get_thresholds
from towerlake.sources.task_sizes import enough_tasks


def upload_file_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Check each file in the landing folder for a valid name, required columns and schema drift."""
    return landing.check_files(
        read_table(spark, source, "upload_files"), get_feed(source)
    )


def malformed_line_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find repeated headers and raw lines with too few or too many fields."""
    files_df, lines_df = (
        read_table(spark, source, name) for name in ("upload_files", "upload_lines")
    )
    return landing.find_malformed_lines(files_df, lines_df)


def row_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Return every bronze row with typed columns and all the rules it violates."""
    return _read_checked_rows(spark, source).select(
        "_run_date", *MEASUREMENT_KEY, "signal_strength", "data_volume_mb", "_dq_reason"
    )


def rejects_by_reason(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and share of rejected rows per upload and rejection reason."""
    return uploads.compute_reason_shares(_read_checked_rows(spark, source))


def rejected_fraction_gate(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each upload exceeds the rejection threshold, along with its top rejection reason."""
    return uploads.compute_rejection_rates(
        _read_checked_rows(spark, source), get_thresholds(source)
    )


def upload_warning_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the duplicates, multi-region towers and outliers in each accepted upload."""
    validation = validate_uploads(
        _read_bronze(spark, source), get_feed(source), get_thresholds(source)
    )
    return checkpoint(
        compute_warning_metrics(count_rows_per_key(validation.admitted()))
    )


def layer_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each upload's row counts from bronze to gold."""
    validation = validate_uploads(
        _read_bronze(spark, source), get_feed(source), get_thresholds(source)
    )
    return uploads.reconcile_layers(_read_checked_rows(spark, source), validation)


def upload_event_date_lineage(spark: SparkSession, source: Source) -> DataFrame:
    """Return the event dates that each source file contributes to."""
    return uploads.trace_event_date_lineage(_read_valid_rows(spark, source))


def region_volume_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean and standard deviation of data volume per upload and region."""
    return uploads.compute_volume_statistics(
        _read_bronze(spark, source), get_thresholds(source)
    )


def volume_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Find measurements whose volume is an outlier for their upload and region."""
    return uploads.find_volume_outliers(
        _read_bronze(spark, source), get_thresholds(source)
    )


def threshold_what_if(spark: SparkSession, source: Source) -> DataFrame:
    """Compare quality gate results under strict, current and loose thresholds."""
    scenarios = uploads.WHAT_IF_SETTINGS | {"current": get_thresholds(source)}
    return uploads.compare_thresholds(_read_bronze(spark, source), scenarios)


def duplicate_key_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate keys, including exact duplicates, conflicting values and resends."""
    with enough_tasks(spark, _read_bronze(spark, source).count()):
        return checkpoint(towers.find_duplicate_keys(_read_valid_rows(spark, source)))


def multi_region_towers(spark: SparkSession, source: Source) -> DataFrame:
    """Find towers that report from multiple regions in one upload."""
    return towers.find_multi_region_towers(_read_valid_rows(spark, source))


def tower_master_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Check against the tower master for unregistered towers, non-reporting towers and region mismatches."""
    return towers.reconcile_with_registry(
        _read_valid_rows(spark, source), read_table(spark, source, "tower_master")
    )


def rule_failures_by_tower(spark: SparkSession, source: Source) -> DataFrame:
    """Count validation failures per tower and rule."""
    return towers.count_rule_failures(_read_checked_rows(spark, source))


def approx_heavy_reporters(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate which tower IDs are overrepresented in an upload, such as a factory default shared by many units."""
    return towers.find_heavy_hitters(_read_bronze(spark, source))


def bronze_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each raw column per upload."""
    return values.profile_columns(_read_bronze(spark, source))


def region_spelling_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Find spelling variants of the same region name."""
    return values.find_spelling_variants(_read_bronze(spark, source))


def signal_distribution_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the drift of each upload's signal distribution from the silver history, per region."""
    return values.compute_signal_drift(
        _read_valid_rows(spark, source), read_table(spark, source, "silver_rows")
    )


def quarantine_inspection_sample(
    spark: SparkSession, source: Source, seed: int = 0
) -> DataFrame:
    """Randomly sample up to 20 rejected rows per reason for manual review."""
    return values.sample_rejects(
        rejected_rows(_read_checked_rows(spark, source)), seed=seed
    )


def _read_bronze(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "bronze_rows")


def _read_checked_rows(spark: SparkSession, source: Source) -> DataFrame:
    return validate_rows(_read_bronze(spark, source), get_thresholds(source))


def _read_valid_rows(spark: SparkSession, source: Source) -> DataFrame:
    return filter_valid_rows(_read_checked_rows(spark, source))
