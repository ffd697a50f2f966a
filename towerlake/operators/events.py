"""Convert quality gate results into validation log events."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bround, col, isnotnull, lit, when

from towerlake.functions.uploads import header_status
from towerlake.operators.gate import (
    ValidationResult,
    rejected_fraction,
    materialize_as_literal,
)
from towerlake.operators.row_rules import is_valid
from towerlake.sources.journal import State


def check_events(result: ValidationResult, warning_metrics: DataFrame) -> DataFrame:
    """Return one row per upload and check result, with the detail columns and the check's ``position``.

    An upload has no events after its first FAIL, because the remaining checks are skipped.
    """
    uploads = result.verdicts
    thresholds = result.thresholds
    warning_metrics = materialize_as_literal(warning_metrics)
    schema_status = header_status(col("missing"), col("extra"))
    ordered_events = [
        _build_event(
            uploads,
            "file_naming",
            when(col("well_named"), "PASS").otherwise("FAIL"),
            "file",
        ),
        _build_event(
            uploads.filter("well_named"),
            "schema_columns",
            schema_status,
            when(schema_status == "FAIL", col("missing")).alias("missing"),
            when(schema_status != "PASS", col("extra")).alias("extra"),
        ),
        _build_event(
            result.tally.filter(~is_valid()),
            "row_checks",
            lit("REJECTED"),
            col("_dq_reason").alias("reason"),
            col("row_count").alias("rows"),
        ),
        _build_warning_event(
            uploads.filter(isnotnull("total_rows")),
            "row_checks",
            "rejected_rows",
            "total_rows",
        ),
        _build_event(
            uploads.filter(col("verdict") == State.GATE_FAILED.value),
            "rejected_fraction",
            lit("FAIL"),
            bround(rejected_fraction(), 3).alias("fraction"),
            lit(float(thresholds.max_rejected_fraction)).alias("threshold"),
        ),
        _build_warning_event(warning_metrics, "duplicates", "duplicate_rows"),
        _build_warning_event(
            warning_metrics, "tower_region_consistency", "towers_in_multiple_regions"
        ),
        _build_warning_event(
            warning_metrics,
            "volume_anomaly_zscore",
            "anomalous_rows",
            lit(float(thresholds.anomaly_zscore_threshold)).alias("threshold"),
        ),
    ]
    numbered = (
        events.withColumn("position", lit(position))
        for position, events in enumerate(ordered_events)
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), numbered
    )


def _build_event(
    df: DataFrame, check_name: str, status: Column, *details: Column | str
) -> DataFrame:
    return df.select(
        "_run_date", lit(check_name).alias("check"), status.alias("status"), *details
    )


def _build_warning_event(
    df: DataFrame, check_name: str, count_col: str, *details: Column | str
) -> DataFrame:
    """Build a non-blocking event: WARN if ``count_col`` is positive, otherwise PASS."""
    return _build_event(
        df,
        check_name,
        when(col(count_col) > 0, "WARN").otherwise("PASS"),
        count_col,
        *details
    )
