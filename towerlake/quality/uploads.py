"""Upload-level diagnostics: quality gate results, row count reconciliation and threshold what-if analysis."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from towerlake.functions.dates import (
    format_run_date,
    event_time_columns,
    parse_run_date,
    aggregate_run_date,
)
from towerlake.functions.numbers import mean_and_stddev, parse_double, z_score
from towerlake.operators.gate import (
    ValidationResult,
    rejected_fraction,
    exceeds_rejection_limit,
    compute_upload_totals,
)
from towerlake.operators.outliers import (
    PEER_GROUP_KEYS,
    is_outlier,
    score_volumes,
    compute_volume_baselines,
)
from towerlake.operators.projection import evaluate_once
from towerlake.operators.row_rules import (
    violated_rules,
    validate_rows,
    is_valid,
    trim_regions,
    cast_numeric_columns,
    filter_valid_rows,
)
from towerlake.operators.skew import join_summary
from towerlake.schemas import HOURLY_GRAIN, MEASUREMENT_KEY
from towerlake.settings import Thresholds
from towerlake.sources.scratch import checkpoint

WHAT_IF_SETTINGS = {
    "strict": Thresholds(
        -110.0, -40.0, max_rejected_fraction=0.05, anomaly_zscore_threshold=2.5
    ),
    "current": Thresholds(),
    "loose": Thresholds(
        -130.0, -20.0, max_rejected_fraction=0.15, anomaly_zscore_threshold=4.0
    ),
}


def count_by_reason(checked_df: DataFrame) -> DataFrame:
    """Return the ``row_count`` per upload and combination of violated rules."""
    return checked_df.groupBy("_run_date", "_dq_reason").agg(
        count("*").alias("row_count")
    )


def compute_reason_shares(checked_df: DataFrame) -> DataFrame:
    """For each combination of rejection reasons, compute its share of the upload's rejected rows and total rows."""
    upload_window = Window.partitionBy("_run_date")
    row_count = col("row_count")
    counts_df = count_by_reason(checked_df).withColumn(
        "upload_share", row_count / F.sum(row_count).over(upload_window)
    )
    return counts_df.filter(~is_valid()).withColumn(
        "reject_share", row_count / F.sum(row_count).over(upload_window)
    )


def compute_rejection_rates(
    checked_df: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return each upload's rejection rate, its status based on that rate alone, and its top rejection reason."""
    status = when(exceeds_rejection_limit(thresholds.max_rejected_fraction), "FAIL")
    return compute_upload_totals(count_by_reason(checked_df)).select(
        "_run_date",
        "total_rows",
        "rejected_rows",
        rejected_fraction().alias("rejected_fraction"),
        status.when(col("rejected_rows") > 0, "WARN").otherwise("PASS").alias("status"),
        "top_reason",
    )


def reconcile_layers(checked_df: DataFrame, validation: ValidationResult) -> DataFrame:
    """Account for every landed row as invalid, blocked with a rejected upload, a duplicate, or loaded into silver.

    Each key is attributed to the latest accepted upload that contains it. ``hourly_rows`` and ``daily_rows``
    count the gold rows whose event date equals the run date, across all uploads.
    """
    unchecked_uploads = (
        validation.verdicts.filter(isnull("total_rows")).select("_run_date").collect()
    )
    early_rejects_df = checked_df.filter(
        col("_run_date").isin([run_date for (run_date,) in unchecked_uploads])
    )
    counts_df = count_by_reason(early_rejects_df)
    totals_df = compute_upload_totals(
        counts_df.unionByName(validation.tally.select(counts_df.columns))
    )

    grouped_by_key = trim_regions(filter_valid_rows(validation.checked)).groupBy(
        *MEASUREMENT_KEY
    )
    latest_keys_df = grouped_by_key.agg(
        aggregate_run_date(F.max).alias("_run_date")
    ).withColumns(event_time_columns())
    hourly_counts_df = checkpoint(
        latest_keys_df.groupBy("_run_date", *HOURLY_GRAIN).agg(count("*").alias("keys"))
    )
    silver_counts_df = hourly_counts_df.groupBy("_run_date").agg(
        F.sum("keys").alias("kept_rows")
    )
    gold_counts_df = hourly_counts_df.groupBy(
        format_run_date(col("event_date")).alias("_run_date")
    ).agg(
        count_distinct("event_hour", "region").alias("hourly_rows"),
        count_distinct("region").alias("daily_rows"),
    )

    is_accepted = col("_run_date").isin(validation.accepted)
    excluded_count = col("total_rows") - col("rejected_rows") - col("kept_rows")
    uploads_df = (
        totals_df.join(silver_counts_df, "_run_date", "left")
        .join(gold_counts_df, "_run_date", "left")
        .fillna(0)
    )
    return uploads_df.select(
        "_run_date",
        col("total_rows").alias("landed_rows"),
        col("rejected_rows").alias("invalid_rows"),
        when(is_accepted, 0).otherwise(excluded_count).alias("held_rows"),
        when(is_accepted, excluded_count).otherwise(0).alias("duplicate_rows"),
        "kept_rows",
        "hourly_rows",
        "daily_rows",
    )


def trace_event_date_lineage(valid_df: DataFrame) -> DataFrame:
    """Summarise each source file by event date. ``days_late`` reveals late-arriving rows and clock skew."""
    lineage_df = (
        valid_df.withColumns(event_time_columns())
        .groupBy("_run_date", "_source_file", "event_date")
        .agg(
            datediff(parse_run_date(col("_run_date")), "event_date").alias("days_late"),
            count("*").alias("row_count"),
            count_distinct("tower_id").alias("towers"),
            F.sum("data_volume_mb").alias("volume_mb"),
        )
    )
    upload_rows = F.sum("row_count").over(Window.partitionBy("_run_date"))
    return lineage_df.withColumn("upload_share", col("row_count") / upload_rows)


def compute_volume_statistics(
    bronze_df: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute the volume baseline and outlier count per upload and region."""
    baselines_df = checkpoint(
        compute_volume_baselines(
            filter_valid_rows(validate_rows(bronze_df, thresholds))
        )
    )
    outlier_counts_df = (
        _filter_outliers(bronze_df, baselines_df, thresholds)
        .groupBy(*PEER_GROUP_KEYS)
        .agg(count("*").alias("anomalous_rows"))
    )
    return baselines_df.join(outlier_counts_df, list(PEER_GROUP_KEYS), "left").fillna(
        {"anomalous_rows": 0}
    )


def find_volume_outliers(
    bronze_df: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the volume outliers with their signed z-scores."""
    baselines_df = compute_volume_baselines(
        filter_valid_rows(validate_rows(bronze_df, thresholds))
    )
    return _filter_outliers(bronze_df, baselines_df, thresholds).select(
        "_run_date", *MEASUREMENT_KEY, "data_volume_mb", "z_score"
    )


def compare_thresholds(
    bronze_df: DataFrame, scenarios: Mapping[str, Thresholds] = WHAT_IF_SETTINGS
) -> DataFrame:
    """Evaluate every upload under each named scenario. Each scenario has its own columns, so all share two scans."""
    indexed_thresholds = list(enumerate(scenarios.values()))
    volume_cols = {
        f"volume_{i}": when(violated_rules(thresholds) == "", col("data_volume_mb"))
        for i, thresholds in indexed_thresholds
    }
    volumes_df = (
        evaluate_once(cast_numeric_columns(bronze_df), **volume_cols)
        .select(*PEER_GROUP_KEYS, *volume_cols)
        .fillna({"region": ""})
    )

    stat_cols = [
        stat.alias(f"{name}_{i}")
        for i, _ in indexed_thresholds
        for name, stat in zip(
            ("mu", "sigma"), mean_and_stddev(col(f"volume_{i}")), strict=True
        )
    ]
    baselines_df = volumes_df.groupBy(*PEER_GROUP_KEYS).agg(
        count("*").alias("row_count"), *stat_cols
    )

    def build_outcome(scenario: str, i: int, thresholds: Thresholds) -> Column:
        rejected_count = count_if(isnull(f"volume_{i}"))
        score = z_score(col(f"volume_{i}"), col(f"mu_{i}"), col(f"sigma_{i}"))
        return struct(
            lit(scenario).alias("setting"),
            "_run_date",
            count("*").alias("total_rows"),
            rejected_count.alias("rejected_rows"),
            (rejected_count / count("*") <= thresholds.max_rejected_fraction).alias(
                "gate_passed"
            ),
            count_if(F.abs(score) > thresholds.anomaly_zscore_threshold).alias(
                "anomalous_rows"
            ),
        )

    outcomes = array(
        [
            build_outcome(scenario, i, thresholds)
            for i, (scenario, thresholds) in enumerate(scenarios.items())
        ]
    )
    uploads_df = (
        join_summary(volumes_df, baselines_df, PEER_GROUP_KEYS)
        .groupBy("_run_date")
        .agg(outcomes.alias("outcomes"))
    )
    return uploads_df.select(inline("outcomes"))


def _filter_outliers(
    bronze_df: DataFrame, baselines_df: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Return valid rows beyond the z-score threshold. Fields other than volume are parsed only for the few outliers."""
    volumes_df = evaluate_once(
        bronze_df.withColumn("volume_text", col("data_volume_mb")),
        data_volume_mb=parse_double(col("data_volume_mb")),
    )
    candidates_df = score_volumes(volumes_df, baselines_df).filter(
        is_outlier(thresholds.anomaly_zscore_threshold)
    )
    return filter_valid_rows(
        validate_rows(
            candidates_df.withColumn("data_volume_mb", col("volume_text")), thresholds
        )
    )
