"""Type casting and row-level validation rules for raw rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, struct, trim, when

from towerlake.functions.dates import valid_epoch_or_null
from towerlake.functions.numbers import finite_or_null, parse_integer, parse_double
from towerlake.functions.uploads import is_blank
from towerlake.operators.projection import evaluate_once
from towerlake.schemas import FEED_COLUMNS
from towerlake.settings import Thresholds


def cast_numeric_columns(raw_df: DataFrame) -> DataFrame:
    """Cast the numeric feed columns, using null for unparseable values. ``_raw`` keeps the original strings."""
    return evaluate_once(
        raw_df.withColumn("_raw", struct(*FEED_COLUMNS)),
        tower_id=parse_integer(col("tower_id"), "int"),
        unix_timestamp=parse_integer(col("timestamp"), "bigint"),
        signal_strength=parse_double(col("signal_strength")),
        data_volume_mb=parse_double(col("data_volume_mb")),
    ).drop("timestamp")


def violated_rules(
    thresholds: Thresholds, delivered_tower: str = "_raw.tower_id"
) -> Column:
    """Return the comma-separated names of the rules a typed row violates, or an empty string if it is valid.

    ``delivered_tower`` names the tower ID column before casting, to distinguish unparseable IDs from missing ones.
    """
    signal = col("signal_strength")
    volume = col("data_volume_mb")
    has_tower = col(delivered_tower).isNotNull()
    signal_in_range = signal.between(
        thresholds.signal_strength_min, thresholds.signal_strength_max
    )
    return concat_ws(
        ",",
        when(has_tower & isnull("tower_id"), "tower_id_not_castable"),
        when(~has_tower, "tower_id_null"),
        when(is_blank(col("region")), "region_null"),
        when(valid_epoch_or_null(col("unix_timestamp")).isNull(), "timestamp_invalid"),
        when(signal.isNull(), "signal_strength_null"),
        when(~signal_in_range, "signal_strength_out_of_range"),
        when(volume.isNull() | (volume >= float("inf")), "data_volume_null"),
        when(volume < thresholds.data_volume_min, "data_volume_negative"),
    )


def validate_rows(
    raw_df: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Cast each row and list its rule violations in ``_dq_reason``. Invalid values never raise an error.

    Non-finite measures and out-of-range timestamps become null, so they cannot corrupt a sum
    or overflow a date downstream.
    """
    return cast_numeric_columns(raw_df).withColumns(
        {
            "_dq_reason": violated_rules(thresholds),
            "unix_timestamp": valid_epoch_or_null(col("unix_timestamp")),
            "signal_strength": finite_or_null(col("signal_strength")),
            "data_volume_mb": finite_or_null(col("data_volume_mb")),
        }
    )


def is_valid() -> Column:
    """Return whether a checked row has no rule violations."""
    return col("_dq_reason") == ""


def filter_valid_rows(checked_df: DataFrame) -> DataFrame:
    """Return the typed rows that pass all rules. The region is not yet trimmed."""
    return checked_df.filter(is_valid()).drop("_raw", "_dq_reason")


def rejected_rows(checked_df: DataFrame) -> DataFrame:
    """Return the invalid rows with their raw values, lineage columns and rejection reasons."""
    return checked_df.filter(~is_valid()).select(
        "_raw.*", "_source_file", "_ingested_at", "_run_date", "_dq_reason"
    )


def trim_regions(df: DataFrame) -> DataFrame:
    """Trim spaces from ``region``. Checks compare the raw value; keys and reports use the trimmed one."""
    return df.withColumn("region", trim("region"))
