"""Tests for type casting and row-level validation rules. The corrupt values are synthetic test data."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.builders import (
    MAY_1,
    RAW_SCHEMA,
    make_dataframe,
    make_raw_row,
    collect_sorted_rows,
)
from towerlake import Thresholds
from towerlake.functions.dates import MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS
from towerlake.operators.row_rules import (
    validate_rows,
    rejected_rows,
    filter_valid_rows,
)

INVALID_VALUES_BY_RULE = {
    "tower_id_not_castable": (
        "tower",
        ["7.0", "1e3", "2147483648", "T-4", "", " ", "\uff17", "7\x00", "\x1c7", "+"],
    ),
    "tower_id_null": ("tower", [None]),
    "region_null": ("region", [None, "", "   "]),
    "timestamp_invalid": (
        "time",
        [
            None,
            "noon",
            "1.5",
            MAY_1 * 1000,
            MIN_EPOCH_SECONDS - 1,
            MAX_EPOCH_SECONDS + 1,
            2**63 - 1,
        ],
    ),
    "signal_strength_null": (
        "signal",
        [None, "", "weak", "-70,5", "-70 dBm", "-70d", "-0x1p6", "nan"],
    ),
    "signal_strength_out_of_range": (
        "signal",
        ["-120.1", "-29.9", "70", "NaN", "-Infinity"],
    ),
    "data_volume_null": (
        "volume",
        [None, "lots", "NaN", "Infinity", "+Infinity", "1e999", "inf", "1f", "."],
    ),
    "data_volume_negative": ("volume", ["-0.01", "-Infinity"]),
}
VALID_VALUES = {
    "tower": ["007", "+7", " 7\t", "-2147483648"],
    "region": ["\t", "\N{NO-BREAK SPACE}", "null"],
    "time": [0, -1, MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS],
    "signal": ["-120", "-30", "-8.5e1", " -70. "],
    "volume": ["0", "-0.0", ".5", "1E3"],
}


def test_each_value_gets_expected_dq_reason(spark):
    cases = [
        (reason, make_raw_row(**{field: value}, file=f"{field}={value!r}"))
        for reason, (field, values) in [
            *INVALID_VALUES_BY_RULE.items(),
            *(("", case) for case in VALID_VALUES.items()),
        ]
        for value in values
    ]
    validated_df = validate_rows(
        make_dataframe(spark, (row for _, row in cases), RAW_SCHEMA)
    )
    assert dict(collect_sorted_rows(validated_df, "_source_file", "_dq_reason")) == {
        row["_source_file"]: reason for reason, row in cases
    }


def test_dq_reason_lists_all_failed_rules_in_order(spark):
    validated_df = validate_rows(
        make_dataframe(spark, [make_raw_row(None, None, None, None, None)], RAW_SCHEMA)
    )
    expected = "tower_id_null,region_null,timestamp_invalid,signal_strength_null,data_volume_null"
    assert collect_sorted_rows(validated_df, "_dq_reason") == [(expected,)]


def test_valid_rows_are_cast_and_rejected_rows_keep_raw_values(spark):
    validated_df = validate_rows(
        make_dataframe(
            spark,
            [
                make_raw_row(" 007", " Alder", volume="1e1"),
                *[make_raw_row(" 007", signal=" +5 ")] * 2,
            ],
            RAW_SCHEMA,
        )
    )
    assert collect_sorted_rows(
        filter_valid_rows(validated_df), "tower_id", "region", "data_volume_mb"
    ) == [(7, " Alder", 10.0)]
    assert "_dq_reason" not in filter_valid_rows(validated_df).columns
    assert (
        collect_sorted_rows(rejected_rows(validated_df), "tower_id", "signal_strength")
        == [(" 007", " +5 ")] * 2
    )


def test_validation_uses_configured_thresholds(spark):
    raw_df = make_dataframe(spark, [make_raw_row(signal=-125, volume=4.9)], RAW_SCHEMA)
    validated_df = validate_rows(
        raw_df, Thresholds(signal_strength_min=-130, data_volume_min=5)
    )
    assert collect_sorted_rows(validated_df, "_dq_reason") == [
        ("data_volume_negative",)
    ]


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.text("0123456789" * 2 + "+-.eEdfxp, \t\n\x0b\x00\x1f\x7f", max_size=6),
        min_size=400,
        max_size=400,
    )
)
def test_numeric_casts_match_strict_parser(spark, raw_values):
    def parse_int(text: str) -> int | None:
        return int(text) if re.fullmatch(r"\s*[+-]?\d+\s*", text, re.ASCII) else None

    def parse_float(text: str) -> float | None:
        numeric_match = re.fullmatch(
            r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text, re.ASCII
        )
        return float(text) if numeric_match and math.isfinite(float(text)) else None

    validated_df = validate_rows(
        make_dataframe(
            spark,
            [make_raw_row(tower=text, volume=text, region=text) for text in raw_values],
            RAW_SCHEMA,
        )
    )
    expected = [
        (text, parse_int(text), parse_float(text)) for text in sorted(raw_values)
    ]
    assert (
        collect_sorted_rows(validated_df, "region", "tower_id", "data_volume_mb")
        == expected
    )
