"""Compare sketch estimates and samples with exact results from pandas."""

from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, length, lit, sequence

from tests.builders import RAW_SCHEMA, make_dataframe, make_raw_row, collect_sorted_rows
from tests.comparison import run_sql
from towerlake.analytics import dashboard
from towerlake.analytics import queries as analytics
from towerlake.definitions import load_definition
from towerlake.quality import queries as quality
from towerlake.quality.towers import find_heavy_hitters
from towerlake.quality.values import sample_rejects


def group_by_period(snapshot: str) -> pd.api.typing.DataFrameGroupBy:
    """Group silver rows by grain, period start and region, including an all-regions rollup."""
    silver_pdf = pd.read_parquet(f"{snapshot}/silver_rows.parquet")
    with_rollup_pdf = pd.concat(
        [silver_pdf, silver_pdf.assign(region="")], ignore_index=True
    )
    dates = pd.to_datetime(with_rollup_pdf.event_date)
    period_starts = {
        grain: dates.dt.to_period(grain[0].upper()).dt.start_time.dt.date
        for grain in ("day", "week", "month")
    }
    all_grains_pdf = pd.concat(
        with_rollup_pdf.assign(grain=grain, period_start=start)
        for grain, start in period_starts.items()
    )
    return all_grains_pdf.groupby(["grain", "period_start", "region"])


def test_tower_estimates_cover_every_period(spark, either_snapshot):
    exact_counts = group_by_period(either_snapshot).tower_id.agg(["size", "nunique"])
    estimates = collect_sorted_rows(
        analytics.approx_active_towers(spark, either_snapshot)
    )
    assert [row[:3] for row in estimates] == sorted(exact_counts.index)
    for *group_key, count, estimate in estimates:
        assert count == exact_counts["size"][tuple(group_key)]
        assert estimate == pytest.approx(
            exact_counts["nunique"][tuple(group_key)], rel=0.05
        )


def test_tower_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    df = spark.range(600_000).selectExpr(
        "id % 200000 AS tower_id",
        "'Alder' AS region",
        "DATE'2024-05-01' AS event_date",
        "int(id % 7) AS event_hour",
    )
    sketches_df = dashboard.build_tower_sketches(df)
    assert sketches_df.agg(F.max(length("towers"))).first()[0] < 17_000
    for (estimate,) in collect_sorted_rows(
        dashboard.estimate_active_towers(sketches_df), "active_towers_estimate"
    ):
        assert estimate == pytest.approx(200_000, rel=0.03)


def test_volume_quantiles_are_within_rank_error(spark, either_snapshot):
    weekly_volumes = {
        key[1:]: group.data_volume_mb
        for key, group in group_by_period(either_snapshot)
        if key[0] == "week"
    }
    estimates = collect_sorted_rows(
        analytics.approx_volume_quantiles(spark, either_snapshot)
    )
    assert [row[:2] for row in estimates] == sorted(weekly_volumes)
    for week, region, count, *values in estimates:
        volumes = weekly_volumes[week, region]
        assert count == len(volumes) and values == sorted(values)
        for quantile, value in zip((0.5, 0.95, 0.99), values, strict=True):
            assert (volumes < value).sum() <= (quantile + 0.002) * count + 1
            assert (volumes <= value).sum() >= (quantile - 0.002) * count - 1


def test_heavy_hitters_match_exact_counts(spark, either_snapshot):
    bronze_pdf = pd.read_parquet(f"{either_snapshot}/bronze_rows.parquet")
    upload_sizes = Counter(bronze_pdf["_run_date"])
    tower_counts = Counter(
        zip(bronze_pdf["_run_date"], bronze_pdf.tower_id, strict=True)
    )
    estimates = collect_sorted_rows(
        quality.approx_heavy_reporters(spark, either_snapshot)
    )
    heavy_hitters = {
        (run_date, tower)
        for (run_date, tower), count in tower_counts.items()
        if tower is not None and count >= upload_sizes[run_date] / 50
    }
    assert heavy_hitters <= {row[:2] for row in estimates}
    for run_date, tower, estimate, total_rows in estimates:
        assert (
            total_rows == upload_sizes[run_date]
            and tower_counts[run_date, tower] >= total_rows / 100
        )
        assert estimate == pytest.approx(
            tower_counts[run_date, tower], abs=total_rows / 200
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    tower_id_expr = "CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 150 IN (1, 2, 4) THEN 'fiftieth' ELSE string(id) END"
    df = spark.range(300_000).selectExpr(
        "'20240501' AS _run_date", f"{tower_id_expr} AS tower_id"
    )
    heavy_hitters = dict(
        collect_sorted_rows(find_heavy_hitters(df), "tower_id", "estimated_rows")
    )
    assert heavy_hitters == pytest.approx(
        {"third": 100_000, "fiftieth": 6_000}, abs=1_500
    )


def test_sample_has_up_to_twenty_rejected_rows_per_reason(spark, either_snapshot):
    rejected = run_sql(
        either_snapshot,
        f"""WITH raw AS (FROM bronze_rows)
            SELECT reason, tower_id, region, "timestamp", signal_strength, data_volume_mb, _run_date
            FROM ({load_definition("checked_rows")}) WHERE reason <> ''""",
    )
    reason_counts = Counter(rejected["reason"].to_pylist())
    sample = collect_sorted_rows(
        quality.quarantine_inspection_sample(spark, either_snapshot)
    )
    expected_ranks = [
        (reason, n + 1, count)
        for reason, count in sorted(reason_counts.items())
        for n in range(min(count, 20))
    ]
    assert [row[:3] for row in sample] == expected_ranks
    assert Counter((row[0], *row[3:]) for row in sample) <= Counter(
        tuple(row.values()) for row in rejected.to_pylist()
    )


def test_sampling_is_unbiased_for_duplicates_and_deterministic_per_seed(spark):
    # In each of 300 groups, half of the rows are duplicates of a single row.
    group_df = make_dataframe(
        spark, [make_raw_row(tower=max(n, 0)) for n in range(-29, 31)], RAW_SCHEMA
    )
    rejected_df = group_df.withColumn("_dq_reason", explode(sequence(lit(1), lit(300))))
    sample = collect_sorted_rows(sample_rejects(rejected_df, size=10))
    assert sum(row[3] == "0" for row in sample) / len(sample) == pytest.approx(
        0.5, abs=0.03
    )
    assert (
        collect_sorted_rows(sample_rejects(rejected_df.repartition(5), size=10))
        == sample
    )
    assert collect_sorted_rows(sample_rejects(rejected_df, size=10, seed=1)) != sample
