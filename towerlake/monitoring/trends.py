"""Trends in validation events, used to detect degrading data quality before it fails a run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from towerlake.functions.numbers import fraction_exceeds
from towerlake.operators.series import explode_trailing_window


def compute_rejected_fractions(events: DataFrame) -> DataFrame:
    """Compute daily and trailing 7-day and 28-day rejected fractions, using only each run's latest attempt."""
    row_check_events = events.filter(
        (col("check_name") == "row_checks")
        & (col("total_rows") > 0)
        & isnotnull("rejected_rows")
    )
    latest = F.max(struct("logged_at", "line_id", "rejected_rows", "total_rows")).alias(
        "latest"
    )
    runs = (
        row_check_events.groupBy("run_date").agg(latest).select("run_date", "latest.*")
    )
    sums_1d, sums_7d, sums_28d = (
        _trailing_sums("rejected_rows", "total_rows", 0, days - 1)
        for days in (1, 7, 28)
    )
    grouped = explode_trailing_window(runs, "run_date", 27).groupBy("run_date")
    return grouped.agg(
        sums_1d[1].alias("total_rows"),
        sums_1d[0].alias("rejected_rows"),
        try_divide(*sums_1d).alias("rejected_fraction"),
        try_divide(*sums_7d).alias("fraction_7d"),
        try_divide(*sums_28d).alias("fraction_28d"),
        fraction_exceeds(sums_7d, sums_28d).alias("rising"),
    ).filter(isnotnull("total_rows"))


def compute_warning_rates(events: DataFrame, spike_factor: int = 2) -> DataFrame:
    """Compute each run's warning rate and flag it if above ``spike_factor`` times that of the previous 7 days.

    Duplicate log lines are counted once; events from retries are counted separately.
    """
    check_results = events.filter(col("status").isin("PASS", "WARN", "FAIL"))
    runs = (
        check_results.select("run_date", "status", "line_text")
        .distinct()
        .groupBy("run_date")
        .agg(
            count_if(col("status") == "WARN").alias("warnings"),
            count("*").alias("checks"),
        )
    )
    current = _trailing_sums("warnings", "checks", 0, 0)
    baseline = _trailing_sums("warnings", "checks", 1, 7)
    is_spike = fraction_exceeds(current, (baseline[0] * spike_factor, baseline[1]))
    grouped = explode_trailing_window(runs, "run_date", 7).groupBy("run_date")
    return grouped.agg(
        current[1].alias("check_events"),
        current[0].alias("warn_events"),
        try_divide(*current).alias("warn_rate"),
        try_divide(*baseline).alias("baseline_rate"),
        coalesce(is_spike, lit(False)).alias("is_spike"),
    ).filter(isnotnull("check_events"))


def _trailing_sums(
    numerator_col: str, denominator_col: str, min_age: int, max_age: int
) -> tuple[Column, Column]:
    """Return aggregates that sum a rate's numerator and denominator over an inclusive range of ages in days."""
    in_window = col("age").between(min_age, max_age)
    return F.sum(when(in_window, col(numerator_col))), F.sum(
        when(in_window, col(denominator_col))
    )
