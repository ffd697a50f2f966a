"""Decomposition of signal strength into tower and regional effects.

Each reading is modelled as a level for its region and day plus an offset for its tower, fitted by least squares
with a unit ridge penalty on the offsets. Given the levels, a tower's offset is sum(residuals) / (count + 1).
Substituting this leaves a linear system in the levels alone, which is solved by matrix-free preconditioned
conjugate gradients. Towers and levels both stay in DataFrames; only a few aggregates are collected to the
driver per iteration.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, sqrt, when

from towerlake.operators.skew import Join, choose_join_strategy
from towerlake.schemas import DAILY_GRAIN
from towerlake.sources.scratch import checkpoint

MAX_ITERATIONS = 1_000


def estimate_tower_offsets(silver: DataFrame, tolerance_db: float = 0.04) -> DataFrame:
    """Estimate each tower's offset from the regional signal level to within ``tolerance_db``; negative is weaker."""
    readings = (
        silver.groupBy("tower_id", *DAILY_GRAIN)
        .agg(count("*").alias("rows"), avg("signal_strength").alias("signal"))
        .withColumn("pull", col("rows") / (_tower_sum(col("rows")) + 1))
        .persist()
    )
    try:
        system = checkpoint(_build_initial_system(readings))
        join = choose_join_strategy(system, DAILY_GRAIN)
        levels = _solve(readings, system, join, tolerance_db)
        tower_offsets = checkpoint(
            join(readings, levels)
            .groupBy("tower_id")
            .agg(
                F.sum("rows").alias("measurement_count"),
                (F.sum(col("rows") * col("signal")) / F.sum("rows")).alias(
                    "mean_signal_strength"
                ),
                F.sum(col("pull") * (col("signal") - col("level"))).alias(
                    "signal_offset_db"
                ),
            )
        )
    finally:
        readings.unpersist()
    return tower_offsets


def _tower_sum(value: Column) -> Column:
    return F.sum(value).over(Window.partitionBy("tower_id"))


def _region_sum(value: Column) -> Column:
    return F.sum(value).over(Window.partitionBy("region"))


def _subtract_tower_offset(value: Column) -> Column:
    """Subtract the tower's fitted offset from ``value`` and weight the result by the reading's row count."""
    return col("rows") * (value - _tower_sum(col("pull") * value))


def _apply_preconditioner(value: Column) -> Column:
    """Apply a Jacobi (diagonal) preconditioner plus a coarse correction per region.

    Most towers stay in one region, so a region-wide shift in levels would otherwise be the slowest to converge.
    """
    return value / col("diagonal") + _region_sum(value) / col("region_diagonal")


def _build_initial_system(readings: DataFrame) -> DataFrame:
    """Build the solver state for each region and day, initialising every level to the global mean."""
    global_mean = readings.agg(
        F.sum(col("rows") * col("signal")) / F.sum("rows")
    ).first()[0]
    level = lit(global_mean).cast("double")
    residuals = readings.withColumns(
        {
            "unexplained": _subtract_tower_offset(col("signal") - level),
            "region_pull": F.sum("pull").over(Window.partitionBy("tower_id", "region")),
        }
    )
    system = residuals.groupBy(*DAILY_GRAIN).agg(
        count("*").alias("row_count"),
        F.sum(col("rows") * (1 - col("pull"))).alias("diagonal"),
        F.sum(col("rows") * (1 - col("region_pull"))).alias("region_diagonal"),
        F.sum("pull").alias("row_sum"),
        level.alias("level"),
        F.sum("unexplained").alias("residual"),
    )
    return (
        system.withColumn("region_diagonal", _region_sum(col("region_diagonal")))
        .withColumn("scaled_residual", _apply_preconditioner(col("residual")))
        .withColumn("direction", col("scaled_residual"))
    )


def _offset_error_bound() -> Column:
    """Return an aggregate expression that bounds the error of any offset, as the sum of two bounds.

    The matrix has positive row sums and no positive off-diagonal entries. The error of a level is therefore at most
    max(|residual| / row_sum), and the ridge penalty limits the error of an offset to
    sqrt(sum(residual^2 / row_sum)). The first bound is tight for large row sums, the second for small ones.
    """
    residual = col("residual")
    row_sum = col("row_sum")
    large_sum_bound = F.max(
        when(row_sum >= 1, F.abs(residual) / row_sum).otherwise(0.0)
    )
    small_sum_bound = sqrt(
        F.sum(when(row_sum < 1, residual * residual / row_sum).otherwise(0.0))
    )
    return large_sum_bound + small_sum_bound


def _solve(
    readings: DataFrame, system: DataFrame, join: Join, tolerance: float
) -> DataFrame:
    """Update the levels until the offset error bound is within ``tolerance``. Each iteration scans readings once."""
    residual = col("residual")
    direction = col("direction")
    product = col("product")
    scaled_residual = col("scaled_residual")
    scaled_product = col("scaled_product")
    agg_exprs = [
        _offset_error_bound().alias("error_bound"),
        F.sum(direction * product).alias("curvature"),
        F.sum(residual * scaled_residual).alias("norm"),
        F.sum(residual * scaled_product).alias("cross"),
        F.sum(product * scaled_product).alias("product_norm"),
    ]
    for _ in range(MAX_ITERATIONS):
        partial_products = join(readings, system).withColumn(
            "product", _subtract_tower_offset(direction)
        )
        products = partial_products.groupBy(system.columns).agg(
            F.sum(product).alias("product")
        )
        system = checkpoint(
            products.withColumn("scaled_product", _apply_preconditioner(product))
        )
        totals = system.agg(*agg_exprs).first()
        if totals.error_bound is None or totals.error_bound <= tolerance:
            return system.select(*DAILY_GRAIN, "row_count", "level")
        step = totals.norm / totals.curvature
        next_norm = (
            totals.norm - 2 * step * totals.cross + step**2 * totals.product_norm
        )
        next_scaled_residual = scaled_residual - step * scaled_product
        system = system.withColumns(
            {
                "level": col("level") + step * direction,
                "residual": residual - step * product,
                "scaled_residual": next_scaled_residual,
                "direction": next_scaled_residual
                + max(next_norm, 0.0) / totals.norm * direction,
            }
        ).drop("product", "scaled_product")
    raise ArithmeticError(
        f"the signal levels did not converge in {MAX_ITERATIONS} steps"
    )
