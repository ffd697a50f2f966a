"""Joins, rankings and running totals that handle data skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    octet_length,
    row_number,
)

from towerlake.sources.scratch import checkpoint

BROADCAST_BYTES = 32 * 2**20
HOT_GROUPS = 20_000

Join = Callable[[DataFrame, DataFrame], DataFrame]


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], weight: str = "row_count"
) -> DataFrame:
    """Inner-join a one-row-per-group ``summary`` to ``rows``. ``weight`` names the column holding the group size."""
    summary = checkpoint(summary)
    return choose_join_strategy(summary, keys, weight)(rows, summary)


def choose_join_strategy(
    summary: DataFrame, keys: Sequence[str], weight: str = "row_count"
) -> Join:
    """Return a skew-safe join function based on the size of a materialized summary with no nested columns.

    A small summary is broadcast to avoid a shuffle. For a larger one, only the hot groups with more than
    1 / ``HOT_GROUPS`` of the total weight are broadcast, which caps their number at ``HOT_GROUPS``.
    Only the rows of the remaining groups are shuffled.
    """
    keys = list(keys)
    size_bytes, total_weight = summary.agg(
        _estimate_size_bytes(summary), F.sum(weight)
    ).first()

    def broadcast_all(rows: DataFrame, groups: DataFrame) -> DataFrame:
        return rows.join(broadcast(groups), keys)

    def broadcast_hot_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
        is_hot = col(weight) > total_weight / HOT_GROUPS
        hot_groups = broadcast(groups.filter(is_hot))
        merge_joined = rows.join(hot_groups, keys, "left_anti").join(
            groups.filter(~is_hot).hint("merge"), keys
        )
        return rows.join(hot_groups, keys).unionByName(merge_joined)

    return broadcast_all if size_bytes <= BROADCAST_BYTES else broadcast_hot_groups


def split_by_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], weight: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those matching the materialized ``groups`` and the rest, joined as in ``choose_join_strategy``."""
    keys = list(keys)
    size_bytes, total_weight = groups.agg(
        _estimate_size_bytes(groups.select(keys)), F.sum(weight)
    ).first()
    if size_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(groups), keys, "left_semi"), rows.join(
            broadcast(groups), keys, "left_anti"
        )
    hot_groups = broadcast(groups.filter(col(weight) > total_weight / HOT_GROUPS))
    merge_groups = groups.hint("merge")
    remaining_df = rows.join(hot_groups, keys, "left_anti")
    matched_df = rows.join(hot_groups, keys, "left_semi").unionByName(
        remaining_df.join(merge_groups, keys, "left_semi")
    )
    return matched_df, remaining_df.join(merge_groups, keys, "left_anti")


def prefilter_rows(
    rows: DataFrame, lookup_df: DataFrame, *key_exprs: Column
) -> DataFrame:
    """Prefilter ``rows`` with a broadcast semi-join against ``lookup_df``, without shuffling them.

    ``key_exprs`` go from fine to coarse. The first whose distinct values in ``lookup_df`` fit in a broadcast is used.
    """
    for key_expr in key_exprs:
        distinct_keys = checkpoint(
            lookup_df.select(key_expr.alias("wanted_trait")).distinct()
        )
        if fits_broadcast(distinct_keys):
            return rows.join(
                broadcast(distinct_keys), key_expr == col("wanted_trait"), "left_semi"
            )
    return rows


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame with no nested columns is estimated to fit within ``BROADCAST_BYTES``."""
    return df.agg(_estimate_size_bytes(df)).first()[0] <= BROADCAST_BYTES


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence, limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies limits of up to 1000 before the shuffle, so each task emits at most ``limit`` rows per group.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= limit
    )


def add_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], level: str, count: str
) -> DataFrame:
    """Add ``at_or_below``, the running sum of ``count`` by ``level`` within each group, and the group's ``total``.

    To avoid sorting a whole group in one task, running sums are computed within unit-width buckets of ``level``
    and then offset by the totals of the lower buckets.
    """
    bucketed_df = histogram.withColumn("band", floor(level))
    group_window = Window.partitionBy(*keys)
    bucket_totals = bucketed_df.groupBy(*keys, "band").agg(
        F.sum(count).alias("in_band")
    )
    offsets = bucket_totals.select(
        *keys,
        "band",
        (F.sum("in_band").over(group_window.orderBy("band")) - col("in_band")).alias(
            "in_lower_bands"
        ),
        F.sum("in_band").over(group_window).alias("total"),
    )
    bucket_running_sum = F.sum(count).over(
        Window.partitionBy(*keys, "band").orderBy(level)
    )
    return (
        bucketed_df.join(offsets, [*keys, "band"])
        .withColumn("at_or_below", col("in_lower_bands") + bucket_running_sum)
        .drop("band", "in_lower_bands")
    )


def _estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate that estimates the DataFrame's in-memory size, erring on the high side."""
    string_sizes = [
        coalesce(octet_length(name), lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    return coalesce(F.sum(sum(string_sizes, lit(16 * len(df.columns)))), lit(0))
