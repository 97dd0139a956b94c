"""Summary statistics with exact quantiles.

Spark's exact `percentile` and `median` hold all distinct values of a group in one task's memory.
These operators find the same values by position, using a distributed sort that can spill to disk.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from eventfeat.functions import Sql, literal, named
from eventfeat.operators.hot_keys import BLOCK_ROWS, split_hot_keys
from eventfeat.operators.ranking import compute_sorted_runs
from eventfeat.operators.reshape import create_literal_table

GROUP_STATS = ("min", "max", "mean", "std", "count", "sum", "median")
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def large_group_stats(
    df: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute count, sum, mean, min, max, sample std and `quantiles` of non-null values per group.

    A group may span the entire table, but the caller must bound the number of groups because one
    row per group is broadcast. The input is scanned once, and all statistics are derived from its
    value counts. Quantiles use linear interpolation.
    """
    runs = compute_sorted_runs(df.filter(f"{value} IS NOT NULL"), keys, [value])
    # A struct join key is null-safe, so groups with a null key still match their totals.
    runs = runs.selectExpr("*", f"struct({', '.join(keys)}) AS group_id")
    totals = runs.groupBy("group_id").agg(
        *named(count="sum(copies)", sum=f"sum({value} * copies)")
    )
    agg_exprs = named(
        {
            name: _quantile_expr(value, probability)
            for name, probability in quantiles.items()
        },
        mean="sum / count",
        min=f"min({value})",
        max=f"max({value})",
        std=f"sqrt(try_divide(sum(copies * pow({value} - sum / count, 2)), count - 1))",
    )
    return (
        runs.join(broadcast(totals), "group_id")
        .groupBy(*keys, "count", "sum")
        .agg(*agg_exprs)
    )


def describe(df: DataFrame, series: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample std, min, max and exact quartiles per series of long-format data.

    Every name in `series` gets a row. An empty series has `n` = 0 and nulls for the other stats.
    """
    series_df = create_literal_table(
        df.sparkSession, "series string", [(name,) for name in series]
    )
    stats = large_group_stats(df, ["series"], "value", QUARTILES)
    return series_df.join(stats, "series", "left").selectExpr(
        "series",
        "coalesce(count, 0) AS n",
        "mean",
        "std",
        "min AS min_value",
        *QUARTILES,
        "max AS max_value",
    )


def exact_group_stats(
    df: DataFrame, key: str, subgroup: str, value: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Compute `GROUP_STATS` of the non-null values per `key` and `subgroup`.

    Intended for a high-cardinality key and a small, fixed set of subgroups. Regular keys are
    shuffled once, by `key` alone, so downstream per-key steps need no further shuffle. Hot keys are
    bounded in number and use `large_group_stats`. `std` is null for groups with a single value.
    """
    non_null_df = df.select(key, subgroup, value).filter(f"{value} IS NOT NULL")
    regular_df, hot_df = split_hot_keys(non_null_df, key, block_rows)
    window = f"PARTITION BY {key}, {subgroup} ORDER BY {value}"
    full_window = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    agg_exprs = named(
        min=f"min({value})",
        max=f"max({value})",
        mean=f"avg({value})",
        std=f"stddev_samp({value})",
        count="count(*)",
        sum=f"sum({value})",
        median=f"avg(if(2 * place - size IN (0, 1, 2), {value}, NULL))",
    )
    rank_exprs = named(
        place=f"row_number() OVER ({window})", size=f"count(*) OVER ({full_window})"
    )
    stats = (
        regular_df.repartition(key)
        .select("*", *rank_exprs)
        .groupBy(key, subgroup)
        .agg(*agg_exprs)
    )
    if hot_df is None:
        return stats
    return stats.unionByName(
        large_group_stats(hot_df, [key, subgroup], value, {"median": 0.5})
    )


def _quantile_expr(value: str, probability: float) -> Sql:
    """Build an aggregate expression for a linearly interpolated quantile over sorted runs.

    The value at a position comes from the last run that starts at or before it.
    """
    position = f"({literal(probability)} * (count - 1))"
    lower = f"max(if(before <= floor({position}), {value}, NULL))"
    upper = f"max(if(before <= ceil({position}), {value}, NULL))"
    return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"
