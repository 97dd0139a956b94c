"""Low-cost approximations of the exact counts and ranks, with known error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventfeat.functions.times import month_start
from eventfeat.operators.reshape import union_labelled
from eventfeat.operators.sketches import (
    estimate_distinct_counts,
    approx_heavy_hitters,
    estimate_percentiles,
)
from eventfeat.sources.inputs import InputCatalog, read_table
from eventfeat.sources.schemas import (
    CLICKS,
    EVENT_TIME_COLUMNS,
    LOAN_SUMS,
    LOANS,
    ORDERS,
    USERS,
)

MONEY_COLUMNS = {
    USERS: ("credit_limit",),
    LOANS: ("loan_amount",),
    ORDERS: ("price", "discount"),
    LOAN_SUMS: ("loan_sum",),
}
HEAVY_CLICK_SHARE = 0.001


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per event table, by month (e.g. `2016-08`) and overall (`all`)."""
    inputs = InputCatalog(spark, data_dir)
    counts = {
        table: estimate_distinct_counts(
            inputs.table(table), "uid", month_start(time_col)
        )
        for table, time_col in EVENT_TIME_COLUMNS.items()
    }
    period_expr = "if(is_total, 'all', date_format(part, 'yyyy-MM'))"
    return (
        union_labelled(counts, "table_name")
        .selectExpr(
            "table_name",
            f"{period_expr} AS period",
            "row_count",
            "estimate AS approx_users",
        )
        .filter("period IS NOT NULL")
    )


def approx_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles 1 to 99 of the masked monetary columns."""
    inputs = InputCatalog(spark, data_dir)
    return estimate_percentiles(
        [
            inputs.table(table).select(*columns)
            for table, columns in MONEY_COLUMNS.items()
        ]
    )


def approx_heavy_clickers(
    spark: SparkSession, data_dir: str, share: float = HEAVY_CLICK_SHARE
) -> DataFrame:
    """Find users, such as bots, estimated to exceed `share` of all clicks (0.1% by default)."""
    heavy_hitters = approx_heavy_hitters(
        read_table(spark, data_dir, CLICKS), "uid", share
    )
    return heavy_hitters.withColumnsRenamed(
        {"estimate": "approx_clicks", "total": "total_clicks"}
    )
