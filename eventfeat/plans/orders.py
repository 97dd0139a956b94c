"""Order table jobs: net payments, spend by lookback band and category, and feature groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventfeat.features import orders, select_feature_groups
from eventfeat.functions import named
from eventfeat.functions.times import days_until, month_start
from eventfeat.operators.bands import band_stats
from eventfeat.operators.statistics import GROUP_STATS
from eventfeat.snapshot import DEFAULT_SNAPSHOT, Snapshot
from eventfeat.sources.inputs import read_table
from eventfeat.sources.schemas import ORDERS


def order_net_payment(
    spark: SparkSession, data_dir: str, snapshot: Snapshot = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Return order lines in the history window with decoded amounts and net payment."""
    return orders.get_order_history(
        read_table(spark, data_dir, ORDERS, snapshot), snapshot
    )


def order_totals(
    spark: SparkSession, data_dir: str, snapshot: Snapshot = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Compute each buyer's total spend and their recency-weighted purchase count and spend."""
    return select_feature_groups(
        _build_order_summary(spark, data_dir, snapshot), orders.totals()
    )


def order_month_stats(
    spark: SparkSession, data_dir: str, snapshot: Snapshot = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Compute statistics of each buyer's monthly spend, excluding months without orders."""
    return select_feature_groups(
        _build_order_summary(spark, data_dir, snapshot), orders.month_stats(snapshot)
    )


def discount_ratio(
    spark: SparkSession, data_dir: str, snapshot: Snapshot = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Compute each buyer's discount ratio, plus the legacy variant that older models expect."""
    summary = _build_order_summary(spark, data_dir, snapshot)
    total_exprs = {"discount": "total_discount", "real_pay": "total_pay"}
    return select_feature_groups(
        summary, total_exprs, orders.discount_share(), orders.legacy_discount_share()
    )


def order_band_stats(
    spark: SparkSession, data_dir: str, snapshot: Snapshot = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Compute order line net payment statistics per buyer and lookback band, in long format."""
    age_expr = days_until("buy_time", snapshot.cutoff)
    order_lines = order_net_payment(spark, data_dir, snapshot).selectExpr(
        "*", f"{age_expr} AS age_days"
    )
    stats = band_stats(order_lines, "uid", "age_days", "real_pay")
    return stats.withColumnsRenamed({stat: f"pay_{stat}" for stat in GROUP_STATS})


def category_month_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line count, distinct buyers, net spend and discount ratio per category and month."""
    dated_orders = read_table(spark, data_dir, ORDERS).filter("buy_time IS NOT NULL")
    agg_exprs = named(
        order_lines="count(*)",
        buyers="count(DISTINCT uid)",
        total_pay="sum(real_pay)",
        total_discount="sum(discount)",
    )
    return (
        orders.decode_orders(dated_orders)
        .groupBy("cate_id", *named(month_start=month_start("buy_time")))
        .agg(*agg_exprs)
        .select("*", *named({"real_pay": "total_pay", **orders.discount_share()}))
        .drop("total_pay", "total_discount")
    )


def _build_order_summary(
    spark: SparkSession, data_dir: str, snapshot: Snapshot
) -> DataFrame:
    return orders.summarize_orders(
        read_table(spark, data_dir, ORDERS, snapshot), snapshot
    )
