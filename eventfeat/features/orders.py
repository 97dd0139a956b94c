"""Per-user order features before the cutoff: purchases, discounts and net spend."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventfeat.features import FeatureGroup, select_feature_groups
from eventfeat.functions import named
from eventfeat.functions.money import unmask_or_zero
from eventfeat.functions.rowwise import safe_divide, row_stats
from eventfeat.functions.times import days_until, nearest_weeks, recency_weight
from eventfeat.snapshot import Snapshot


def decode_orders(orders: DataFrame) -> DataFrame:
    """Unmask order line amounts and add the net amount, `real_pay`. Numeric nulls default to 0.

    The discount applies to the line total, and the net amount is floored at 0.
    """
    return orders.selectExpr(
        "uid",
        "buy_time",
        f"{unmask_or_zero('price')} AS price",
        "coalesce(qty, 0) AS qty",
        "coalesce(cate_id, 0) AS cate_id",
        f"{unmask_or_zero('discount')} AS discount",
    ).selectExpr("*", "greatest(price * qty - discount, 0) AS real_pay")


def get_order_history(orders: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the decoded order lines in the history window."""
    return decode_orders(orders.filter(snapshot.in_history("buy_time")))


def summarize_orders(orders: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Aggregate orders per buyer over the history window, as input to the feature groups below.

    `pay_m1`, `pay_m2`, ... are null for months without a purchase.
    """
    weight = recency_weight(nearest_weeks(days_until("buy_time", snapshot.cutoff)))
    month_conds = snapshot.in_each_month("buy_time")
    agg_exprs = {
        "total_pay": "sum(real_pay)",
        "total_discount": "sum(discount)",
        "total_weight": f"sum({weight})",
        "weighted_pay": f"sum(real_pay * {weight})",
        **{
            f"pay_{month}": f"sum(if({cond}, real_pay, NULL))"
            for month, cond in month_conds.items()
        },
    }
    return get_order_history(orders, snapshot).groupBy("uid").agg(*named(agg_exprs))


def totals() -> FeatureGroup:
    """Define the recency-weighted purchase count and spend, plus unweighted spend."""
    return {
        "buy_weight": "total_weight",
        "real_buy_weight": "weighted_pay",
        "real_pay": "total_pay",
    }


def discount_share() -> FeatureGroup:
    """Define the total discount as a share of pre-discount spend."""
    return {
        "discount_ratio": safe_divide("total_discount", "total_discount + total_pay")
    }


def legacy_discount_share() -> FeatureGroup:
    """Define the ratio used to train older models: `d / d + pay`, not `d / (d + pay)`."""
    return {"discount_ratio_as_written": "if(total_discount > 0, 1D + total_pay, 0D)"}


def month_stats(snapshot: Snapshot) -> FeatureGroup:
    """Define monthly spend statistics over months with a purchase, including free purchases."""
    stats = row_stats([f"pay_{month}" for month in snapshot.month_names])
    stat_names = ("min", "max", "mean", "std", "median", "count")
    return {f"real_pay_{stat}": stats[stat] for stat in stat_names}


def order_features(orders: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Compute all non-legacy feature groups from one scan of the orders."""
    summary = summarize_orders(orders, snapshot)
    return select_feature_groups(
        summary, totals(), discount_share(), month_stats(snapshot)
    )
