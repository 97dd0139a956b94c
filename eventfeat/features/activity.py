"""Combined loan, click and order activity per user."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from eventfeat.features.loans import decode_loans
from eventfeat.features.orders import decode_orders
from eventfeat.functions import Sql, array, literal, named
from eventfeat.functions.money import mask, unmask_or_zero
from eventfeat.functions.times import (
    age_days,
    days_until,
    month_start,
    nearest_weeks,
    recency_weight,
    in_time_range,
)
from eventfeat.operators.reshape import join_features, union_all
from eventfeat.snapshot import Snapshot, add_months


def monthly_activity(
    loans: DataFrame, clicks: DataFrame, orders: DataFrame
) -> DataFrame:
    """Aggregate activity per user and active month. Metrics are 0 for logs with no events.

    The logs are unioned and aggregated once, which requires one shuffle and no outer joins.
    """
    events = union_all(
        [
            loans.selectExpr(
                "uid", "date(loan_time) AS day", "loan_amount", "true AS is_loan"
            ),
            clicks.selectExpr("uid", "date(click_time) AS day", "true AS is_click"),
            decode_orders(orders).selectExpr("uid", "buy_time AS day", "real_pay"),
        ]
    )
    agg_exprs = named(
        loans="count(is_loan)",
        loan_amount=f"sum({unmask_or_zero('loan_amount')})",
        click_count="count(is_click)",
        order_lines="count(real_pay)",
        real_pay="coalesce(sum(real_pay), 0)",
    )
    dated_events = events.filter("day IS NOT NULL")
    return dated_events.groupBy("uid", *named(month_start=month_start("day"))).agg(
        *agg_exprs
    )


def compute_snapshot_totals(
    users: DataFrame,
    loans: DataFrame,
    clicks: DataFrame,
    orders: DataFrame,
    snapshots: Sequence[Snapshot],
    observed_until: date,
) -> DataFrame:
    """Compute unweighted and recency-weighted totals and the next-month label per user and cutoff.

    Each log is scanned and shuffled once for all cutoffs: totals are held in arrays with one
    element per cutoff and exploded in the final step. The label is null if its month has not
    ended by `observed_until`, since a partial month would understate it.
    """
    start = min(s.start for s in snapshots)
    max_cutoff = max(s.cutoff for s in snapshots)

    def sum_per_window(
        time_col: str, value: Sql, windows: Sequence[Snapshot] = snapshots
    ) -> Sql:
        return array(f"sum(if({s.in_history(time_col)}, {value}, 0))" for s in windows)

    def weighted_sum_per_window(time_col: str, value: Sql) -> Sql:
        ages = {
            s: nearest_weeks(f"age_days - {(max_cutoff - s.cutoff).days}")
            for s in snapshots
        }
        return array(
            f"sum(if({s.in_history(time_col)}, {value} * {recency_weight(ages[s])}, 0))"
            for s in snapshots
        )

    def aggregate_by_user(
        events: DataFrame, time_col: str, end: date = max_cutoff, **agg_exprs: Sql
    ) -> DataFrame:
        return (
            events.filter(in_time_range(time_col, start, end))
            .groupBy("uid")
            .agg(*named(agg_exprs))
        )

    loan_totals = aggregate_by_user(
        decode_loans(loans, max_cutoff),
        "loan_time",
        end=add_months(max_cutoff, 1),
        loan_amount=sum_per_window("loan_time", "amount"),
        loan_weight=weighted_sum_per_window("loan_time", "amount"),
        ahead=sum_per_window("loan_time", "amount", [s.label_month for s in snapshots]),
    )
    click_totals = aggregate_by_user(
        clicks.selectExpr("*", f"{age_days('click_time', max_cutoff)} AS age_days"),
        "click_time",
        click_count=sum_per_window("click_time", "1"),
        interval_weight=weighted_sum_per_window("click_time", "1"),
    )
    order_totals = aggregate_by_user(
        decode_orders(orders).selectExpr(
            "*", f"{days_until('buy_time', max_cutoff)} AS age_days"
        ),
        "buy_time",
        real_pay=sum_per_window("buy_time", "real_pay"),
        real_buy_weight=weighted_sum_per_window("buy_time", "real_pay"),
    )
    user_totals = join_features(
        users.select("uid"), [loan_totals, click_totals, order_totals], "uid"
    )
    return _explode_cutoffs(user_totals, [s.cutoff for s in snapshots], observed_until)


def _explode_cutoffs(
    user_totals: DataFrame, cutoffs: Sequence[date], observed_until: date
) -> DataFrame:
    metric_cols = [name for name in user_totals.columns if name not in ("uid", "ahead")]
    label = mask("coalesce(ahead[index], 0)")
    explode_expr = f"posexplode({array(map(literal, cutoffs))}) AS (index, cutoff)"
    return user_totals.selectExpr("*", explode_expr).selectExpr(
        "cutoff",
        "uid",
        *[f"coalesce({name}[index], 0) AS {name}" for name in metric_cols],
        f"if(add_months(cutoff, 1) <= {literal(observed_until)}, {label}, NULL) AS label",
    )
