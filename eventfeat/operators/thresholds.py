"""Find when a running total first reaches a threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from eventfeat.functions import named, struct


def find_threshold_crossings(
    events: DataFrame, keys: Sequence[str], time: str, value: str, thresholds: DataFrame
) -> DataFrame:
    """Return each group's `total` of `value` and its threshold crossing time `reached_at`, if any.

    `thresholds` has a `threshold` column and some or all of the keys; groups without a threshold
    are dropped. Values must be non-negative integers. The crossing day is found from daily sums,
    then the time within that day. Each window therefore covers only a group's days or one day's
    distinct timestamps, regardless of how many events the group has.

    `steps` is a compacted list of times and values that can replace the group's events in
    incremental updates. New events can only move the crossing earlier, so all later values are
    merged into the crossing step. The number of steps is thus bounded by both the number of
    distinct timestamps and the threshold plus one.
    """
    group_cols = ", ".join(keys)
    daily_window = f"OVER (PARTITION BY {group_cols} ORDER BY day)"
    intraday_window = f"OVER (PARTITION BY {group_cols}, day ORDER BY {time})"
    timestamp_totals = (
        events.groupBy(*keys, time)
        .agg(*named(step=f"sum({value})"))
        .selectExpr("*", f"date({time}) AS day")
    )
    candidate_days = (
        timestamp_totals.groupBy(*keys, "day")
        .agg(*named(step="sum(step)"))
        .join(
            thresholds.dropna(), [name for name in keys if name in thresholds.columns]
        )
        .selectExpr(
            *keys,
            "day",
            "threshold",
            f"sum(step) {daily_window} - step AS opening",
            f"row_number() {daily_window} AS day_number",
            f"sum(step) OVER (PARTITION BY {group_cols}) AS total",
        )
        .filter("opening < threshold OR day_number = 1")
    )
    is_crossing = "before + step >= threshold"
    step = struct({time: time, value: f"if({is_crossing}, total - before, step)"})
    agg_exprs = named(
        reached_at=f"min(if({is_crossing}, {time}, NULL))",
        steps=f"collect_list({step})",
    )
    return (
        timestamp_totals.join(candidate_days, [*keys, "day"])
        .selectExpr(
            "*",
            f"opening + sum(step) {intraday_window} - step AS before",
            f"day_number = 1 AND row_number() {intraday_window} = 1 AS is_first",
        )
        .filter("(before < threshold AND step > 0) OR is_first")
        .groupBy(*keys, "threshold", "total")
        .agg(*agg_exprs)
    )
