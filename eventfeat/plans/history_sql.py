"""DuckDB SQL equivalents of the jobs in `eventfeat.plans.history`."""

from __future__ import annotations

from eventfeat.plans.common_sql import (
    LOAN_AMOUNTS,
    ORDER_LINES,
    SCORING_CUTOFF,
    TRAINING_CUTOFF,
    history_window_sql,
    truncate_to_month,
    union_all,
)
from eventfeat.plans.feature_tables_sql import ORDER_FEATURES


def _snapshot_sql(cutoff: str) -> str:
    return f"""
        SELECT {cutoff} AS cutoff, uid, coalesce(COLUMNS(* EXCLUDE (uid, ahead)), 0),
            if({cutoff} < {SCORING_CUTOFF}, ln(1 + coalesce(ahead, 0)) / ln(5), NULL) AS label
        FROM (SELECT uid FROM t_user)
        LEFT JOIN (
            SELECT uid, sum(amount)::BIGINT AS loan_amount, sum(amount / (1 + weeks)) AS loan_weight
            FROM {history_window_sql(LOAN_AMOUNTS, "loan_time", cutoff)} GROUP BY uid) USING (uid)
        LEFT JOIN (
            SELECT uid, count(*) AS click_count, sum(1 / (1 + weeks)) AS interval_weight
            FROM {history_window_sql("t_click", "click_time", cutoff)} GROUP BY uid) USING (uid)
        LEFT JOIN (
            SELECT uid, sum(pay)::BIGINT AS real_pay, sum(pay / (1 + weeks)) AS real_buy_weight
            FROM {history_window_sql(ORDER_LINES, "buy_time", cutoff)} GROUP BY uid) USING (uid)
        LEFT JOIN (
            SELECT uid, sum(amount) AS ahead FROM {LOAN_AMOUNTS}
            WHERE {truncate_to_month("loan_time")} = {cutoff} GROUP BY uid) USING (uid)"""


USER_MONTH_ACTIVITY = f"""
    SELECT uid, {truncate_to_month("time")} AS month_start, count(amount) AS loans,
        coalesce(sum(amount), 0)::BIGINT AS loan_amount, count(click) AS click_count,
        count(pay) AS order_lines, coalesce(sum(pay), 0)::BIGINT AS real_pay
    FROM (
        SELECT uid, loan_time AS time, amount FROM {LOAN_AMOUNTS}
        UNION ALL BY NAME SELECT uid, click_time AS time, 1 AS click FROM t_click
        UNION ALL BY NAME SELECT uid, buy_time AS time, pay FROM {ORDER_LINES})
    WHERE time IS NOT NULL GROUP BY ALL"""

SNAPSHOT_BACKFILL = union_all(
    *[_snapshot_sql(f"DATE '2016-{month:02d}-01'") for month in range(9, 13)]
)

MONTHLY_SNAPSHOT_ROLL = f"""
    SELECT coalesce(saved.uid, fresh.uid) AS uid,
        CASE WHEN saved.uid IS NULL THEN 'inserted' WHEN fresh.uid IS NULL THEN 'deleted'
            ELSE 'updated' END AS outcome,
        fresh.* EXCLUDE (uid)
    FROM ({ORDER_FEATURES}) AS saved
    FULL JOIN ({ORDER_FEATURES.replace(TRAINING_CUTOFF, SCORING_CUTOFF)}) AS fresh
        ON saved.uid = fresh.uid"""
