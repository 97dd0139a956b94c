"""DuckDB reference SQL for `eventfeat.streaming.alerts` after all input is processed."""

from __future__ import annotations

from eventfeat.plans.common_sql import LOAN_AMOUNTS, decoded, truncate_to_month

STREAM_OVER_LIMIT_ALERTS = f"""
    SELECT uid, month_start, credit_limit, sum(amount)::BIGINT AS month_amount,
        min(loan_time) FILTER (running >= credit_limit) AS reached_at
    FROM (
        SELECT *, {truncate_to_month("loan_time")} AS month_start,
            sum(amount) OVER (PARTITION BY uid, month_start ORDER BY loan_time) AS running
        FROM {LOAN_AMOUNTS} WHERE loan_time IS NOT NULL)
    JOIN (SELECT uid, {decoded("credit_limit")} AS credit_limit FROM t_user) USING (uid)
    GROUP BY ALL HAVING month_amount >= credit_limit"""
