"""DuckDB reference SQL for `eventfeat.streaming.activity` after all input is processed."""

from __future__ import annotations

from eventfeat.plans.common_sql import (
    ALL_EVENTS,
    LOAN_AMOUNTS,
    truncate_to_month,
    hour_bucket_columns,
)

STREAM_CLICK_HOUR_COUNTS = f"""
    SELECT uid, {truncate_to_month("click_time")} AS month_start,
        {hour_bucket_columns("{events} AS click_hour_{code}", "click_time")}, count(*) AS click_count
    FROM t_click WHERE click_time IS NOT NULL GROUP BY ALL"""

STREAM_MONTHLY_LOAN_TOTALS = f"""
    SELECT uid, {truncate_to_month("loan_time")} AS month_start, count(*) AS loans,
        sum(amount)::BIGINT AS amount, ln(1 + sum(amount)) / ln(5) AS loan_sum
    FROM {LOAN_AMOUNTS} WHERE loan_time IS NOT NULL GROUP BY ALL"""

STREAM_LAST_ACTIVITY = f"""
    SELECT uid, max(time) FILTER (table_name = 't_loan') AS last_loan_time,
        max(time) FILTER (table_name = 't_click') AS last_click_time,
        (max(time) FILTER (table_name = 't_order'))::DATE AS last_buy_time
    FROM {ALL_EVENTS} WHERE time IS NOT NULL GROUP BY uid"""

STREAM_DAILY_ACTIVITY = f"""
    SELECT table_name, time::DATE AS event_date, count(*) AS row_count, count(DISTINCT uid) AS users
    FROM {ALL_EVENTS} WHERE time IS NOT NULL GROUP BY ALL"""
