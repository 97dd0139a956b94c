"""DuckDB SQL equivalents of the jobs in `eventfeat.plans.orders`."""

from __future__ import annotations

from eventfeat.plans.common_sql import (
    BAND_END,
    ORDER_LINES,
    history_window_sql,
    truncate_to_month,
)

HISTORY = history_window_sql(ORDER_LINES, "buy_time")
DISCOUNT_RATIO_EXPR = "coalesce(sum(discount) / nullif(sum(discount) + sum(pay), 0), 0)"

ORDER_NET_PAYMENT = f"""
    SELECT uid, buy_time, price, qty, cate_id, discount, pay AS real_pay FROM {HISTORY}"""

ORDER_TOTALS = f"""
    SELECT uid, sum(1 / (1 + weeks)) AS buy_weight, sum(pay / (1 + weeks)) AS real_buy_weight,
        sum(pay)::BIGINT AS real_pay
    FROM {HISTORY} GROUP BY uid"""

ORDER_MONTH_STATS = f"""
    SELECT uid, min(total) AS real_pay_min, max(total) AS real_pay_max, avg(total) AS real_pay_mean,
        coalesce(stddev_samp(total), 0) AS real_pay_std, median(total) AS real_pay_median,
        count(*) AS real_pay_count
    FROM (SELECT uid, sum(pay)::BIGINT AS total FROM {HISTORY} GROUP BY uid, month_start)
    GROUP BY uid"""

DISCOUNT_RATIO = f"""
    SELECT uid, sum(discount)::BIGINT AS discount, sum(pay)::BIGINT AS real_pay,
        {DISCOUNT_RATIO_EXPR} AS discount_ratio,
        if(sum(discount) > 0, 1 + sum(pay), 0)::DOUBLE AS discount_ratio_as_written
    FROM {HISTORY} GROUP BY uid"""

ORDER_BAND_STATS = f"""
    SELECT uid, ({BAND_END})::INT AS band_end, min(pay) AS pay_min, max(pay) AS pay_max,
        avg(pay) AS pay_mean, stddev_samp(pay) AS pay_std, count(*) AS pay_count,
        sum(pay)::BIGINT AS pay_sum, median(pay) AS pay_median
    FROM {HISTORY} WHERE days BETWEEN 1 AND 84 GROUP BY ALL"""

CATEGORY_MONTH_SPEND = f"""
    SELECT cate_id, {truncate_to_month("buy_time")} AS month_start, count(*) AS order_lines,
        count(DISTINCT uid) AS buyers, sum(pay)::BIGINT AS real_pay, {DISCOUNT_RATIO_EXPR} AS discount_ratio
    FROM {ORDER_LINES} WHERE buy_time IS NOT NULL GROUP BY ALL"""
