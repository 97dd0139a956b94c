"""DuckDB SQL equivalents of the jobs in `eventfeat.plans.clicks`."""

from __future__ import annotations

from eventfeat.plans.common_sql import history_window_sql, hour_bucket_columns

HISTORY = history_window_sql("t_click", "click_time")
IN_TRAINING_WINDOW = (
    "click_time >= TIMESTAMP '2016-08-01' AND click_time < TIMESTAMP '2016-11-01'"
)
IN_SCORING_WINDOW = (
    "click_time >= TIMESTAMP '2016-09-01' AND click_time < TIMESTAMP '2016-12-01'"
)

UNPIVOTED_CLICKS = """(
    SELECT uid, click_time, 'pid' AS field, pid AS code FROM t_click
    UNION ALL SELECT uid, click_time, 'param', param FROM t_click)"""

TRAINING_CODES = f"""(
    SELECT DISTINCT field, code FROM {UNPIVOTED_CLICKS} WHERE {IN_TRAINING_WINDOW} AND code IS NOT NULL)"""

CLICK_TIMELINE = """
    SELECT uid, row_number() OVER (
            PARTITION BY uid ORDER BY click_time NULLS LAST, pid NULLS LAST, param NULLS LAST
        ) AS seq, click_time, pid, param
    FROM t_click"""

LAST_CLICK = f"""
    SELECT uid, click_time, pid, param FROM {HISTORY}
    QUALIFY row_number() OVER (
        PARTITION BY uid ORDER BY click_time DESC, pid DESC NULLS LAST, param DESC NULLS LAST
    ) = 1"""

CLICK_VOCABULARY = f"""
    SELECT field, code, pos, count(*) FILTER ({IN_TRAINING_WINDOW}) AS train_clicks,
        count(*) FILTER ({IN_SCORING_WINDOW}) AS score_clicks
    FROM {UNPIVOTED_CLICKS} LEFT JOIN (
        SELECT *, (row_number() OVER (PARTITION BY field ORDER BY code) - 1)::INT AS pos
        FROM {TRAINING_CODES}) USING (field, code)
    WHERE code IS NOT NULL GROUP BY ALL HAVING train_clicks + score_clicks > 0"""

CLICK_CATEGORY_SHARES = f"""
    SELECT uid, field, code, count(*) AS click_count, count(*) / (n + 1) AS click_share
    FROM {UNPIVOTED_CLICKS} JOIN {TRAINING_CODES} USING (field, code)
    JOIN (SELECT uid, count(*) AS n FROM t_click WHERE {IN_SCORING_WINDOW} GROUP BY uid) USING (uid)
    WHERE {IN_SCORING_WINDOW} GROUP BY uid, field, code, n"""

CLICK_CADENCE = f"""
    SELECT uid, min(weeks) AS last_click_interval,
        if(count(*) = 1, 13 - min(weeks), (max(weeks) - min(weeks)) / (count(*) - 1))
            AS per_interval,
        per_interval - last_click_interval AS exceed_interval,
        if(count(*) = 1, 13 - min(weeks), (max(weeks) - min(weeks)) / count(*) - 1)
            AS per_interval_as_written,
        per_interval_as_written - last_click_interval AS exceed_interval_as_written,
        13 AS per_click_interval
    FROM (SELECT DISTINCT uid, weeks FROM {HISTORY}) GROUP BY uid"""

CLICK_HOUR_PROFILE = f"""
    SELECT uid, {hour_bucket_columns("{events} AS click_hour_{code}", "click_time")},
        {hour_bucket_columns("{events} / count(*) AS per_hour_click{code}", "click_time")}
    FROM {HISTORY} GROUP BY uid"""

CLICK_MONTH_STATS = f"""
    SELECT uid, max(n) AS click_month_max, min(n) AS click_month_min, avg(n) AS click_month_mean,
        median(n) AS click_month_median, coalesce(stddev_samp(n), 0) AS click_month_std,
        count(*) AS click_month_count, sum(n)::BIGINT AS click_month_sum
    FROM (SELECT uid, count(*) AS n FROM {HISTORY} GROUP BY uid, month_start) GROUP BY uid"""

CLICK_RECENCY = (
    f"SELECT uid, sum(1 / (1 + weeks)) AS interval_weight FROM {HISTORY} GROUP BY uid"
)
