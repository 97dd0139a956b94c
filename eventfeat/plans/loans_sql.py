"""DuckDB SQL equivalents of the jobs in `eventfeat.plans.loans`."""

from __future__ import annotations

from eventfeat.plans.common_sql import (
    LOAN_AMOUNTS,
    decoded,
    history_window_sql,
    hour_bucket_columns,
)

HISTORY = history_window_sql(LOAN_AMOUNTS, "loan_time")

DECODED_LOANS = f"""
    SELECT uid, loan_time, plannum, amount, month(loan_time)::INT AS loan_month,
        hour(loan_time)::INT AS loan_hour,
        'loan_hour_0' || [6, 5, 1, 2, 3, 4][loan_hour // 4 + 1] AS hour_bucket,
        floor(epoch(TIMESTAMP '2016-11-01' - loan_time) / 86400)::INT AS age_days,
        round(age_days / 7)::INT AS age_weeks,
        CASE WHEN loan_time < TIMESTAMP '2016-11-01' THEN 1 / (1 + age_weeks) END AS weight
    FROM {LOAN_AMOUNTS}"""

FIRST_LOAN = f"""
    SELECT uid, loan_time, amount, plannum FROM {HISTORY}
    QUALIFY row_number() OVER (
        PARTITION BY uid ORDER BY loan_time, loan_amount NULLS LAST, plannum NULLS LAST) = 1"""

LOAN_TOTALS = f"""
    SELECT uid, sum(amount)::BIGINT AS loan_amount, sum(coalesce(plannum, 0))::BIGINT AS plannum,
        sum(1 / (1 + weeks)) AS distance_time_weight, sum(amount / (1 + weeks)) AS loan_weight,
        sum(coalesce(plannum, 0)) / count(DISTINCT month_start) AS per_month_plannum,
        sum(amount) / count(DISTINCT month_start) AS per_month_amount
    FROM {HISTORY} GROUP BY uid"""

LOAN_MONTH_AVERAGES = (
    f"SELECT uid, per_month_plannum, per_month_amount FROM ({LOAN_TOTALS})"
)

REPAYMENT_DUE = f"""
    SELECT uid, sum(CASE
        WHEN plannum IS NULL OR plannum <= 0 OR (plannum = 1 AND month_no < 3) THEN 0
        ELSE amount / plannum END) AS repay
    FROM {HISTORY} GROUP BY uid"""

LOAN_CONTINUITY = f"""
    SELECT uid, m1::INT + m2::INT + m3::INT AS loan_sum_month,
        (m1 = m2)::INT AS loan_continue_m1m2, (m1 = m3)::INT AS loan_continue_m1m3,
        (m2 = m3)::INT AS loan_continue_m2m3, (m1 AND m2 AND m3)::INT AS loan_continue_all
    FROM (
        SELECT uid, bool_or(month_no = 1) AS m1, bool_or(month_no = 2) AS m2,
            bool_or(month_no = 3) AS m3
        FROM {HISTORY} GROUP BY uid)"""

LOAN_MONTH_STATS = f"""
    SELECT uid, min(total) AS month_min, avg(total) AS month_mean, max(total) AS month_max,
        coalesce(stddev_samp(total), 0) AS month_std, median(total) AS month_median
    FROM (SELECT uid, sum(amount)::BIGINT AS total FROM {HISTORY} GROUP BY uid, month_start)
    GROUP BY uid"""

LOAN_HOUR_SHARES = f"""
    SELECT uid, {hour_bucket_columns("{events} / count(*) AS loan_hour_{code}", "loan_time")}
    FROM {HISTORY} GROUP BY uid"""

LOAN_CADENCE = f"""
    SELECT uid, min(weeks) AS diff_week,
        coalesce(avg(gap), 13 - min(weeks)) AS per_loan_time_interval,
        diff_week - per_loan_time_interval AS exceed_per_interval
    FROM (
        SELECT uid, weeks, weeks - lag(weeks) OVER (PARTITION BY uid ORDER BY weeks) AS gap
        FROM {HISTORY})
    GROUP BY uid"""

IMPLIED_LIMIT = f"""
    SELECT uid, max(greatest(amount, {decoded("credit_limit")})) AS new_limit
    FROM {HISTORY} LEFT JOIN t_user USING (uid) GROUP BY uid"""

LOAN_LIMIT_EXCESS = f"""
    SELECT uid,
        (sum(if(month_no = 1, amount, 0)) - {decoded("credit_limit")})::BIGINT AS loan_exceed_m1,
        (sum(if(month_no = 2, amount, 0)) - {decoded("credit_limit")})::BIGINT AS loan_exceed_m2,
        (sum(if(month_no = 3, amount, 0)) - {decoded("credit_limit")})::BIGINT AS loan_exceed_m3
    FROM {HISTORY} LEFT JOIN t_user USING (uid) GROUP BY uid, credit_limit"""

FIRST_LOAN_DELAY = f"""
    SELECT uid, (round((cutoff - active_date) / 7) - max(weeks))::INT AS active_loan_distance
    FROM {HISTORY} LEFT JOIN t_user USING (uid) GROUP BY uid, cutoff, active_date"""

LOAN_TERM_SHARES = f"""
    SELECT uid, count(*) FILTER (plannum = 1) / count(*) AS plannum_01,
        count(*) FILTER (plannum = 3) / count(*) AS plannum_03,
        count(*) FILTER (plannum = 6) / count(*) AS plannum_06,
        count(*) FILTER (plannum = 12) / count(*) AS plannum_12, count(*) AS plannum_sum
    FROM {HISTORY} GROUP BY uid"""
