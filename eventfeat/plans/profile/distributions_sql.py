"""DuckDB SQL equivalents of the jobs in `eventfeat.plans.profile.distributions`."""

from __future__ import annotations

from eventfeat.plans.common_sql import amount, decoded, histograms, union_all
from eventfeat.plans.profile.distributions import MEASURES

DESCRIBE_NUMERIC = union_all(
    *[
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(x) AS n,
            avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
            quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
            quantile_cont(x, 0.75) AS q75, max(x) AS max_value
        FROM (SELECT {column}::DOUBLE AS x FROM {table})"""
        for table, columns in MEASURES.items()
        for column in columns
    ]
)

COLUMN_HISTOGRAMS = histograms(
    f"""SELECT 'pid' AS series, pid::DOUBLE AS value FROM t_click
    UNION ALL SELECT 'param', param FROM t_click
    UNION ALL SELECT 'age', age FROM t_user
    UNION ALL SELECT 'sex', sex FROM t_user
    UNION ALL SELECT 'credit_limit', credit_limit FROM t_user
    UNION ALL SELECT 'plannum', plannum FROM t_loan
    UNION ALL SELECT 'loan_amount', loan_amount FROM t_loan
    UNION ALL SELECT 'loan_month', month(loan_time) FROM t_loan
    UNION ALL SELECT 'decoded_amount', {amount("loan_amount")} FROM t_loan""",
    "row_count",
)

_DAILY_ACTIVATIONS = """
    SELECT 'days' AS series, count(*) AS value FROM t_user
    WHERE active_date IS NOT NULL GROUP BY active_date"""

ACTIVATION_DAY_HISTOGRAM = f"""
    SELECT * EXCLUDE (series) FROM ({histograms(_DAILY_ACTIVATIONS, "day_count")})"""

RANK_CURVES = """
    SELECT series, row_number() OVER (PARTITION BY series ORDER BY value) - 1 AS pos, value FROM (
        SELECT 'loan_amount' AS series, loan_amount AS value FROM t_loan
        UNION ALL SELECT 'discount', discount FROM t_order
        UNION ALL SELECT 'loan_sum', loan_sum FROM t_loan_sum
        UNION ALL SELECT 'credit_limit', credit_limit FROM t_user
        UNION ALL SELECT 'tenure_days', DATE '2016-12-01' - active_date FROM t_user)
    WHERE value IS NOT NULL"""

CREDIT_LIMIT_TIERS = f"""
    SELECT credit_limit, count(*) AS users, min(place) - 1 AS users_below
    FROM (
        SELECT *, rank() OVER (ORDER BY credit_limit) AS place
        FROM (SELECT {decoded("credit_limit")} AS credit_limit FROM t_user)
        WHERE credit_limit IS NOT NULL)
    GROUP BY credit_limit"""
