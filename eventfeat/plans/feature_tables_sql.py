"""DuckDB SQL equivalents of the jobs in `eventfeat.plans.feature_tables`."""

from __future__ import annotations

from eventfeat.plans import clicks_sql, loans_sql, orders_sql
from eventfeat.plans.common_sql import (
    BAND_END,
    BAND_ENDS,
    SCORING_CUTOFF,
    TRAINING_CUTOFF,
    decoded,
)

# Band statistic -> (aggregate function, DuckDB result type).
BAND_STATS = {
    "min": ("min", "BIGINT"),
    "max": ("max", "BIGINT"),
    "mean": ("avg", "DOUBLE"),
    "std": ("stddev_samp", "DOUBLE"),
    "count": ("count", "BIGINT"),
    "sum": ("sum", "BIGINT"),
    "median": ("median", "DOUBLE"),
}


def _join_tables(base_query: str, *queries: str) -> str:
    joins = " ".join(f"LEFT JOIN ({query}) USING (uid)" for query in queries)
    return f"SELECT * FROM ({base_query}) {joins}"


def _code_shares_sql(field: str) -> str:
    return f"""
        SELECT uid, list_transform(
            codes, lambda code: len(list_filter(clicked, lambda seen: seen = code)) / (n + 1)
        ) AS {field}_shares
        FROM (
            SELECT uid, list({field}) AS clicked, count(*) AS n, (
                SELECT coalesce(list(code ORDER BY code), []) FROM {clicks_sql.TRAINING_CODES}
                WHERE field = '{field}') AS codes
            FROM {clicks_sql.HISTORY} GROUP BY uid)"""


def _column_stats_sql(matrix_query: str, prefix: str) -> str:
    return f"""(
        SELECT column_name, count(value) AS {prefix}_non_null, avg(value) AS {prefix}_mean
        FROM (SELECT COLUMNS(* EXCLUDE (pid_shares, param_shares))::DOUBLE FROM ({matrix_query}))
        UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE uid))) GROUP BY column_name)"""


USER_FEATURES = f"""
    SELECT uid, age, {decoded("credit_limit")} AS credit_limit,
        ({TRAINING_CUTOFF} - active_date)::INT AS day, round(day / 7)::INT AS week,
        if(sex = 1, 1, 0) AS sex_1, if(sex = 2, 1, 0) AS sex_2
    FROM t_user"""

_JOINED_LOAN_FEATURES = _join_tables(
    loans_sql.LOAN_TOTALS,
    loans_sql.REPAYMENT_DUE,
    loans_sql.LOAN_CONTINUITY,
    loans_sql.LOAN_MONTH_STATS,
    loans_sql.LOAN_HOUR_SHARES,
    loans_sql.LOAN_CADENCE,
    loans_sql.IMPLIED_LIMIT,
    loans_sql.LOAN_LIMIT_EXCESS,
    loans_sql.FIRST_LOAN_DELAY,
    loans_sql.LOAN_TERM_SHARES,
)
LOAN_FEATURES = f"SELECT coalesce(COLUMNS(*), 0) FROM ({_JOINED_LOAN_FEATURES})"

_BAND_COLUMNS = ", ".join(
    f"coalesce({agg_func}(amount) FILTER (band_end = {end}), 0)::{sql_type} AS loan_{end}_{stat}"
    for end in BAND_ENDS
    for stat, (agg_func, sql_type) in BAND_STATS.items()
)
LOAN_BAND_FEATURES = f"""
    SELECT uid, {_BAND_COLUMNS}
    FROM (SELECT *, {BAND_END} AS band_end FROM {loans_sql.HISTORY}) GROUP BY uid"""

CLICK_FEATURES = _join_tables(
    clicks_sql.CLICK_RECENCY,
    _code_shares_sql("pid"),
    _code_shares_sql("param"),
    clicks_sql.CLICK_HOUR_PROFILE,
    clicks_sql.CLICK_MONTH_STATS,
    f"""SELECT uid, last_click_interval, per_interval, exceed_interval
        FROM ({clicks_sql.CLICK_CADENCE})""",
)

ORDER_FEATURES = _join_tables(
    orders_sql.ORDER_TOTALS,
    f"SELECT uid, discount_ratio FROM ({orders_sql.DISCOUNT_RATIO})",
    orders_sql.ORDER_MONTH_STATS,
)

LABEL_TABLE = "SELECT DISTINCT uid, loan_sum AS label FROM t_loan_sum"

FEATURES = _join_tables(
    USER_FEATURES, LOAN_FEATURES, ORDER_FEATURES, CLICK_FEATURES, LOAN_BAND_FEATURES
)

TRAINING_MATRIX = _join_tables(FEATURES, LABEL_TABLE)

# The vocabulary is bounded by timestamps rather than the cutoff, so scoring reuses it unchanged.
SCORING_MATRIX = FEATURES.replace(TRAINING_CUTOFF, SCORING_CUTOFF)

MATRIX_COLUMN_PROFILE = f"""
    SELECT column_name, pos, coalesce(train_non_null, 0) AS train_non_null, train_mean,
        coalesce(score_non_null, 0) AS score_non_null, score_mean
    FROM (SELECT column_name, (row_number() OVER () - 1)::INT AS pos FROM (DESCRIBE {FEATURES}))
    LEFT JOIN {_column_stats_sql(FEATURES, "train")} USING (column_name)
    LEFT JOIN {_column_stats_sql(SCORING_MATRIX, "score")} USING (column_name)
    WHERE column_name NOT IN ('uid', 'pid_shares', 'param_shares')"""
