"""DuckDB SQL equivalents of the jobs in `eventfeat.plans.profile.quality`."""

from __future__ import annotations

from eventfeat.plans.common_sql import history_window_sql, union_all
from eventfeat.sources.schemas import EVENT_TIME_COLUMNS, SCHEMAS


def _failure_count_exprs(table: str, time_col: str) -> dict[str, str]:
    any_null = " OR ".join(
        f"{column} IS NULL" for column in SCHEMAS[table].names if column != time_col
    )
    count_exprs = {
        "unknown_uid": "count(*) FILTER (uid NOT IN (SELECT uid FROM t_user))",
        "null_time": f"count(*) - count({time_col})",
        "outside_span": f"count(*) FILTER ({time_col} < '2016-08-01' OR {time_col} >= '2016-12-01')",
        "null_value": f"count(*) FILTER ({any_null})",
        "repeated_row": f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))",
    }
    if table == "t_loan":
        count_exprs["unknown_term"] = "count(*) FILTER (plannum NOT IN (1, 3, 6, 12))"
    return count_exprs


INPUT_VALIDATION = union_all(
    *[
        f"""SELECT '{table}' AS table_name, '{check_name}' AS check_name, {count_expr} AS bad_rows,
            count(*) AS row_count FROM {table}"""
        for table, time_col in EVENT_TIME_COLUMNS.items()
        for check_name, count_expr in _failure_count_exprs(table, time_col).items()
    ]
)

JOIN_COVERAGE = f"""
    SELECT * EXCLUDE (uid), count(*) AS users FROM (
        SELECT uid, bool_or(source = 'user') AS in_user, bool_or(source = 'loan') AS in_loan,
            bool_or(source = 'click') AS in_click, bool_or(source = 'order') AS in_order,
            bool_or(source = 'label') AS in_label
        FROM (
            SELECT uid, 'user' AS source FROM t_user
            UNION ALL SELECT uid, 'loan' FROM {history_window_sql("t_loan", "loan_time")}
            UNION ALL SELECT uid, 'click' FROM {history_window_sql("t_click", "click_time")}
            UNION ALL SELECT uid, 'order' FROM {history_window_sql("t_order", "buy_time")}
            UNION ALL SELECT uid, 'label' FROM t_loan_sum)
        GROUP BY uid)
    GROUP BY ALL"""
