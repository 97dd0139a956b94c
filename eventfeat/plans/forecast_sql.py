"""DuckDB equivalent of `model_input`, the only `eventfeat.plans.forecast` job expressible in SQL."""

from __future__ import annotations

from eventfeat.plans import feature_tables_sql as tables
from eventfeat.plans.clicks_sql import TRAINING_CODES


def _values(query: str, alias: str, exclude_cols: str = "uid") -> str:
    """Build a subquery that packs the columns of `query` into one list per user.

    Users missing from `query` get nulls, which `MODEL_INPUT` fills with zeros.
    """
    return f"""(
        SELECT uid, list_value(*COLUMNS(* EXCLUDE ({exclude_cols})))::DOUBLE[] AS {alias}
        FROM (SELECT uid FROM t_user) LEFT JOIN ({query}) USING (uid))"""


def _shares(field: str) -> str:
    vocabulary_size = f"(SELECT count(*) FROM {TRAINING_CODES} WHERE field = '{field}')"
    return f"list_resize(coalesce({field}_shares, []), {vocabulary_size})"


_LEADING_CLICK_COLUMNS = "uid, interval_weight, pid_shares, param_shares"

MODEL_INPUT = f"""
    SELECT uid, list_transform(
            account || loans || orders || [interval_weight] || {_shares("pid")}
                || {_shares("param")} || clicks || bands,
            lambda value: coalesce(value, 0)
        ) AS features, coalesce(label, 0) AS label
    FROM {_values(tables.USER_FEATURES, "account", "uid, day")}
    JOIN {_values(tables.LOAN_FEATURES, "loans")} USING (uid)
    JOIN {_values(tables.ORDER_FEATURES, "orders")} USING (uid)
    JOIN {_values(tables.CLICK_FEATURES, "clicks", _LEADING_CLICK_COLUMNS)} USING (uid)
    JOIN {_values(tables.LOAN_BAND_FEATURES, "bands")} USING (uid)
    LEFT JOIN ({tables.CLICK_FEATURES}) USING (uid)
    LEFT JOIN ({tables.LABEL_TABLE}) USING (uid)"""
