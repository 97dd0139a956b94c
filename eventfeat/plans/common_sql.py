"""Shared SQL fragments for the DuckDB job equivalents, all using the default snapshot."""

from __future__ import annotations

TRAINING_CUTOFF = "DATE '2016-11-01'"
SCORING_CUTOFF = "DATE '2016-12-01'"

# Start hour of each of the six time-of-day buckets, ordered by bucket code.
HOUR_BUCKET_STARTS = (8, 12, 16, 20, 4, 0)
BAND_ENDS = (3, *range(7, 85, 7))


def decoded(masked_col: str, base: str = "5") -> str:
    return f"round_even(pow({base}, {masked_col}) - 1, 0)::BIGINT"


def amount(masked_col: str, base: str = "5") -> str:
    return f"coalesce({decoded(masked_col, base)}, 0)"


def truncate_to_month(time_col: str) -> str:
    return f"date_trunc('month', {time_col})::DATE"


def history_window_sql(
    relation: str, time_col: str, cutoff: str = TRAINING_CUTOFF
) -> str:
    """Build a subquery for the three months before the cutoff, with row age and month (1-3)."""
    return f"""(
        SELECT *, floor(epoch({cutoff}::TIMESTAMP - {time_col}::TIMESTAMP) / 86400)::INT AS days,
            round(days / 7)::INT AS weeks, {cutoff} AS cutoff, {truncate_to_month(time_col)} AS month_start,
            4 - date_diff('month', month_start, cutoff) AS month_no
        FROM {relation} WHERE {time_col} >= {cutoff} - INTERVAL 3 MONTH AND {time_col} < {cutoff})"""


def hour_bucket_columns(template: str, time_col: str) -> str:
    """Build one column per hour bucket from a template with `events` and `code` placeholders."""
    return ", ".join(
        template.format(
            events=f"count(*) FILTER (hour({time_col}) BETWEEN {start_hour} AND {start_hour + 3})",
            code=f"{code:02d}",
        )
        for code, start_hour in enumerate(HOUR_BUCKET_STARTS, start=1)
    )


def union_all(*queries: str) -> str:
    return " UNION ALL ".join(f"({query})" for query in queries)


def histograms(query: str, count_col: str) -> str:
    """Build SQL for a ten-bin histogram per series; `query` must return `series` and `value`."""
    return f"""
        WITH points AS (SELECT series, value::DOUBLE AS x FROM ({query}) WHERE value IS NOT NULL),
        bounds AS (
            SELECT series, if(min(x) = max(x), 0.5, 0) AS pad,
                min(x) - pad AS lo, max(x) + pad AS hi
            FROM points GROUP BY series),
        counts AS (
            SELECT series, least(floor(10 * (x - lo) / (hi - lo)), 9) AS bin, count(*) AS n
            FROM points JOIN bounds USING (series) GROUP BY ALL)
        SELECT series, bin::INT AS bin, lo + bin * (hi - lo) / 10 AS bin_lo,
            lo + (bin + 1) * (hi - lo) / 10 AS bin_hi, coalesce(n, 0) AS {count_col}
        FROM (SELECT *, unnest(range(10)) AS bin FROM bounds)
        LEFT JOIN counts USING (series, bin)"""


LOAN_AMOUNTS = f"(SELECT *, {amount('loan_amount')} AS amount FROM t_loan)"

ORDER_LINES = f"""(
    SELECT *, greatest(price * qty - discount, 0) AS pay FROM (
        SELECT uid, buy_time, {amount("price")} AS price, coalesce(qty, 0) AS qty,
            coalesce(cate_id, 0) AS cate_id, {amount("discount")} AS discount
        FROM t_order))"""

ALL_EVENTS = """(
    SELECT 't_loan' AS table_name, uid, loan_time AS time FROM t_loan
    UNION ALL SELECT 't_click', uid, click_time FROM t_click
    UNION ALL SELECT 't_order', uid, buy_time FROM t_order)"""

BAND_END = """CASE
    WHEN days BETWEEN 1 AND 3 THEN 3 WHEN days BETWEEN 4 AND 84 THEN ceil(days / 7) * 7 END"""
