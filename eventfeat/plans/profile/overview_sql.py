"""DuckDB SQL equivalents of the jobs in `eventfeat.plans.profile.overview`."""

from __future__ import annotations

from eventfeat.plans.common_sql import ALL_EVENTS, truncate_to_month, union_all
from eventfeat.sources.schemas import EVENT_TIME_COLUMNS, FEEDS, SCHEMAS

COLUMN_PROFILE = union_all(
    *[
        f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, {pos} AS pos,
            '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count,
            count({field.name}) AS non_null FROM {table}"""
        for table in FEEDS
        for pos, field in enumerate(SCHEMAS[table])
    ]
)

LOAN_PREVIEW = """
    SELECT row_number() OVER (
        ORDER BY uid, loan_time NULLS LAST, loan_amount NULLS LAST, plannum NULLS LAST
    )::INT AS place, * FROM t_loan QUALIFY place <= 5"""

INPUT_PREVIEWS = " UNION ALL BY NAME ".join(f"""(SELECT '{table}' AS table_name,
        row_number() OVER (ORDER BY {" NULLS LAST, ".join(SCHEMAS[table].names)} NULLS LAST)::INT
        AS place, * FROM {table} QUALIFY place <= 5)""" for table in FEEDS)

ACTIVITY_SUMMARY = union_all(
    *[
        f"""SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT uid) AS users,
            row_count / nullif(users, 0) AS rows_per_user FROM {table}"""
        for table in EVENT_TIME_COLUMNS
    ]
)

VALUE_FREQUENCIES = """
    SELECT field, code::INT AS code, count(*) AS row_count FROM (
        SELECT 'pid' AS field, pid AS code FROM t_click
        UNION ALL SELECT 'cate_id', cate_id FROM t_order
        UNION ALL SELECT 'loan_hour', hour(loan_time) FROM t_loan
        UNION ALL SELECT 'active_month', month(active_date) FROM t_user)
    WHERE code IS NOT NULL GROUP BY ALL"""

CLICKS_PER_USER = "SELECT uid, count(*) AS click_count FROM t_click GROUP BY uid"

TOP_USERS = f"""
    SELECT table_name,
        row_number() OVER (PARTITION BY table_name ORDER BY count(*) DESC, uid)::INT AS place,
        uid, count(*) AS row_count
    FROM {ALL_EVENTS} WHERE table_name <> 't_order' GROUP BY table_name, uid QUALIFY place <= 5"""

MONTHLY_ACTIVE_BORROWERS = f"""
    SELECT {truncate_to_month("loan_time")} AS month_start, count(DISTINCT uid) AS borrowers,
        count(*) AS loans
    FROM t_loan WHERE loan_time IS NOT NULL GROUP BY ALL"""
