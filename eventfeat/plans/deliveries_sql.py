"""The results of `eventfeat.plans.deliveries` in DuckDB's SQL."""

from __future__ import annotations

import re

from eventfeat.plans.common_sql import amount, truncate_to_month, union_all
from eventfeat.plans.forecast_sql import MODEL_INPUT
from eventfeat.sources.schemas import EVENT_TIME_COLUMNS, FEEDS, SCHEMAS

_DATE_PATTERN = r"\d{4}-\d\d?-\d\d?"

# Per column type: what its text must look like, its DuckDB type, and its valid range.
_PARSING_RULES = {
    "int": (r"-?\d+", "INT", "IS NOT NULL"),
    "bigint": (r"-?\d+", "BIGINT", "IS NOT NULL"),
    "double": (r"\d+(\.\d+)?", "DOUBLE", "<= 12"),
    "date": (_DATE_PATTERN, "DATE", ">= DATE '0001-01-01'"),
    "timestamp_ntz": (
        _DATE_PATTERN + r" ([01]?\d|2[0-3])(:[0-5]?\d){2}",
        "TIMESTAMP",
        ">= '0001-01-01'",
    ),
}


def _split_fields_sql(line: str) -> str:
    return f"""list_transform(
        regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: trim(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), ' '))"""


def _value(name: str, type_name: str) -> str:
    pattern, kind, in_range = _PARSING_RULES[type_name]
    value = f"try_cast({name}_text AS {kind})"
    return f"if(regexp_full_match({name}_text, '{pattern}') AND {value} {in_range}, {value}, NULL)"


def parsed_lines_sql(feed: str, files: str = "t_csv_file") -> str:
    """The data lines of one feed with their typed values and the `reason` for a rejection."""
    columns = {field.name: field.dataType.simpleString() for field in SCHEMAS[feed]}
    texts = ", ".join(
        f"nullif(nullif(fields[list_position(header, '{name}')], ''), 'NaN') AS {name}_text"
        for name in columns
    )
    values = ", ".join(
        f"{_value(name, kind)} AS {name}" for name, kind in columns.items()
    )
    invalid = " OR ".join(
        f"({name} IS NULL AND {name}_text IS NOT NULL)" for name in columns
    )
    return rf"""(
        SELECT file_id, feed, delivered_at, line_no, line_text, {values},
            CASE WHEN len(fields) <> len(header) THEN 'field_count'
                WHEN uid_text IS NULL THEN 'missing_uid'
                WHEN {invalid} THEN 'bad_value' END AS reason
        FROM (
            SELECT *, {_split_fields_sql("line_text")} AS fields, {texts}
            FROM (
                SELECT file_id, feed, delivered_at,
                    {_split_fields_sql("ltrim(lines[1], chr(65279))")} AS header,
                    generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line_text
                FROM (
                    SELECT *, string_split_regex(csv_text, '\r?\n') AS lines
                    FROM {files} WHERE feed = '{feed}'))
            WHERE line_no > 1 AND line_text <> ''))"""


DISTINCT_FILES = "(SELECT DISTINCT ON (feed, csv_text) * FROM t_csv_file)"

_ALL_LINES = union_all(
    *[
        f"SELECT file_id, line_no, feed, reason, line_text FROM {parsed_lines_sql(feed)}"
        for feed in FEEDS
    ]
)

CSV_INGEST = f"""
    SELECT file_id, feed, count(line_no) - count(reason) AS accepted, count(reason) AS rejected
    FROM t_csv_file LEFT JOIN ({_ALL_LINES}) USING (file_id, feed) GROUP BY file_id, feed"""

CSV_QUARANTINE = f"SELECT * FROM ({_ALL_LINES}) WHERE reason IS NOT NULL"

READ_LOAN_CSV = f"""
    SELECT file_id, line_no, uid, loan_time, loan_amount, plannum
    FROM {parsed_lines_sql("t_loan")} WHERE reason IS NULL"""

LATE_LOAN_MERGE = f"""
    SELECT uid, {truncate_to_month("loan_time")} AS month_start, count(*) AS loans,
        sum({amount("loan_amount")})::BIGINT AS amount, count(file_id) AS late_loans
    FROM (
        SELECT * FROM t_loan UNION ALL BY NAME
        SELECT * FROM {parsed_lines_sql("t_loan", DISTINCT_FILES)} WHERE reason IS NULL)
    WHERE loan_time IS NOT NULL GROUP BY ALL"""

USER_UPSERT = f"""
    WITH changes AS (
        SELECT uid, age, sex, active_date, credit_limit FROM {parsed_lines_sql("t_user")}
        WHERE reason IS NULL
        QUALIFY row_number() OVER (
            PARTITION BY uid ORDER BY delivered_at DESC, file_id DESC, line_no DESC) = 1)
    SELECT *, if(uid IN (SELECT uid FROM t_user), 'replaced', 'inserted') AS outcome FROM changes
    UNION ALL BY NAME SELECT *, 'kept' AS outcome FROM t_user ANTI JOIN changes USING (uid)"""

_UPDATED_LOGS = ", ".join(
    f"""late_{log} AS (
        SELECT {", ".join(SCHEMAS[log].names)} FROM {parsed_lines_sql(log, DISTINCT_FILES)}
        WHERE reason IS NULL),
    updated_{log} AS (FROM {log} UNION ALL BY NAME FROM late_{log})"""
    for log in EVENT_TIME_COLUMNS
)
_LATE_EVENTS = union_all(
    *[
        f"SELECT uid FROM late_{log} WHERE {time} >= '2016-08-01' AND {time} < '2016-11-01'"
        for log, time in EVENT_TIME_COLUMNS.items()
    ]
)

DELIVERY_MATRIX_REFRESH = f"""
    WITH {_UPDATED_LOGS}, updated_t_user AS ({USER_UPSERT}),
    restated AS (
        SELECT uid, loan_sum FROM {parsed_lines_sql("t_loan_sum")} WHERE reason IS NULL
        QUALIFY row_number() OVER (
            PARTITION BY uid ORDER BY delivered_at DESC, file_id DESC, line_no DESC) = 1),
    updated_t_loan_sum AS (
        FROM restated UNION ALL SELECT uid, loan_sum FROM t_loan_sum ANTI JOIN restated USING (uid))
    SELECT uid, uid NOT IN (SELECT uid FROM t_user) AS is_new, coalesce(events, 0) AS late_events,
        uid IN (SELECT uid FROM restated) AS label_restated, features, label
    FROM ({re.sub(rf"\b({'|'.join(FEEDS)})\b", r"updated_\1", MODEL_INPUT)})
    LEFT JOIN (SELECT uid, count(*) AS events FROM ({_LATE_EVENTS}) GROUP BY uid) USING (uid)"""
