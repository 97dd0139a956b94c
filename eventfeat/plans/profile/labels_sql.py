"""DuckDB SQL equivalents of the jobs in `eventfeat.plans.profile.labels`.

`label_normal_qq` is omitted because DuckDB has no normal quantile function.
"""

from __future__ import annotations

from eventfeat.plans.common_sql import decoded

LABELLED_USERS = """(
    SELECT *, coalesce(loan_sum, 0) AS label
    FROM t_user LEFT JOIN (SELECT DISTINCT uid, loan_sum FROM t_loan_sum) USING (uid))"""

LABEL_KEY_UNIQUENESS = """
    SELECT count(*) AS row_count, count(DISTINCT uid) AS users,
        count(DISTINCT uid) FILTER (copies > 1) AS repeated_users,
        coalesce(max(copies), 0) AS max_rows_per_user, count(DISTINCT loan_month) AS month_count,
        row_count = users AS one_row_per_user, month_count = 1 AS one_month
    FROM (SELECT *, count(*) OVER (PARTITION BY uid) AS copies FROM t_loan_sum)"""

LABEL_DENSITY = """
    WITH labels AS (
        SELECT loan_sum AS v, count(*) OVER () AS n, min(v) OVER () AS lo, max(v) OVER () AS hi,
            stddev_samp(v) OVER () * pow(n, -0.2) AS h
        FROM t_loan_sum WHERE loan_sum IS NOT NULL),
    grid AS (
        SELECT *, lo - 3 * h + point * (hi - lo + 6 * h) / 99 AS x
        FROM (SELECT *, unnest(range(100))::INT AS point FROM labels WHERE lo < hi))
    SELECT point, x, avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density,
        avg((x BETWEEN lo AND hi AND least(floor(10 * (x - lo) / (hi - lo)), 9)
            = least(floor(10 * (v - lo) / (hi - lo)), 9))::INT / ((hi - lo) / 10)) AS hist_density
    FROM grid GROUP BY point, x"""

LABEL_OUTLIERS = (
    f"SELECT *, {decoded('loan_sum')} AS amount FROM t_loan_sum WHERE loan_sum > 8"
)

POPULATION_LABELS = f"""
    SELECT uid, label, row_number() OVER (ORDER BY label, uid) - 1 AS pos FROM {LABELLED_USERS}"""

LABEL_BY_SEGMENT = f"""
    SELECT attribute, segment, count(*) AS users, count(*) FILTER (label > 0) AS borrowers,
        borrowers / users AS borrower_share, avg(label) AS mean_label
    FROM (
        SELECT label, unnest(['age', 'sex', 'credit_limit']) AS attribute,
            unnest([age, sex, {decoded("credit_limit")}]) AS segment
        FROM {LABELLED_USERS})
    WHERE segment IS NOT NULL GROUP BY attribute, segment"""
