"""DuckDB SQL equivalents of the jobs in `eventfeat.plans.profile.reconciliation`."""

from __future__ import annotations

from eventfeat.plans.common_sql import (
    LOAN_AMOUNTS,
    amount,
    histograms,
    truncate_to_month,
)

LABEL_MONTH_LOANS = (
    f"(FROM {LOAN_AMOUNTS} WHERE {truncate_to_month('loan_time')} = DATE '2016-11-01')"
)

RECONCILE_LOAN_TOTALS = f"""
    SELECT uid, masked_detail, masked_reported, masked_reported - masked_detail AS masked_diff,
        decoded_detail, decoded_reported, decoded_reported - decoded_detail AS decoded_diff
    FROM (
        SELECT uid, sum(coalesce(loan_amount, 0)) AS masked_detail,
            sum(amount)::BIGINT AS decoded_detail
        FROM {LABEL_MONTH_LOANS} GROUP BY uid)
    FULL JOIN (
        SELECT DISTINCT uid, loan_sum AS masked_reported, {amount("loan_sum")} AS decoded_reported
        FROM t_loan_sum) USING (uid)"""

GAPS = f"""
    SELECT unnest(['masked_diff', 'decoded_diff']) AS series,
        unnest([masked_diff, decoded_diff]) AS value
    FROM ({RECONCILE_LOAN_TOTALS})"""

RECONCILE_GAP_HISTOGRAM = histograms(GAPS, "users")

RECONCILE_GAP_CURVES = f"""
    SELECT series, row_number() OVER (PARTITION BY series ORDER BY value) - 1 AS pos, value
    FROM ({GAPS}) WHERE value IS NOT NULL"""

MASK_BASE_SEARCH = f"""
    WITH gaps AS (
        SELECT base, {amount("loan_sum", "base")} - sum({amount("loan_amount", "base")}) AS gap
        FROM (SELECT *, unnest(range(2, 11)) AS base FROM {LABEL_MONTH_LOANS})
        JOIN (SELECT DISTINCT uid, loan_sum FROM t_loan_sum WHERE loan_sum IS NOT NULL) USING (uid)
        GROUP BY base, uid, loan_sum)
    SELECT base::INT AS base, count(gap) AS users, count(*) FILTER (gap <> 0) AS mismatches,
        avg(abs(gap)) AS mean_abs_diff, row_number() OVER (ORDER BY mismatches, base)::INT AS place
    FROM range(2, 11) AS bases(base) LEFT JOIN gaps USING (base) GROUP BY base"""

OVER_LIMIT_COUNTS = f"""
    SELECT month_start, count(*) FILTER (total >= credit) AS reached,
        count(*) FILTER (total < credit OR credit IS NULL) AS not_reached
    FROM (
        SELECT uid, {truncate_to_month("loan_time")} AS month_start, sum(amount) AS total
        FROM {LOAN_AMOUNTS} GROUP BY ALL)
    LEFT JOIN (SELECT uid, {amount("credit_limit")} AS credit FROM t_user) USING (uid)
    WHERE month_start BETWEEN DATE '2016-08-01' AND DATE '2016-11-01' GROUP BY month_start"""
