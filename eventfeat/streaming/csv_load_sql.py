"""DuckDB reference SQL for `eventfeat.streaming.csv_load` after all input is processed."""

from __future__ import annotations

from eventfeat.plans.deliveries_sql import DISTINCT_FILES, parsed_lines_sql

STREAM_CLICK_CSV_LOAD = f"""
    SELECT uid, click_time, pid, param
    FROM {parsed_lines_sql("t_click", DISTINCT_FILES)} WHERE reason IS NULL"""
