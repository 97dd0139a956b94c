"""Data quality checks that validate the feature jobs' assumptions about their inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventfeat.features.loans import TERMS
from eventfeat.functions import Sql, is_in, named
from eventfeat.operators.reshape import union_all, union_labelled
from eventfeat.snapshot import DEFAULT_SNAPSHOT, Snapshot
from eventfeat.sources.inputs import InputCatalog
from eventfeat.sources.schemas import (
    CLICKS,
    EVENT_TIME_COLUMNS,
    LOAN_SUMS,
    LOANS,
    ORDERS,
    USERS,
)

COVERAGE_FLAGS = {
    USERS: "in_user",
    LOANS: "in_loan",
    CLICKS: "in_click",
    ORDERS: "in_order",
    LOAN_SUMS: "in_label",
}


def input_validation(
    spark: SparkSession, data_dir: str, snapshot: Snapshot = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Count failing rows per event table and check. A row can fail several checks.

    Checks cover unknown users, null timestamps, timestamps outside the history window and label
    month, nulls in other columns, exact duplicates and unsupported loan terms.
    """
    inputs = InputCatalog(spark, data_dir)
    results = {}
    for table, time_col in EVENT_TIME_COLUMNS.items():
        events = inputs.table(table)
        non_time_cols = [column for column in events.columns if column != time_col]
        checks = {
            "null_time": f"{time_col} IS NULL",
            "outside_span": f"NOT {snapshot.with_label_month.in_history(time_col)}",
            "null_value": " OR ".join(f"{column} IS NULL" for column in non_time_cols),
        }
        if table == LOANS:
            checks["unknown_term"] = f"NOT {is_in('plannum', TERMS)}"
        results[table] = _count_failures(events, inputs.table(USERS), checks)
    return union_labelled(results, "table_name")


def join_coverage(
    spark: SparkSession, data_dir: str, snapshot: Snapshot = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Count users by the combination of input tables they appear in.

    Event tables are filtered to the history window. The result shows how many users get empty
    features and how many have events that are excluded from the feature matrix.
    """
    inputs = InputCatalog(spark, data_dir)
    uid_dfs = []
    for bit, table in enumerate(COVERAGE_FLAGS):
        df = inputs.table(table, snapshot)
        if table in EVENT_TIME_COLUMNS:
            df = df.filter(snapshot.in_history(EVENT_TIME_COLUMNS[table]))
        uid_dfs.append(df.selectExpr("uid", f"{1 << bit} AS source"))
    flags = {
        flag: f"bit_get(sources, {bit}) = 1"
        for bit, flag in enumerate(COVERAGE_FLAGS.values())
    }
    return (
        union_all(uid_dfs)
        .groupBy("uid")
        .agg(*named(sources="bit_or(source)"))
        .groupBy(*named(flags))
        .agg(*named(users="count(*)"))
    )


def _count_failures(
    events: DataFrame, users: DataFrame, checks: dict[str, Sql]
) -> DataFrame:
    """Count rows that fail `checks`, duplicate rows and rows with unknown uids in a single scan.

    Events are grouped into distinct rows, then aggregated per user before the join with `users`.
    """
    failure_exprs = {
        name: f"sum(if({predicate}, count, 0))" for name, predicate in checks.items()
    }
    failure_exprs["repeated_row"] = "sum(count - 1)"
    per_user = (
        events.groupBy(*events.columns)
        .count()
        .groupBy("uid")
        .agg(*named(failure_exprs, row_count="sum(count)"))
        .join(users.selectExpr("uid", "true AS is_listed"), "uid", "left")
        .selectExpr("*", "if(is_listed, 0, row_count) AS unknown_uid")
    )
    check_names = ["unknown_uid", *failure_exprs]
    total_exprs = [
        f"coalesce(sum({name}), 0) AS {name}" for name in ("row_count", *check_names)
    ]
    return (
        per_user.selectExpr(*total_exprs)
        .unpivot("row_count", check_names, "check_name", "bad_rows")
        .select("check_name", "bad_rows", "row_count")
    )
