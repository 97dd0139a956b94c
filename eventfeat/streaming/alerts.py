"""Alerts for users whose monthly loan total reaches their initial credit limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventfeat.functions import is_in, named
from eventfeat.functions.money import unmask, unmask_or_zero
from eventfeat.functions.times import month_start
from eventfeat.operators.thresholds import find_threshold_crossings
from eventfeat.session import checkpoint
from eventfeat.sources.folders import resolve_job_dir
from eventfeat.sources.inputs import InputCatalog
from eventfeat.sources.keyed_table import KeyedTable
from eventfeat.sources.schemas import LOANS, USERS
from eventfeat.streaming.runner import FILES_PER_BATCH, process_available_batches

USER_MONTH = ["month_start", "uid"]

# Compact early, because every batch reads all uncompacted changes.
MAX_PENDING_BATCHES = 3


def stream_over_limit_alerts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain one alert per user-month at or over the limit, with the time it was reached.

    A late-arriving loan can make that time earlier, so a running total is not enough. Each
    user-month is stored as one row with its total and the few amounts leading up to the limit.
    A batch looks up and upserts only the affected rows and never rereads earlier loans. The rows
    are kept in a table because the state store would send all of an account's loans to one task.
    """
    inputs = InputCatalog(spark, data_dir)
    limits = inputs.table(USERS).select("uid", *named(threshold=unmask("credit_limit")))
    job_dir = resolve_job_dir(spark, work_dir, "stream_over_limit_alerts")
    state_table = KeyedTable(job_dir, USER_MONTH, MAX_PENDING_BATCHES)

    def commit_batch(loans: DataFrame, batch_id: int) -> None:
        entries = checkpoint(_aggregate_loan_entries(loans))
        if state_table.exists:
            entries = entries.unionByName(
                checkpoint(_read_saved_state(state_table, entries))
            )
        updates_df = find_threshold_crossings(
            entries, USER_MONTH, "loan_time", "amount", limits
        )
        renames = {"threshold": "credit_limit", "total": "month_amount"}
        sorted_df = updates_df.withColumnsRenamed(renames).sortWithinPartitions(
            *USER_MONTH
        )
        state_table.upsert(sorted_df, batch_id=batch_id)

    process_available_batches(
        inputs.stream(LOANS, files_per_batch), state_table.log, commit_batch
    )
    alerts = state_table.read().filter("reached_at IS NOT NULL")
    return alerts.select(
        "uid", "month_start", "credit_limit", "month_amount", "reached_at"
    )


def _aggregate_loan_entries(loans: DataFrame) -> DataFrame:
    return (
        loans.filter("loan_time IS NOT NULL")
        .groupBy("uid", "loan_time")
        .agg(*named(amount=f"sum({unmask_or_zero('loan_amount')})"))
        .select("*", *named(month_start=month_start("loan_time")))
    )


def _read_saved_state(state_table: KeyedTable, entries: DataFrame) -> DataFrame:
    """Read the stored state for the user-months in `entries`. The month filter prunes the scan."""
    months = entries.selectExpr("collect_set(month_start)").first()[0]
    state_df = state_table.lookup(
        entries.select(*USER_MONTH).distinct(), is_in("month_start", months)
    )
    return state_df.selectExpr(*USER_MONTH, "inline(steps)")
