"""Streaming activity aggregates. All use map-side aggregation, so hot keys cause no skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventfeat.features.clicks import monthly_hour_counts
from eventfeat.features.loans import monthly_loan_totals
from eventfeat.functions import named
from eventfeat.functions.money import mask
from eventfeat.operators.reshape import union_all, union_labelled
from eventfeat.sources.folders import resolve_job_dir
from eventfeat.sources.inputs import InputCatalog
from eventfeat.sources.keyed_table import KeyedTable
from eventfeat.sources.schemas import CLICKS, EVENT_TIME_COLUMNS, LOANS
from eventfeat.streaming.runner import (
    FILES_PER_BATCH,
    process_available_batches,
    upsert_streaming_aggregate,
)

USER_MONTH = ("uid", "month_start")
LOG_DAY = ("table_name", "event_date")


def stream_click_hour_counts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each user's monthly click counts by time of day, for use in the next snapshot."""
    clicks = InputCatalog(spark, data_dir).stream(CLICKS, files_per_batch)
    table = KeyedTable(
        resolve_job_dir(spark, work_dir, "stream_click_hour_counts"), USER_MONTH
    )
    return upsert_streaming_aggregate(monthly_hour_counts(clicks), table)


def stream_monthly_loan_totals(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each user's monthly loan total, both unmasked and masked like the label."""
    loans = InputCatalog(spark, data_dir).stream(LOANS, files_per_batch)
    table = KeyedTable(
        resolve_job_dir(spark, work_dir, "stream_monthly_loan_totals"), USER_MONTH
    )
    totals = monthly_loan_totals(loans).select("*", *named(loan_sum=mask("amount")))
    return upsert_streaming_aggregate(totals, table)


def stream_last_activity(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each user's latest loan, click and purchase time."""
    events = union_all(_read_event_streams(spark, data_dir, files_per_batch).values())
    latest_times = named(
        {
            f"last_{time_col}": f"max({time_col})"
            for time_col in EVENT_TIME_COLUMNS.values()
        }
    )
    table = KeyedTable(
        resolve_job_dir(spark, work_dir, "stream_last_activity"), ["uid"]
    )
    return upsert_streaming_aggregate(events.groupBy("uid").agg(*latest_times), table)


def stream_daily_activity(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the daily event count and exact distinct user count for each event table.

    The streaming state has one entry per day and one per user and day. Each batch adds only its
    first-seen users to the day's stored count, so its cost does not grow with the history.
    """
    dated_events = {
        table_name: events.selectExpr(
            "uid", f"date({EVENT_TIME_COLUMNS[table_name]}) AS event_date"
        )
        for table_name, events in _read_event_streams(
            spark, data_dir, files_per_batch
        ).items()
    }
    state_aggs = named(
        is_whole_day="grouping(uid) = 1",
        row_count="count(*)",
        is_new="min(batch_time) = max(batch_time)",
    )
    # In a stream, current_timestamp() is the batch timestamp, which stays the same on replay.
    state_df = (
        union_labelled(dated_events, "table_name")
        .selectExpr("*", "current_timestamp() AS batch_time")
        .groupingSets([LOG_DAY, [*LOG_DAY, "uid"]], *LOG_DAY, "uid")
        .agg(*state_aggs)
    )
    table = KeyedTable(
        resolve_job_dir(spark, work_dir, "stream_daily_activity"), LOG_DAY
    )

    def commit_batch(updates_df: DataFrame, batch_id: int) -> None:
        daily_aggs = named(
            row_count="max(if(is_whole_day, row_count, NULL))",
            users="count_if(is_new AND NOT is_whole_day)",
        )
        daily_counts = updates_df.groupBy(*LOG_DAY).agg(*daily_aggs)
        if table.exists:
            previous_counts = table.read().selectExpr(
                *LOG_DAY, "users AS earlier_users"
            )
            daily_counts = daily_counts.join(
                previous_counts, table.keys, "left"
            ).selectExpr(
                *LOG_DAY, "row_count", "users + coalesce(earlier_users, 0) AS users"
            )
        table.upsert(daily_counts, batch_id=batch_id)

    process_available_batches(state_df, table.log, commit_batch)
    return table.read()


def _read_event_streams(
    spark: SparkSession, data_dir: str, files_per_batch: int
) -> dict[str, DataFrame]:
    inputs = InputCatalog(spark, data_dir)
    return {
        table_name: inputs.stream(table_name, files_per_batch)
        .select("uid", time_col)
        .filter(f"isnotnull({time_col})")
        for table_name, time_col in EVENT_TIME_COLUMNS.items()
    }
