"""Streams end with the same table however their input is batched and wherever they are stopped."""

import random
from contextlib import contextmanager
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from eventfeat.plans.deliveries_sql import DISTINCT_FILES, parsed_lines_sql
from eventfeat.sources.commits import CommitLog
from eventfeat.sources.deliveries import QUARANTINE
from eventfeat.sources.folders import Location
from eventfeat.sources.schemas import CLICKS, LOANS, USERS
from eventfeat.streaming import (
    activity,
    activity_sql,
    alerts,
    alerts_sql,
    csv_load,
    csv_load_sql,
)
from eventfeat.streaming.runner import STATE_DEFAULTS
from tests.comparison import assert_tables_equal, run_sql
from tests.tables import parse_datetime, make_edge_case_tables, masked, write_tables

STREAMS = {
    activity.stream_click_hour_counts: activity_sql.STREAM_CLICK_HOUR_COUNTS,
    activity.stream_monthly_loan_totals: activity_sql.STREAM_MONTHLY_LOAN_TOTALS,
    activity.stream_last_activity: activity_sql.STREAM_LAST_ACTIVITY,
    activity.stream_daily_activity: activity_sql.STREAM_DAILY_ACTIVITY,
    alerts.stream_over_limit_alerts: alerts_sql.STREAM_OVER_LIMIT_ALERTS,
    csv_load.stream_click_csv_load: csv_load_sql.STREAM_CLICK_CSV_LOAD,
}


def make_failing_commit(after_the_record):
    """A stand-in for `CommitLog.commit` that dies just before or just after the commit counts."""
    commit = CommitLog.commit

    @contextmanager
    def crash(log, **facts):
        with commit(log, **facts) as draft:
            yield draft
            if not after_the_record:
                raise RuntimeError("staged crash")
        raise RuntimeError("staged crash")

    return crash


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_crashes_and_late_files_neither_lose_nor_double_rows(
    spark, configure, tmp_path, monkeypatch, stream
):
    configure("spark.sql.shuffle.partitions", "2")
    tables = dict(make_edge_case_tables())
    data_dir = write_tables(tmp_path, {USERS: tables.pop(USERS)})

    def run():
        return stream(spark, data_dir, tmp_path / "work", files_per_batch=1)

    def deliver_and_run(part):
        write_tables(tmp_path, {name: rows[part::3] for name, rows in tables.items()})
        return run()

    for name in tables:
        (tmp_path / f"{name}.parquet").mkdir()
    assert run().isEmpty()
    for part, after_the_record in enumerate([True, False]):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="staged"
        ):
            patch.setattr(CommitLog, "commit", make_failing_commit(after_the_record))
            deliver_and_run(part)
    assert_tables_equal(deliver_and_run(2), run_sql(STREAMS[stream], data_dir))
    assert_tables_equal(run(), run_sql(STREAMS[stream], data_dir))
    assert not spark.streams.active
    assert all(spark.conf.get(name, None) is None for name in STATE_DEFAULTS)


def test_a_late_loan_moves_an_alert_earlier(spark, configure, tmp_path):
    configure("spark.sql.shuffle.partitions", "2")
    write_tables(tmp_path, {USERS: [(1, None, None, None, masked(1000))]})

    def alerts_after(*loans):
        write_tables(
            tmp_path,
            {
                LOANS: [
                    (1, parse_datetime(day), masked(amount), 1) for day, amount in loans
                ]
            },
        )
        saved = alerts.stream_over_limit_alerts(spark, tmp_path, tmp_path / "work")
        return [(row.month_amount, row.reached_at) for row in saved.collect()]

    assert alerts_after(("2016-10-10", 600), ("2016-09-30", 900)) == []
    assert alerts_after(("2016-10-20", 400)) == [(1000, parse_datetime("2016-10-20"))]
    assert alerts_after(("2016-10-02", 500)) == [(1500, parse_datetime("2016-10-10"))]


def test_later_alert_batches_read_no_more_rows_than_earlier_ones(
    spark, configure, tmp_path, rows_read
):
    """Every batch brings loans for all users in all months, so nothing can be pruned."""
    configure("spark.sql.shuffle.partitions", "2")
    draw, users = random.Random(0), range(10)
    write_tables(
        tmp_path,
        {USERS: [(uid, None, None, None, masked(4**uid - 1)) for uid in users]},
    )

    def run():
        return alerts.stream_over_limit_alerts(spark, tmp_path, tmp_path / "work")

    read = []
    for _ in range(12):
        times = [
            parse_datetime("2016-09-01") + timedelta(hours=draw.randrange(60 * 24))
            for _ in range(500)
        ]
        loans = [
            (draw.choice(users), time, masked(draw.randrange(50)), 1) for time in times
        ]
        write_tables(tmp_path, {LOANS: loans})
        read.append(rows_read(run))
    # A run reads its own file, the first file to check the columns, and the saved user-months.
    assert read[8:] == read[4:8] and max(read) < 3 * 500
    assert_tables_equal(run(), run_sql(alerts_sql.STREAM_OVER_LIMIT_ALERTS, tmp_path))


def test_bad_click_lines_are_set_aside_once_per_content(spark, awkward_dir, tmp_path):
    csv_load.stream_click_csv_load(spark, awkward_dir, tmp_path)
    loaded = CommitLog(Location(spark, str(tmp_path / "stream_click_csv_load")))
    sql = f"SELECT reason, line_text FROM {parsed_lines_sql(CLICKS, DISTINCT_FILES)} WHERE reason NOTNULL"
    quarantine = loaded.read_all(QUARANTINE).select("reason", "line_text")
    assert_tables_equal(quarantine, run_sql(sql, awkward_dir))
