"""Test input loading and table persistence, reuse and updates."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from eventfeat.features.tables import FeatureTables
from eventfeat.plans.clicks import click_timeline
from eventfeat.plans.feature_tables import (
    label_table,
    matrix_build_report,
    order_features,
    training_matrix,
)
from eventfeat.plans.history import monthly_snapshot_roll, snapshot_backfill
from eventfeat.plans.loans import loan_totals
from eventfeat.plans.profile.reconciliation import reconcile_loan_totals
from eventfeat.session import get_shared_dir
from eventfeat.snapshot import DEFAULT_SNAPSHOT
from eventfeat.sources import commits
from eventfeat.sources.commits import CommitConflict, CommitLog, PendingCommit
from eventfeat.sources.folders import Location
from eventfeat.sources.inputs import read_table
from eventfeat.sources.keyed_table import DELETED, KeyedTable
from eventfeat.sources.schemas import EVENT_TIME_COLUMNS, LOAN_SUMS, LOANS, USERS
from eventfeat.sources.store import ResultStore
from eventfeat.streaming.activity import stream_monthly_loan_totals
from tests.comparison import assert_tables_equal
from tests.tables import (
    WORKED_EXAMPLE,
    parse_datetime,
    get_file_mtimes,
    parse_date,
    write_tables,
)

LATE_LOAN = (3, parse_datetime("2016-08-20 12:00:00"), 2.0, 3)


@pytest.fixture
def data_dir(tmp_path):
    """Create a writable copy of the worked example in a path containing glob characters."""
    return write_tables(tmp_path / "data [1]", WORKED_EXAMPLE)


@pytest.fixture
def work_dir(tmp_path):
    return tmp_path / "work"


def test_csv_columns_are_resolved_by_header_name(spark, tmp_path):
    (tmp_path / "t_user.csv").write_text(
        'limit,note,uid,sex,active_date,age\n4.5,"a, ""b""",7, 2 ,2016-1-5,NaN\n,,8,,,30\n'
    )
    (tmp_path / "t_loan_sum.csv").write_text("uid,month,loan_sum\n7,11,3.25\n")
    users = read_table(spark, tmp_path, USERS).collect()
    assert users == [
        (7, None, 2, parse_date("2016-01-05"), 4.5),
        (8, 30, None, None, None),
    ]
    assert read_table(spark, tmp_path, LOAN_SUMS).first().loan_month == 11


def test_malformed_csv_value_fails_job(spark, tmp_path):
    (tmp_path / "t_loan_sum.csv").write_text("uid,month,loan_sum\nguest,11,3.25\n")
    with pytest.raises(PySparkException, match="guest"):
        read_table(spark, tmp_path, LOAN_SUMS).collect()


def test_missing_input_column_fails_without_writing_output(spark, tmp_path, work_dir):
    totals_df = spark.sql("SELECT 1L AS uid, 11 AS loan_month, 4D AS total")
    totals_df.write.parquet(str(tmp_path / "t_loan_sum.parquet"))
    with pytest.raises(ValueError, match="lacks the columns.*loan_sum"):
        label_table(spark, tmp_path, work_dir)
    assert not get_file_mtimes(work_dir)


@pytest.mark.parametrize("job", [loan_totals, stream_monthly_loan_totals])
def test_batch_and_streaming_jobs_reject_missing_input_column(
    spark, example_dir, tmp_path, job
):
    loans_df = read_table(spark, example_dir, LOANS).drop("loan_amount")
    loans_df.write.parquet(str(tmp_path / "t_loan.parquet"))
    with pytest.raises(ValueError, match="lacks the columns.*loan_amount"):
        job(spark, tmp_path)


@pytest.mark.parametrize("months", [-1, 1])
def test_training_matrix_rejects_mismatched_label_month(
    spark, data_dir, work_dir, months
):
    with pytest.raises(
        ValueError, match=f"totals of month {11 + months} .* reports month 11"
    ):
        training_matrix(spark, data_dir, DEFAULT_SNAPSHOT.shifted(months), work_dir)
    assert not get_file_mtimes(work_dir)


def test_missing_table_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="t_loan.parquet"):
        read_table(spark, tmp_path, LOANS)


@pytest.mark.parametrize(
    ("partition", "day"), [("event_date", "%d"), ("event_month", "01")]
)
def test_partitions_outside_snapshot_are_pruned(
    spark, example_dir, tmp_path, partition, day
):
    for name, rows in WORKED_EXAMPLE.items():
        if name not in EVENT_TIME_COLUMNS:
            write_tables(tmp_path, {name: rows})
            continue
        for row in rows:
            write_tables(
                tmp_path, {name: [row]}, row[1].strftime(f"{partition}=%Y-%m-{day}")
            )
        for out_of_range_date in ("2016-05-01", "2017-01-01"):
            partition_dir = (
                tmp_path / f"{name}.parquet" / f"{partition}={out_of_range_date}"
            )
            partition_dir.mkdir()
            # Write a deliberately corrupt file so the job fails if this partition is not pruned.
            (partition_dir / "part-0.parquet").write_text("not Parquet")
    for job in (training_matrix, snapshot_backfill, reconcile_loan_totals):
        assert_tables_equal(job(spark, tmp_path), job(spark, example_dir))


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_uncommitted_write_is_not_visible_to_readers(spark, work_dir):
    location = Location(spark, str(work_dir))
    with CommitLog(location).commit(note="first") as pending_commit:
        pending_commit.write(spark.range(2))
    with pytest.raises(KeyboardInterrupt), CommitLog(location).commit(
        note="second"
    ) as pending_commit:
        pending_commit.write(spark.range(5))
        raise KeyboardInterrupt
    assert CommitLog(location).facts == {"note": "first"}
    assert CommitLog(location).read_all().count() == 2


def test_slower_concurrent_commit_fails_with_conflict(spark, work_dir):
    location = Location(spark, str(work_dir))
    with pytest.raises(CommitConflict), CommitLog(location).commit(run="slow"):
        with CommitLog(location).commit(run="fast"):
            pass
    assert [commit.facts for commit in CommitLog(location).commits] == [{"run": "fast"}]


def test_concurrent_builds_of_same_table_both_succeed(spark, work_dir):
    store = ResultStore(Location(spark, str(work_dir)))

    def build_with_concurrent_commit():
        store.table("numbers", {}, lambda: spark.range(3))
        return spark.range(3)

    saved_table = store.table("numbers", {}, build_with_concurrent_commit)
    assert saved_table.read().count() == 3
    assert len(list(work_dir.rglob("_commit.json"))) == 1


def test_keyed_table_applies_upserts_and_deletes_across_compaction(spark, work_dir):
    def open_table():
        return KeyedTable(Location(spark, str(work_dir)), ["id"], max_pending=2)

    expected = {}
    for batch in [
        {1: "a", 2: "b"},
        {2: "c", 3: "d"},
        {3: None, 2: "e"},
        {1: None},
        {3: "f"},
        {},
    ]:
        changes = [(key, value, value is None) for key, value in batch.items()]
        open_table().upsert(
            spark.createDataFrame(changes, f"id int, value string, {DELETED} boolean")
        )
        expected = {
            key: value for key, value in (expected | batch).items() if value is not None
        }
        assert sorted(open_table().read().collect()) == sorted(expected.items())
        lookup_rows = open_table().lookup(spark.range(2, 9)).collect()
        assert sorted(lookup_rows) == sorted(
            item for item in expected.items() if item[0] >= 2
        )
    assert sum(commit.has("rows") for commit in open_table().log.commits) == 2


def test_append_preserves_rows_and_bounds_directory_count(spark, work_dir, monkeypatch):
    monkeypatch.setattr(commits, "MAX_PARTS", 3)
    commit_log = CommitLog(Location(spark, str(work_dir)))
    for batch_id in range(9):
        with commit_log.commit() as pending_commit:
            commit_log.append(
                pending_commit, spark.range(batch_id, batch_id + 1, 1, 1), "digests"
            )
        saved_df = CommitLog(commit_log.folder).read_all("digests")
        assert sorted(row.id for row in saved_df.collect()) == list(range(batch_id + 1))
        assert len({Path(file).parent for file in saved_df.inputFiles()}) <= 3


def test_saved_table_is_reused_until_cutoff_or_input_changes(spark, data_dir, work_dir):
    def get_reuse_flag_and_total(snapshot):
        saved_table = FeatureTables.open(spark, data_dir, work_dir).loan_totals(
            snapshot
        )
        return saved_table.reused, sum(
            row.loan_amount for row in saved_table.read().collect()
        )

    assert get_reuse_flag_and_total(DEFAULT_SNAPSHOT) == (False, 4044)
    assert get_reuse_flag_and_total(DEFAULT_SNAPSHOT.shifted(1)) == (False, 4192)
    assert get_reuse_flag_and_total(DEFAULT_SNAPSHOT) == (True, 4044)
    write_tables(Path(data_dir), {LOANS: [LATE_LOAN]})
    assert get_reuse_flag_and_total(DEFAULT_SNAPSHOT) == (False, 4068)


def test_overwriting_single_file_input_invalidates_saved_table(
    spark, tmp_path, work_dir
):
    for count in (2, 3):
        totals_df = spark.range(count).selectExpr(
            "id AS uid", "11 AS loan_month", "4D AS loan_sum"
        )
        pq.write_table(totals_df.toArrow(), tmp_path / "t_loan_sum.parquet")
        assert label_table(spark, tmp_path, work_dir).count() == count


def test_label_summary_is_logged(spark, example_dir, caplog):
    with caplog.at_level("INFO", logger="eventfeat"):
        label_table(spark, example_dir)
    assert (
        "'n': 2" in caplog.text
        and "'min_value': 2.0" in caplog.text
        and "q75" in caplog.text
    )


def test_interrupted_build_resumes_and_new_loans_rebuild_only_dependent_stages(
    spark, example_dir, data_dir, work_dir, monkeypatch
):
    def get_reused_stages():
        report_df = matrix_build_report(spark, data_dir, work_dir=work_dir)
        return {row.stage for row in report_df.collect() if row.reused}

    def interrupt_order_features_write(
        pending_commit, df, original_write=PendingCommit.write
    ):
        if "order_features" not in pending_commit.folder.path:
            return original_write(pending_commit, df)
        original_write(pending_commit, df.limit(1))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(PendingCommit, "write", interrupt_order_features_write)
        tables = FeatureTables.open(spark, data_dir, work_dir)
        tables.training_stages(DEFAULT_SNAPSHOT, together=False)
    mtimes_before_resume = get_file_mtimes(work_dir)

    assert get_reused_stages() == {
        "user_features",
        "loan_features",
        "loan_band_features",
    }
    assert mtimes_before_resume.items() <= get_file_mtimes(work_dir).items()
    resumed_df = training_matrix(spark, data_dir, work_dir=work_dir)
    assert_tables_equal(resumed_df, training_matrix(spark, example_dir))

    write_tables(Path(data_dir), {LOANS: [LATE_LOAN]})
    assert get_reused_stages() == {
        "user_features",
        "order_features",
        "click_features",
        "label_table",
    }


def test_snapshot_roll_is_idempotent_and_matches_full_rebuild(
    spark, awkward_dir, work_dir
):
    changes_df = monthly_snapshot_roll(spark, awkward_dir, work_dir=work_dir)
    mtimes_before_rerun = get_file_mtimes(work_dir)
    assert_tables_equal(
        monthly_snapshot_roll(spark, awkward_dir, work_dir=work_dir), changes_df
    )
    assert get_file_mtimes(work_dir) == mtimes_before_rerun

    later_changes_df = monthly_snapshot_roll(
        spark, awkward_dir, DEFAULT_SNAPSHOT.shifted(2), work_dir
    )
    assert later_changes_df.filter("outcome = 'deleted'").count() > 0
    saved_table = KeyedTable(
        Location(spark, str(work_dir / "monthly_snapshot_roll")), ["uid"]
    )
    assert_tables_equal(
        saved_table.read(),
        order_features(spark, awkward_dir, DEFAULT_SNAPSHOT.shifted(3)),
    )


def test_rerunning_one_cutoff_replaces_only_its_snapshot(spark, data_dir, work_dir):
    snapshot_backfill(spark, data_dir, work_dir=work_dir)
    write_tables(Path(data_dir), {LOANS: [LATE_LOAN]})
    snapshots_df = snapshot_backfill(
        spark, data_dir, work_dir=work_dir, cutoffs=[parse_date("2016-10-01")]
    )
    assert snapshots_df.count() == 16
    amounts = [
        row.loan_amount
        for row in snapshots_df.filter("uid = 3").orderBy("cutoff").collect()
    ]
    assert amounts == [0, 24, 0, 0]


def test_click_timeline_is_sorted_across_output_files(
    spark, awkward_dir, work_dir, many_partitions
):
    click_timeline(spark, awkward_dir, work_dir)
    files = sorted(work_dir.rglob("part-*.parquet"))
    sort_keys = [
        (row["uid"], row["seq"])
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert len(files) > 1 and sort_keys == sorted(sort_keys)
