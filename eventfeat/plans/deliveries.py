"""Idempotent jobs that ingest delivered CSV files and merge them into saved tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from eventfeat.features.loans import monthly_loan_totals
from eventfeat.features.tables import FeatureTables
from eventfeat.functions import literal, named
from eventfeat.model.dataset import FeatureLayout, model_input
from eventfeat.operators.events import last_event
from eventfeat.operators.reshape import join_features, union_all
from eventfeat.session import run_concurrently
from eventfeat.snapshot import DEFAULT_SNAPSHOT, Snapshot
from eventfeat.sources.commits import CommitLog
from eventfeat.sources.deliveries import (
    CONTENT_DIGESTS,
    DELIVERY_ORDER,
    QUARANTINE,
    get_accepted_rows,
    parse_lines,
    get_rejected_lines,
    stage_parsed_lines,
    find_new_digests,
)
from eventfeat.sources.folders import Location, resolve_job_dir
from eventfeat.sources.inputs import InputCatalog, read_table
from eventfeat.sources.keyed_table import KeyedTable
from eventfeat.sources.schemas import (
    DELIVERIES,
    EVENT_TIME_COLUMNS,
    FEEDS,
    LOAN_SUMS,
    LOANS,
    SCHEMAS,
    USERS,
)
from eventfeat.sources.scratch import scratch_space
from eventfeat.sources.updated_inputs import UpdatedInputCatalog

FILE_ACCOUNTS = "files"


def csv_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load new files into a typed table per feed, quarantine bad lines and return per-file counts.

    The typed rows, quarantined lines and counts are written in a single commit. Files that were
    already ingested are skipped, so a rerun neither drops nor duplicates lines.
    """
    commit_log = CommitLog(resolve_job_dir(spark, work_dir, "csv_ingest"))
    files = read_table(spark, data_dir, DELIVERIES)
    if commit_log.has(FILE_ACCOUNTS):
        files = files.join(commit_log.read_all(FILE_ACCOUNTS), "file_id", "left_anti")
        if files.isEmpty():
            return commit_log.read_all(FILE_ACCOUNTS)

    with scratch_space(spark) as scratch, commit_log.commit() as commit:
        lines = stage_parsed_lines(scratch, files)
        writes = [
            partial(commit.write, get_accepted_rows(lines, feed), feed)
            for feed in FEEDS
        ]
        writes.append(partial(commit.write, get_rejected_lines(lines), QUARANTINE))
        writes.append(
            partial(
                commit_log.append,
                commit,
                _count_lines_per_file(files, lines),
                FILE_ACCOUNTS,
            )
        )
        run_concurrently(spark, writes)
    return commit_log.read_all(FILE_ACCOUNTS)


def read_loan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid lines of all delivered loan files as typed rows with file ID and line number."""
    lines = parse_lines(read_table(spark, data_dir, DELIVERIES), [LOANS])
    return get_accepted_rows(lines, LOANS, origin=["file_id", "line_no"])


def csv_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Save each invalid delivered line with its rejection reason so the sender can fix it."""
    commit_log = CommitLog(resolve_job_dir(spark, work_dir, "csv_quarantine"))
    with commit_log.commit() as commit:
        commit.write(
            get_rejected_lines(parse_lines(read_table(spark, data_dir, DELIVERIES)))
        )
    return commit_log.latest.read()


def late_loan_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving loans into the saved monthly totals, deduplicating redelivered files."""
    inputs = InputCatalog(spark, data_dir)
    keys = ["uid", "month_start"]
    totals = KeyedTable(
        _get_target_dir(inputs, work_dir, "late_loan_merge", LOANS), keys
    )
    if not totals.exists:
        base_totals = monthly_loan_totals(inputs.table(LOANS))
        totals.upsert(base_totals.selectExpr("*", "0L AS late_loans"))
    merge_loan_files(totals, inputs.table(DELIVERIES))
    return totals.read()


def user_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert each user's latest delivered record into a saved copy of the user table.

    Each user's `outcome` is `kept`, `replaced` or `inserted`.
    """
    inputs = InputCatalog(spark, data_dir)
    users = KeyedTable(_get_target_dir(inputs, work_dir, "user_upsert", USERS), ["uid"])
    records = get_latest_user_records(inputs.table(DELIVERIES))
    if not users.exists:
        null_delivery_expr = (
            f"CAST(NULL AS {dict(records.dtypes)['delivery']}) AS delivery"
        )
        users.upsert(
            inputs.table(USERS).selectExpr("*", null_delivery_expr, "'kept' AS outcome")
        )
    upsert_user_records(users, records)
    return users.read().drop("delivery")


def delivery_matrix_refresh(
    spark: SparkSession,
    data_dir: str,
    snapshot: Snapshot = DEFAULT_SNAPSHOT,
    work_dir: str | None = None,
) -> DataFrame:
    """Apply delivered files from all feeds and refresh the saved training matrix.

    Only the feature tables of feeds with new rows are rebuilt. The result contains each user's
    model input, whether the user is new, the number of late-arriving events in the history window,
    and whether the label was restated.
    """
    base_tables = FeatureTables.open(spark, data_dir, work_dir)
    job_dir = resolve_job_dir(spark, work_dir, "delivery_matrix_refresh")
    inputs = UpdatedInputCatalog(spark, data_dir, job_dir, snapshot.cutoff.month)
    apply_deliveries = partial(inputs.apply, base_tables.inputs.table(DELIVERIES))
    run_concurrently(
        spark, [partial(base_tables.training_matrix, snapshot), apply_deliveries]
    )

    updated_tables = FeatureTables(inputs, base_tables.store)
    matrix = updated_tables.training_matrix(snapshot).read()
    examples = model_input(
        matrix, FeatureLayout.of(matrix.columns, updated_tables.vocabulary(snapshot))
    )
    late_events = union_all(
        inputs.delivered.read_all(feed)
        .filter(snapshot.in_history(time_col))
        .select("uid")
        for feed, time_col in EVENT_TIME_COLUMNS.items()
    )
    changes = [
        base_tables.inputs.table(USERS).selectExpr("uid", "true AS was_listed"),
        late_events.groupBy("uid").agg(*named(late_events="count(*)")),
        inputs.delivered.read_all(LOAN_SUMS)
        .selectExpr("uid", "true AS restated")
        .distinct(),
    ]
    return join_features(examples, changes, "uid").selectExpr(
        "uid",
        "isnull(was_listed) AS is_new",
        "coalesce(late_events, 0) AS late_events",
        "isnotnull(restated) AS label_restated",
        "features",
        "label",
    )


def merge_loan_files(totals: KeyedTable, files: DataFrame) -> None:
    """Merge loan files with new content into `totals` and store their digests alongside it."""
    loan_files = files.filter(f"feed = {literal(LOANS)}")
    with scratch_space(files.sparkSession) as scratch:
        new_digests = scratch.stage(find_new_digests(loan_files, totals.log))
        if new_digests.isEmpty():
            return
        lines = parse_lines(
            loan_files.join(new_digests, "file_id", "left_semi"), [LOANS]
        )
        late_totals = monthly_loan_totals(get_accepted_rows(lines, LOANS)).alias("late")
        merged = late_totals.join(
            totals.read().alias("saved"), totals.keys, "left"
        ).selectExpr(
            *totals.keys,
            "coalesce(saved.loans, 0) + late.loans AS loans",
            "coalesce(saved.amount, 0) + late.amount AS amount",
            "coalesce(saved.late_loans, 0) + late.loans AS late_loans",
        )
        totals.upsert(merged, alongside={CONTENT_DIGESTS: new_digests})


def get_latest_user_records(files: DataFrame) -> DataFrame:
    """Return each user's latest valid delivered record, with its source in a `delivery` struct."""
    attribute_cols = [name for name in SCHEMAS[USERS].names if name != "uid"]
    lines = parse_lines(files, [USERS], keep=["delivered_at"])
    records = get_accepted_rows(lines, USERS, DELIVERY_ORDER)
    latest = last_event(records, "uid", [*DELIVERY_ORDER, *attribute_cols])
    return latest.selectExpr(
        "uid", *attribute_cols, f"struct({', '.join(DELIVERY_ORDER)}) AS delivery"
    )


def upsert_user_records(users: KeyedTable, records: DataFrame) -> None:
    """Upsert only records newer than the saved ones, so deliveries can arrive out of order."""
    existing = users.read().selectExpr("uid", "outcome", "delivery AS saved_delivery")
    outcome_expr = "if(outcome IN ('kept', 'replaced'), 'replaced', 'inserted')"
    newer_records = (
        records.join(existing, "uid", "left")
        .filter("saved_delivery IS NULL OR delivery > saved_delivery")
        .selectExpr(*records.columns, f"{outcome_expr} AS outcome")
    )
    with scratch_space(records.sparkSession) as scratch:
        changes = scratch.stage(newer_records)
        if not changes.isEmpty():
            users.upsert(changes)


def _get_target_dir(
    inputs: InputCatalog, work_dir: str | None, job: str, base: str
) -> Location:
    """Return the merge target directory; each base table version gets its own merged table."""
    return resolve_job_dir(inputs.spark, work_dir, job) / inputs.versions(base)[base]


def _count_lines_per_file(files: DataFrame, lines: DataFrame) -> DataFrame:
    agg_exprs = named(accepted="count_if(reason IS NULL)", rejected="count(reason)")
    counts = lines.groupBy("file_id").agg(*agg_exprs)
    return files.select("file_id", "feed").join(counts, "file_id", "left").fillna(0)
