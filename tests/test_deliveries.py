"""Test CSV parsing against Python's csv module, and that loads are incremental and idempotent."""

import csv
import re
from datetime import datetime

import pytest

from eventfeat.plans.deliveries import (
    csv_ingest,
    delivery_matrix_refresh,
    late_loan_merge,
    user_upsert,
)
from eventfeat.sources import commits
from eventfeat.sources.commits import CommitLog
from eventfeat.sources.deliveries import (
    QUARANTINE,
    get_accepted_rows,
    parse_lines,
    get_rejected_lines,
)
from eventfeat.sources.folders import Location
from eventfeat.sources.inputs import read_table
from eventfeat.sources.schemas import DELIVERIES, FEEDS, LOAN_SUMS, SCHEMAS
from tests.comparison import assert_tables_equal
from tests.tables import (
    EDGE_CASE_FIELDS,
    WORKED_EXAMPLE,
    parse_datetime,
    make_edge_case_tables,
    get_file_mtimes,
    write_tables,
)


def parse_value(text, type_name):
    if text in ("", "NaN"):
        return None
    if type_name in ("int", "bigint") and re.fullmatch("-?[0-9]+", text):
        bound = 2**31 if type_name == "int" else 2**63
        if -bound <= int(text) < bound:
            return int(text)
    if (
        type_name == "double"
        and re.fullmatch(r"[0-9]+(\.[0-9]+)?", text)
        and float(text) <= 12
    ):
        return float(text)
    if type_name == "date":
        return datetime.strptime(text, "%Y-%m-%d").date()
    if type_name == "timestamp_ntz":
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    raise ValueError(text)


def reference_parse_files(files):
    accepted = {feed: [] for feed in FEEDS}
    rejected = []
    for file_id, feed, _, text in files:
        header, *lines = re.split("\r?\n", text.encode().decode("utf-8-sig"))
        columns = next(csv.reader([header]))
        for line_no, line in enumerate(lines, start=2):
            fields = [field.strip(" ") for field in next(csv.reader([line]))]
            raw_values = dict(zip(columns, fields))
            if not line:
                continue
            if len(fields) != len(columns):
                rejected.append((file_id, line_no, feed, "field_count", line))
            elif raw_values["uid"] in ("", "NaN"):
                rejected.append((file_id, line_no, feed, "missing_uid", line))
            else:
                types = {
                    field.name: field.dataType.simpleString() for field in SCHEMAS[feed]
                }
                try:
                    values = [
                        parse_value(raw_values.get(name, ""), types[name])
                        for name in types
                    ]
                    accepted[feed].append(tuple(values))
                except ValueError:
                    rejected.append((file_id, line_no, feed, "bad_value", line))
    return accepted, rejected


def in_order(rows):
    return sorted(map(tuple, rows), key=repr)


def test_parsing_matches_reference_for_edge_cases_in_every_column(spark, tmp_path):
    files = [
        (
            feed,
            "\n".join([f"uid,{name}", *[f"1,{field}" for field in EDGE_CASE_FIELDS]]),
        )
        for feed in FEEDS
        for name in SCHEMAS[feed].names[1:]
    ]
    files.append((FEEDS[0], "\n".join(["uid", *EDGE_CASE_FIELDS])))
    files = [
        (file_id, feed, parse_datetime("2016-10-01"), text)
        for file_id, (feed, text) in enumerate(files)
    ]
    parsed_df = parse_lines(
        read_table(spark, write_tables(tmp_path, {DELIVERIES: files}), DELIVERIES)
    )

    accepted, rejected = reference_parse_files(files)
    assert in_order(get_rejected_lines(parsed_df).collect()) == in_order(rejected)
    for feed in FEEDS:
        assert in_order(get_accepted_rows(parsed_df, feed).collect()) == in_order(
            accepted[feed]
        )


def test_ingest_loads_each_file_exactly_once_across_runs(spark, tmp_path):
    files = make_edge_case_tables()[DELIVERIES]
    work_dir = tmp_path / "work"
    for batch in (files[:25], files[25:]):
        csv_ingest(spark, write_tables(tmp_path, {DELIVERIES: batch}), work_dir)
    mtimes_before = get_file_mtimes(work_dir)
    assert csv_ingest(spark, tmp_path, work_dir).count() == len(files)
    assert get_file_mtimes(work_dir) == mtimes_before

    accepted, rejected = reference_parse_files(files)
    commit_log = CommitLog(Location(spark, str(work_dir / "csv_ingest")))
    for table, rows in {**accepted, QUARANTINE: rejected}.items():
        assert rows and in_order(commit_log.read_all(table).collect()) == in_order(rows)


def test_ingest_reads_each_line_once_for_load_and_once_for_audit(
    spark, shop_dir, tmp_path, rows_read
):
    read_count = rows_read(lambda: csv_ingest(spark, shop_dir, tmp_path))
    audit_df = csv_ingest(spark, shop_dir, tmp_path)
    file_count, line_count = audit_df.selectExpr(
        "count(*)", "sum(accepted + rejected)"
    ).first()
    assert (
        line_count > 10 * file_count and read_count <= 2 * line_count + 2 * file_count
    )


def test_audit_table_is_compacted_across_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(commits, "MAX_PARTS", 2)
    for file_id in range(3):
        delivery = (file_id, LOAN_SUMS, parse_datetime("2016-12-02"), "uid\n1\nx")
        audit_df = csv_ingest(
            spark, write_tables(tmp_path, {DELIVERIES: [delivery]}), tmp_path / "w"
        )
    assert sorted(audit_df.collect()) == [
        (file_id, LOAN_SUMS, 1, 1) for file_id in range(3)
    ]
    assert len({path.split("/")[-3] for path in audit_df.inputFiles()}) == 1


@pytest.mark.parametrize(
    "merge", [late_loan_merge, user_upsert, delivery_matrix_refresh]
)
def test_merges_are_idempotent_and_independent_of_order_and_batching(
    spark, awkward_dir, tmp_path, merge
):
    tables = dict(make_edge_case_tables())
    work_dir = tmp_path / "work"
    files = tables.pop(DELIVERIES)
    write_tables(tmp_path, tables)
    for batch in (files[50:], files[1:50:2], files[0:50:2]):
        merge(spark, write_tables(tmp_path, {DELIVERIES: batch}), work_dir=work_dir)
    mtimes_before = get_file_mtimes(work_dir)
    assert_tables_equal(
        merge(spark, tmp_path, work_dir=work_dir), merge(spark, awkward_dir)
    )
    assert get_file_mtimes(work_dir) == mtimes_before


def test_restated_total_rebuilds_labels_but_not_feature_tables(spark, tmp_path):
    delivery = (
        1,
        LOAN_SUMS,
        parse_datetime("2016-12-02"),
        "uid,loan_month,loan_sum\n1,7,\n2,11,2.5\nx,11,1",
    )
    data_dir = write_tables(
        tmp_path / "data", {**WORKED_EXAMPLE, DELIVERIES: [delivery]}
    )
    matrix_df = delivery_matrix_refresh(spark, data_dir, work_dir=tmp_path)
    labels = sorted(matrix_df.select("uid", "label_restated", "label").collect())
    assert labels == [(1, True, 0), (2, True, 2.5), (3, False, 0), (4, False, 2)]

    stages = ("click_features", "loan_features", "label_table", "training_matrix")
    assert [len(list((tmp_path / name).iterdir())) for name in stages] == [1, 1, 2, 2]
    commit_log = CommitLog(Location(spark, str(tmp_path / "delivery_matrix_refresh")))
    assert commit_log.read_all(QUARANTINE).select("file_id", "line_no").collect() == [
        (1, 4)
    ]
